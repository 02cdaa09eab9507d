"""Catalog export jobs. Each job overwrites its target, then reads it back and returns the result."""

from pyspark.sql import DataFrame

from reelrank.jobs.collection import require_movies
from reelrank.operators.catalog.documents import (
    MOVIE_DOCUMENT_SCHEMA,
    PERSON_DOCUMENT_SCHEMA,
    build_documents,
    build_filmographies,
)
from reelrank.operators.catalog.mending import repair_movies
from reelrank.operators.catalog.model import Catalog
from reelrank.operators.catalog.network import costar_pairs
from reelrank.plans.lineage import materialize, tidy
from reelrank.sources.sinks import read_json_lines, write_json_lines, write_parquet


def export_documents_as_json(catalog: Catalog, path: str) -> DataFrame:
    """Write movie documents as JSON Lines for bulk import into a document store. Raises if there are no movies."""
    require_movies(catalog)
    documents_df = build_documents(catalog)
    write_json_lines(documents_df, path)
    return read_json_lines(documents_df.sparkSession, path, MOVIE_DOCUMENT_SCHEMA)


def store_filmographies(catalog: Catalog, path: str) -> DataFrame:
    """Write the person collection as nested Parquet."""
    persons_df = build_filmographies(catalog)
    write_parquet(persons_df, path)
    return persons_df.sparkSession.read.schema(PERSON_DOCUMENT_SCHEMA).parquet(path)


@tidy
def store_costar_graph(catalog: Catalog, path: str) -> DataFrame:
    """Write co-star pairs as an edge table."""
    pairs_df = costar_pairs(catalog)
    write_parquet(pairs_df, path)
    return pairs_df.sparkSession.read.schema(pairs_df.schema).parquet(path)


@tidy
def store_typed_movies(catalog: Catalog, path: str, review_path: str) -> DataFrame:
    """Write the typed movie table to ``path`` and the original records with quality problems to ``review_path``."""
    movies_df = materialize(repair_movies(catalog))
    write_parquet(
        movies_df.filter("size(problems) > 0").select("original.*", "problems"),
        review_path,
    )
    typed_df = movies_df.drop("original")
    write_parquet(typed_df, path)
    return typed_df.sparkSession.read.schema(typed_df.schema).parquet(path)
