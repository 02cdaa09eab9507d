"""A persisted inverted index for finding movies by keyword rather than by exact name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.errors import MissingInputError
from reelrank.functions.text import full_name
from reelrank.operators.catalog.model import RELATIONS, Catalog
from reelrank.operators.relational import union_by_name
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import snapshot, tidy
from reelrank.plans.ordering import top_n_per_group
from reelrank.sources.buckets import (
    BUCKET_COLUMNS,
    add_bucket_columns,
    build_bucket_filter,
    collect_affected_buckets,
)
from reelrank.sources.tables import create_literal_df
from reelrank.sources.versioned import FileLayout, VersionedTable

# Standard BM25 parameters: k1 (term frequency saturation) and b (document length normalisation).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

SCHEMA = "key STRING, mid STRING, weight DOUBLE, name STRING, shelf STRING, buckets INT, bucket INT"


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase runs of Unicode letters, marks and numbers."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0), F.lower
    )


class MovieIndex:
    """An index of BM25 weights per term and movie (bucketed by term) and of movie names (bucketed by id)."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark,
            path,
            SCHEMA,
            layout=FileLayout(("shelf", *BUCKET_COLUMNS), ("key", "mid")),
        )

    @tidy
    def build(self, catalog: Catalog) -> None:
        """Rebuild the index. Each movie is indexed by the terms in its name and in the name on each of its credits."""
        movies = snapshot(catalog.entities("movies").select("mid", "name"))
        credits = [
            catalog.credits(rel).select(
                "mid", full_name("fname", "lname").alias("name")
            )
            for rel in RELATIONS
        ]
        terms = union_by_name([movies.rows, *credits]).select(
            "mid", F.explode(words("name")).alias("key")
        )
        counts = snapshot(
            terms.groupBy("key", "mid").count(), words=F.expr("coalesce(sum(count), 1)")
        )
        lengths = counts.rows.groupBy("mid").agg(F.sum("count").alias("length"))
        doc_freqs = counts.rows.groupBy("key").agg(F.count("*").alias("holders"))

        idf = F.log((movies.count + 1) / (F.col("holders") + 0.5))
        relative_length = F.col("length") * (movies.count / counts.metrics["words"])
        length_norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_length)
        weight = (
            idf * (SATURATION + 1) * F.col("count") / (F.col("count") + length_norm)
        )
        weights = lookup_join(
            lookup_join(counts.rows, lengths, "mid"), doc_freqs, "key"
        ).withColumn("weight", weight)
        names = movies.rows.selectExpr("*", "mid AS key", "'names' AS shelf")
        self.table.replace(
            add_bucket_columns(
                union_by_name([weights.withColumn("shelf", F.lit("words")), names]),
                "key",
            )
        )

    @tidy
    def search(self, queries: Sequence[str], limit: int = 20) -> DataFrame:
        """Return the top ``limit`` movies per distinct query, or no rows if no term matches. Ties are broken by id."""
        if not self.table.commits():
            raise MissingInputError(f"no index at {self.table.path}")
        query_df = create_literal_df(
            self.table.spark, [{"search": query} for query in queries], "search STRING"
        )
        matches = self._fetch(
            "words",
            query_df.select(
                "search", F.explode(words("search")).alias("key")
            ).distinct(),
        )
        scores = matches.groupBy("search", "mid").agg(F.sum("weight").alias("score"))
        top_hits = top_n_per_group(
            scores, ["search"], [F.round("score", 9).desc(), "mid"], limit
        )
        named_hits = self._fetch("names", top_hits.withColumnRenamed("mid", "key"))
        return named_hits.select("search", "position", "mid", "name", "score")

    def _fetch(self, entry_type: str, keys_df: DataFrame) -> DataFrame:
        keys = snapshot(keys_df, buckets=collect_affected_buckets("key"))
        entries = self.table.read().filter(
            (F.col("shelf") == entry_type)
            & build_bucket_filter(keys.metrics["buckets"])
        )
        return lookup_join(entries, keys.rows, "key")
