"""Batch jobs that rank a text edge list and expose the ranks as SQL views or as a CSV joined with names."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from reelrank.errors import MissingInputError
from reelrank.operators.graph.pagerank import (
    ITERATIONS,
    DEFAULT_WEIGHTS,
    Weights,
    rank_links,
)
from reelrank.operators.ranks.lookups import join_names
from reelrank.plans.lineage import tidy
from reelrank.sources.filesystem import create_marker, exists
from reelrank.sources.graph_files import read_names, read_ranks, read_weighted_links
from reelrank.sources.sinks import read_csv, write_csv, write_rank_text
from reelrank.sources.versioned import compute_content_hash

log = logging.getLogger(__name__)

RANKS_VIEW = "pageranks"
NAMES_VIEW = "names"
NAMED_RANKS_SCHEMA = "id INT, name STRING, page_rank FLOAT"


@tidy
def rank_edge_list(
    spark: SparkSession,
    edges_path: str,
    output_path: str,
    quarantine: str | None = None,
    iterations: int = ITERATIONS,
    weights: Weights = DEFAULT_WEIGHTS,
    parts: int | None = None,
    line_end: str | None = None,
) -> None:
    """Run PageRank on a text edge list and overwrite ``output_path`` with sorted ``id rank`` lines.

    Like every job in this module, it fails on a malformed line unless a ``quarantine`` directory is given.
    LF and CRLF line endings are accepted. Pass ``sources.lines.ANY_LINE_END`` as ``line_end`` to also accept a bare CR.
    """
    links = read_weighted_links(
        spark, edges_path, quarantine and f"{quarantine}/edges", line_end
    )
    write_rank_text(rank_links(links, iterations, weights), output_path, parts)


def register_ranks_view(
    spark: SparkSession,
    ranks_path: str,
    quarantine: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read ranks from a text file or directory and register them as the temp view ``pageranks``."""
    read_ranks(
        spark, ranks_path, quarantine and f"{quarantine}/ranks", line_end
    ).createOrReplaceTempView(RANKS_VIEW)
    return spark.table(RANKS_VIEW)


def register_names_view(
    spark: SparkSession,
    names_path: str,
    quarantine: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read a names file and register it as the temp view ``names``."""
    read_names(
        spark, names_path, quarantine and f"{quarantine}/names", line_end
    ).createOrReplaceTempView(NAMES_VIEW)
    return spark.table(NAMES_VIEW)


def run_statement(
    spark: SparkSession,
    ranks_path: str,
    names_path: str,
    statement: str,
    quarantine: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Register the input files as the ``pageranks`` and ``names`` views and run a SQL statement against them."""
    register_ranks_view(spark, ranks_path, quarantine, line_end)
    register_names_view(spark, names_path, quarantine, line_end)
    return spark.sql(statement)


def export_statement(
    spark: SparkSession,
    ranks_path: str,
    names_path: str,
    output_path: str,
    statement: str,
    quarantine: str | None = None,
    line_end: str | None = None,
) -> str:
    """Overwrite ``output_path`` with the full result of ``run_statement`` as CSV and return its DDL schema."""
    result_df = run_statement(
        spark, ranks_path, names_path, statement, quarantine, line_end
    )
    write_csv(result_df, output_path)
    return result_df.schema.toNullable().toDDL()


@tidy
def export_named_ranks(
    spark: SparkSession,
    ranks_path: str,
    names_path: str,
    output_path: str,
    quarantine: str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Join ranks to names, overwrite ``output_path`` with the result as CSV, and return it as read back."""
    ranks = register_ranks_view(spark, ranks_path, quarantine, line_end)
    write_csv(
        join_names(ranks, register_names_view(spark, names_path, quarantine, line_end)),
        output_path,
    )
    return read_csv(spark, output_path, NAMED_RANKS_SCHEMA)


def rank_and_export(
    spark: SparkSession,
    edges_path: str,
    names_path: str,
    ranks_path: str,
    output_path: str,
    quarantine: str | None = None,
    iterations: int = ITERATIONS,
    weights: Weights = DEFAULT_WEIGHTS,
    line_end: str | None = None,
) -> DataFrame:
    """Run ``rank_edge_list`` and then ``export_named_ranks``, skipping the first step if it already completed.

    Completed rank output has a marker file whose name is derived from the edge files, parameters and strict mode.
    Output without that marker is incomplete or stale and is recomputed.
    """
    if not exists(spark, edges_path):
        raise MissingInputError(f"no such file or folder: {edges_path}")
    files = (
        spark.read.format("binaryFile")
        .load(edges_path)
        .select("path", "length", "modificationTime")
    )
    marker_path = f"{ranks_path}/_finished-{build_run_id(files, iterations, weights, quarantine is None, line_end)}"
    if exists(spark, marker_path):
        log.info("going on from the finished rank text in %s", ranks_path)
    else:
        rank_edge_list(
            spark,
            edges_path,
            ranks_path,
            quarantine,
            iterations,
            weights,
            line_end=line_end,
        )
        create_marker(spark, marker_path)
    return export_named_ranks(
        spark, ranks_path, names_path, output_path, quarantine, line_end
    )


def build_run_id(source_df: DataFrame, *parameters: object) -> str:
    """Return a short, deterministic run id derived from the input's content hash and the parameters."""
    return hashlib.sha256(
        f"{compute_content_hash(source_df)} {parameters}".encode()
    ).hexdigest()[:24]
