"""Exports to Parquet, rank and edge text, CSV and JSON lines.

Each writer stages its output and replaces the target only once the write is complete. The previous output is
backed up as ``<name>.replaced-<id>``, so neither a failed job nor a mistyped path loses data. If an interrupted
run leaves complete output at ``<name>.ready``, the next run moves it into place.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.plans.lineage import measured
from reelrank.plans.ordering import sort_for_write
from reelrank.sources.filesystem import exists, rename

log = logging.getLogger(__name__)

# Standard CSV: quotes are escaped by doubling, and backslashes and surrounding whitespace are preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(rows: DataFrame, path: str) -> int:
    """Write a plain Parquet table and return its row count."""
    observed, observation = measured(rows)
    with _staged_overwrite(rows.sparkSession, path) as staging_path:
        observed.write.parquet(staging_path)
    return observation.get["count"]


def write_rank_text(ranks: DataFrame, path: str, parts: int | None = None) -> None:
    """Write headerless ``id rank`` lines at full precision, sorted lexicographically by id (``10`` before ``2``).

    The sort is global across part files in name order. The file count depends on the data unless ``parts`` is set.
    """
    sorted_df = sort_for_write(
        ranks.selectExpr("string(id) AS id", "page_rank"), ["id"], parts
    )
    with _staged_overwrite(ranks.sparkSession, path) as staging_path:
        sorted_df.select(F.expr("concat(id, ' ', string(page_rank))")).write.text(
            staging_path
        )


def write_edge_text(edges: DataFrame, path: str) -> None:
    """Write headerless ``src dst`` lines, in no particular order."""
    with _staged_overwrite(edges.sparkSession, path) as staging_path:
        edges.select(F.concat_ws(" ", "src", "dst")).write.text(staging_path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with a header line in every part file."""
    with _staged_overwrite(rows.sparkSession, path) as staging_path:
        rows.write.csv(staging_path, **CSV_DIALECT)


def read_csv(
    spark: SparkSession, path: str, schema: str, multiline: bool = False
) -> DataFrame:
    """Read ``write_csv`` output. ``multiline`` allows line breaks in values, but makes files unsplittable."""
    return spark.read.csv(
        path, schema, mode="FAILFAST", multiLine=multiline, **CSV_DIALECT
    )


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write one UTF-8 JSON document per line, null fields included."""
    with _staged_overwrite(rows.sparkSession, path) as staging_path:
        rows.write.json(staging_path, ignoreNullFields=False)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON lines with an explicit schema, so that numeric strings stay strings."""
    return spark.read.json(path, schema, mode="FAILFAST")


@contextmanager
def _staged_overwrite(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``path`` once the write succeeds."""
    path = path.rstrip("/")
    _finish_swap(spark, path)
    staging_path = f"{path}.incoming-{uuid.uuid4().hex[:8]}"
    yield staging_path
    rename(spark, staging_path, f"{path}.ready")
    _finish_swap(spark, path)


def _finish_swap(spark: SparkSession, path: str) -> None:
    if not exists(spark, f"{path}.ready"):
        return
    if exists(spark, path):
        backup_path = f"{path}.replaced-{uuid.uuid4().hex[:8]}"
        rename(spark, path, backup_path)
        log.info("replacing %s; what was there is kept as %s", path, backup_path)
    rename(spark, f"{path}.ready", path)
