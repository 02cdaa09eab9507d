"""Explicit schemas and a reader for the Parquet tables in a data directory."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

LINES_SCHEMA = "line_no BIGINT, line STRING"

SCHEMAS = {
    "movies": "line_no BIGINT, mid STRING, name STRING, year STRING, rank STRING",
    "persons": "line_no BIGINT, pid STRING, fname STRING, lname STRING, gender STRING",
    "directors": "line_no BIGINT, did STRING, fname STRING, lname STRING",
    "cast_links": "line_no BIGINT, pid STRING, mid STRING, role STRING",
    "director_links": "line_no BIGINT, did STRING, mid STRING",
    "catalog_lines": "line_no BIGINT, file_name STRING, line STRING",
    "edges": "line_no BIGINT, src BIGINT, dst BIGINT, seen_at TIMESTAMP",
    "saved_ranks": "id BIGINT, page_rank DOUBLE",
    "vertex_names": "id BIGINT, name STRING",
    "edge_lines": LINES_SCHEMA,
    "rank_lines": LINES_SCHEMA,
    "name_lines": LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, reading it needs no Python worker."""
    parsed = F.from_json(F.lit(json.dumps(rows)), ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so that joins with it are optimized away."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*columns).limit(0)
