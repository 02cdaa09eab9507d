"""Test helpers for building small tables and comparing query results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.operators.catalog.model import Catalog
from reelrank.sources.filesystem import create_marker
from reelrank.sources.tables import SCHEMAS


def get_test_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(rows: Iterable[Sequence[Any]], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def add_line_numbers(rows: Iterable[Any]) -> list[tuple]:
    """Prepend a 1-based ``line_no`` to each row or line."""
    return [
        (line_no, *([row] if isinstance(row, str) else row))
        for line_no, row in enumerate(rows, 1)
    ]


def make_edges_df(
    spark: SparkSession, pairs: Iterable[Sequence[Any]], id_type: str = "BIGINT"
) -> DataFrame:
    return table(spark, pairs, f"src {id_type}, dst {id_type}")


def make_catalog(spark: SparkSession, **tables: Iterable[Sequence[Any]]) -> Catalog:
    """Build a catalog from the given records, preserving their order. Omitted tables are empty."""
    return Catalog(
        lambda name: table(spark, add_line_numbers(tables.get(name, [])), SCHEMAS[name])
    )


def write_data_folder(
    folder: Path, tables: Mapping[str, Iterable[Sequence[Any]]]
) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def fail_before_commit(path_substring: str) -> AbstractContextManager:
    """Simulate a crash after the data is written, just before a commit marker matching ``path_substring``."""

    def create_marker_or_fail(spark: SparkSession, path: str) -> None:
        if path_substring in path:
            raise InterruptedError(path)
        create_marker(spark, path)

    return patch("reelrank.sources.versioned.create_marker", create_marker_or_fail)


def collect_sorted_rows(result: DataFrame) -> list[tuple]:
    """Collect the rows as nested tuples and lists, in a deterministic order."""
    return _sorted_rows(result.toArrow())


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query, ignoring order."""
    assert_same_table(result.toArrow(), run_sql(data_dir, statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert {f.name: _normalize_type_name(f.type) for f in actual.schema} == {
        f.name: _normalize_type_name(f.type) for f in expected.schema
    }
    has_float32 = any(pa.types.is_float32(field.type) for field in actual.schema)
    expected_rows = _sorted_rows(expected.select(actual.column_names))
    assert_same_rows(
        _sorted_rows(actual), expected_rows, 1e-6 if has_float32 else 1e-10
    )


def assert_same_rows(
    actual: Sequence[tuple], expected: Iterable[tuple], tolerance: float = 1e-10
) -> None:
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), expected, strict=True
    ):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-15)
    return actual == expected


def _normalize_type_name(arrow_type: pa.DataType) -> str:
    if pa.types.is_struct(arrow_type):
        return f"struct<{', '.join(f'{field.name}: {_normalize_type_name(field.type)}' for field in arrow_type)}>"
    if pa.types.is_nested(arrow_type):
        return f"list<{_normalize_type_name(arrow_type.value_type)}>"
    return (
        str(arrow_type).partition("[")[0].removeprefix("large_").removesuffix("_view")
    )


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that floating-point error cannot misalign the compared rows."""
    exact_values = [None if isinstance(value, float) else value for value in row]
    return [
        (value is not None, value if isinstance(value, int | str) else repr(value))
        for value in exact_values
    ], [value for value in row if isinstance(value, float)]


def _sorted_rows(result: pa.Table) -> list[tuple]:
    return sorted(map(_normalize_value, result.to_pylist()), key=_sort_key)


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
