"""Helpers for running NumPy and Arrow code on Python workers in bounded-size batches."""

import ctypes
import io
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import pairwise
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from reelrank.llm.arrays import run_starts
from reelrank.plans.joins import repartition_for_fanout
from reelrank.plans.workspace import create_scratch_path
from reelrank.sources.filesystem import write_bytes

SLICE_BYTES = 1 << 20
OUTPUT_ROWS = 1 << 15

# Sending a batch to a worker holds several off-heap copies of it, and Spark's default limit is much higher.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20

# A chunk of rows in columnar form: one sequence per column.
Columns = Sequence[Sequence]

_shipped_to: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to executors and set the Arrow batch size if unset. The setting persists for the session."""
    _ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors even if it is installed only on the driver."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _shipped_to or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = f"{create_scratch_path(spark, 'library')}/{package_dir.name}-sources.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_to.add(sc.applicationId)


def set_tokenizer_threads(num_threads: int) -> None:
    """Set the size of this worker's ``tokenizers`` thread pool, which uses every core by default."""
    os.environ.update(
        TOKENIZERS_PARALLELISM=str(num_threads > 1).lower(),
        RAYON_NUM_THREADS=str(num_threads),
    )


def make_batched_udf(
    spark: SparkSession,
    batch_fn: Callable[[list], Sequence],
    result: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``batch_fn`` on lists of about ``slice_bytes`` bytes.

    ``batch_fn`` must return one value of the DDL type ``result`` per input value.
    """
    prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in _slice_by_bytes(batch, slice_bytes):
                yield pa.array(batch_fn(values.to_pylist()), arrow_type)
        _release_unused_memory()

    # Marked nondeterministic only to stop Catalyst from re-evaluating the UDF in every filter on its result.
    return F.arrow_udf(apply, result).asNondeterministic()


def flat_map_column(
    rows: DataFrame,
    col_name: str,
    expand_fn: Callable[..., Iterable[Columns]],
    result: str,
) -> DataFrame:
    """Replace a column with the rows (schema ``result``) that ``expand_fn`` yields per value. Nulls yield no rows."""
    prepare_workers(rows.sparkSession)
    schema = StructType([*rows.drop(col_name).schema, *StructType.fromDDL(result)])
    indexed_schema = to_arrow_schema(StructType.fromDDL(f"source_row INT, {result}"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (
                (row_idx, value.as_py())
                for row_idx, value in enumerate(batch[col_name])
                if value.is_valid
            )
            chunks = (
                (np.full(len(chunk[0]), row_idx), *chunk)
                for row_idx, value in values
                for chunk in expand_fn(value)
            )
            for expanded in _coalesce_batches(chunks, indexed_schema):
                passthrough_cols = [
                    column.take(expanded[0])
                    for column in batch.drop_columns(col_name).columns
                ]
                yield pa.record_batch(
                    [*passthrough_cols, *expanded.columns[1:]], schema.names
                )
        _release_unused_memory()

    return rows.mapInArrow(apply, schema)


def scan_groups(
    rows: DataFrame,
    key: str,
    order: str,
    scan: Callable[[pa.RecordBatch, list[slice]], Iterable[Columns]],
    result: str,
) -> DataFrame:
    """Call ``scan`` with batches of complete groups, each sorted by ``order``, and one slice per group.

    Unlike ``applyInArrow``, this is efficient for millions of small groups. The caller must bound the group size.
    """
    prepare_workers(rows.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(result))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _coalesce_batches(
            (
                chunk
                for groups in _iter_complete_groups(batches, key)
                for chunk in scan(*groups)
            ),
            schema,
        )
        _release_unused_memory()

    return (
        repartition_for_fanout(rows, key)
        .sortWithinPartitions(key, order)
        .mapInArrow(apply, result)
    )


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Workers are reused, and each allocator would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def _slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    if len(values) > 1 and values.nbytes > max_bytes:
        yield from _slice_by_bytes(values[: len(values) // 2], max_bytes)
        yield from _slice_by_bytes(values[len(values) // 2 :], max_bytes)
    elif len(values):
        yield values


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    pending = []
    for input_batch in filter(len, batches):
        batch = pa.concat_batches([*pending, input_batch])
        group_starts = run_starts(batch[key].to_numpy()).tolist()
        yield batch[: group_starts[-1]], [
            slice(*bounds) for bounds in pairwise(group_starts)
        ]
        pending = [batch[group_starts[-1] :]]
    for batch in pending:
        yield batch, [slice(0, len(batch))]


def _coalesce_batches(
    chunks: Iterable[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Concatenate small chunks into batches of about ``OUTPUT_ROWS`` rows."""

    def concat_column(*arrays: Sequence) -> Sequence:
        if isinstance(arrays[0], np.ndarray):
            return np.concatenate(arrays)
        return [value for array in arrays for value in array]

    buffer, row_count = [], 0
    for chunk in chunks:
        if len(chunk[0]):
            buffer.append(chunk)
            row_count += len(chunk[0])
        if row_count >= OUTPUT_ROWS:
            yield pa.record_batch(list(map(concat_column, *buffer)), schema=schema)
            buffer, row_count = [], 0
    if buffer:
        yield pa.record_batch(list(map(concat_column, *buffer)), schema=schema)
