"""Temporary session settings, scoped to the planning of a single step."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from math import ceil

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Without this, the shuffle files of a finished step stay on disk until garbage collection runs.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Use a shuffled hash join, which sorts neither side, when every build-side partition is within this size at runtime.
SHUFFLED_HASH_JOIN_SETTINGS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}

# Use sort aggregation for lists and sketches. Object hash aggregation falls back to sorting after a few keys,
# even when the input is already sorted.
SORT_AGGREGATE_SETTINGS = {"spark.sql.execution.useObjectHashAggregateExec": "false"}

# Skip the shuffle for input already partitioned by one of the join keys, and use sort aggregation on sorted input.
COPARTITION_SETTINGS = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.execution.replaceHashWithSortAgg": "true",
    **SORT_AGGREGATE_SETTINGS,
}

PARQUET_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def choose_partition_count(
    spark: SparkSession, row_count: float, min_task_rows: int, max_task_rows: int
) -> int:
    """Return the session's shuffle partition count, adjusted to avoid undersized or oversized tasks."""
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return max(
        1,
        min(configured, ceil(row_count / min_task_rows)),
        ceil(row_count / max_task_rows),
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings temporarily and restore the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def fixed_partitioning(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Pin the shuffle partition count and disable adaptive execution and automatic broadcast joins.

    An adaptive plan does not expose its output partitioning to a checkpoint, so the next step would shuffle
    again. Skew handling is disabled as well, so use this only for plans that are balanced by construction.
    """
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        SHUFFLE_PARTITIONS: str(num_partitions),
        **SHUFFLE_CLEANUP_SETTINGS,
    }
    return session_settings(spark, overrides)
