"""Sorting, running totals and ranking over groups of any size.

A window sends each group to a single task. To avoid that, rows are first range-partitioned into evenly sized blocks.
Windows then run within each block, and only one summary row per group and block is exchanged between blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.plans.lineage import materialize
from reelrank.plans.settings import SHUFFLE_PARTITIONS

Ordering = Sequence[Column | str]

# Part files are numbered with five digits; beyond that, their names no longer sort in partition order.
MAX_ORDERED_PARTS = 100_000


def sort_for_write(
    df: DataFrame, order: Ordering, num_partitions: int | None = None
) -> DataFrame:
    """Sort rows so the output is globally ordered when part files are read in filename order."""
    if num_partitions and num_partitions > MAX_ORDERED_PARTS:
        raise ValueError(
            f"the names of more than {MAX_ORDERED_PARTS} part files do not sort in order"
        )
    if (
        not num_partitions
        and int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)) > MAX_ORDERED_PARTS
    ):
        num_partitions = MAX_ORDERED_PARTS
    partitioned = (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )
    return partitioned.sortWithinPartitions(*order)


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Ordering
) -> DataFrame:
    """Range-partition rows evenly by (``keys``, ``order``) and add the non-decreasing partition id as ``block``.

    Range boundaries are sampled, so the result is materialized to give every consumer the same blocks.
    """
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn("block", F.spark_partition_id())
    )


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order: Ordering, **amounts: Column
) -> DataFrame:
    """Add an inclusive running total of each amount per group. ``order`` must have no ties within a group."""
    blocks = assign_range_blocks(df.withColumns(amounts), keys, order)
    block_keys = [*keys, "block"]
    # This window has one row per block of a group, so it stays small even without partition keys.
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = [f"carried_{name}" for name in amounts]
    offsets = (
        blocks.groupBy(*block_keys)
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            *block_keys,
            *[
                F.sum(name).over(preceding_blocks).alias(f"carried_{name}")
                for name in amounts
            ],
        )
        .dropna(how="all", subset=offset_cols)
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(running_window) + F.zeroifnull(f"carried_{name}")
        for name in amounts
    }
    # Only a block's first group can start in an earlier block, so `offsets` has at most one row per block.
    return (
        blocks.join(F.broadcast(offsets), block_keys, "left")
        .withColumns(totals)
        .drop("block", *offset_cols)
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order: Ordering, output_col: str = "position"
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return add_running_totals(df, keys, order, **{output_col: F.lit(1)})


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Ordering, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``position``.

    Spark limits each group to ``n`` rows per task before the shuffle, so skewed groups stay cheap
    (for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)
