"""Pairwise comparison within buckets, using tiles of bounded size to handle skew.

Members are rows with ``bucket``, ``id`` and ``label`` columns. Members with the same label are already known to be in
the same group, so a bucket that holds a single group of duplicates needs no comparisons.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import materialize


def plan_bucket_splits(
    members: DataFrame, block_rows: int, weight: str = "1"
) -> DataFrame:
    """Compute block counts for the most frequent label and for the rest of each bucket larger than ``block_rows``.

    ``weight`` is a SQL expression for the number of rows each member counts as, so that large members can weigh more.
    """
    label_counts = members.groupBy("bucket", "label").agg(
        F.expr(f"sum({weight}) AS count")
    )
    sizes = label_counts.groupBy("bucket").agg(
        F.expr("sum(count) AS size"), F.expr("max(struct(count, label)) AS main")
    )
    return materialize(
        sizes.filter(F.col("size") > block_rows).selectExpr(
            "bucket",
            "main.label AS main_label",
            f"int(ceil(main.count / {block_rows})) AS main_blocks",
            f"int(ceil((size - main.count) / {block_rows})) AS other_blocks",
        )
    )


def assign_blocks(members: DataFrame, split_plan: DataFrame) -> DataFrame:
    """Assign each member to a single ``tile``, salting oversized buckets so that each tile holds a random subset."""
    salt = "pmod(xxhash64(bucket, id), coalesce(main_blocks + other_blocks, 1))"
    with_plan = lookup_join(members, split_plan, "bucket", "left")
    return with_plan.selectExpr(
        *members.columns, f"xxhash64(bucket, {salt}) AS tile", "0 AS side"
    )


def replicate_to_tiles(members: DataFrame, split_plan: DataFrame) -> DataFrame:
    """Replicate members so that each pair in a bucket with different labels is compared in exactly one ``tile``.

    A tile pairs a block either with itself (``side`` 0) or with another block (``side`` -1 and 1).
    """
    row_hash = "xxhash64(bucket, id)"
    with_blocks = lookup_join(members, split_plan, "bucket", "left").selectExpr(
        *members.columns,
        f"if(label = main_label, other_blocks + pmod({row_hash}, main_blocks), pmod({row_hash}, nvl(other_blocks, 1))) AS block",
        "if(label = main_label, other_blocks, nvl(other_blocks + main_blocks, 1)) AS blocks_met",
    )
    replicated = with_blocks.filter("blocks_met > 0").withColumn(
        "met", F.expr("explode(sequence(0L, blocks_met - 1))")
    )
    tile_key = "xxhash64(bucket, least(block, met), greatest(block, met))"
    return replicated.selectExpr(
        *members.columns, f"{tile_key} AS tile", "int(sign(block - met)) AS side"
    )


def tile_sides(
    batch: pa.RecordBatch, tiles: list[slice]
) -> Iterator[tuple[slice, slice]]:
    """Yield the left and right row slices to compare in each tile.

    Rows must be sorted by ``side`` within each tile. A single-block tile uses the same slice for both sides.
    """
    sides = batch["side"].to_numpy()
    for tile in tiles:
        if sides[tile.start] != sides[tile.stop - 1]:
            boundary = tile.start + int(np.searchsorted(sides[tile], 0))
            yield slice(tile.start, boundary), slice(boundary, tile.stop)
        elif sides[tile.start] == 0 and tile.stop - tile.start > 1:
            yield tile, tile
