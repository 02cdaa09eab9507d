"""Level-by-level graph traversal whose cost scales with the frontier size rather than the graph size.

Links are materialized once, clustered by source, and each level reads only the bucket ranges that cover its frontier.
Results are appended per level. There is no global vertex state, so visited and unreachable parts of the graph add no
cost, however deep the traversal goes.
"""

from itertools import batched, count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.graph.structure import degrees
from reelrank.operators.relational import union_by_name
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import Snapshot, materialize, snapshot, tidy
from reelrank.plans.ordering import sort_for_write
from reelrank.sources.buckets import finest_bucket, collect_affected_buckets

# Fan-in for tiered compaction of the per-level snapshots, which keeps query plans small at any depth.
TABLES_PER_MERGE = 8
RANGES_PER_FILTER = 16


@tidy
def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each visited vertex's ``id``, ``level`` and ``via``, its smallest source on the previous level.

    The ids in ``seeds`` are visited at level 0. ``links`` has one row per (``src``, ``dst``), where ``needed`` is the
    number of visited sources the target requires. The target is visited one level after that number is reached.
    """
    clustered = materialize(
        sort_for_write(
            links.withColumn("bucket", finest_bucket("src")), ["bucket", "src", "dst"]
        )
    )
    initial_state = seeds.selectExpr(
        "id", "0L AS missing", "nullif(id, id) AS via", "0 AS level"
    )
    snapshots = [
        _snapshot_level(initial_state.withColumn("bucket", finest_bucket("id")))
    ]
    for level in count(1):
        latest = snapshots[-1]
        if not latest.metrics["frontier"]:
            return (
                union_by_name(part.rows for part in snapshots)
                .filter("missing <= 0")
                .select("id", "level", "via")
            )
        frontier = latest.rows.filter("missing <= 0").selectExpr("id AS src")
        out_links = lookup_join(
            clustered.filter(_bucket_range_filter(latest.metrics["frontier"])),
            frontier,
            "src",
            "semi",
        )
        incoming_counts = out_links.groupBy(F.col("dst").alias("id"), "needed").agg(
            F.expr("count(*) AS arrived"), F.expr("min(src) AS via")
        )
        candidates = snapshot(incoming_counts, buckets=collect_affected_buckets("id"))
        _compact_recent_snapshots(snapshots, level)
        snapshots.append(
            _snapshot_level(
                _frontier_updates(
                    candidates, union_by_name(part.rows for part in snapshots), level
                )
            )
        )
        candidates.release()


def _frontier_updates(
    candidates: Snapshot, history: DataFrame, level: int
) -> DataFrame:
    """Compute how many sources are still ``missing`` for each candidate vertex, excluding those already visited."""
    previous = lookup_join(
        history.filter(_bucket_range_filter(candidates.metrics["buckets"])),
        candidates.rows.select("id"),
        "id",
        "semi",
    )
    joined = candidates.rows.join(
        previous.groupBy("id").agg(F.min("missing").alias("missing")), "id", "left"
    )
    return joined.filter("missing IS NULL OR missing > 0").select(
        "id",
        F.expr("coalesce(missing, needed) - arrived AS missing"),
        "via",
        F.lit(level).alias("level"),
        finest_bucket("id").alias("bucket"),
    )


def _snapshot_level(updates: DataFrame) -> Snapshot:
    frontier_bucket = F.when(F.col("missing") <= 0, F.col("bucket"))
    return snapshot(
        updates.sortWithinPartitions("bucket"), frontier=F.collect_set(frontier_bucket)
    )


def _compact_recent_snapshots(snapshots: list[Snapshot], level_count: int) -> None:
    while level_count % TABLES_PER_MERGE == 0:
        recent = [snapshots.pop() for _ in range(TABLES_PER_MERGE)]
        snapshots.append(
            _snapshot_level(
                union_by_name(part.rows for part in recent).hint("rebalance")
            )
        )
        for part in recent:
            part.release()
        level_count //= TABLES_PER_MERGE


def _bucket_range_filter(buckets: list[int]) -> Column:
    """Build a filter of a few ranges covering ``buckets``, so Parquet can skip pages using their statistics."""
    sorted_buckets = sorted(buckets) or [-1]
    widest_gaps = sorted(pairwise(sorted_buckets), key=lambda gap: gap[0] - gap[1])[
        : RANGES_PER_FILTER - 1
    ]
    bounds = sorted(
        [
            sorted_buckets[0],
            sorted_buckets[-1],
            *(bound for gap in widest_gaps for bound in gap),
        ]
    )
    return F.expr(
        " OR ".join(
            f"bucket BETWEEN {low} AND {high}" for low, high in batched(bounds, 2)
        )
    )


def find_reachable(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run a breadth-first search over deduplicated links, where one visited source is enough to reach a vertex."""
    return spread(links.selectExpr("src", "dst", "1L AS needed"), seeds)


@tidy
def peel(links: DataFrame) -> DataFrame:
    """Return vertices unreachable from any cycle (Kahn's algorithm). Links must be deduplicated and materialized."""
    vertex_degrees = materialize(degrees(links))
    dependencies = lookup_join(
        links.select("src", "dst"),
        vertex_degrees.selectExpr("id AS dst", "in_degree AS needed"),
        "dst",
    )
    return spread(dependencies, vertex_degrees.filter("in_degree = 0"))
