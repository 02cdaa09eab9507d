"""Graph statistics based on fixed-size sketches, which shuffle far less data than direct exact computation."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.graph.messaging import LINKS_PER_LARGE_TASK, LinkGraph
from reelrank.operators.graph.structure import drop_null_edges, vertices
from reelrank.operators.relational import union_by_name
from reelrank.plans.lineage import materialize, snapshot, tidy
from reelrank.plans.settings import (
    PARQUET_COMPRESSION_SETTINGS,
    SORT_AGGREGATE_SETTINGS,
    fixed_partitioning,
    session_settings,
)

# Hash buckets per potential heavy hitter, chosen to keep the average bucket far below the threshold.
BUCKETS_PER_HEAVY_TARGET = 16

# Message bytes per task, assuming full-size sketches. Map tasks stream the messages, while reduce tasks sort them.
BYTES_PER_SENDER = 1536 << 20
BYTES_PER_RECEIVER = 192 << 20


def estimate_referrers(edges: DataFrame, precision: int = 13) -> DataFrame:
    """Return each target's exact number of incoming ``links`` and approximate number of distinct ``referrers``.

    The HyperLogLog sketch has a standard error of about 1 / sqrt(2 ** precision) and is nearly exact at low cardinality.
    """
    counts = (
        drop_null_edges(edges)
        .groupBy(F.col("dst").alias("id"))
        .agg(
            F.count("*").alias("links"),
            F.hll_sketch_estimate(F.hll_sketch_agg("src", precision)).alias("estimate"),
        )
    )
    return counts.selectExpr(
        "id", "links", "least(greatest(estimate, 1), links) AS referrers"
    )


@tidy
def heavy_targets(edges: DataFrame, share: float = 0.001) -> DataFrame:
    """Return the heavy hitters: vertices that receive at least ``share`` of all edges, with their ``links`` count.

    The first scan counts edges in a fixed number of hash buckets. A heavy hitter's bucket must also meet the threshold,
    so the second scan counts only vertices in those few buckets. There are no false negatives, and counts are exact.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    bucket = F.pmod(F.xxhash64("dst"), F.lit(ceil(BUCKETS_PER_HEAVY_TARGET / share)))
    targets = drop_null_edges(edges).select(
        F.col("dst").alias("id"), bucket.alias("bucket")
    )
    bucket_counts = snapshot(
        targets.groupBy("bucket").agg(F.count("*").alias("links")), edges=F.sum("links")
    )
    is_heavy = F.col("links") / (bucket_counts.metrics["edges"] or 1) >= share
    # The broadcast is bounded: at most 1 / share buckets can meet the threshold.
    candidates = targets.join(
        F.broadcast(bucket_counts.rows.filter(is_heavy)), "bucket", "semi"
    )
    return candidates.groupBy("id").agg(F.count("*").alias("links")).filter(is_heavy)


@tidy
def estimate_reach(edges: DataFrame, hops: int = 3, precision: int = 9) -> DataFrame:
    """Estimate how many vertices each vertex can reach within ``hops`` links, including itself.

    A vertex's sketch for k hops is the union of its own and its targets' sketches for k - 1 (HyperANF,
    Boldi, Rosa and Vigna, 2011), so paths are never enumerated and no sketch exceeds 2 ** precision registers.
    """
    if hops < 1:
        raise ValueError("at least one hop is needed")
    spark = edges.sparkSession
    reversed_links = (
        drop_null_edges(edges)
        .filter("src != dst")
        .selectExpr("dst AS src", "src AS dst")
        .distinct()
    )
    with_self_loops = reversed_links.union(
        vertices(edges).selectExpr("id", "id")
    ).withColumn("links", F.lit(1))
    with LinkGraph(
        with_self_loops, min(BYTES_PER_SENDER >> precision, LINKS_PER_LARGE_TASK)
    ) as graph:
        shuffle_partitions = max(
            graph.partitions, ceil((graph.edge_count << precision) / BYTES_PER_RECEIVER)
        )
        messages, sketch_agg = graph.vertices.select("id"), F.hll_sketch_agg(
            "src", precision
        ).alias("sketch")
        union_agg = F.hll_union_agg("sketch").alias("sketch")
        with fixed_partitioning(spark, shuffle_partitions), session_settings(
            spark, SORT_AGGREGATE_SETTINGS | PARQUET_COMPRESSION_SETTINGS
        ):
            for _ in range(hops - 1):
                messages, sketch_agg = (
                    materialize(_propagate_sketches(graph, messages, sketch_agg)),
                    union_agg,
                )
            sketches = _propagate_sketches(graph, messages, sketch_agg)
            return materialize(
                sketches.selectExpr(
                    "id", "greatest(hll_sketch_estimate(sketch), 1) AS reach"
                )
            )


def _propagate_sketches(
    graph: LinkGraph, messages: DataFrame, sketch_agg: Column
) -> DataFrame:
    """Aggregate messages into one sketch per target. Links are presorted by target, so per-link copies need no sort."""
    parts = [
        part.groupBy("id").agg(sketch_agg) for part in graph.deliver_in_order(messages)
    ]
    return (
        union_by_name(parts)
        .groupBy("id")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        if parts[1:]
        else parts[0]
    )
