"""A graph layout for iterative jobs that sum numeric messages over all links.

Vertices are hash-partitioned into *lanes*, one per partition. In every pass, a lane produces one partial sum per
target vertex, and its targets never change. Their ids are therefore shuffled only once, as sorted arrays cached in
the receiving lane. Each pass shuffles only *parcels*: arrays of partial sums in the same order as those ids.
"""

from contextlib import ExitStack
from math import ceil
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.graph.messaging import hub_threshold, link_partitions
from reelrank.operators.graph.structure import drop_null_edges
from reelrank.plans.lineage import Snapshot, IterationCheckpointer, checkpoint, snapshot
from reelrank.plans.settings import (
    COPARTITION_SETTINGS,
    fixed_partitioning,
    session_settings,
)

LINKS_PER_PARCEL = 2_000
HUB_BUCKETS_PER_LANE = 256

# Parcel join key: source lane, destination lane and parcel number.
ADDRESS = ["src", "dst", "parcel"]


class PackedGraph:
    """Weighted links (``src``, ``dst``, ``links``) packed so a pass shuffles eight bytes per sum for any id type.

    Weights of duplicate pairs are summed. The links are materialized first, unless ``stored`` indicates that they are
    already in a table that will not change while in use. Executor loss only requires a re-read of that table.

    Links are cached in their source's lane. For a hub, a source with more than half a lane's worth of links, they are
    cached in their target's lane, and the hub's message is replicated to every lane. Use as a context manager.
    """

    def __init__(self, links: DataFrame, stored: bool = False):
        spark = links.sparkSession
        with ExitStack() as stack:
            table = (
                Snapshot(links, {"count": links.count()}) if stored else snapshot(links)
            )
            stack.callback(table.release)
            self.links = table.rows
            self.partitions = link_partitions(spark, table.count)
            # Coerce both endpoints to a common type so that equal ids have equal hashes.
            coerced_links = drop_null_edges(self.links).selectExpr(
                "nvl(src, dst) AS sender", "nvl(dst, src) AS id", "links"
            )
            self.hubs = _find_hubs(coerced_links, table.count, self.partitions)
            self._lanes = _find_partition_keys(spark, self.partitions)
            stack.enter_context(session_settings(spark, COPARTITION_SETTINGS))
            with fixed_partitioning(spark, self.partitions):
                self._routes = self._route(coerced_links, table.count).persist()
                stack.callback(self._routes.unpersist)
                recipient_ids = self._pack(
                    self._routes.select("parcel", "src", "id").distinct(), F.col("id")
                )
                self._recipients = (
                    recipient_ids.withColumnRenamed("content", "id")
                    .repartition("dst")
                    .persist()
                )
                stack.callback(self._recipients.unpersist)
            summary = checkpoint(
                self._out_degrees(),
                self.partitions,
                dangling=F.expr("count_if(out_degree = 0)"),
            )
            self.vertices = summary.rows
            self.vertex_count = summary.count
            self.dangling_count = summary.metrics["dangling"]
            self._held = stack.pop_all()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: Any) -> None:
        self._held.close()

    def states(self) -> IterationCheckpointer:
        """Create a checkpointer whose vertex states stay co-partitioned with the links if they retain ``lane``."""
        return IterationCheckpointer(self.partitions)

    def most_linked(self, count: int) -> list[Any]:
        """Return the ids of the top ``count`` vertices by in-degree, breaking ties by smallest id."""
        in_degrees = self.exchange(
            self.vertices, self.vertices, F.expr("sum(links) AS in_degree")
        )
        with fixed_partitioning(in_degrees.sparkSession, self.partitions):
            return [
                row.id
                for row in in_degrees.orderBy(
                    F.desc_nulls_last("in_degree"), "id"
                ).take(count)
            ]

    def exchange(
        self, state: DataFrame, messages: DataFrame, *sum_exprs: Column
    ) -> DataFrame:
        """Left join ``state`` to ``sum_exprs`` over in-links and their sources' ``messages``, null if there are none."""
        partial_sums = (
            self._deliver(self._in_lanes(messages))
            .groupBy("parcel", "src", "id")
            .agg(*sum_exprs)
        )
        sum_cols = partial_sums.columns[3:]
        packed = self._pack(partial_sums, F.struct("id", *sum_cols))
        parcels = packed.select(
            *ADDRESS, *[F.col("content")[name].alias(name) for name in sum_cols]
        )
        joined = self._recipients.join(parcels.hint("shuffle_hash"), ADDRESS)
        unpacked = joined.select(
            F.col("dst").alias("lane"), F.inline(F.arrays_zip("id", *sum_cols))
        )
        totals = unpacked.groupBy("lane", "id").agg(
            *[F.sum(name).alias(name) for name in sum_cols]
        )
        return self._in_lanes(state).join(
            totals.hint("shuffle_hash"), ["lane", "id"], "left"
        )

    def _lane(self, hash_value: Column) -> Column:
        return F.lit(self._lanes)[F.pmod(hash_value, F.lit(len(self._lanes)))]

    def _in_lanes(self, df: DataFrame) -> DataFrame:
        return (
            df
            if "lane" in df.columns
            else df.withColumn("lane", self._lane(F.hash("id"))).repartition("lane")
        )

    def _route(self, links: DataFrame, count: int) -> DataFrame:
        """Partition links by the lane that aggregates them (``src``) and sort each partition in packing order."""
        lane_count = len(self._lanes)
        # Use a multiple of the lane count so that the parcel number determines the lane of all its targets.
        parcel_count = lane_count * max(
            ceil(count / lane_count**2 / LINKS_PER_PARCEL), 1
        )
        routing_key = F.col("sender")
        if self.hubs is not None:
            links = links.join(
                self.hubs.withColumn("of_hub", F.lit(True)), "sender", "left"
            )
            routing_key = F.expr("if(of_hub, id, sender)")
        routed = links.select(
            "sender", "id", "links", self._lane(F.hash(routing_key)).alias("src")
        ).repartition("src")
        with_parcel = routed.withColumn(
            "parcel", F.pmod(F.hash("id"), F.lit(parcel_count))
        )
        return with_parcel.sortWithinPartitions("parcel", "src", "id")

    def _pack(self, df: DataFrame, payload: Column) -> DataFrame:
        """Collect ``payload`` into one array per parcel, sorted in ascending order."""
        packed = df.groupBy("parcel", "src").agg(
            F.sort_array(F.collect_list(payload)).alias("content")
        )
        return packed.withColumn("dst", self._lane(F.col("parcel")))

    def _out_degrees(self) -> DataFrame:
        endpoints = self._recipients.selectExpr(
            "dst AS lane", "explode(id) AS id", "0L AS links"
        )
        non_hub_links = self._routes
        if self.hubs is not None:
            non_hub_links = self._routes.join(self.hubs, "sender", "anti")
            links_by_hub = self._routes.join(self.hubs, "sender", "semi").groupBy(
                F.col("sender").alias("id")
            )
            endpoints = endpoints.unionByName(
                self._in_lanes(links_by_hub.agg(F.sum("links").alias("links")))
            )
        endpoints = endpoints.union(
            non_hub_links.select("src", "sender", "links")
        ).repartition("lane")
        return endpoints.groupBy("lane", "id").agg(F.sum("links").alias("out_degree"))

    def _deliver(self, messages: DataFrame) -> DataFrame:
        """Left join links to their source's message. Unmatched links are kept so sums stay aligned with their ids."""
        outgoing = messages.withColumnsRenamed({"lane": "src", "id": "sender"})
        if self.hubs is not None:
            other_lanes = F.explode(F.array_except(F.lit(self._lanes), F.array("src")))
            replicas = outgoing.join(self.hubs, "sender", "semi").withColumn(
                "src", other_lanes
            )
            outgoing = outgoing.unionByName(replicas.repartition("src"))
        return self._routes.join(
            outgoing.hint("shuffle_hash"), ["src", "sender"], "left"
        )


def _find_partition_keys(spark: SparkSession, partitions: int) -> list[int]:
    """Find keys that hash to distinct partitions. Sequential keys would leave some empty and overload others."""
    if partitions == 1:
        return [0]
    candidates = spark.range(0, 32 * partitions, 1, 1).selectExpr(
        f"pmod(hash(int(id)), {partitions})", "id"
    )
    return sorted(dict(candidates.collect()).values())


def _find_hubs(links: DataFrame, count: int, partitions: int) -> DataFrame | None:
    """Return any hub ids as ``sender``, else None. Only sources in hash buckets above the threshold are counted."""
    threshold = hub_threshold(count, partitions)
    if count <= threshold:
        return None
    bucket = F.pmod(F.hash("sender"), F.lit(HUB_BUCKETS_PER_LANE * partitions))
    heavy_buckets = [
        bucket_id
        for bucket_id, _ in links.groupBy(bucket)
        .count()
        .filter(f"count > {threshold}")
        .collect()
    ]
    if not heavy_buckets:
        return None
    sender_counts = links.filter(bucket.isin(heavy_buckets)).groupBy("sender").count()
    hubs = snapshot(sender_counts.filter(f"count > {threshold}").select("sender"))
    return F.broadcast(hubs.rows) if hubs.count else None
