"""Message passing over a graph that is partitioned and cached once, then reused across iterations."""

from collections.abc import Callable
from functools import reduce
from math import ceil
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.graph.structure import explode_endpoints
from reelrank.plans.lineage import (
    IterationCheckpointer,
    checkpoint,
    materialize,
    snapshot,
)
from reelrank.plans.settings import fixed_partitioning, choose_partition_count

LINKS_PER_SMALL_TASK = 40_000
LINKS_PER_LARGE_TASK = 6_000_000

# For passes that hold more than a few numbers per link in memory.
LINKS_PER_BULKY_TASK = 1_500_000

# Lower bound on the core count, since a cluster underreports its cores while starting up.
FEWEST_CORES = 8


def link_partitions(
    spark: SparkSession, links: int, task_links: int = LINKS_PER_LARGE_TASK
) -> int:
    """Choose a partition count of at most one per core, unless partitions would exceed ``task_links`` links."""
    max_partitions = max(
        spark.sparkContext.defaultParallelism, FEWEST_CORES, ceil(links / task_links)
    )
    return min(
        choose_partition_count(spark, links, LINKS_PER_SMALL_TASK, task_links),
        max_partitions,
    )


def hub_threshold(links: int, partitions: int) -> int:
    """Return the link count above which a source is treated as a hub (a skewed key)."""
    return max(links // partitions, LINKS_PER_SMALL_TASK) // 2


class LinkGraph:
    """Links partitioned by source and cached, so each pass needs one shuffle of partially aggregated messages.

    ``links`` has one row per (``src``, ``dst``) with its weight in ``links``; additional columns are preserved.

    Every partition that links to a vertex sends it a separate message, so the partition count is capped at one per
    core unless partitions would exceed ``task_links`` links.

    A hub is a source with more than half a partition's worth of links. Its links are partitioned by target instead,
    and its message is broadcast; there are fewer than two hubs per partition. The cache is backed by a materialized
    table, so executor loss only requires a re-read. Use as a context manager to release the cache and the table.
    """

    def __init__(self, links: DataFrame, task_links: int = LINKS_PER_LARGE_TASK):
        spark = links.sparkSession
        self._table = snapshot(links)
        self.links = self._table.rows
        self.partitions = link_partitions(spark, self._table.count, task_links)
        threshold = hub_threshold(self._table.count, self.partitions)
        vertex_degrees = (
            explode_endpoints(self.links)
            .groupBy("id")
            .agg(
                F.expr("sum(if(outgoing, links, 0)) AS out_degree"),
                F.expr("sum(if(outgoing, 0, links)) AS in_degree"),
                F.expr("count_if(outgoing) AS targets"),
            )
        )
        summary = checkpoint(
            vertex_degrees,
            self.partitions,
            edges=F.expr("zeroifnull(sum(out_degree))"),
            dangling=F.expr("count_if(out_degree = 0)"),
            hubs=F.expr(f"count_if(targets > {threshold})"),
        )
        self.vertices = summary.rows.drop("targets")
        self.vertex_count = summary.count
        self.edge_count = summary.metrics["edges"]
        self.dangling_count = summary.metrics["dangling"]
        self.hubs = summary.rows.filter(F.col("targets") > threshold).selectExpr(
            "id AS src"
        )
        non_hub_links, self._of_hubs = self.links, None
        with fixed_partitioning(spark, self.partitions):
            if summary.metrics["hubs"]:
                self.hubs = F.broadcast(materialize(self.hubs))
                non_hub_links = self.links.join(self.hubs, "src", "anti")
                self._of_hubs = _cache(self.links.join(self.hubs, "src", "semi"), "dst")
            self._by_source = _cache(non_hub_links, "src")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: Any) -> None:
        self._by_source.unpersist()
        if self._of_hubs is not None:
            self._of_hubs.unpersist()
        self._table.release()

    def states(self) -> IterationCheckpointer:
        """Create a checkpointer that keeps vertex states co-partitioned with the links."""
        return IterationCheckpointer(self.partitions)

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Join each link to its source's row in ``messages``, returning the target as ``id``."""
        return reduce(DataFrame.union, self.deliver_in_order(messages))

    def deliver_in_order(self, messages: DataFrame) -> list[DataFrame]:
        """Return the rows of ``deliver`` as one or two DataFrames whose partitions Spark knows are sorted by ``id``."""
        outgoing = messages.withColumnRenamed("id", "src")
        parts = [self._by_source.join(outgoing.hint("shuffle_hash"), "src")]
        if self._of_hubs is not None:
            hub_messages = F.broadcast(outgoing.join(self.hubs, "src", "semi"))
            parts.append(self._of_hubs.join(hub_messages, "src"))
        return [part.withColumnRenamed("dst", "id") for part in parts]

    def send(
        self, messages: DataFrame, *agg_exprs: Column, along: str = ""
    ) -> DataFrame:
        """Aggregate the output of ``deliver`` by ``id``, optionally filtering links with the predicate ``along``."""
        delivered = self.deliver(messages)
        return (
            (delivered.filter(along) if along else delivered)
            .groupBy("id")
            .agg(*agg_exprs)
        )

    def exchange(
        self, state: DataFrame, messages: DataFrame, *agg_exprs: Column, along: str = ""
    ) -> DataFrame:
        """Left join ``state`` to the aggregates from ``send``, which are null for vertices with no messages."""
        return state.join(
            self.send(messages, *agg_exprs, along=along).hint("shuffle_hash"),
            "id",
            "left",
        )

    def receive(
        self,
        delivered: DataFrame,
        state: DataFrame,
        summarize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Join ``delivered`` rows to their target's ``state`` and apply ``summarize``. Assumes bidirectional links.

        Use this when partial aggregation barely helps: messages are shuffled once, and aggregations grouped by ``id``
        need no further shuffle. Messages to a hub are joined in place by broadcasting the hub's state.
        """
        if self._of_hubs is None:
            return summarize(delivered.join(state.hint("shuffle_hash"), "id"))
        hubs = self.hubs.withColumnRenamed("src", "id")
        non_hub_messages = delivered.join(hubs, "id", "anti").join(
            state.hint("shuffle_hash"), "id"
        )
        hub_messages = delivered.join(F.broadcast(state.join(hubs, "id", "semi")), "id")
        return summarize(non_hub_messages).union(summarize(hub_messages))


def _cache(links: DataFrame, partition_key: str) -> DataFrame:
    # Sorting by target improves cache compression and keeps each target's messages contiguous for aggregation.
    return links.repartition(partition_key).sortWithinPartitions("dst").persist()
