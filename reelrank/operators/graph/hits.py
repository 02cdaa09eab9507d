"""HITS hub and authority scores (Kleinberg, 1999)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.graph.messaging import LinkGraph
from reelrank.operators.graph.structure import with_reverse_links, weighted_links
from reelrank.plans.lineage import tidy


@tidy
def hubs_and_authorities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute the ``hub`` and ``authority`` score of every vertex, normalizing each column to sum to 1.

    A vertex's authority is the sum of hub scores over its in-edges; its hub score is then the sum of authority scores
    over its out-edges. Both sums are linear, so normalization is deferred until the iteration's totals are known.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    with LinkGraph(with_reverse_links(weighted_links(edges))) as graph:
        checkpointer = graph.states()
        ids = graph.vertices.select("id")
        scores = ids.withColumn("hub", F.lit(1.0))
        for _ in range(iterations):
            authorities = graph.exchange(
                ids, scores, F.expr("sum(links * hub) AS authority"), along="forward"
            )
            # Checkpoint to avoid recomputing the authority scores, which are used as both state and messages.
            authority_state = checkpointer.advance(authorities).rows
            raw_scores = graph.exchange(
                authority_state,
                authority_state,
                F.expr("sum(links * authority) AS hub"),
                along="NOT forward",
            )
            state = checkpointer.advance(
                raw_scores, hub=F.sum("hub"), authority=F.sum("authority")
            )
            normalized_exprs = [
                f"zeroifnull({name}) / {state.metrics[name] or 1}D AS {name}"
                for name in ("hub", "authority")
            ]
            scores = state.rows.selectExpr("id", *normalized_exprs)
        return scores
