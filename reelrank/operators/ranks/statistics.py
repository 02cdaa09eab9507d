"""Rank distribution statistics. ``ranks`` must have one row per id, as returned by ``max_rank_per_id``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.graph.structure import degrees
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import snapshot, tidy
from reelrank.plans.ordering import add_running_totals

PERMILLES = (10, 100, 250, 500, 750, 900, 990, 999)


@tidy
def standings(ranks: DataFrame) -> DataFrame:
    """Compute each id's ``position``, the fraction of ids below it, and the share of total rank at or above it.

    Metrics are computed per distinct rank, so tied ids get identical values regardless of how many there are.
    """
    saved = snapshot(ranks, total=F.zeroifnull(F.sum("page_rank")))
    counts = saved.rows.groupBy("page_rank").agg(F.count("*").alias("tied"))
    running_totals = add_running_totals(
        counts,
        [],
        [F.desc("page_rank")],
        ids=F.col("tied"),
        held=F.expr("tied * page_rank"),
    )
    rank_metrics = running_totals.select(
        "page_rank",
        F.expr("ids - tied + 1 AS position"),
        F.expr(f"({saved.count} - ids) / {max(saved.count, 1)} AS share_below"),
        F.try_divide("held", F.lit(saved.metrics["total"])).alias("cumulative_share"),
    )
    return lookup_join(saved.rows, rank_metrics, "page_rank")


def estimate_quantiles(
    ranks: DataFrame, permilles: Sequence[int] = PERMILLES, accuracy: int = 10_000
) -> DataFrame:
    """Return the approximate quantile for each permille, with a position error of at most 1 / ``accuracy`` of all ids."""
    quantiles = F.percentile_approx(
        "page_rank", [permille / 1000 for permille in permilles], accuracy
    )
    exploded = ranks.agg(quantiles.alias("cuts")).select(
        F.posexplode("cuts").alias("index", "page_rank")
    )
    return exploded.select(
        F.get(F.lit(list(permilles)), F.col("index")).alias("permille"), "page_rank"
    )


def summarize_by_in_degree(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """Aggregate vertices, incoming edges and rank by in-degree bucket: 0, 1, 2 to 3, 4 to 7 and so on."""
    degree_bucket = F.expr(
        "if(in_degree = 0, 0, shiftleft(1L, length(bin(in_degree)) - 1)) AS degree_class"
    )
    return (
        degrees(edges)
        .join(ranks, "id", "left")
        .groupBy(degree_bucket)
        .agg(
            F.count("*").alias("vertex_count"),
            F.sum("in_degree").alias("links"),
            F.count("page_rank").alias("ranked_count"),
            F.zeroifnull(F.sum("page_rank")).alias("rank_sum"),
            F.max("page_rank").alias("max_rank"),
        )
    )


def compare_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two rankings, marking each id as 'new', 'gone' or 'kept' and adding the ``ratio`` of new to old rank."""
    before = old.selectExpr("id", "page_rank AS old_rank")
    after = new.selectExpr("id", "page_rank AS new_rank")
    return before.join(after, "id", "full").selectExpr(
        "*",
        "CASE WHEN old_rank IS NULL THEN 'new' WHEN new_rank IS NULL THEN 'gone' ELSE 'kept' END AS status",
        "if(old_rank > 0, new_rank / old_rank, NULL) AS ratio",
    )
