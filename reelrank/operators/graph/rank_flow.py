"""Decompose a single PageRank iteration to explain where each vertex's rank comes from.

``ranks`` is a table of (``id``, ``page_rank``) with one row per id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.graph.pagerank import DEFAULT_WEIGHTS, Weights
from reelrank.operators.graph.structure import degrees, drop_null_edges, weighted_links
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import snapshot
from reelrank.plans.ordering import top_n_per_group


def join_source_ranks(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Join each weighted link to its source's rank and out-degree, dropping links from unranked sources."""
    out_degrees = (
        drop_null_edges(edges).groupBy("src").agg(F.count("*").alias("out_degree"))
    )
    sources = out_degrees.join(ranks.selectExpr("id AS src", "page_rank"), "src")
    return lookup_join(weighted_links(edges), sources, "src")


def link_flows(
    edges: DataFrame, ranks: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute the ``amount`` of rank that flows from ``src`` to ``dst`` along their links."""
    amount_expr = f"{weights.follow}D * (page_rank * (links / out_degree)) AS amount"
    return join_source_ranks(edges, ranks).selectExpr(
        "src", "dst", "links", amount_expr
    )


def contributions(
    edges: DataFrame, ranks: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the rank that each ranked id retains (``kind`` 'stay') and sends to each target (``kind`` 'link')."""
    self_contributions = ranks.selectExpr(
        "id", "id AS src", "'stay' AS kind", f"{weights.stay}D * page_rank AS amount"
    )
    return self_contributions.union(
        link_flows(edges, ranks, weights).selectExpr("dst", "src", "'link'", "amount")
    )


def total_contributions(
    edges: DataFrame, ranks: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Sum the stay and link contributions per id, excluding the teleport and dangling terms."""
    return (
        contributions(edges, ranks, weights)
        .groupBy("id")
        .agg(F.sum("amount").alias("total"))
    )


def top_contributors(edges: DataFrame, ranks: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` sources per target by contributed rank, breaking ties by smallest source id."""
    top_flows = top_n_per_group(
        link_flows(edges, ranks), ["dst"], [F.desc("amount"), "src"], n
    )
    return top_flows.select("dst", "position", "src", "links", "amount")


def init_iteration_terms(
    edges: DataFrame, ranks: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return each vertex's ``start_rank`` (default 1/N) and the stay, dangling and teleport terms of its next rank."""
    vertex_ranks = snapshot(
        degrees(edges).select("id", "out_degree").join(ranks, "id", "left"),
        dangling_rank=F.expr("zeroifnull(sum(if(out_degree = 0, page_rank, NULL)))"),
        dangling_unranked=F.expr("count_if(out_degree = 0 AND page_rank IS NULL)"),
    )
    vertex_count = max(vertex_ranks.count, 1)
    dangling_rank = (
        vertex_ranks.metrics["dangling_rank"]
        + vertex_ranks.metrics["dangling_unranked"] / vertex_count
    )
    other_dangling_rank = f"({dangling_rank}D - if(out_degree = 0, start_rank, 0))"
    return vertex_ranks.rows.withColumn(
        "start_rank", F.coalesce("page_rank", F.lit(1 / vertex_count))
    ).selectExpr(
        "id",
        "start_rank",
        f"{weights.stay}D * start_rank AS stay",
        f"{weights.follow}D * {other_dangling_rank} / {max(vertex_count - 1, 1)} AS dangling_inflow",
        f"{weights.teleport}D / {vertex_count} AS teleport",
    )


def iteration_breakdown(
    edges: DataFrame, ranks: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Apply one iteration to ``ranks`` and return each vertex's ``next_rank`` with its four component terms."""
    base_terms = init_iteration_terms(edges, ranks, weights)
    flows = link_flows(
        edges, base_terms.selectExpr("id", "start_rank AS page_rank"), weights
    )
    inflows = flows.groupBy(F.col("dst").alias("id")).agg(
        F.sum("amount").alias("link_inflow")
    )
    term_cols = ["stay", "link_inflow", "dangling_inflow", "teleport"]
    breakdown = base_terms.join(inflows, "id", "left").withColumn(
        "link_inflow", F.zeroifnull("link_inflow")
    )
    return breakdown.selectExpr(
        "id", "start_rank", *term_cols, f"{' + '.join(term_cols)} AS next_rank"
    )
