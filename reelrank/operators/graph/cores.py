"""K-core decomposition of a graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.graph.frontier import spread
from reelrank.operators.graph.messaging import LINKS_PER_BULKY_TASK, LinkGraph
from reelrank.operators.graph.structure import (
    with_reverse_links,
    undirected_pairs,
    vertices,
)
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import materialize, snapshot, tidy
from reelrank.plans.settings import (
    SHUFFLED_HASH_JOIN_SETTINGS,
    fixed_partitioning,
    session_settings,
)

# Long chains consist of low-degree vertices, and the edges among those are a small fraction of the graph.
LOW_DEGREE_THRESHOLD = 8

# A full recompute is cheaper than an incremental one while changed vertices hold more than this fraction of edges.
ACTIVE_FRACTION_THRESHOLD = 0.25


@tidy
def core_numbers(edges: DataFrame) -> DataFrame:
    """Compute each vertex's ``degree`` and ``core`` number, ignoring direction, duplicate edges and self-loops.

    ``core`` is the largest k for which the vertex belongs to a subgraph of minimum degree k. Trees and chains have
    core number 1. Low-degree ones are pruned first, since each of their levels would cost an extra iteration.
    """
    links = materialize(
        with_reverse_links(undirected_pairs(edges).filter("src != dst")).select(
            "src", "dst"
        )
    )
    degrees = materialize(
        links.groupBy(F.col("src").alias("id")).agg(F.expr("count(*) AS degree"))
    )
    with session_settings(edges.sparkSession, SHUFFLED_HASH_JOIN_SETTINGS):
        cores = _refine_core_estimates(_prune_trees(links, degrees))
    return (
        vertices(edges)
        .join(degrees, "id", "left")
        .join(cores, "id", "left")
        .selectExpr(
            "id",
            "zeroifnull(degree) AS degree",
            "int(coalesce(core, nvl2(degree, 1, 0))) AS core",
        )
    )


def _prune_trees(links: DataFrame, degrees: DataFrame) -> DataFrame:
    """Prune from the leaves inwards, removing a low-degree vertex once at most one of its neighbours remains."""
    low_degree_vertices = degrees.filter(F.col("degree") <= LOW_DEGREE_THRESHOLD)
    low_degree_links = lookup_join(
        links, low_degree_vertices.selectExpr("id AS src"), "src", "semi"
    )
    threshold_links = lookup_join(
        low_degree_links,
        low_degree_vertices.selectExpr("id AS dst", "degree - 1 AS needed"),
        "dst",
    )
    pruned_ids = materialize(
        spread(threshold_links, degrees.filter("degree = 1")).select("id")
    )
    for endpoint in ("src", "dst"):
        links = lookup_join(links, pruned_ids.toDF(endpoint), endpoint, "anti")
    return links


def _refine_core_estimates(links: DataFrame) -> DataFrame:
    """Compute the ``core`` of each ``id`` using the algorithm of Montresor, De Pellegrini and Miorandi (2013).

    Starting from the degree, each estimate is lowered to the largest k such that k neighbours have an estimate of at
    least k, until convergence. ``support`` counts those neighbours. After the first few iterations, only changed
    vertices notify their neighbours and only those with insufficient support are recomputed, so the many late
    iterations send few messages.
    """
    with LinkGraph(
        links.selectExpr("src", "dst", "1L AS links"), LINKS_PER_BULKY_TASK
    ) as graph:

        def recompute_all(state: DataFrame) -> DataFrame:
            return graph.receive(
                graph.deliver(state.selectExpr("id", "core AS offer")),
                state,
                _recompute_cores,
            )

        states = graph.states()
        active_edge_count = F.expr("zeroifnull(sum(if(core < before, degree, 0)))")
        initial_state = graph.vertices.selectExpr(
            "id", "out_degree AS degree", "out_degree AS core"
        )
        iterations = states.iterate(
            initial_state, recompute_all, fallen=active_edge_count
        )
        state = recomputed = next(
            step
            for step in iterations
            if step.metrics["fallen"] <= ACTIVE_FRACTION_THRESHOLD * graph.edge_count
        )
        while recomputed.metrics["fallen"]:
            state = states.advance(
                _decrement_support(
                    graph, state.rows, recomputed.rows.filter("core < before")
                )
            )
            recomputed.release()
            requests = graph.deliver(
                state.rows.filter("support < core").select("id", "degree", "core")
            )
            estimates = state.rows.selectExpr("id", "core AS offer")
            responses = graph.receive(
                requests,
                estimates,
                lambda df: df.selectExpr("src AS id", "degree", "core", "offer"),
            )
            with fixed_partitioning(links.sparkSession, graph.partitions):
                recomputed = snapshot(
                    _recompute_cores(responses), fallen=active_edge_count
                )
        return state.rows.select("id", "core")


def _recompute_cores(offers: DataFrame) -> DataFrame:
    """Recompute each vertex's ``core`` and ``support`` from one row per neighbour, with its estimate in ``offer``.

    Neighbours are pre-aggregated by estimate, so the window sorts few rows even for a high-degree vertex.
    """
    vertex_keys = ["id", "degree", "before"]
    capped = offers.selectExpr(
        "id", "degree", "core AS before", "least(offer, core) AS offer"
    )
    support = F.sum("count").over(
        Window.partitionBy(*vertex_keys).orderBy(F.desc("offer"))
    )
    support_counts = (
        capped.groupBy(*vertex_keys, "offer").count().withColumn("support", support)
    )
    max_supported_core = F.expr(
        "max(struct(least(offer, support) AS core, support)) AS reached"
    )
    return (
        support_counts.groupBy(*vertex_keys)
        .agg(max_supported_core)
        .select(*vertex_keys, "reached.*")
    )


def _decrement_support(
    graph: LinkGraph, state: DataFrame, changed_vertices: DataFrame
) -> DataFrame:
    """Apply the lowered estimates and decrement the support of each neighbour whose estimate they dropped below."""
    updates = changed_vertices.selectExpr(
        "id", "core AS new_core", "support AS new_support"
    )
    updated_state = state.join(updates.hint("shuffle_hash"), "id", "left").selectExpr(
        "id",
        "degree",
        "coalesce(new_core, core) AS core",
        "coalesce(new_support, support) AS support",
    )
    decrements = graph.receive(
        graph.deliver(changed_vertices.selectExpr("id", "before", "core AS offer")),
        updated_state,
        lambda messages: messages.filter("offer < core AND core <= before")
        .groupBy("id")
        .agg(F.count("*").alias("lost")),
    )
    joined = updated_state.join(decrements.hint("shuffle_hash"), "id", "left")
    return joined.selectExpr(
        "id", "degree", "core", "support - zeroifnull(lost) AS support"
    )
