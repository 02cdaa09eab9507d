"""Weakly and strongly connected components."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.graph.frontier import peel, find_reachable
from reelrank.operators.graph.labels import (
    follow_pointers,
    with_endpoint_labels,
    assign_group_ids,
    relabel,
)
from reelrank.operators.graph.messaging import LINKS_PER_BULKY_TASK, LinkGraph
from reelrank.operators.graph.structure import (
    with_reverse_links,
    degrees,
    undirected_pairs,
    drop_null_edges,
    weighted_links,
)
from reelrank.operators.relational import union_by_name
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import materialize, snapshot, tidy


@tidy
def weak_components(edges: DataFrame) -> DataFrame:
    """Compute each vertex's ``component`` and ``component_size``, ignoring edge direction.

    Each iteration contracts every vertex with its first neighbour in a random order and keeps only the edges between
    contracted vertices. The graph shrinks geometrically, so even a long chain takes few iterations.
    """
    links = drop_null_edges(edges).select("src", "dst")
    contractions = []
    for seed in count():
        first_neighbour = F.expr(
            f"coalesce(min_by(dst, if(src = dst, NULL, xxhash64({seed}, dst))), src) AS next"
        )
        contractions.append(
            follow_pointers(
                with_reverse_links(links)
                .groupBy("src")
                .agg(first_neighbour)
                .toDF("id", "next")
            )
        )
        cross_links = (
            with_endpoint_labels(links, contractions[-1])
            .selectExpr("src_label AS src", "dst_label AS dst")
            .filter("src != dst")
        )
        remaining = snapshot(undirected_pairs(cross_links))
        if not remaining.count:
            break
        links = remaining.rows
    labels = reduce(
        lambda acc, contraction: relabel(contraction, acc), reversed(contractions)
    )
    return assign_group_ids(materialize(labels), "component")


@tidy
def strong_components(edges: DataFrame) -> DataFrame:
    """Compute each vertex's strongly connected component. ``is_trap`` flags components that link only to themselves.

    The component of the vertex with the highest in-degree, usually most of the graph, is removed first. The rest
    is partitioned iteratively. Each iteration trims acyclic vertices, then propagates ids forward and backward,
    keeping the highest-priority id per direction. A vertex with the same id in both directions belongs to that
    id's component. No component spans different id pairs, so the next iteration needs only the edges within a pair.
    """
    all_links = materialize(weighted_links(edges))
    vertices = materialize(degrees(all_links))
    links = all_links.filter("src != dst")
    labelings = [_find_pivot_component(links, vertices)]
    while not (
        links := _trim_acyclic_vertices(
            _remove_vertices(links, labelings[-1].filter("upstream = downstream"))
        )
    ).isEmpty():
        with LinkGraph(with_reverse_links(links), LINKS_PER_BULKY_TASK) as subgraph:
            labelings.append(_propagate_ids(subgraph, seed=len(labelings)))
        labelled = with_endpoint_labels(
            links,
            labelings[-1].selectExpr("id", "struct(upstream, downstream) AS label"),
        )
        links = labelled.filter("src_label = dst_label").select(*links.columns)
    assigned = union_by_name(labelings).filter("upstream = downstream")
    labels = materialize(
        vertices.join(assigned, "id", "left").selectExpr(
            "id", "coalesce(upstream, id) AS label"
        )
    )
    links_by_component = with_endpoint_labels(all_links, labels).groupBy(
        F.col("src_label").alias("label")
    )
    traps = materialize(
        links_by_component.agg(
            F.expr("bool_and(src_label = dst_label) AS is_trap")
        ).filter("is_trap")
    )
    components = assign_group_ids(
        lookup_join(labels, traps, "label", "left"), "component"
    )
    return components.selectExpr(
        "id", "component", "component_size", "is_trap IS TRUE AS is_trap"
    )


def _find_pivot_component(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the component of the highest in-degree vertex, with that pivot's id as ``upstream`` and ``downstream``."""
    pivot_row = vertices.orderBy(F.desc("in_degree"), "id").first()
    pivot_id = F.lit(pivot_row and pivot_row.id).cast(vertices.schema["id"].dataType)
    seed = vertices.filter(F.col("id") == pivot_id)
    forward_reachable = find_reachable(links, seed).selectExpr("id AS src")
    reversed_links = lookup_join(links, forward_reachable, "src", "semi").selectExpr(
        "dst AS src", "src AS dst"
    )
    return find_reachable(reversed_links, seed).select(
        "id", pivot_id.alias("upstream"), pivot_id.alias("downstream")
    )


def _remove_vertices(links: DataFrame, vertices: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        links = lookup_join(
            links, vertices.selectExpr(f"id AS {endpoint}"), endpoint, "anti"
        )
    return materialize(links)


@tidy
def _trim_acyclic_vertices(links: DataFrame) -> DataFrame:
    """Drop the edges of vertices that are unreachable from any cycle or cannot reach one."""
    links = _remove_vertices(links, peel(links))
    return _remove_vertices(links, peel(links.selectExpr("dst AS src", "src AS dst")))


def _propagate_ids(graph: LinkGraph, seed: int) -> DataFrame:
    """Find the highest-priority id that reaches each vertex (``upstream``) and that it reaches (``downstream``).

    Priority follows a random order (lowest seeded hash first), so a vertex rarely needs to update its labels.
    """

    def hash_id(column: str) -> str:
        return f"nvl2({column}, xxhash64({seed}, {column}), NULL)"

    direction_filters = {"upstream": "forward", "downstream": "NOT forward"}
    message_aggs, update_exprs = [], []
    for label, condition in direction_filters.items():
        message_aggs.append(
            F.expr(
                f"min_by(new_{label}, if({condition}, {hash_id(f'new_{label}')}, NULL)) AS offered_{label}"
            )
        )
        improved_id = f"if({label} IS NULL OR {hash_id(f'offered_{label}')} < {hash_id(label)}, offered_{label}, NULL)"
        update_exprs += [
            f"coalesce({improved_id}, {label}) AS {label}",
            f"{improved_id} AS new_{label}",
        ]
    is_active = "new_upstream IS NOT NULL OR new_downstream IS NOT NULL"

    def run_superstep(state: DataFrame) -> DataFrame:
        messages = state.filter(is_active).select(
            "id", "new_upstream", "new_downstream"
        )
        return graph.exchange(state, messages, *message_aggs).selectExpr(
            "id", *update_exprs
        )

    initial_state = graph.vertices.selectExpr(
        "id",
        *[
            f"id AS {prefix}{label}"
            for label in direction_filters
            for prefix in ("", "new_")
        ],
    )
    return (
        graph.states()
        .settle(initial_state, run_superstep, is_active)
        .select("id", *direction_filters)
    )
