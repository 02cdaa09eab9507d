"""Shortest-path distances and dead-end detection, with no depth limit."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.graph.frontier import peel, find_reachable
from reelrank.operators.graph.structure import degrees, weighted_links
from reelrank.plans.lineage import materialize, tidy


@tidy
def hop_distances(edges: DataFrame, start: Any = None) -> DataFrame:
    """Return each vertex's minimum ``hops`` from ``start`` and its smallest shortest-path predecessor, ``previous_id``.

    Both are null for unreachable vertices. ``start`` defaults to the vertex with the highest in-degree.
    """
    vertices = materialize(degrees(edges))
    default_start = vertices.orderBy(F.desc("in_degree"), "id").limit(1)
    reachable = find_reachable(
        weighted_links(edges),
        default_start if start is None else vertices.filter(F.col("id") == start),
    )
    return vertices.join(reachable, "id", "left").selectExpr(
        "id", "level AS hops", "via AS previous_id"
    )


@tidy
def dead_end_layers(edges: DataFrame) -> DataFrame:
    """Return the vertices that cannot reach a cycle, with the length of their longest outgoing path as ``layer``.

    Dangling vertices are layer 0, and a vertex is pruned one layer after the last of its targets. Vertices that are
    on a cycle or can reach one are never pruned and are omitted from the result.
    """
    reversed_links = materialize(
        weighted_links(edges.selectExpr("dst AS src", "src AS dst"))
    )
    return peel(reversed_links).selectExpr("id", "level AS layer")
