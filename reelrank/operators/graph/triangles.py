"""Exact triangle counts and local clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.graph.labels import with_endpoint_labels
from reelrank.operators.graph.structure import explode_endpoints, undirected_pairs
from reelrank.plans.joins import lookup_join
from reelrank.plans.lineage import prevent_inlining, materialize, tidy


@tidy
def count_triangles(edges: DataFrame) -> DataFrame:
    """Compute ``degree``, ``triangles`` and ``clustering`` per vertex, ignoring direction, duplicates and self-loops.

    Edges are oriented from lower to higher degree. With m edges, no adjacency list exceeds sqrt(2m) entries, and a
    hub's is nearly empty. Each triangle is found once, by intersecting the lists of its two lower-degree vertices.
    """
    pairs = materialize(undirected_pairs(edges))
    degrees = materialize(
        explode_endpoints(pairs)
        .groupBy("id")
        .agg(F.expr("count_if(src != dst) AS degree"))
    )
    oriented = with_endpoint_labels(
        pairs.filter("src != dst"), degrees.selectExpr("id", "degree AS label")
    ).selectExpr(
        "if(src_label <= dst_label, src, dst) AS low",
        "if(src_label <= dst_label, dst, src) AS high",
    )
    adjacency = oriented.groupBy("low").agg(F.collect_list("high").alias("above"))
    candidate_edges = adjacency.filter("size(above) > 1").selectExpr(
        "low", "above", "explode(above) AS middle"
    )
    triangle_edges = (
        lookup_join(
            candidate_edges,
            adjacency.selectExpr("low AS middle", "above AS above_middle"),
            "middle",
        )
        .select(
            "low",
            "middle",
            prevent_inlining(F.array_intersect("above", "above_middle")).alias("tops"),
        )
        .filter("size(tops) > 0")
    )
    vertices = triangle_edges.selectExpr(
        "size(tops) AS found",
        "posexplode(concat(array(low, middle), tops)) AS (corner, id)",
    )
    triangle_counts = vertices.groupBy("id").agg(
        F.expr("sum(if(corner < 2, found, 1)) AS triangles")
    )
    stats = degrees.join(triangle_counts, "id", "left").fillna(0, ["triangles"])
    return stats.selectExpr(
        "*",
        "if(degree < 2, 0, triangles / (double(degree) * (degree - 1) / 2)) AS clustering",
    )
