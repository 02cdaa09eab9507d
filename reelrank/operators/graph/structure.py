"""Vertices, degrees and other non-iterative views of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.relational import collect_struct_pages


def vertex_type(edges: DataFrame) -> str:
    """Return the SQL type of the vertex ids."""
    return edges.schema["src"].dataType.simpleString()


def drop_null_edges(edges: DataFrame) -> DataFrame:
    """Drop edges with a null ``src`` or ``dst``."""
    return edges.filter("src IS NOT NULL AND dst IS NOT NULL")


def weighted_links(edges: DataFrame) -> DataFrame:
    """Aggregate edges to one row per (``src``, ``dst``), with the edge count as ``links``."""
    return drop_null_edges(edges).groupBy("src", "dst").agg(F.count("*").alias("links"))


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, normalized so that ``src <= dst``."""
    return (
        drop_null_edges(edges)
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def with_reverse_links(links: DataFrame) -> DataFrame:
    """Add the reverse of every link, with ``forward`` marking the original direction."""
    other_cols = [name for name in links.columns if name not in ("src", "dst")]
    return links.selectExpr("explode(array(true, false)) AS forward", "*").selectExpr(
        "if(forward, src, dst) AS src",
        "if(forward, dst, src) AS dst",
        "forward",
        *other_cols,
    )


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per endpoint ``id``, with ``outgoing`` true for the source."""
    exploded = drop_null_edges(edges).selectExpr(
        "explode(array(true, false)) AS outgoing", "*"
    )
    return exploded.selectExpr("if(outgoing, src, dst) AS id", "*")


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct ids that appear as either endpoint."""
    return explode_endpoints(edges).select("id").distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """Compute each vertex's ``out_degree`` and ``in_degree``. A self-loop counts once in each."""
    return (
        explode_endpoints(edges)
        .groupBy("id")
        .agg(
            F.expr("count_if(outgoing) AS out_degree"),
            F.expr("count_if(NOT outgoing) AS in_degree"),
        )
    )


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Collect each vertex's sorted targets, including duplicates. Dangling vertices get an empty list."""
    adjacency = (
        explode_endpoints(edges)
        .groupBy("id")
        .agg(F.expr("sort_array(collect_list(if(outgoing, dst, NULL))) AS neighbors"))
    )
    return adjacency.selectExpr("*", "bigint(size(neighbors)) AS out_degree")


def adjacency_pages(edges: DataFrame, page_size: int = 1000) -> DataFrame:
    """Paginate each source's distinct targets and their ``links`` in ascending order, for hubs too large for one row."""
    pages = collect_struct_pages(
        weighted_links(edges),
        "src",
        ("dst", "links"),
        "targets",
        page_size,
        order="dst",
    )
    return pages.withColumnRenamed("src", "id")


def dangling_vertices(edges: DataFrame) -> DataFrame:
    """Return the vertices with no out-edges, along with their in-degree and distinct source count."""
    vertex_stats = (
        explode_endpoints(weighted_links(edges))
        .groupBy("id")
        .agg(
            F.expr("bool_or(outgoing) AS links_out"),
            F.expr("sum(links) AS in_degree"),
            F.expr("count(*) AS referrers"),
        )
    )
    return vertex_stats.filter("NOT links_out").drop("links_out")


def profile(edges: DataFrame) -> DataFrame:
    """Compute one row of exact graph summary statistics in a single scan."""
    is_valid = "src IS NOT NULL AND dst IS NOT NULL"
    # Map invalid rows to self-loops on a null vertex so they are counted in the same scan.
    pairs = edges.selectExpr(
        f"if({is_valid}, src, NULL) AS src", f"if({is_valid}, dst, NULL) AS dst"
    )
    endpoints = (
        pairs.groupBy("src", "dst")
        .count()
        .selectExpr("explode(array(true, false)) AS outgoing", "*")
    )
    vertex_stats = endpoints.groupBy(F.expr("if(outgoing, src, dst) AS id")).agg(
        F.expr("sum(if(outgoing, count, 0)) AS out_degree"),
        F.expr("sum(if(outgoing, 0, count)) AS in_degree"),
        F.expr("sum(if(outgoing AND src = dst, count, 0)) AS self_loops"),
        F.expr("count_if(outgoing) AS targets"),
    )
    metrics = {
        "edge_count": "sum(out_degree)",
        "distinct_edges": "sum(targets)",
        "self_loops": "sum(self_loops)",
        "vertex_count": "count(*)",
        "dangling_count": "count_if(out_degree = 0)",
        "unlinked_count": "count_if(in_degree = 0)",
        "max_out_degree": "max(out_degree)",
        "max_in_degree": "max(in_degree)",
    }
    return vertex_stats.selectExpr(
        "zeroifnull(sum(out_degree) FILTER (WHERE id IS NULL)) AS ignored_rows",
        *[
            f"zeroifnull({agg_expr} FILTER (WHERE id IS NOT NULL)) AS {name}"
            for name, agg_expr in metrics.items()
        ],
    )
