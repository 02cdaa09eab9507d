"""Queries on the link graph's structure: degrees, components, distances, communities and approximate metrics."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.encoding import VertexDictionary
from reelrank.jobs.merges import LinkTable
from reelrank.operators.graph import components, sketches, structure, traversal
from reelrank.operators.graph.communities import find_communities
from reelrank.operators.graph.cores import core_numbers
from reelrank.operators.graph.triangles import count_triangles
from reelrank.operators.ranks.lookups import add_display_name
from reelrank.plans.workspace import create_scratch_path
from reelrank.queries import shared_sql as sql
from reelrank.queries.inputs import read_crawled_edges, read_stored_edges
from reelrank.sources.tables import read_table


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vertex ids."""
    return structure.vertices(read_stored_edges(spark, data_dir))


VERTICES_SQL = f"WITH {sql.STORED_GRAPH} SELECT id FROM vertex"


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact vertex count, which is used to scale ranks."""
    return vertices(spark, data_dir).selectExpr("count(*) AS vertex_count")


VERTEX_COUNT_SQL = f"WITH {sql.STORED_GRAPH} SELECT n AS vertex_count FROM size"

_ADJACENCY_SELECT = """
SELECT id, coalesce(neighbors, []) AS neighbors, out_degree
FROM vertex LEFT JOIN (SELECT src AS id, list(dst ORDER BY dst) AS neighbors FROM edge GROUP BY src) USING (id)"""


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacency list and out-degree of each vertex in the stored graph."""
    return structure.adjacency_lists(read_stored_edges(spark, data_dir))


ADJACENCY_LISTS_SQL = f"WITH {sql.STORED_GRAPH} {_ADJACENCY_SELECT}"


def crawl_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacency list and out-degree of each vertex in the incoming crawl, which uses string ids."""
    return structure.adjacency_lists(read_crawled_edges(spark, data_dir))


CRAWL_ADJACENCY_SQL = f"WITH {sql.CRAWLED_GRAPH} {_ADJACENCY_SELECT}"


def adjacency_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each vertex's weighted out-edges into pages of up to 1,000 to bound row size for high-degree vertices."""
    return structure.adjacency_pages(read_stored_edges(spark, data_dir))


ADJACENCY_PAGES_SQL = f"""
WITH {sql.STORED_GRAPH},
paged AS (
    SELECT src, dst, count(*) AS links, (row_number() OVER (PARTITION BY src ORDER BY dst) + 999) // 1000 AS page
    FROM edge GROUP BY src, dst)
SELECT src AS id, page, list(struct_pack(dst, links) ORDER BY dst) AS targets FROM paged GROUP BY src, page"""


def dangling_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vertices that have no out-edges, with their in-degree, referrer count and display name."""
    dangling = structure.dangling_vertices(read_stored_edges(spark, data_dir))
    return add_display_name(dangling, read_table(spark, data_dir, "vertex_names"))


DANGLING_VERTICES_SQL = f"""
WITH {sql.STORED_GRAPH}, {sql.DISPLAY_NAMES}
SELECT id, in_degree, count(DISTINCT src) AS referrers, name
FROM vertex JOIN edge ON dst = id LEFT JOIN display_name USING (id) WHERE out_degree = 0 GROUP BY ALL"""


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact edge, vertex and degree statistics to profile the graph before ranking."""
    return structure.profile(read_stored_edges(spark, data_dir))


GRAPH_PROFILE_SQL = f"""
WITH {sql.STORED_GRAPH}
SELECT (SELECT count(*) FROM edges WHERE src IS NULL OR dst IS NULL) AS ignored_rows,
       (SELECT count(*) FROM edge) AS edge_count,
       (SELECT count(DISTINCT (src, dst)) FROM edge) AS distinct_edges,
       (SELECT count(*) FROM edge WHERE src = dst) AS self_loops,
       count(*) AS vertex_count,
       count(*) FILTER (out_degree = 0) AS dangling_count, count(*) FILTER (in_degree = 0) AS unlinked_count,
       coalesce(max(out_degree), 0) AS max_out_degree, coalesce(max(in_degree), 0) AS max_in_degree
FROM vertex"""


def link_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weighted edges to a link table, merge in the incoming crawl, and read the result back."""
    table = LinkTable(spark, create_scratch_path(spark, "link-table"))
    table.replace(read_stored_edges(spark, data_dir))
    table.merge(read_table(spark, data_dir, "edge_lines"))
    return table.read()


LINK_TABLE_MERGE_SQL = f"""
WITH {sql.STORED_GRAPH}, {sql.EDGE_TEXT}
SELECT src, dst, count(*) AS links,
       CASE WHEN bool_and(crawled) THEN 'inserted' WHEN bool_or(crawled) THEN 'updated' ELSE 'unchanged' END AS change
FROM (SELECT src, dst, false AS crawled FROM edge UNION ALL SELECT src, dst, true FROM numeric_edge)
GROUP BY src, dst"""


def vertex_id_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode the incoming crawl's vertex ids as integers, extending the stored graph's dictionary."""
    dictionary = VertexDictionary(spark, create_scratch_path(spark, "dictionary"))
    dictionary.extend(read_stored_edges(spark, data_dir))
    return dictionary.encode(
        read_table(spark, data_dir, "edge_lines"),
        create_scratch_path(spark, "coded-crawl"),
    )


VERTEX_ID_ENCODING_SQL = f"""
WITH {sql.STORED_GRAPH}, {sql.EDGE_TEXT},
seen AS (SELECT id::VARCHAR AS id, 0 AS turn FROM vertex UNION ALL SELECT unnest([src, dst]), 1 FROM text_edge),
coded AS (SELECT id, row_number() OVER (ORDER BY min(turn), id) - 1 AS code FROM seen GROUP BY id)
SELECT line_no, src, dst, s.code AS src_code, d.code AS dst_code
FROM text_edge JOIN coded s ON s.id = src JOIN coded d ON d.id = dst"""


def vertex_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's k-core number, which distinguishes the dense core from the periphery."""
    return core_numbers(read_stored_edges(spark, data_dir))


def vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each vertex."""
    return count_triangles(read_stored_edges(spark, data_dir))


VERTEX_TRIANGLES_SQL = f"""
WITH {sql.STORED_GRAPH},
neighbour AS (
    SELECT src AS id, dst AS other FROM edge WHERE src != dst UNION SELECT dst, src FROM edge WHERE src != dst),
placed AS (
    SELECT id, count(other) AS degree, row_number() OVER (ORDER BY count(other), id) AS place
    FROM vertex LEFT JOIN neighbour USING (id) GROUP BY id),
upward AS MATERIALIZED (
    SELECT a.place AS low, b.place AS high
    FROM neighbour JOIN placed a USING (id) JOIN placed b ON b.id = other WHERE a.place < b.place),
wedge AS MATERIALIZED (SELECT low AS tip, a.high AS low, b.high FROM upward a JOIN upward b USING (low)),
corner AS (SELECT unnest([tip, low, high]) AS place FROM wedge JOIN upward USING (low, high))
SELECT id, degree, count(corner.place) AS triangles,
       if(degree < 2, 0, triangles / (degree * (degree - 1) / 2)) AS clustering
FROM placed LEFT JOIN corner USING (place) GROUP BY id, degree"""


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the graph."""
    return components.weak_components(read_stored_edges(spark, data_dir))


WEAK_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.STORED_GRAPH},
arc AS (SELECT src, dst FROM edge UNION SELECT dst, src FROM edge),
labelled(id, component) USING KEY (id) AS (
    SELECT id, id FROM vertex
    UNION ALL
    SELECT dst, min(news.component)
    FROM labelled news JOIN arc ON src = news.id JOIN recurring.labelled held ON held.id = dst
    WHERE news.component < held.component GROUP BY dst)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM labelled"""


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and flag closed components as rank traps."""
    return components.strong_components(read_stored_edges(spark, data_dir))


def hop_distances(
    spark: SparkSession, data_dir: str, source_id: int | None = None
) -> DataFrame:
    """Return each vertex's shortest hop distance and predecessor from ``source_id`` (default: highest in-degree)."""
    return traversal.hop_distances(read_stored_edges(spark, data_dir), source_id)


HOP_DISTANCES_SQL = f"""
WITH RECURSIVE {sql.STORED_GRAPH},
reached(id, hops, previous_id) USING KEY (id) AS (
    (SELECT id, 0, NULL::BIGINT FROM vertex ORDER BY in_degree DESC, id LIMIT 1)
    UNION ALL
    SELECT dst, min(hops) + 1, min(src) FROM reached JOIN edge ON src = id
    WHERE dst NOT IN (SELECT id FROM recurring.reached) GROUP BY dst)
SELECT id, hops, previous_id FROM vertex LEFT JOIN reached USING (id)"""


def dead_end_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices removed by iterative dead-end pruning, with the iteration that removes each one."""
    return traversal.dead_end_layers(read_stored_edges(spark, data_dir))


DEAD_END_LAYERS_SQL = f"""
WITH RECURSIVE {sql.STORED_GRAPH},
pruned(id, layer) USING KEY (id) AS (
    SELECT id, 0 FROM vertex WHERE out_degree = 0
    UNION ALL
    SELECT src, max(layer) + 1 FROM edge LEFT JOIN recurring.pruned ON id = dst
    WHERE src IN (SELECT src FROM edge JOIN pruned ON id = dst) GROUP BY src HAVING count(layer) = count(*))
SELECT * FROM pruned"""


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected vertices and log the resulting modularity."""
    return find_communities(read_stored_edges(spark, data_dir)).members


def approx_distinct_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct vertices that link to each vertex."""
    return sketches.estimate_referrers(read_stored_edges(spark, data_dir))


def approx_heavy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: vertices that are the target of at least 0.1% of all edges."""
    return sketches.heavy_targets(read_stored_edges(spark, data_dir))


APPROX_HEAVY_TARGETS_SQL = f"""
WITH {sql.STORED_GRAPH}
SELECT id, in_degree AS links FROM vertex WHERE in_degree * 1000 >= (SELECT count(*) FROM edge)"""


def approx_vertex_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices reachable from each vertex within three hops."""
    return sketches.estimate_reach(read_stored_edges(spark, data_dir))
