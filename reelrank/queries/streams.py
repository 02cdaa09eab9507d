"""Streaming jobs backfilled from the stored tables. Each returns its output table once the stream has caught up."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans.lineage import tidy
from reelrank.plans.settings import choose_partition_count
from reelrank.plans.workspace import create_scratch_path
from reelrank.queries import shared_sql as sql
from reelrank.queries.inputs import replay_table_as_stream
from reelrank.sources.catalog_files import read_catalog_tables
from reelrank.sources.tables import read_table
from reelrank.streaming import catalog, graph

MIN_ROWS_PER_STATE_PARTITION = 20_000
MAX_ROWS_PER_STATE_PARTITION = 20_000_000


def _choose_state_partition_count(
    spark: SparkSession, data_dir: str, table: str
) -> int:
    """Choose the number of state store partitions from the table's row count.

    Each state partition writes files in every micro-batch and is never coalesced, so the count should fit the data.
    """
    row_count = read_table(spark, data_dir, table).count()
    return choose_partition_count(
        spark, row_count, MIN_ROWS_PER_STATE_PARTITION, MAX_ROWS_PER_STATE_PARTITION
    )


def stream_edge_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the incoming edge list as a stream and return the edge table."""
    return graph.ingest_edges(
        replay_table_as_stream(spark, data_dir, "edge_lines"),
        create_scratch_path(spark, "stream"),
    ).catch_up()


STREAM_EDGE_INGEST_SQL = f"WITH {sql.EDGE_TEXT} SELECT * FROM text_edge"


def stream_vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all edges and return the vertex degree table."""
    job = graph.track_degrees(
        replay_table_as_stream(spark, data_dir, "edges"),
        create_scratch_path(spark, "stream"),
    )
    return job.catch_up(_choose_state_partition_count(spark, data_dir, "edges"))


STREAM_VERTEX_DEGREES_SQL = f"""
WITH {sql.STORED_GRAPH}
SELECT id, out_degree, in_degree, out_degree = 0 AS is_dangling, timezone('UTC', max(seen_at)) AS last_seen
FROM vertex JOIN (SELECT unnest([src, dst]) AS id, seen_at FROM edge) USING (id) GROUP BY ALL"""


def stream_daily_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all edges and return the daily in-link counts."""
    return graph.count_daily_inlinks(
        replay_table_as_stream(spark, data_dir, "edges"),
        create_scratch_path(spark, "stream"),
    ).catch_up()


STREAM_DAILY_INLINKS_SQL = f"""
WITH {sql.STORED_GRAPH}
SELECT timezone('UTC', seen_at)::DATE AS link_date, dst, count(*) AS links, count(DISTINCT src) AS referrers
FROM edge WHERE seen_at IS NOT NULL GROUP BY ALL"""


def stream_named_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the rank and name streams and return the latest rank and name for each id."""
    ranks = replay_table_as_stream(spark, data_dir, "rank_lines")
    names = replay_table_as_stream(spark, data_dir, "name_lines")
    job = graph.join_named_ranks(ranks, names, create_scratch_path(spark, "stream"))
    return job.catch_up(_choose_state_partition_count(spark, data_dir, "rank_lines"))


STREAM_NAMED_RANKS_SQL = f"""
WITH {sql.RANK_TEXT}, {sql.NAME_TEXT}
SELECT id, name, page_rank
FROM (SELECT id, arg_max(page_rank, line_no) AS page_rank FROM text_rank GROUP BY id)
JOIN (SELECT id, arg_max(name, line_no) AS name FROM text_name GROUP BY id) USING (id)"""


def stream_pagerank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all edges and return the published rank table after its final refresh."""
    return graph.refresh_ranks(
        replay_table_as_stream(spark, data_dir, "edges"),
        create_scratch_path(spark, "stream"),
    ).catch_up()


STREAM_PAGERANK_REFRESH_SQL = (
    f"WITH RECURSIVE {sql.STORED_GRAPH}, {sql.walk()} SELECT * FROM walk_result"
)


def stream_person_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all streamed person records and corrections, and return the person table."""
    job = catalog.upsert_persons(
        replay_table_as_stream(spark, data_dir, "persons"),
        create_scratch_path(spark, "stream"),
    )
    return job.catch_up(_choose_state_partition_count(spark, data_dir, "persons"))


STREAM_PERSON_UPSERT_SQL = (
    f"WITH {sql.STORED_CATALOG} SELECT pid, fname, lname, gender, line_no FROM person"
)


@tidy
def stream_credit_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cast link stream with the static catalog and return the enriched credits."""
    cast_links = replay_table_as_stream(spark, data_dir, "cast_links")
    static_catalog = read_catalog_tables(spark, data_dir)
    return catalog.enrich_credits(
        cast_links, static_catalog, create_scratch_path(spark, "stream")
    ).catch_up()


STREAM_CREDIT_ENRICHMENT_SQL = f"""
WITH {sql.STORED_CATALOG}
SELECT acting.line_no, mid, pid, role, name, fname, lname, gender FROM acting JOIN movie USING (mid)"""


def stream_movie_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lines of all five catalog files and return the movie collection."""
    lines = replay_table_as_stream(spark, data_dir, "catalog_lines")
    return catalog.maintain_collection(
        lines, create_scratch_path(spark, "collection")
    ).catch_up()


STREAM_MOVIE_COLLECTION_SQL = f"WITH {sql.INCOMING_CATALOG} SELECT * FROM document"
