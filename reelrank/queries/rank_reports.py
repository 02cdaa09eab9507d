"""Queries that report on, audit, export and update the saved rank table."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.merges import RankTable
from reelrank.operators.ranks import audits, lookups, statistics
from reelrank.plans.ordering import add_row_numbers
from reelrank.plans.workspace import create_scratch_path
from reelrank.queries import shared_sql as sql
from reelrank.queries.inputs import read_deduplicated_ranks, read_stored_edges
from reelrank.sources.graph_files import read_rank_listing
from reelrank.sources.sinks import read_csv, write_csv, write_rank_text
from reelrank.sources.tables import read_table


def rank_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the saved ranks against the stored graph."""
    return audits.audit_ranks(
        read_table(spark, data_dir, "saved_ranks"), read_stored_edges(spark, data_dir)
    )


_INVALID_RANK_COUNT = "SELECT count(*) FROM saved_ranks WHERE id IS NULL OR isfinite(page_rank) IS NOT TRUE"
RANK_AUDIT_SQL = f"WITH {sql.STORED_GRAPH}, {sql.DEDUPLICATED_RANKS} {sql.build_rank_audit_sql('kept_rank', _INVALID_RANK_COUNT)}"


def ranks_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the deduplicated ranks to vertex names on id, returning one row per matching name row."""
    return lookups.join_names(
        read_deduplicated_ranks(spark, data_dir),
        read_table(spark, data_dir, "vertex_names"),
    )


RANKS_WITH_NAMES_SQL = f"WITH {sql.DEDUPLICATED_RANKS} SELECT id, name, page_rank FROM kept_rank JOIN vertex_names USING (id)"


def rank_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that would be dropped or duplicated by an inner join of saved ranks and names."""
    ranks = read_table(spark, data_dir, "saved_ranks")
    names = read_table(spark, data_dir, "vertex_names")
    return audits.join_mismatches(ranks, names)


RANK_NAME_MISMATCHES_SQL = """
SELECT id, coalesce(r.n, 0) AS rank_rows, coalesce(v.n, 0) AS name_rows, rank_rows * name_rows AS joined_rows,
       CASE WHEN name_rows = 0 THEN 'no_name' WHEN rank_rows = 0 THEN 'no_rank' ELSE 'multiplied' END AS problem
FROM (SELECT id, count(*) AS n FROM saved_ranks GROUP BY id) r
FULL JOIN (SELECT id, count(*) AS n FROM vertex_names GROUP BY id) v USING (id)
WHERE id IS NOT NULL AND joined_rows != 1"""


def top_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex with the highest valid saved rank."""
    return lookups.top_ranks(
        read_table(spark, data_dir, "saved_ranks").filter(lookups.is_valid_rank())
    )


TOP_RANK_SQL = f"WITH {sql.DEDUPLICATED_RANKS} SELECT * FROM kept_rank ORDER BY page_rank DESC, id LIMIT 1"


def top_named_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a leaderboard of the top 100 vertices by rank, with display names."""
    return lookups.leaderboard(
        read_deduplicated_ranks(spark, data_dir),
        read_table(spark, data_dir, "vertex_names"),
    )


TOP_NAMED_RANKS_SQL = f"""
WITH {sql.DEDUPLICATED_RANKS}, {sql.DISPLAY_NAMES}
SELECT (row_number() OVER (ORDER BY page_rank DESC, id))::INTEGER AS position, id, name, page_rank
FROM kept_rank LEFT JOIN display_name USING (id) QUALIFY position <= 100"""


def rank_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranked vertex's position, fraction of vertices ranked lower, and cumulative share of total rank."""
    return statistics.standings(read_deduplicated_ranks(spark, data_dir))


RANK_STANDINGS_SQL = f"""
WITH {sql.DEDUPLICATED_RANKS}
SELECT id, page_rank, rank() OVER (ORDER BY page_rank DESC) AS position,
       (rank() OVER (ORDER BY page_rank) - 1) / count(*) OVER () AS share_below,
       sum(page_rank) OVER (ORDER BY page_rank DESC) / nullif(sum(page_rank) OVER (), 0) AS cumulative_share
FROM kept_rank"""


def rank_by_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vertex counts, in-edge counts and saved ranks by in-degree bucket."""
    return statistics.summarize_by_in_degree(
        read_deduplicated_ranks(spark, data_dir), read_stored_edges(spark, data_dir)
    )


RANK_BY_IN_DEGREE_SQL = f"""
WITH {sql.STORED_GRAPH}, {sql.DEDUPLICATED_RANKS}
SELECT if(in_degree = 0, 0, 2 ** floor(log2(in_degree)))::BIGINT AS degree_class,
       count(*) AS vertex_count, sum(in_degree)::BIGINT AS links, count(page_rank) AS ranked_count,
       coalesce(sum(page_rank), 0) AS rank_sum, max(page_rank) AS max_rank
FROM vertex LEFT JOIN kept_rank USING (id) GROUP BY degree_class"""


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the saved ranks, for choosing thresholds."""
    return statistics.estimate_quantiles(read_deduplicated_ranks(spark, data_dir))


def sort_by_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved ranks with their ``position`` in lexicographic id order."""
    return add_row_numbers(
        read_deduplicated_ranks(spark, data_dir).selectExpr(
            "string(id) AS id", "page_rank"
        ),
        [],
        ["id"],
    )


SORT_BY_VERTEX_SQL = f"""
WITH {sql.DEDUPLICATED_RANKS}
SELECT id::VARCHAR AS id, page_rank, row_number() OVER (ORDER BY id::VARCHAR) AS position FROM kept_rank"""


def sink_rank_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved ranks as sorted text and read them back with line numbers."""
    path = create_scratch_path(spark, "ranks")
    write_rank_text(read_deduplicated_ranks(spark, data_dir), path)
    return read_rank_listing(spark, path)


SINK_RANK_TEXT_SQL = SORT_BY_VERTEX_SQL


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved ranks with their display names as CSV and read them back."""
    path = create_scratch_path(spark, "csv")
    write_csv(
        lookups.add_display_name(
            read_deduplicated_ranks(spark, data_dir),
            read_table(spark, data_dir, "vertex_names"),
        ),
        path,
    )
    return read_csv(
        spark, path, "id BIGINT, page_rank DOUBLE, name STRING", multiline=True
    )


# The CSV output does not distinguish empty strings from nulls, so an empty name is read back as null.
SINK_CSV_SQL = f"""
WITH {sql.DEDUPLICATED_RANKS}, {sql.DISPLAY_NAMES}
SELECT id, page_rank, nullif(name, '') AS name FROM kept_rank LEFT JOIN display_name USING (id)"""


def rank_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved ranks to a rank table, upsert the incoming rank file, and read the result back."""
    table = RankTable(spark, create_scratch_path(spark, "rank-table"))
    table.replace(read_table(spark, data_dir, "saved_ranks"))
    table.merge(read_table(spark, data_dir, "rank_lines"))
    return table.read()


RANK_TABLE_UPSERT_SQL = f"""
WITH {sql.DEDUPLICATED_RANKS}, {sql.RANK_TEXT}
SELECT id, coalesce(score, page_rank) AS page_rank, if(score IS NULL, 'stored', 'delivered') AS origin
FROM kept_rank FULL JOIN (SELECT id, arg_max(score, line_no) AS score FROM text_rank GROUP BY id) USING (id)"""
