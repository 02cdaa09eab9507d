"""Queries that run the text-file jobs on the incoming edge, rank and name files."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs import ranking
from reelrank.jobs.validation import PARSERS, validate_text_inputs
from reelrank.operators.ranks.lookups import look_up_rank, top_ranks
from reelrank.plans.workspace import create_scratch_path
from reelrank.queries import shared_sql as sql
from reelrank.queries.inputs import stage_text_files
from reelrank.sources.graph_files import (
    read_edge_list,
    read_names,
    read_rank_listing,
    read_ranks,
)
from reelrank.sources.sinks import read_csv
from reelrank.sources.tables import read_table

VERTEX_OVERVIEW = """
SELECT id, min(name) AS name, count(DISTINCT name) AS name_count, max(page_rank) AS page_rank
FROM (SELECT id, NULL AS name, page_rank FROM pageranks UNION ALL SELECT id, name, NULL FROM names)
GROUP BY id"""


def _create_quarantine_path(spark: SparkSession) -> str:
    return create_scratch_path(spark, "quarantine")


def pagerank_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the incoming edge list and read the sorted text output back with line numbers."""
    output_path = create_scratch_path(spark, "ranks")
    ranking.rank_edge_list(
        spark,
        stage_text_files(spark, data_dir, "edge_lines"),
        output_path,
        _create_quarantine_path(spark),
    )
    return read_rank_listing(spark, output_path)


PAGERANK_TEXT_JOB_SQL = f"""
WITH RECURSIVE {sql.CRAWLED_GRAPH}, {sql.walk()}
SELECT *, row_number() OVER (ORDER BY id) AS position FROM walk_result"""


def named_ranks_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the incoming ranks and names, export the result as CSV, and read it back."""
    ranks_path = stage_text_files(spark, data_dir, "rank_lines")
    names_path = stage_text_files(spark, data_dir, "name_lines")
    return ranking.export_named_ranks(
        spark,
        ranks_path,
        names_path,
        create_scratch_path(spark, "csv"),
        _create_quarantine_path(spark),
    )


NAMED_RANKS_CSV_EXPORT_SQL = f"""
WITH {sql.RANK_TEXT}, {sql.NAME_TEXT} SELECT id, name, page_rank FROM text_rank JOIN text_name USING (id)"""


def edge_list_to_named_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the incoming edge list, write the ranks as text, export them with names as CSV, and read the CSV back."""
    edges_path = stage_text_files(spark, data_dir, "edge_lines")
    names_path = stage_text_files(spark, data_dir, "name_lines")
    ranks_path = create_scratch_path(spark, "ranks")
    output_path = create_scratch_path(spark, "csv")
    return ranking.rank_and_export(
        spark,
        edges_path,
        names_path,
        ranks_path,
        output_path,
        _create_quarantine_path(spark),
    )


EDGE_LIST_TO_NAMED_RANKS_SQL = f"""
WITH RECURSIVE {sql.CRAWLED_GRAPH}, {sql.walk()}, {sql.NAME_TEXT}
SELECT n.id, name, page_rank::FLOAT AS page_rank
FROM walk_result r JOIN text_name n ON n.id = TRY_CAST(r.id AS INTEGER)
WHERE regexp_full_match(r.id, '[+-]?[0-9]+')"""


def rank_of_vertex(spark: SparkSession, data_dir: str, vertex_id: int = 2) -> DataFrame:
    """Return the rank from every row of the incoming rank file that matches ``vertex_id``."""
    return look_up_rank(
        ranking.register_ranks_view(
            spark,
            stage_text_files(spark, data_dir, "rank_lines"),
            _create_quarantine_path(spark),
        ),
        vertex_id,
    )


RANK_OF_VERTEX_SQL = (
    f"WITH {sql.RANK_TEXT} SELECT page_rank FROM text_rank WHERE id = 2"
)


def top_ranked_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row with the highest rank in the incoming rank file."""
    return top_ranks(
        ranking.register_ranks_view(
            spark,
            stage_text_files(spark, data_dir, "rank_lines"),
            _create_quarantine_path(spark),
        )
    )


TOP_RANKED_VERTEX_SQL = f"WITH {sql.RANK_TEXT} SELECT id, page_rank FROM text_rank ORDER BY page_rank DESC, id LIMIT 1"


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ranks and names as SQL views, then query the vertex count and total rank per name."""
    ranking.register_ranks_view(
        spark,
        stage_text_files(spark, data_dir, "rank_lines"),
        _create_quarantine_path(spark),
    )
    ranking.register_names_view(
        spark,
        stage_text_files(spark, data_dir, "name_lines"),
        _create_quarantine_path(spark),
    )
    return spark.sql("""
        SELECT name, count(*) AS vertices, sum(page_rank) AS rank_sum
        FROM (SELECT id, max(page_rank) AS page_rank FROM pageranks GROUP BY id)
        JOIN (SELECT id, min(name) AS name FROM names GROUP BY id) USING (id)
        GROUP BY name
        """)


SQL_VIEWS_SQL = f"""
WITH {sql.RANK_TEXT}, {sql.NAME_TEXT}
SELECT name, count(*) AS vertices, sum(page_rank) AS rank_sum
FROM (SELECT DISTINCT ON (id) id, page_rank FROM text_rank ORDER BY page_rank DESC)
JOIN (SELECT DISTINCT ON (id) id, name FROM text_name ORDER BY name) USING (id)
GROUP BY name"""


def sql_result_csv_export(
    spark: SparkSession, data_dir: str, statement: str = VERTEX_OVERVIEW
) -> DataFrame:
    """Run a SQL statement on the incoming ranks and names, export the full result as CSV, and read it back."""
    ranks_path = stage_text_files(spark, data_dir, "rank_lines")
    names_path = stage_text_files(spark, data_dir, "name_lines")
    output_path = create_scratch_path(spark, "csv")
    schema = ranking.export_statement(
        spark,
        ranks_path,
        names_path,
        output_path,
        statement,
        _create_quarantine_path(spark),
    )
    return read_csv(spark, output_path, schema)


SQL_RESULT_CSV_EXPORT_SQL = f"""
WITH {sql.RANK_TEXT}, {sql.NAME_TEXT}
SELECT id, name, coalesce(name_count, 0) AS name_count, page_rank
FROM (SELECT id, max(page_rank) AS page_rank FROM text_rank GROUP BY id)
FULL JOIN (SELECT id, min(name) AS name, count(DISTINCT name) AS name_count FROM text_name GROUP BY id) USING (id)"""


def scan_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edges from the incoming edge file."""
    return read_edge_list(
        spark,
        stage_text_files(spark, data_dir, "edge_lines"),
        _create_quarantine_path(spark),
    )


SCAN_EDGE_LIST_SQL = f"WITH {sql.EDGE_TEXT} SELECT src, dst FROM text_edge"


def scan_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the incoming rank file into typed rows."""
    return read_ranks(
        spark,
        stage_text_files(spark, data_dir, "rank_lines"),
        _create_quarantine_path(spark),
    )


SCAN_RANKS_SQL = f"WITH {sql.RANK_TEXT} SELECT id, page_rank FROM text_rank"


def scan_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the incoming names file into typed rows."""
    return read_names(
        spark,
        stage_text_files(spark, data_dir, "name_lines"),
        _create_quarantine_path(spark),
    )


SCAN_NAMES_SQL = f"WITH {sql.NAME_TEXT} SELECT id, name FROM text_name"


def text_inputs_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every incoming line that would fail a job in strict mode."""
    inputs = {table: read_table(spark, data_dir, table) for table in PARSERS}
    return validate_text_inputs(_create_quarantine_path(spark), **inputs).quarantined


TEXT_INPUTS_VALIDATION_SQL = f"""
WITH {sql.EDGE_TEXT}, {sql.RANK_TEXT}, {sql.NAME_TEXT},
checked AS (
    SELECT 'edge_lines' AS table_name, line_no, line, tokens, if(len(tokens) > 2, 'too_many', NULL) AS fault
    FROM edge_line
    UNION ALL
    SELECT 'rank_lines', line_no, line, tokens, if(id IS NULL, 'bad_id', if(score IS NULL, 'bad_rank', NULL))
    FROM rank_line
    UNION ALL
    SELECT 'name_lines', line_no, line, tokens, if(id IS NULL, 'bad_id', NULL) FROM name_line)
SELECT table_name, line_no, line, CASE len(tokens) WHEN 0 THEN 'blank' WHEN 1 THEN 'too_few' ELSE fault END AS reason
FROM checked WHERE reason IS NOT NULL"""
