"""Common table expressions (CTEs) shared by the DuckDB queries in this package."""

WHITESPACE_CHARS = r"\t-\r\x{1c}-\x{20}\x{85}\p{Z}"


def strip_columns(*columns: str) -> str:
    return ", ".join(
        f"regexp_replace({name}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g') AS {name}"
        for name in columns
    )


def catalog(source: str = "", target: str = "") -> str:
    """Build the CTEs ``<target>movie``, ..., ``<target>document`` from the tables ``<source>movies``, etc."""
    return f"""
{target}movie_record AS (
    SELECT line_no, {strip_columns("mid", "name", "year", "rank")} FROM {source}movies
    WHERE mid IS NOT NULL AND name IS NOT NULL AND year IS NOT NULL),
{target}person_record AS (
    SELECT line_no, {strip_columns("pid", "fname", "lname", "gender")} FROM {source}persons WHERE COLUMNS(*) IS NOT NULL),
{target}director_record AS (
    SELECT line_no, {strip_columns("did", "fname", "lname")} FROM {source}directors WHERE COLUMNS(*) IS NOT NULL),
{target}cast_record AS (
    SELECT line_no, {strip_columns("pid", "mid", "role")} FROM {source}cast_links WHERE COLUMNS(*) IS NOT NULL),
{target}directing_record AS (
    SELECT line_no, {strip_columns("did", "mid")} FROM {source}director_links WHERE COLUMNS(*) IS NOT NULL),
{target}movie AS (FROM {target}movie_record QUALIFY line_no = max(line_no) OVER (PARTITION BY mid)),
{target}person AS (FROM {target}person_record QUALIFY line_no = max(line_no) OVER (PARTITION BY pid)),
{target}director AS (FROM {target}director_record QUALIFY line_no = max(line_no) OVER (PARTITION BY did)),
{target}acting AS (
    SELECT c.*, fname, lname, gender
    FROM {target}cast_record c JOIN {target}person USING (pid) JOIN {target}movie USING (mid)),
{target}directing AS (
    SELECT d.*, fname, lname
    FROM {target}directing_record d JOIN {target}director USING (did) JOIN {target}movie USING (mid)),
{target}cast_array AS (
    SELECT mid, list(struct_pack(pid, fname, lname, gender, role) ORDER BY line_no) AS "cast"
    FROM {target}acting GROUP BY mid),
{target}directors_array AS (
    SELECT mid, list(struct_pack(did, fname, lname) ORDER BY line_no) AS directors FROM {target}directing GROUP BY mid),
{target}document AS (
    SELECT mid AS _id, name, year, rank, coalesce("cast", []) AS "cast", coalesce(directors, []) AS directors
    FROM {target}movie LEFT JOIN {target}cast_array USING (mid) LEFT JOIN {target}directors_array USING (mid))"""


INCOMING_TABLES = """
record AS (
    SELECT line_no, file_name, CASE WHEN line = '' THEN [] ELSE [
        CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] END AS fields
    FROM catalog_lines),
new_movies(line_no, mid, name, year, rank) AS (
    SELECT line_no, fields[1], fields[2], fields[3], fields[4] FROM record WHERE file_name = 'movies'),
new_persons(line_no, pid, fname, lname, gender) AS (
    SELECT line_no, fields[1], fields[2], fields[3], fields[4] FROM record WHERE file_name = 'persons'),
new_directors(line_no, did, fname, lname) AS (
    SELECT line_no, fields[1], fields[2], fields[3] FROM record WHERE file_name = 'directors'),
new_cast_links(line_no, pid, mid, role) AS (
    SELECT line_no, fields[1], fields[2], fields[3] FROM record WHERE file_name = 'cast_links'),
new_director_links(line_no, did, mid) AS (
    SELECT line_no, fields[1], fields[2] FROM record WHERE file_name = 'director_links')"""

APPENDED_TABLES = ", ".join(
    f"""all_{table} AS (
    SELECT * REPLACE ([0, line_no] AS line_no) FROM {table}
    UNION ALL SELECT * REPLACE ([1, line_no] AS line_no) FROM new_{table})"""
    for table in ("movies", "persons", "directors", "cast_links", "director_links")
)

STORED_CATALOG = f"""{catalog()},
typed_movie AS (
    SELECT mid, name,
           CASE WHEN regexp_full_match(year, '[0-9]{{4}}') THEN TRY_CAST(year AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(rank, '[0-9]{{1,2}}([.][0-9]+)?') THEN TRY_CAST(rank AS DOUBLE) END AS rating
    FROM movie)"""

INCOMING_CATALOG = f"{INCOMING_TABLES}, {catalog('new_')}"

DIRECTOR_NAMES = "coalesce(array_to_string([d.fname || ' ' || d.lname FOR d IN directors], ', '), '')"

MOVIE_SUMMARY = f'SELECT _id, name, year, rank, {DIRECTOR_NAMES} AS directors, len("cast") AS cast_count FROM document'

DOCUMENT_AUDIT = """
SELECT count(*) AS documents,
       count(*) FILTER ("cast" IS NULL OR directors IS NULL) AS null_arrays,
       count(*) FILTER (len("cast") = 0) AS without_cast,
       count(*) FILTER (len(directors) = 0) AS without_directors,
       coalesce(sum(len("cast")), 0)::BIGINT AS cast_elements,
       coalesce(sum(len(directors)), 0)::BIGINT AS director_elements,
       documents > 0 AND cast_elements > 0 AND null_arrays = 0 AS passed
FROM document"""

_TOKENS = f"regexp_extract_all(line, '[^{WHITESPACE_CHARS}]+') AS tokens"
_INT32_ID = "CASE WHEN regexp_full_match(tokens[1], '[+-]?[0-9]+') THEN TRY_CAST(tokens[1] AS INTEGER) END AS id"

EDGE_TEXT = f"""
edge_line AS (SELECT *, {_TOKENS} FROM edge_lines),
text_edge AS (SELECT line_no, tokens[1] AS src, tokens[2] AS dst FROM edge_line WHERE len(tokens) = 2),
numeric_edge AS (
    SELECT TRY_CAST(src AS BIGINT) AS src, TRY_CAST(dst AS BIGINT) AS dst FROM text_edge
    WHERE regexp_full_match(src, '[0-9]{{1,18}}') AND regexp_full_match(dst, '[0-9]{{1,18}}'))"""

RANK_TEXT = f"""
rank_line AS (
    SELECT *, {_INT32_ID},
           CASE WHEN regexp_full_match(tokens[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(tokens[2] AS DOUBLE)) THEN TRY_CAST(tokens[2] AS DOUBLE) END AS score
    FROM (SELECT *, {_TOKENS} FROM rank_lines)),
text_rank AS (
    SELECT line_no, id, score, coalesce(TRY_CAST(score AS FLOAT), sign(score) * 'inf'::FLOAT) AS page_rank
    FROM rank_line WHERE id IS NOT NULL AND score IS NOT NULL)"""

NAME_TEXT = f"""
name_line AS (SELECT *, {_INT32_ID} FROM (SELECT *, {_TOKENS} FROM name_lines)),
text_name AS (SELECT line_no, id, tokens[2] AS name FROM name_line WHERE id IS NOT NULL AND len(tokens) > 1)"""

DEDUPLICATED_RANKS = """
kept_rank AS (
    SELECT id, max(page_rank) AS page_rank FROM saved_ranks WHERE id IS NOT NULL AND isfinite(page_rank) GROUP BY id)"""

DISPLAY_NAMES = (
    "display_name AS (SELECT id, min(name) AS name FROM vertex_names GROUP BY id)"
)


def graph(source: str) -> str:
    """Build the CTEs ``edge``, ``vertex`` (with degrees) and ``size`` (with the vertex count as ``n``)."""
    return f"""
edge AS (FROM {source} WHERE src IS NOT NULL AND dst IS NOT NULL),
vertex AS (
    SELECT id, count(*) FILTER (outgoing) AS out_degree, count(*) FILTER (NOT outgoing) AS in_degree
    FROM (SELECT src AS id, true AS outgoing FROM edge UNION ALL SELECT dst, false FROM edge) GROUP BY id),
size AS (SELECT count(*) AS n FROM vertex)"""


STORED_GRAPH = graph("edges")
CRAWLED_GRAPH = f"{EDGE_TEXT}, {graph('text_edge')}"


def walk(
    cte_name: str = "walk",
    start: str = "SELECT id, 1 AS rank, 1 AS home FROM vertex",
    iterations: int = 10,
    weights: tuple[float, float, float] = (0.05, 0.85, 0.10),
) -> str:
    """Build the PageRank CTEs.

    ``<cte_name>`` holds each vertex's rank after every ``step``. ``<cte_name>_result`` holds the final ranks,
    normalized by the vertex count.
    """
    stay, follow, teleport = weights
    return f"""
{cte_name}(step, id, out_degree, home, previous, rank) AS (
    SELECT 0, id, out_degree, home::DOUBLE, NULL::DOUBLE, rank::DOUBLE FROM ({start}) JOIN vertex USING (id)
    UNION ALL
    SELECT step + 1, id, out_degree, home, rank,
           {teleport} * home + {stay} * rank + {follow} * (
               coalesce(inflow, 0)
               + (sum(if(out_degree = 0, rank, 0)) OVER () - if(out_degree = 0, rank, 0))
                 / greatest(count(*) OVER () - 1, 1))
    FROM {cte_name} LEFT JOIN (
        SELECT dst AS id, sum(rank / out_degree) AS inflow FROM edge JOIN {cte_name} ON src = id GROUP BY dst) USING (id)
    WHERE step < {iterations}),
{cte_name}_result AS (SELECT id, rank / (FROM size) AS page_rank FROM {cte_name} WHERE step = {iterations})"""


def build_rank_audit_sql(ranks_table: str, unusable_rows_sql: str) -> str:
    """Build a query that audits ``ranks_table`` (one row per id) against ``vertex``."""
    return f"""
SELECT ({unusable_rows_sql})::BIGINT AS unusable_rows,
       (SELECT count(*) FROM vertex ANTI JOIN {ranks_table} USING (id)) AS missing_ids,
       (SELECT count(*) FROM {ranks_table} ANTI JOIN vertex USING (id)) AS unknown_ids,
       coalesce(sum(page_rank), 0) AS rank_sum,
       NOT EXISTS (FROM vertex v FULL JOIN {ranks_table} r USING (id) WHERE v.id IS NULL OR r.id IS NULL) AS ids_match,
       abs(rank_sum - 1) < 0.01 AS sums_to_one,
       count(*) FILTER (page_rank <= 0) = 0 AS all_positive,
       count(*) FILTER (page_rank <= 0 OR page_rank >= 1) = 0 AS in_range,
       count(*) FILTER (abs(page_rank - of_first_id) >= 0.0001) > 0 AS differentiated
FROM (SELECT *, first(page_rank) OVER (ORDER BY id::VARCHAR) AS of_first_id FROM {ranks_table})"""
