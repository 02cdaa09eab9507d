"""Listings, data quality reports and collaboration networks built from the stored catalog tables."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.catalog_exports import store_costar_graph, store_typed_movies
from reelrank.jobs.validation import validate_catalog
from reelrank.operators.catalog import history, network, quality, reports
from reelrank.operators.catalog.similarity import similar_casts
from reelrank.plans.workspace import create_scratch_path
from reelrank.queries import shared_sql as sql
from reelrank.sources.catalog_files import read_catalog_tables


def movie_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie with its year, rating, director names and cast size."""
    return reports.movie_summaries(read_catalog_tables(spark, data_dir))


MOVIE_SUMMARIES_SQL = f"WITH {sql.STORED_CATALOG} {sql.MOVIE_SUMMARY}"


def movie_credits_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all acting and directing credits as one flat table, preserving credit order."""
    return reports.credits_table(read_catalog_tables(spark, data_dir))


MOVIE_CREDITS_TABLE_SQL = f"""
WITH {sql.STORED_CATALOG},
credit AS (
    SELECT 'cast' AS kind, pid AS person_id, * FROM acting
    UNION ALL BY NAME SELECT 'director' AS kind, did AS person_id, * FROM directing)
SELECT mid, kind, (row_number() OVER (PARTITION BY mid, kind ORDER BY credit.line_no))::INTEGER AS position,
       name, person_id, fname, lname, gender, role
FROM credit JOIN movie USING (mid)"""


def director_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each director's movie count, active years, mean rating and top-rated movie."""
    return reports.director_careers(read_catalog_tables(spark, data_dir))


DIRECTOR_CAREERS_SQL = f"""
WITH {sql.STORED_CATALOG}
SELECT did, fname, lname, count(mid) AS movie_count, count(rating) AS rated_count,
       min(year) AS first_year, max(year) AS last_year, avg(rating) AS mean_rating,
       first(mid ORDER BY rating DESC, mid) FILTER (rating IS NOT NULL) AS best_mid
FROM director LEFT JOIN (SELECT DISTINCT did, mid FROM directing) USING (did) LEFT JOIN typed_movie USING (mid)
GROUP BY did, fname, lname"""


def movie_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movies, ratings, credits and performers by year, by decade and overall."""
    return reports.year_rollup(read_catalog_tables(spark, data_dir))


MOVIE_YEAR_ROLLUP_SQL = f"""
WITH {sql.STORED_CATALOG},
placed AS (
    SELECT mid, rating, unnest(['year', 'decade', 'all']) AS level,
           coalesce(unnest([printf('%04d', year), printf('%03d0', year // 10), 'all']), 'unknown') AS period
    FROM typed_movie),
of_movies AS (SELECT level, period, count(*) AS movie_count, avg(rating) AS mean_rating FROM placed GROUP BY ALL),
of_casts AS (
    SELECT level, period, count(pid) AS credits, count(DISTINCT pid) AS performers
    FROM placed LEFT JOIN acting USING (mid) GROUP BY ALL)
SELECT * FROM of_movies JOIN of_casts USING (level, period)"""


def top_rated_movies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated movies of each year, with their directors."""
    return reports.top_rated_per_year(read_catalog_tables(spark, data_dir))


TOP_RATED_MOVIES_PER_YEAR_SQL = f"""
WITH {sql.STORED_CATALOG}
SELECT m.year, (row_number() OVER (PARTITION BY m.year ORDER BY rating DESC, mid))::INTEGER AS position,
       mid, m.name, rating, {sql.DIRECTOR_NAMES} AS directors
FROM typed_movie m JOIN document ON mid = _id
WHERE m.year IS NOT NULL AND rating IS NOT NULL
QUALIFY position <= 10"""


def catalog_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that a load drops, and return each with its rejection reason."""
    validation = validate_catalog(
        read_catalog_tables(spark, data_dir), create_scratch_path(spark, "quarantine")
    )
    return validation.quarantined.select("table_name", "line_no", "reason")


CATALOG_DROPPED_ROWS_SQL = f"""
WITH {sql.STORED_CATALOG}
SELECT 'movies' AS table_name, line_no, if(r.line_no IS NULL, 'short', 'replaced') AS reason
FROM movies ANTI JOIN movie USING (line_no) LEFT JOIN movie_record r USING (line_no)
UNION ALL
SELECT 'persons', line_no, if(r.line_no IS NULL, 'short', 'replaced')
FROM persons ANTI JOIN person USING (line_no) LEFT JOIN person_record r USING (line_no)
UNION ALL
SELECT 'directors', line_no, if(r.line_no IS NULL, 'short', 'replaced')
FROM directors ANTI JOIN director USING (line_no) LEFT JOIN director_record r USING (line_no)
UNION ALL
SELECT 'cast_links', line_no,
       CASE WHEN r.line_no IS NULL THEN 'short' WHEN r.mid IN (SELECT mid FROM movie) THEN 'unknown_person'
            WHEN r.pid IN (SELECT pid FROM person) THEN 'unknown_movie' ELSE 'unknown_both' END
FROM cast_links ANTI JOIN acting USING (line_no) LEFT JOIN cast_record r USING (line_no)
UNION ALL
SELECT 'director_links', line_no,
       CASE WHEN r.line_no IS NULL THEN 'short' WHEN r.mid IN (SELECT mid FROM movie) THEN 'unknown_director'
            WHEN r.did IN (SELECT did FROM director) THEN 'unknown_movie' ELSE 'unknown_both' END
FROM director_links ANTI JOIN directing USING (line_no) LEFT JOIN directing_record r USING (line_no)"""


def movie_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of each movie, with the line number range in which each was valid."""
    return history.movie_versions(read_catalog_tables(spark, data_dir))


MOVIE_VERSION_HISTORY_SQL = f"""
WITH {sql.STORED_CATALOG},
opening AS (
    FROM movie_record
    QUALIFY [name, year, rank] IS DISTINCT FROM lag([name, year, rank]) OVER (PARTITION BY mid ORDER BY line_no))
SELECT mid, (row_number() OVER in_order)::INTEGER AS version, name, year, rank,
       line_no AS from_line, lead(line_no) OVER in_order AS to_line
FROM opening WINDOW in_order AS (PARTITION BY mid ORDER BY line_no)"""


def ambiguous_movie_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by multiple movies."""
    return quality.ambiguous_names(read_catalog_tables(spark, data_dir))


AMBIGUOUS_MOVIE_NAMES_SQL = f"""
WITH {sql.STORED_CATALOG}
SELECT name, count(*) AS movie_count, list(mid ORDER BY mid) AS mids FROM movie GROUP BY name HAVING count(*) > 1"""


def repeated_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people credited more than once in the same movie."""
    return quality.repeated_credits(read_catalog_tables(spark, data_dir))


REPEATED_CREDITS_SQL = f"""
WITH {sql.STORED_CATALOG}
SELECT mid, pid, count(*) AS credits, count(DISTINCT role) AS distinct_roles, min(line_no) AS first_line
FROM acting GROUP BY mid, pid HAVING count(*) > 1"""


def actor_director_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find performer-director pairs who worked together on more than one movie."""
    return network.collaborations(read_catalog_tables(spark, data_dir))


ACTOR_DIRECTOR_COLLABORATIONS_SQL = f"""
WITH {sql.STORED_CATALOG}
SELECT did, pid, count(*) AS joint_movies, avg(rating) AS mean_rating
FROM (SELECT DISTINCT did, mid FROM directing)
JOIN (SELECT DISTINCT pid, mid FROM acting) USING (mid) JOIN typed_movie USING (mid)
GROUP BY did, pid HAVING count(*) > 1"""


def costar_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weighted co-star graph and read it back."""
    return store_costar_graph(
        read_catalog_tables(spark, data_dir), create_scratch_path(spark, "costars")
    )


COSTAR_EDGES_SQL = f"""
WITH {sql.STORED_CATALOG}, member AS (SELECT DISTINCT mid, pid FROM acting)
SELECT a.pid AS pid_a, b.pid AS pid_b, count(*) AS shared_movies
FROM member a JOIN member b ON a.mid = b.mid AND a.pid < b.pid GROUP BY ALL"""


def costar_separation(
    spark: SparkSession, data_dir: str, start: str | None = None
) -> DataFrame:
    """Compute each person's degrees of separation from ``start``, which defaults to the most credited performer."""
    return network.separation(read_catalog_tables(spark, data_dir), start)


COSTAR_SEPARATION_SQL = f"""
WITH RECURSIVE {sql.STORED_CATALOG},
member AS (SELECT DISTINCT mid, pid FROM acting),
reached(pid, separation) USING KEY (pid) AS (
    (SELECT pid, 0 FROM acting GROUP BY pid ORDER BY count(*) DESC, pid LIMIT 1)
    UNION ALL
    SELECT DISTINCT pid, separation + 1
    FROM (SELECT DISTINCT mid, separation FROM reached JOIN member USING (pid)) JOIN member USING (mid)
    WHERE pid NOT IN (SELECT pid FROM recurring.reached))
SELECT pid, separation FROM person LEFT JOIN reached USING (pid)"""


def credit_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each movie, performer and director in the credit graph."""
    return network.credit_ranks(read_catalog_tables(spark, data_dir))


CREDIT_GRAPH_PAGERANK_SQL = f"""
WITH RECURSIVE {sql.STORED_CATALOG},
credit AS (
    SELECT 'person' || pid AS src, 'movie' || mid AS dst FROM acting
    UNION ALL SELECT 'director' || did, 'movie' || mid FROM directing),
{sql.graph("(FROM credit UNION ALL SELECT dst, src FROM credit)")}, {sql.walk()},
entity AS (
    SELECT 'movie' AS kind, mid AS id, name FROM movie
    UNION ALL SELECT 'person', pid, fname || ' ' || lname FROM person
    UNION ALL SELECT 'director', did, fname || ' ' || lname FROM director)
SELECT entity.*, page_rank FROM entity JOIN walk_result ON walk_result.id = kind || entity.id"""


def similar_movies_by_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of movies whose casts have a Jaccard similarity of at least 0.5."""
    return similar_casts(read_catalog_tables(spark, data_dir))


SIMILAR_MOVIES_BY_CAST_SQL = f"""
WITH {sql.STORED_CATALOG},
member AS (
    SELECT *, count(*) OVER (PARTITION BY mid) AS size FROM (SELECT DISTINCT mid, pid FROM acting) QUALIFY size >= 3)
SELECT a.mid AS mid_a, b.mid AS mid_b, count(*) AS shared_persons, count(*) / (a.size + b.size - count(*)) AS similarity
FROM member a JOIN member b ON a.pid = b.pid AND a.mid < b.mid
GROUP BY a.mid, b.mid, a.size, b.size HAVING similarity >= 0.5"""


def typed_movie_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movies with numeric years and ratings, repairing titles that were split on a comma."""
    paths = create_scratch_path(spark, "typed-movies"), create_scratch_path(
        spark, "review"
    )
    return store_typed_movies(read_catalog_tables(spark, data_dir), *paths)


TYPED_MOVIE_TABLE_SQL = f"""
WITH {sql.STORED_CATALOG},
judged AS (
    SELECT *, (regexp_full_match(rank, '[0-9]{{4}}') AND NOT regexp_full_match(year, '([0-9]{{4}})?')) IS TRUE AS moved
    FROM movie),
mended AS (
    SELECT mid, moved, if(moved, name || ', ' || year, name) AS name, if(moved, rank, year) AS y,
           if(moved, NULL, rank) AS r
    FROM judged)
SELECT mid, name, if(regexp_full_match(y, '[0-9]{{4}}'), TRY_CAST(y AS INTEGER), NULL) AS year,
       if(regexp_full_match(r, '[0-9]{{1,2}}([.][0-9]+)?'), TRY_CAST(r AS DOUBLE), NULL) AS rating,
       [problem FOR problem IN [
           if(moved, 'shifted', NULL),
           if(year IS NULL AND y != '', 'bad_year', NULL),
           if(rating IS NULL AND r != '', 'bad_rating', NULL)
       ] IF problem IS NOT NULL] AS problems
FROM mended"""
