"""Queries that build, write, search and update the movie collection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.catalog_exports import export_documents_as_json, store_filmographies
from reelrank.jobs.collection import (
    MovieCollection,
    load_collection,
    look_up_movie,
    require_movies,
)
from reelrank.jobs.search import MovieIndex
from reelrank.operators.catalog import documents
from reelrank.operators.catalog.history import document_changes
from reelrank.operators.catalog.model import ACTING, Catalog
from reelrank.plans.workspace import create_scratch_path
from reelrank.queries import shared_sql as sql
from reelrank.queries.inputs import stage_catalog_files, read_incoming_catalog
from reelrank.sources.catalog_files import read_catalog_tables

DEFAULT_TITLE = "Velmora Tasquin (2004)"
DEFAULT_FNAME = "Oszelin"
DEFAULT_LNAME = "Drathumbry"
DEFAULT_SEARCHES = ("Velmora Tasquin", "drathumbry 2004", "UNTITLED")


def _store_collection(spark: SparkSession, catalog: Catalog) -> MovieCollection:
    collection = MovieCollection(spark, create_scratch_path(spark, "collection"))
    collection.replace(catalog)
    return collection


def movie_collection_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five incoming catalog files into a collection and read its documents back."""
    folder, file_format = stage_catalog_files(spark, data_dir)
    path = create_scratch_path(spark, "collection")
    load_collection(spark, folder, path, file_format)
    return MovieCollection(spark, path).documents()


MOVIE_COLLECTION_LOAD_SQL = f"WITH {sql.INCOMING_CATALOG} SELECT * FROM document"


def movie_lookup_by_name(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_TITLE
) -> DataFrame:
    """Write the incoming catalog to a collection and look up a movie summary by name."""
    return look_up_movie(
        spark,
        _store_collection(spark, read_incoming_catalog(spark, data_dir)).path,
        name,
    )


MOVIE_LOOKUP_BY_NAME_SQL = f"WITH {sql.INCOMING_CATALOG} {sql.MOVIE_SUMMARY} WHERE name = '{DEFAULT_TITLE}' ORDER BY _id LIMIT 1"


def sink_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a collection from the stored catalog and read it back. Fail if the catalog has no movies."""
    catalog = read_catalog_tables(spark, data_dir)
    require_movies(catalog)
    return _store_collection(spark, catalog).documents()


SINK_DOCUMENTS_SQL = f"WITH {sql.STORED_CATALOG} SELECT * FROM document"


def layout_by_name(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_TITLE
) -> DataFrame:
    """Write the stored catalog to a collection and fetch one full document using its name-based layout."""
    return _store_collection(spark, read_catalog_tables(spark, data_dir)).find(name)


LAYOUT_BY_NAME_SQL = (
    f"{SINK_DOCUMENTS_SQL} WHERE name = '{DEFAULT_TITLE}' ORDER BY _id LIMIT 1"
)


def movie_collection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored catalog to a collection, then read back and audit the documents."""
    return documents.audit_documents(
        _store_collection(spark, read_catalog_tables(spark, data_dir)).documents()
    )


MOVIE_COLLECTION_AUDIT_SQL = f"WITH {sql.STORED_CATALOG} {sql.DOCUMENT_AUDIT}"


def movie_documents_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents as JSON Lines and read them back."""
    return export_documents_as_json(
        read_catalog_tables(spark, data_dir), create_scratch_path(spark, "json")
    )


MOVIE_DOCUMENTS_JSON_EXPORT_SQL = SINK_DOCUMENTS_SQL


def movie_bulk_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every incoming title in the stored movies table."""
    stored_movies = (
        read_catalog_tables(spark, data_dir)
        .entities("movies")
        .withColumnRenamed("mid", "_id")
    )
    requests = (
        read_incoming_catalog(spark, data_dir)
        .records("movies")
        .select("line_no", "name")
    )
    return documents.find_all_by_name(stored_movies, requests)


MOVIE_BULK_LOOKUP_SQL = f"""
WITH {sql.STORED_CATALOG}, {sql.INCOMING_TABLES},
request AS (SELECT line_no, {sql.strip_columns("name")} FROM new_movies WHERE year IS NOT NULL),
answer AS (
    SELECT name, count(*) OVER (PARTITION BY name) AS matches, mid, year, rank FROM movie
    QUALIFY mid = min(mid) OVER (PARTITION BY name))
SELECT line_no, name, coalesce(matches, 0) AS matches, mid AS _id, year, rank
FROM request LEFT JOIN answer USING (name)"""


def movies_by_cast_member(
    spark: SparkSession,
    data_dir: str,
    fname: str = DEFAULT_FNAME,
    lname: str = DEFAULT_LNAME,
) -> DataFrame:
    """Write movies and their casts to a collection, then search the nested cast arrays by person name."""
    collection = _store_collection(
        spark, read_catalog_tables(spark, data_dir, ("movies", "persons", "cast_links"))
    )
    return documents.find_by_cast_member(collection.documents(), fname, lname)


MOVIES_BY_CAST_MEMBER_SQL = f"""
WITH {sql.STORED_CATALOG}
SELECT _id, name, year,
       [c.role FOR c IN "cast" IF c.fname = '{DEFAULT_FNAME}' AND c.lname = '{DEFAULT_LNAME}'] AS roles,
       len("cast") AS cast_count
FROM document WHERE len(roles) > 0"""


def movie_collection_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored catalog into a collection, upsert the incoming catalog, and read the result back."""
    collection = MovieCollection(spark, create_scratch_path(spark, "collection"))
    collection.load(read_catalog_tables(spark, data_dir))
    collection.merge(read_incoming_catalog(spark, data_dir), "delivery")
    return collection.documents()


MOVIE_COLLECTION_UPSERT_SQL = f"WITH {sql.INCOMING_TABLES}, {sql.APPENDED_TABLES}, {sql.catalog('all_')} SELECT * FROM document"


def movie_collection_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the collection, delete untitled movies and persons with the default name, and read the result back."""
    catalog = read_catalog_tables(spark, data_dir)
    collection = MovieCollection(spark, create_scratch_path(spark, "collection"))
    collection.load(catalog)
    untitled_movies = catalog.entities("movies").filter("startswith(name, 'Untitled')")
    matching_persons = catalog.entities("persons").filter(
        f"fname = '{DEFAULT_FNAME}' AND lname = '{DEFAULT_LNAME}'"
    )
    collection.delete(untitled_movies.select("mid"), matching_persons.select("pid"))
    return collection.documents()


MOVIE_COLLECTION_DELETE_SQL = f"""
WITH {sql.STORED_CATALOG}
SELECT * REPLACE ([c FOR c IN "cast" IF c.fname != '{DEFAULT_FNAME}' OR c.lname != '{DEFAULT_LNAME}'] AS "cast")
FROM document WHERE NOT starts_with(name, 'Untitled')"""


def movie_keyword_search(
    spark: SparkSession, data_dir: str, searches: Sequence[str] = DEFAULT_SEARCHES
) -> DataFrame:
    """Build an inverted index of titles, cast and directors, and return the top 20 movies per search query."""
    index = MovieIndex(spark, create_scratch_path(spark, "index"))
    index.build(read_catalog_tables(spark, data_dir))
    return index.search(searches)


MOVIE_KEYWORD_SEARCH_SQL = rf"""
WITH {sql.STORED_CATALOG},
named(mid, text) AS (
    SELECT mid, name FROM movie
    UNION ALL SELECT mid, fname || ' ' || lname FROM acting UNION ALL SELECT mid, fname || ' ' || lname FROM directing),
word AS (SELECT mid, lower(unnest(regexp_extract_all(text, '[\pL\pM\pN]+'))) AS word FROM named),
counted AS (
    SELECT mid, word, count(*) AS f, sum(count(*)) OVER (PARTITION BY mid) AS l, count(*) OVER (PARTITION BY word) AS d,
           sum(count(*)) OVER () AS total
    FROM word GROUP BY mid, word),
asked AS (
    SELECT DISTINCT search, unnest(string_split(lower(search), ' ')) AS word
    FROM (SELECT unnest({list(DEFAULT_SEARCHES)}) AS search)),
scored AS (
    SELECT search, mid, sum(ln((m + 1) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / (total / m))) AS score
    FROM asked JOIN counted USING (word), (SELECT count(*) AS m FROM movie) GROUP BY search, mid)
SELECT search, (row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, mid))::INTEGER AS position,
       mid, name, score
FROM scored JOIN movie USING (mid) QUALIFY position <= 20"""


def movie_collection_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the documents that the incoming catalog inserts or updates, for syncing downstream copies."""
    return document_changes(
        read_catalog_tables(spark, data_dir), read_incoming_catalog(spark, data_dir)
    )


MOVIE_COLLECTION_CHANGES_SQL = f"""
WITH {sql.INCOMING_TABLES}, {sql.APPENDED_TABLES}, {sql.catalog()}, {sql.catalog("all_", "merged_")}
SELECT n._id, if(o._id IS NULL, 'inserted', 'updated') AS change,
       [field FOR field IN [
           if(o.name IS DISTINCT FROM n.name, 'name', NULL),
           if(o.year IS DISTINCT FROM n.year, 'year', NULL),
           if(o.rank IS DISTINCT FROM n.rank, 'rank', NULL),
           if(o."cast" IS DISTINCT FROM n."cast", 'cast', NULL),
           if(o.directors IS DISTINCT FROM n.directors, 'directors', NULL)
       ] IF field IS NOT NULL AND o._id IS NOT NULL] AS changed_fields
FROM merged_document n LEFT JOIN document o USING (_id)
WHERE o._id IS NULL OR len(changed_fields) > 0"""


def movie_cast_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each cast into overflow documents of up to 100 credits to bound document size."""
    return documents.paginate_credits(read_catalog_tables(spark, data_dir), ACTING)


MOVIE_CAST_PAGES_SQL = f"""
WITH {sql.STORED_CATALOG}
SELECT mid, page, list(struct_pack(pid, fname, lname, gender, role) ORDER BY line_no) AS "cast"
FROM (SELECT *, (row_number() OVER (PARTITION BY mid ORDER BY line_no) + 99) // 100 AS page FROM acting)
GROUP BY mid, page"""


def person_filmographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one document per person with all credits embedded, and read the documents back."""
    return store_filmographies(
        read_catalog_tables(spark, data_dir),
        create_scratch_path(spark, "filmographies"),
    )


PERSON_FILMOGRAPHIES_SQL = f"""
WITH {sql.STORED_CATALOG},
filmography AS (
    SELECT pid, list(struct_pack(mid, name, year, role) ORDER BY acting.line_no) AS credits
    FROM acting JOIN movie USING (mid) GROUP BY pid)
SELECT pid, fname, lname, gender, coalesce(credits, []) AS credits FROM person LEFT JOIN filmography USING (pid)"""
