"""Queries exposing each intermediate stage from raw catalog records to documents, for debugging a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.catalog import documents, reports
from reelrank.operators.catalog.model import (
    ACTING,
    DIRECTING,
    FIELDS,
    RELATIONS,
    is_complete,
)
from reelrank.operators.relational import union_by_name
from reelrank.queries import shared_sql as sql
from reelrank.queries.collection import DEFAULT_TITLE
from reelrank.queries.inputs import stage_catalog_files, read_incoming_catalog
from reelrank.sources.catalog_files import (
    read_catalog_folder,
    read_catalog_tables,
    scan_records,
)


def catalog_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record in the incoming files with all its fields and a per-file record number."""
    folder, file_format = stage_catalog_files(spark, data_dir)
    return scan_records(spark, folder, ["file_name"], line_end=file_format.line_end)


CATALOG_RECORDS_SCAN_SQL = f"""
WITH {sql.INCOMING_TABLES}
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS record_no,
       len(fields)::INTEGER AS field_count, fields
FROM record"""


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming movies file into named, untrimmed columns. Missing fields are null; empty fields are ''."""
    return (
        read_catalog_folder(spark, *stage_catalog_files(spark, data_dir))
        .raw("movies")
        .drop("line_no")
    )


SCAN_DELIMITED_SQL = (
    f"WITH {sql.INCOMING_TABLES} SELECT mid, name, year, rank FROM new_movies"
)


def filter_min_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table name and line number of each incoming record that has all required fields."""
    catalog = read_incoming_catalog(spark, data_dir)
    return union_by_name(
        catalog.raw(table)
        .filter(is_complete(table))
        .select(F.lit(table).alias("table_name"), "line_no")
        for table in FIELDS
    )


FILTER_MIN_FIELDS_SQL = f"""
WITH {sql.INCOMING_TABLES},
required(file_name, fields_needed) AS (
    VALUES ('movies', 3), ('persons', 4), ('directors', 3), ('cast_links', 3), ('director_links', 2))
SELECT file_name AS table_name, line_no
FROM record JOIN required USING (file_name) WHERE len(fields) >= fields_needed"""


def project_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete movie records with trimmed fields."""
    return read_catalog_tables(spark, data_dir).records("movies")


PROJECT_MOVIES_SQL = f"WITH {sql.STORED_CATALOG} SELECT * FROM movie_record"


def project_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete person records with trimmed fields."""
    return read_catalog_tables(spark, data_dir).records("persons")


PROJECT_PERSONS_SQL = f"WITH {sql.STORED_CATALOG} SELECT * FROM person_record"


def project_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete director records with trimmed fields."""
    return read_catalog_tables(spark, data_dir).records("directors")


PROJECT_DIRECTORS_SQL = f"WITH {sql.STORED_CATALOG} SELECT * FROM director_record"


def project_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete cast and director links with trimmed fields. Each row has either a ``pid`` or a ``did``."""
    catalog = read_catalog_tables(spark, data_dir)
    return union_by_name(catalog.records(relation.links) for relation in RELATIONS)


PROJECT_LINKS_SQL = f"WITH {sql.STORED_CATALOG} SELECT * FROM cast_record UNION ALL BY NAME FROM directing_record"


def dedup_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate movies by id, keeping the last record."""
    return (
        read_catalog_tables(spark, data_dir)
        .entities("movies")
        .select("line_no", *FIELDS["movies"])
    )


DEDUP_LAST_WINS_SQL = f"WITH {sql.STORED_CATALOG} SELECT * FROM movie"


def valid_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cast and director links whose foreign keys both reference existing records."""
    catalog = read_catalog_tables(spark, data_dir)
    return union_by_name(catalog.valid_links(relation) for relation in RELATIONS)


VALID_LINKS_SQL = f"""
WITH {sql.STORED_CATALOG}
SELECT line_no, pid, mid, role FROM acting UNION ALL BY NAME SELECT line_no, did, mid FROM directing"""


def enrich_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid cast links to their person records."""
    return read_catalog_tables(spark, data_dir).credits(ACTING)


ENRICH_CAST_SQL = f"WITH {sql.STORED_CATALOG} SELECT * FROM acting"


def enrich_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid director links to their director records."""
    return read_catalog_tables(spark, data_dir).credits(DIRECTING)


ENRICH_DIRECTORS_SQL = f"WITH {sql.STORED_CATALOG} SELECT * FROM directing"


def nest_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cast credits into one array per movie, omitting movies with no cast."""
    return documents.nest_credits(read_catalog_tables(spark, data_dir), ACTING)


NEST_CAST_SQL = f"WITH {sql.STORED_CATALOG} SELECT * FROM cast_array"


def nest_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate director credits into one array per movie, omitting movies with no directors."""
    return documents.nest_credits(read_catalog_tables(spark, data_dir), DIRECTING)


NEST_DIRECTORS_SQL = f"WITH {sql.STORED_CATALOG} SELECT * FROM directors_array"


def build_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build movie documents from the stored catalog without writing them."""
    return documents.build_documents(read_catalog_tables(spark, data_dir))


BUILD_DOCUMENTS_SQL = f"WITH {sql.STORED_CATALOG} SELECT * FROM document"


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that loading the stored catalog would produce."""
    return (
        read_catalog_tables(spark, data_dir)
        .ids("movies")
        .selectExpr("count(*) AS documents")
    )


DOCUMENT_COUNT_SQL = (
    f"WITH {sql.STORED_CATALOG} SELECT count(*) AS documents FROM document"
)


def find_by_name(
    spark: SparkSession, data_dir: str, name: str = DEFAULT_TITLE
) -> DataFrame:
    """Preview the incoming catalog's document for the given movie name without writing it."""
    return documents.build_named_document(read_incoming_catalog(spark, data_dir), name)


FIND_BY_NAME_SQL = f"WITH {sql.INCOMING_CATALOG} SELECT * FROM document WHERE name = '{DEFAULT_TITLE}' ORDER BY _id LIMIT 1"


def movie_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the incoming catalog as one flat row per document."""
    return reports.movie_summaries(read_incoming_catalog(spark, data_dir))


MOVIE_SUMMARY_SQL = f"WITH {sql.INCOMING_CATALOG} {sql.MOVIE_SUMMARY}"


def audit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the incoming catalog's documents before they overwrite a collection."""
    return reports.audit_catalog(read_incoming_catalog(spark, data_dir))


AUDIT_DOCUMENTS_SQL = f"WITH {sql.INCOMING_CATALOG} {sql.DOCUMENT_AUDIT}"
