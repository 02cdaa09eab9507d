"""Build nested documents from the catalog and query them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import full_name
from reelrank.operators.catalog.model import ACTING, RELATIONS, Catalog, Relation
from reelrank.operators.relational import (
    attach_arrays,
    collect_structs,
    collect_struct_pages,
)
from reelrank.plans.joins import lookup_join

MOVIE_DOCUMENT_SCHEMA = (
    "_id STRING, name STRING, year STRING, rank STRING, "
    "cast ARRAY<STRUCT<pid: STRING, fname: STRING, lname: STRING, gender: STRING, role: STRING>>, "
    "directors ARRAY<STRUCT<did: STRING, fname: STRING, lname: STRING>>"
)
PERSON_DOCUMENT_SCHEMA = (
    "pid STRING, fname STRING, lname STRING, gender STRING, "
    "credits ARRAY<STRUCT<mid: STRING, name: STRING, year: STRING, role: STRING>>"
)


def nest_credits(catalog: Catalog, relation: Relation) -> DataFrame:
    """Collect the ``cast`` or ``directors`` array of each movie with such credits, in link order, keeping duplicates."""
    return collect_structs(
        catalog.credits(relation), "mid", relation.element, relation.array
    )


def paginate_credits(
    catalog: Catalog, relation: Relation, page_size: int = 100
) -> DataFrame:
    """Split the credit arrays into overflow documents of bounded size, for casts too large for one document."""
    return collect_struct_pages(
        catalog.credits(relation), "mid", relation.element, relation.array, page_size
    )


def build_documents(catalog: Catalog) -> DataFrame:
    """Build one document per movie, with its cast and directors embedded.

    Each array is aggregated before the join to movies to avoid a cross product of cast and directors. That join
    also drops the arrays of unknown movies, so the movies table is scanned only once.
    """
    documents = catalog.entities("movies").drop("line_no")
    for relation in RELATIONS:
        # Repartition before aggregating, since partially aggregated arrays are larger than their input rows.
        credits = catalog.with_people(
            catalog.records(relation.links), relation
        ).repartition("mid")
        documents = attach_arrays(
            documents,
            collect_structs(credits, "mid", relation.element, relation.array),
            "mid",
        )
    return documents.withColumnRenamed("mid", "_id")


def build_named_document(catalog: Catalog, name: str) -> DataFrame:
    """Build the document that ``find_by_name`` would return, if any, nesting only that movie's links."""
    movie = find_by_name(
        catalog.entities("movies").withColumnRenamed("mid", "_id"), name
    ).first()
    movie_filter = F.col("mid") == F.lit(movie and movie["_id"])
    tables = {"movies": catalog.records("movies").filter(movie_filter)}
    for relation in RELATIONS:
        tables[relation.links] = catalog.records(relation.links).filter(movie_filter)
        linked_ids = tables[relation.links].select(relation.key).distinct()
        tables[relation.people] = lookup_join(
            catalog.records(relation.people), linked_ids, relation.key, "semi"
        )
    return build_documents(Catalog(tables.get, already_clean=True))


def build_filmographies(catalog: Catalog) -> DataFrame:
    """Build one document per person, with each credit and its movie embedded in link order."""
    cast_links = lookup_join(
        catalog.records(ACTING.links), catalog.ids("persons"), "pid", "semi"
    )
    credits = lookup_join(
        cast_links, catalog.entities("movies").select("mid", "name", "year"), "mid"
    )
    credit_arrays = collect_structs(
        credits, "pid", ("mid", "name", "year", "role"), "credits"
    )
    return attach_arrays(
        catalog.entities("persons").drop("line_no"), credit_arrays, "pid"
    )


def concat_full_names(people: Column | str) -> Column:
    """Return the comma-separated full names from an array of people, in order, or ``''`` if there are none."""
    names = F.transform(
        people, lambda person: full_name(person["fname"], person["lname"])
    )
    return F.concat_ws(", ", names)


def summarize(documents: DataFrame) -> DataFrame:
    """Return one flat summary row per document. ``cast_count`` counts credits, not distinct persons."""
    cast_count = F.size("cast").cast("bigint").alias("cast_count")
    return documents.select(
        "_id",
        "name",
        "year",
        "rank",
        concat_full_names("directors").alias("directors"),
        cast_count,
    )


def flatten(documents: DataFrame, relation: Relation) -> DataFrame:
    """Explode the ``cast`` or ``directors`` array into one row per element, with a 1-based ``position``."""
    exploded = documents.select(
        "_id", "name", F.posexplode(relation.array).alias("index", "element")
    )
    return exploded.selectExpr(
        "_id AS mid", "index + 1 AS position", "name", "element.*"
    )


def find_by_name(documents: DataFrame, name: str) -> DataFrame:
    """Return the document with exactly this name, if any. Ties are broken by the smallest ``_id``."""
    return documents.filter(F.col("name") == name).orderBy("_id").limit(1)


def find_all_by_name(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each requested ``name``, returning the number of ``matches`` and the one ``find_by_name`` selects.

    Documents are aggregated to one row per name first, so names duplicated on both sides cause no join fan-out.
    """
    matches_by_name = documents.groupBy("name").agg(
        F.count("*").alias("matches"),
        F.min(F.struct("_id", "year", "rank")).alias("found"),
    )
    joined = lookup_join(requests, matches_by_name, "name", "left")
    return joined.select(
        *requests.columns, F.zeroifnull("matches").alias("matches"), "found.*"
    )


def find_by_cast_member(documents: DataFrame, fname: str, lname: str) -> DataFrame:
    """Return the movies with a cast member of this name, with the roles of all matching members in cast order."""
    matching = F.filter(
        "cast", lambda member: (member["fname"] == fname) & (member["lname"] == lname)
    )
    cast_count = F.size("cast").cast("bigint").alias("cast_count")
    return documents.select(
        "_id", "name", "year", matching["role"].alias("roles"), cast_count
    ).filter("size(roles) > 0")


def audit_documents(documents: DataFrame) -> DataFrame:
    """Return one row of audit counts. ``passed`` requires at least one document with a cast and no null arrays."""
    return audit_sizes(
        documents.selectExpr(
            "array_size(`cast`) AS cast_size", "array_size(directors) directors_size"
        )
    )


def audit_sizes(sizes: DataFrame) -> DataFrame:
    """Compute the audit counts from each document's ``cast_size`` and ``directors_size``."""
    counts = sizes.selectExpr(
        "count(*) AS documents",
        "count_if(cast_size IS NULL OR directors_size IS NULL) AS null_arrays",
        "count_if(cast_size = 0) AS without_cast",
        "count_if(directors_size = 0) AS without_directors",
        "zeroifnull(sum(cast_size)) AS cast_elements",
        "zeroifnull(sum(directors_size)) AS director_elements",
    )
    return counts.withColumn(
        "passed", F.expr("documents > 0 AND cast_elements > 0 AND null_arrays = 0")
    )
