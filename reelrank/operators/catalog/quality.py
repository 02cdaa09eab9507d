"""Data quality checks for records that the catalog load silently drops, keeps as duplicates or leaves ambiguous."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import strip
from reelrank.operators.catalog.model import (
    ACTING,
    ENTITY_KEYS,
    FIELDS,
    RELATIONS,
    Catalog,
    Relation,
    is_complete,
)
from reelrank.operators.relational import union_by_name
from reelrank.plans.joins import lookup_join


def classify_rows(catalog: Catalog) -> DataFrame:
    """Return every row of the five tables with its raw ``fields``, and a rejection ``reason`` if the load drops it."""
    classified = {table: _classify_entities(catalog, table) for table in ENTITY_KEYS}
    classified |= {
        relation.links: _classify_links(catalog, relation) for relation in RELATIONS
    }
    return union_by_name(
        df.select(
            F.lit(table).alias("table_name"),
            "line_no",
            F.when(is_complete(table), F.col("reason"))
            .otherwise("short")
            .alias("reason"),
            F.array(*FIELDS[table]).alias("fields"),
        )
        for table, df in classified.items()
    )


def _classify_entities(catalog: Catalog, table: str) -> DataFrame:
    df = catalog.raw(table).withColumn("id", strip(ENTITY_KEYS[table]))
    last_lines = (
        df.filter(is_complete(table))
        .groupBy("id")
        .agg(F.max("line_no").alias("last_line"))
    )
    return lookup_join(df, last_lines, "id", "left").withColumn(
        "reason", F.expr("if(line_no < last_line, 'replaced', NULL)")
    )


def _classify_links(catalog: Catalog, relation: Relation) -> DataFrame:
    links = catalog.raw(relation.links).withColumns(
        {"movie": strip("mid"), "member": strip(relation.key)}
    )
    movies = catalog.ids("movies").selectExpr("mid AS movie", "true AS has_movie")
    members = catalog.ids(relation.people).selectExpr(
        f"{relation.key} AS member", "true AS has_member"
    )
    reason = orphan_reason(relation, "has_movie", "has_member")
    return lookup_join(
        lookup_join(links, movies, "movie", "left"), members, "member", "left"
    ).withColumn("reason", reason)


def orphan_reason(relation: Relation, movie_column: str, member_column: str) -> Column:
    """Derive the reason a link is orphaned from two lookup columns, each null if its foreign key is unmatched."""
    return F.expr(
        f"""CASE WHEN {movie_column} IS NULL AND {member_column} IS NULL THEN 'unknown_both'
                 WHEN {movie_column} IS NULL THEN 'unknown_movie'
                 WHEN {member_column} IS NULL THEN 'unknown_{relation.noun}' END"""
    )


def ambiguous_names(catalog: Catalog) -> DataFrame:
    """Find names shared by multiple movies. A lookup by name can return only one of those movies."""
    movies_by_name = catalog.entities("movies").groupBy("name")
    name_counts = movies_by_name.agg(
        F.count("*").alias("movie_count"),
        F.sort_array(F.collect_list("mid")).alias("mids"),
    )
    return name_counts.filter("movie_count > 1")


def repeated_credits(catalog: Catalog) -> DataFrame:
    """Find persons credited more than once in a movie. A single distinct role indicates duplicate rows."""
    credit_counts = (
        catalog.records(ACTING.links)
        .groupBy("mid", "pid")
        .agg(
            F.count("*").alias("credits"),
            F.count_distinct("role").alias("distinct_roles"),
            F.min("line_no").alias("first_line"),
        )
    )
    return catalog.with_known_ends(credit_counts.filter("credits > 1"), ACTING)
