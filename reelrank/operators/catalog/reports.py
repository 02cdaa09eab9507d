"""Flat catalog reports, computed directly from the link tables so that no cast has to fit into an array."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.catalog.documents import (
    audit_sizes,
    concat_full_names,
    nest_credits,
)
from reelrank.operators.catalog.model import ACTING, DIRECTING, RELATIONS, Catalog
from reelrank.operators.relational import collect_structs, union_by_name
from reelrank.plans.joins import lookup_join
from reelrank.plans.ordering import add_row_numbers, top_n_per_group


def movie_summaries(catalog: Catalog) -> DataFrame:
    """Return the same rows as ``summarize``, counting the cast instead of collecting it into an array."""
    cast_counts = (
        catalog.valid_links(ACTING).groupBy("mid").agg(F.count("*").alias("cast_count"))
    )
    movies = catalog.entities("movies").join(
        nest_credits(catalog, DIRECTING), "mid", "left"
    )
    return movies.join(cast_counts, "mid", "left").select(
        F.col("mid").alias("_id"),
        "name",
        "year",
        "rank",
        concat_full_names("directors").alias("directors"),
        F.zeroifnull("cast_count").alias("cast_count"),
    )


def audit_catalog(catalog: Catalog) -> DataFrame:
    """Compute the same result as ``audit_documents`` from link counts, without building documents."""
    sizes = catalog.ids("movies")
    for relation in RELATIONS:
        links = lookup_join(
            catalog.records(relation.links),
            catalog.ids(relation.people),
            relation.key,
            "semi",
        )
        sizes = sizes.join(
            links.groupBy("mid").agg(F.count("*").alias(f"{relation.array}_size")),
            "mid",
            "left",
        )
    return audit_sizes(sizes.fillna(0))


def credits_table(catalog: Catalog) -> DataFrame:
    """Return one row per cast or director credit, with its 1-based ``position`` in the document's array."""
    credits = union_by_name(
        catalog.with_people(catalog.records(relation.links), relation)
        .withColumnRenamed(relation.key, "person_id")
        .withColumn("kind", F.lit(relation.kind))
        for relation in RELATIONS
    )
    movie_names = catalog.entities("movies").select("mid", "name")
    numbered = lookup_join(
        add_row_numbers(credits, ["mid", "kind"], ["line_no"]), movie_names, "mid"
    )
    return numbered.selectExpr(
        "mid",
        "kind",
        "int(position) AS position",
        "name",
        "person_id",
        "fname",
        "lname",
        "gender",
        "role",
    )


def director_careers(catalog: Catalog) -> DataFrame:
    """Compute each director's movie count, active years, mean rating and top-rated movie over distinct movies."""
    director_movies = catalog.records(DIRECTING.links).select("did", "mid").distinct()
    careers = (
        lookup_join(director_movies, catalog.typed_movies(), "mid")
        .groupBy("did")
        .agg(
            F.count("*").alias("movie_count"),
            F.count("rating").alias("rated_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.avg("rating").alias("mean_rating"),
            F.expr(
                "min_by(mid, struct(-rating, mid)) FILTER (WHERE rating IS NOT NULL)"
            ).alias("best_mid"),
        )
    )
    directors = catalog.entities("directors").drop("line_no")
    return directors.join(careers, "did", "left").fillna(
        0, ["movie_count", "rated_count"]
    )


def year_rollup(catalog: Catalog) -> DataFrame:
    """Roll up movie count, mean rating, credit count and exact distinct performers by year, by decade and overall."""
    movies = catalog.typed_movies().select("mid", "year", "rating")
    links = lookup_join(
        catalog.records(ACTING.links), catalog.ids("persons"), "pid", "semi"
    )
    periods_sql = "stack(3, 'year', year, 'decade', year - year % 10, 'all', NULL) AS (level, start)"
    period_keys = ["level", "start"]
    movie_stats = (
        movies.selectExpr("rating", periods_sql)
        .groupBy(*period_keys)
        .agg(F.count("*").alias("movie_count"), F.avg("rating").alias("mean_rating"))
    )
    appearances = (
        lookup_join(links, movies.drop("rating"), "mid")
        .selectExpr("pid", periods_sql)
        .groupBy(*period_keys, "pid")
        .count()
    )
    cast_stats = appearances.groupBy(*period_keys).agg(
        F.sum("count").alias("credits"), F.count("*").alias("performers")
    )
    period_label = F.expr(
        "if(level = 'all', 'all', coalesce(lpad(string(start), 4, '0'), 'unknown')) AS period"
    )
    return (
        union_by_name([movie_stats, cast_stats])
        .groupBy("level", period_label)
        .agg(
            F.max("movie_count").alias("movie_count"),
            F.max("mean_rating").alias("mean_rating"),
            F.zeroifnull(F.max("credits")).alias("credits"),
            F.zeroifnull(F.max("performers")).alias("performers"),
        )
    )


def top_rated_per_year(catalog: Catalog, top_n: int = 10) -> DataFrame:
    """Return the top-rated movies of each year, with their directors. Ties are broken by movie id."""
    rated_movies = catalog.typed_movies().dropna(subset=["year", "rating"])
    top_movies = top_n_per_group(
        rated_movies, ["year"], [F.desc("rating"), "mid"], top_n
    )
    director_credits = lookup_join(
        catalog.credits(DIRECTING), top_movies.select("mid"), "mid", "semi"
    )
    return top_movies.join(
        collect_structs(director_credits, "mid", ("fname", "lname"), "directors"),
        "mid",
        "left",
    ).select(
        "year",
        "position",
        "mid",
        "name",
        "rating",
        concat_full_names("directors").alias("directors"),
    )
