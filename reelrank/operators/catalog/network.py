"""Graph analysis of the catalog: collaborations, degrees of separation and centrality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import full_name
from reelrank.operators.catalog.model import ACTING, RELATIONS, Catalog
from reelrank.operators.graph.pagerank import rank_links
from reelrank.operators.graph.structure import with_reverse_links, weighted_links
from reelrank.operators.graph.traversal import hop_distances
from reelrank.operators.relational import union_by_name
from reelrank.plans.joins import lookup_join, tiled_join, tiled_self_join
from reelrank.plans.lineage import materialize, tidy


@tidy
def collaborations(catalog: Catalog) -> DataFrame:
    """Return director-performer pairs with at least two shared movies, and the mean rating of those movies.

    Such a pair must share a movie that is neither person's largest. Only those movies generate candidate pairs, so the
    cost of two huge movies is bounded by the people they share. The only other movie a pair can have in common, the
    smaller of their two largest, is checked with a lookup join.
    """
    cast, directors = (
        materialize(catalog.memberships(relation)) for relation in RELATIONS
    )
    sizes = (
        union_by_name([cast, directors])
        .groupBy("mid")
        .agg(F.expr("double(count(pid)) * count(did) AS size"))
        .filter("size > 0")
    )
    movies_with_size = catalog.typed_movies().join(sizes, "mid")
    movies = materialize(
        movies_with_size.selectExpr("mid", "struct(size, mid, rating) AS movie")
    )
    director_largest, director_others = _split_by_largest_movie(
        directors, movies, "did"
    )
    cast_largest, cast_others = _split_by_largest_movie(cast, movies, "pid")
    candidates = tiled_join(
        director_others.select("mid", "did", "movie.rating"),
        cast_others.select("mid", "pid"),
        "mid",
    )
    pairs = candidates.groupBy("did", "pid").agg(
        F.expr("count(*) AS movies"),
        F.expr("count(rating) AS rated"),
        F.expr("zeroifnull(sum(rating)) AS total"),
    )
    enriched = lookup_join(
        lookup_join(pairs, director_largest, "did"), cast_largest, "pid"
    ).selectExpr(*pairs.columns, "inline(array(least(did_largest, pid_largest)))")
    for members, key in ((directors, "did"), (cast, "pid")):
        enriched = lookup_join(
            enriched, members.withColumn(f"has_{key}", F.lit(1)), ["mid", key], "left"
        )
    return (
        enriched.withColumn("in_largest", F.expr("has_did * has_pid"))
        .selectExpr(
            "did",
            "pid",
            "movies + zeroifnull(in_largest) AS joint_movies",
            "try_divide(total + zeroifnull(in_largest * rating), rated + nvl2(in_largest * rating, 1, 0)) AS mean_rating",
        )
        .filter("joint_movies >= 2")
    )


def _split_by_largest_movie(
    members: DataFrame, movies: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return each person's largest ``movie`` as ``<key>_largest``, and their remaining memberships."""
    member_movies = lookup_join(members, movies, "mid")
    largest = materialize(
        member_movies.groupBy(key).agg(F.max("movie").alias(f"{key}_largest"))
    )
    return largest, lookup_join(member_movies, largest, key).filter(
        f"mid != {key}_largest.mid"
    )


def costar_pairs(catalog: Catalog) -> DataFrame:
    """Build the weighted graph of persons who share a movie, with ``pid_a < pid_b``.

    The output is quadratic in cast size, so large casts are tiled across the cluster. Jobs that only need
    person-to-person traversal should use the bipartite person-movie graph instead, as ``separation`` does.
    """
    pairs = tiled_self_join(catalog.memberships(ACTING), "mid", "pid").toDF(
        "mid", "pid_a", "pid_b"
    )
    return pairs.groupBy("pid_a", "pid_b").agg(F.count("*").alias("shared_movies"))


@tidy
def separation(catalog: Catalog, start: str | None = None) -> DataFrame:
    """Compute each person's degrees of separation from ``start``, which defaults to the most credited person.

    The search traverses the bipartite person-movie graph, so its cost is linear in cast size.
    """
    links = materialize(catalog.valid_links(ACTING).select("pid", "mid"))
    if start is None and (
        most_credited := links.groupBy("pid")
        .count()
        .orderBy(F.desc("count"), "pid")
        .first()
    ):
        start = most_credited.pid
    edges = with_reverse_links(
        links.select(
            _vertex_id("person", "pid").alias("src"),
            _vertex_id("movie", "mid").alias("dst"),
        )
    )
    persons = catalog.ids("persons").withColumn("id", _vertex_id("person", "pid"))
    distance = F.when(F.col("pid") == F.lit(start), 0).otherwise(
        F.expr("int(hops div 2)")
    )
    return persons.join(hop_distances(edges, f"p{start}"), "id", "left").select(
        "pid", distance.alias("separation")
    )


@tidy
def credit_ranks(catalog: Catalog) -> DataFrame:
    """Compute PageRank for movies, persons and directors, treating each credit as a bidirectional edge."""
    edges = union_by_name(
        catalog.valid_links(relation).select(
            _vertex_id(relation.noun, relation.key).alias("src"),
            _vertex_id("movie", "mid").alias("dst"),
        )
        for relation in RELATIONS
    )
    ranks = rank_links(with_reverse_links(weighted_links(edges))).withColumnRenamed(
        "id", "vertex"
    )

    def build_vertices(table: str, kind: str, key: str, name: Column) -> DataFrame:
        columns = {
            "kind": F.lit(kind),
            "id": F.col(key),
            "name": name,
            "vertex": _vertex_id(kind, key),
        }
        return catalog.entities(table).withColumns(columns).select(*columns)

    people = [
        build_vertices(rel.people, rel.noun, rel.key, full_name("fname", "lname"))
        for rel in RELATIONS
    ]
    return (
        union_by_name(
            [build_vertices("movies", "movie", "mid", F.col("name")), *people]
        )
        .join(ranks, "vertex")
        .drop("vertex")
    )


def _vertex_id(kind: str, key: str) -> Column:
    """Prefix the id with the first letter of its kind, so movie, person and director ids cannot collide."""
    return F.concat(F.lit(kind[0]), key)
