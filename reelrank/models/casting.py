"""Performer recommendations for directors.

People mostly work within one community (``circle``). Communities are detected from past casting, and performers in
a director's community are ranked by how many of its directors have cast them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.models.shortlists import Recommendations, TopKRecommender
from reelrank.operators.catalog.model import ACTING, DIRECTING, Catalog
from reelrank.operators.relational import union_by_name
from reelrank.plans.joins import lookup_join, tiled_join
from reelrank.plans.lineage import materialize, tidy
from reelrank.plans.settings import SHUFFLED_HASH_JOIN_SETTINGS, session_settings

HOLD_OUT_EVERY = 5

# Movies with more directors than this are not expanded into director-performer pairs. Does not affect results.
SMALL_CREW = 4


class CollaborationIndex:
    """Index of directors and persons who share a movie, without enumerating every pair.

    Directors with the same set of large-crew movies form a group (``troupe``). The casts of those movies are stored
    once per group in ``shared``. Only the remaining collaborators are stored per director, in ``own``.
    """

    def __init__(self, director_credits: DataFrame, cast: DataFrame):
        crews = director_credits.groupBy("mid").agg(
            F.expr(f"count(*) > {SMALL_CREW} AS is_large")
        )
        flagged_credits = lookup_join(director_credits, crews, "mid")
        group_key = F.expr("bit_xor(if(is_large, xxhash64(mid), 0)) AS troupe")
        self.directors = materialize(flagged_credits.groupBy("did").agg(group_key))
        group_credits = lookup_join(flagged_credits, self.directors, "did").selectExpr(
            "mid", "troupe", "if(is_large, NULL, did) AS did"
        )
        collaborations = materialize(
            tiled_join(group_credits.distinct(), cast, "mid").drop("mid").distinct()
        )
        self.shared = collaborations.filter("did IS NULL").drop("did")
        self.own = materialize(
            lookup_join(
                collaborations.filter("did IS NOT NULL"),
                self.shared,
                ["troupe", "pid"],
                "anti",
            )
        )

    def directors_knowing(self, directors: DataFrame, persons: DataFrame) -> DataFrame:
        """Count each person's directors, both overall (``popularity``) and within their community (``backers``)."""
        group_sizes = directors.groupBy("troupe").agg(F.count("*").alias("popularity"))
        community_counts = directors.groupBy("troupe", "circle").agg(
            F.count("*").alias("backers")
        )
        group_pairs = lookup_join(
            lookup_join(self.shared, persons, "pid"), group_sizes, "troupe"
        )
        director_pairs = lookup_join(
            lookup_join(self.own, persons, "pid"),
            directors.selectExpr("did", "circle AS theirs"),
            "did",
        )
        partial_counts = [
            lookup_join(group_pairs, community_counts, ["troupe", "circle"], "left"),
            director_pairs.selectExpr(
                "pid",
                "circle",
                "1L AS popularity",
                "bigint(circle = theirs) AS backers",
            ),
        ]
        sums = [
            F.zeroifnull(F.sum(name)).alias(name) for name in ("popularity", "backers")
        ]
        return (
            union_by_name([persons, *partial_counts])
            .groupBy("pid", "circle")
            .agg(*sums)
        )

    def with_hits(self, candidates: DataFrame) -> DataFrame:
        """Add ``hit``: true if the pair has worked together, otherwise null."""
        with_group = lookup_join(candidates, self.directors, "did", "left")
        with_group_hits = lookup_join(
            with_group,
            self.shared.selectExpr("*", "true AS together"),
            ["troupe", "pid"],
            "left",
        )
        flagged = with_group_hits.join(
            self.own.selectExpr("did", "pid", "true AS singly"), ["did", "pid"], "left"
        )
        return flagged.selectExpr(*candidates.columns, "together OR singly AS hit")


@tidy
def recommend_performers(
    catalog: Catalog, count: int = 10, sweeps: int = 3
) -> Recommendations:
    """Rank the top ``count`` new performers for each director with casting history, excluding past collaborators.

    For performers in the director's community, ``score`` counts the directors in that community who have cast them.
    Every score also includes a term below 1 that increases with the performer's overall popularity.
    """
    with session_settings(
        catalog.raw("movies").sparkSession, SHUFFLED_HASH_JOIN_SETTINGS
    ):
        return _recommend(catalog, count, sweeps)


def _recommend(catalog: Catalog, count: int, sweeps: int) -> Recommendations:
    movies = catalog.entities("movies").selectExpr(
        "mid", f"line_no % {HOLD_OUT_EVERY} = 0 AS held_out"
    )
    cast = materialize(catalog.memberships(ACTING))
    movies_with_cast = movies.join(cast.select("mid").distinct(), "mid")
    director_credits = materialize(
        lookup_join(catalog.memberships(DIRECTING), movies_with_cast, "mid")
    )
    train_credits, test_credits = (
        director_credits.filter(f"held_out = {flag}").drop("held_out")
        for flag in (False, True)
    )
    cast_with_split = materialize(
        lookup_join(cast, director_credits.select("mid", "held_out").distinct(), "mid")
    )
    train_cast, test_cast = (
        cast_with_split.filter(f"held_out = {flag}").drop("held_out")
        for flag in (False, True)
    )
    train_index = CollaborationIndex(train_credits, train_cast)

    director_communities, person_communities = _detect_communities(
        train_credits, train_cast, sweeps
    )
    director_stats = train_index.directors.join(
        train_index.own.groupBy("did").agg(F.count("*").alias("knows")), "did", "left"
    ).fillna(0)
    directors = materialize(director_stats.join(director_communities, "did", "left"))
    persons = materialize(
        catalog.ids("persons").join(person_communities, "pid", "left")
    )

    # Build a candidate list per community plus a global one, then exclude past collaborators per director group.
    list_key = F.expr(
        "explode(array_compact(array(string(circle), 'everyone'))) AS list"
    )
    score_expr = (
        "if(list = 'everyone', 0, backers) + popularity / (popularity + 1) AS merit"
    )
    entries = train_index.directors_knowing(directors, persons).select("*", list_key)
    entries = materialize(entries.selectExpr("list", "pid", "popularity", score_expr))
    director_lists = directors.select("*", list_key)
    group_limits = director_lists.groupBy("troupe", "list").agg(
        F.expr(f"max(knows) + {count} AS wants")
    )
    groups = lookup_join(
        group_limits,
        train_index.shared.groupBy("troupe").agg(F.count("*").alias("knows")),
        "troupe",
        "left",
    )
    group_candidates = TopKRecommender("troupe", "pid", count).first_unknown(
        materialize(groups.fillna(0)), entries, train_index.shared
    )

    group_list_key = F.expr("concat(troupe, '/', list)")
    recommender = TopKRecommender("did", "pid", count)
    candidates = recommender.first_unknown(
        director_lists.withColumn("list", group_list_key),
        materialize(group_candidates.withColumn("list", group_list_key).drop("troupe")),
        train_index.own.drop("troupe"),
    )
    scored = candidates.groupBy("did", "pid").agg(
        F.max("merit").alias("score"), F.max("popularity").alias("popularity")
    )
    return recommender.pick_and_evaluate(
        CollaborationIndex(test_credits, test_cast).with_hits(scored)
    )


def _detect_communities(
    director_credits: DataFrame, cast: DataFrame, sweeps: int
) -> tuple[DataFrame, DataFrame]:
    """Assign a community (``circle``) to directors and persons using label propagation.

    Labels propagate by majority vote from directors to movies to persons and back, so every movie contributes at a
    cost linear in its links. ``cast`` must contain only movies that are in ``director_credits``.
    """
    # Skip persons with a single movie, who would only propagate that movie's label back to it.
    recurring_cast = materialize(
        lookup_join(
            cast, cast.groupBy("pid").count().filter("count > 1"), "pid", "semi"
        )
    )
    director_labels = director_credits.selectExpr(
        "did", "xxhash64(did) AS circle"
    ).distinct()
    for _ in range(sweeps):
        person_labels = _majority_vote(
            recurring_cast,
            _majority_vote(director_credits, director_labels, "did", "mid"),
            "mid",
            "pid",
        )
        director_labels = materialize(
            _majority_vote(
                director_credits,
                _majority_vote(recurring_cast, person_labels, "pid", "mid"),
                "mid",
                "did",
            )
        )
    return director_labels, _majority_vote(
        cast,
        _majority_vote(director_credits, director_labels, "did", "mid"),
        "mid",
        "pid",
    )


def _majority_vote(
    edges: DataFrame, labels: DataFrame, source_key: str, target_key: str
) -> DataFrame:
    votes = (
        lookup_join(edges, labels, source_key)
        .groupBy(target_key, "circle")
        .agg(F.count("*").alias("votes"))
    )
    tie_break = "circle * 1e-20"
    return votes.groupBy(target_key).agg(
        F.expr(f"max_by(circle, votes + {tie_break}) AS circle")
    )
