"""Exact set-similarity join on movie casts, without comparing every pair of movies that shares a person."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.catalog.model import ACTING, Catalog
from reelrank.plans.joins import lookup_join, tiled_join
from reelrank.plans.lineage import materialize, tidy
from reelrank.plans.ordering import add_row_numbers


@tidy
def similar_casts(
    catalog: Catalog, min_similarity: float = 0.5, min_cast: int = 3
) -> DataFrame:
    """Find all movie pairs whose casts have a Jaccard ``similarity`` of at least ``min_similarity``.

    Uses prefix and positional filtering (Xiao, Wang, Lin and Yu, 2008). Each cast is sorted by ascending person
    frequency. Sufficiently similar casts must share a member in their prefixes, and the position of the first
    match bounds their overlap. A person who appears in every movie sorts last and generates no candidates.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    cast = materialize(catalog.memberships(ACTING))
    members = materialize(_recurring_members(cast, min_cast))

    def select_prefix(side: str, min_ratio: Fraction) -> DataFrame:
        prefix = members.filter(_ratio_at_least("remaining", min_ratio, "size"))
        return prefix.selectExpr(
            "pid",
            f"mid AS {side}",
            f"size AS {side}_size",
            f"remaining AS {side}_remaining",
        )

    prefix_matches = tiled_join(
        select_prefix("small", 2 * threshold / (1 + threshold)),
        select_prefix("large", threshold),
        "pid",
    )
    candidates = (
        prefix_matches.filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(
            _meets_jaccard_threshold(
                "least(small_remaining, large_remaining)", threshold
            )
        )
        .select("small", "large", "small_size", "large_size")
        .distinct()
    )
    candidate_members = tiled_join(
        members.selectExpr("mid AS small", "pid"), candidates, "small"
    )
    shared_members = lookup_join(
        candidate_members,
        members.selectExpr("mid AS large", "pid"),
        ["large", "pid"],
        "semi",
    )
    overlaps = shared_members.groupBy(*candidates.columns).agg(
        F.count("*").alias("shared_persons")
    )
    return overlaps.filter(
        _meets_jaccard_threshold("shared_persons", threshold)
    ).selectExpr(
        "least(small, large) AS mid_a",
        "greatest(small, large) AS mid_b",
        "shared_persons",
        "shared_persons / (small_size + large_size - shared_persons) AS similarity",
    )


def _recurring_members(cast: DataFrame, min_cast: int) -> DataFrame:
    """Return members of multiple casts, with the cast ``size`` and their descending frequency rank as ``remaining``."""
    cast_sizes = (
        cast.groupBy("mid")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_cast)
    )
    movie_counts = (
        cast.groupBy("pid").agg(F.count("*").alias("movies")).filter("movies > 1")
    )
    members = lookup_join(lookup_join(cast, cast_sizes, "mid"), movie_counts, "pid")
    frequency_order = [F.desc("movies"), "pid"]
    return add_row_numbers(members, ["mid"], frequency_order, "remaining").drop(
        "movies"
    )


def _meets_jaccard_threshold(overlap: str, threshold: Fraction) -> Column:
    return _ratio_at_least(overlap, threshold, f"small_size + large_size - {overlap}")


def _ratio_at_least(value: str, min_ratio: Fraction, total: str) -> Column:
    """Check ``value >= min_ratio * total`` using integer arithmetic to avoid rounding errors at the threshold."""
    return F.expr(
        f"({value}) * {min_ratio.denominator} >= ({total}) * {min_ratio.numerator}"
    )
