"""Rank lookups, top-N queries and joins to the name table."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import is_finite
from reelrank.plans.joins import tiled_join


def is_valid_rank() -> Column:
    """Return a predicate that is true for rows with a non-null id and a finite rank, and false otherwise."""
    return (
        F.col("id").isNotNull()
        & F.col("page_rank").isNotNull()
        & is_finite(F.col("page_rank"))
    )


def max_rank_per_id(ranks: DataFrame) -> DataFrame:
    """Return the highest valid rank for each id."""
    return (
        ranks.filter(is_valid_rank())
        .groupBy("id")
        .agg(F.max("page_rank").alias("page_rank"))
    )


def look_up_rank(ranks: DataFrame, vertex_id: Any) -> DataFrame:
    """Return the ``page_rank`` of every row matching ``vertex_id``, or an empty DataFrame if none match."""
    return ranks.filter(F.col("id") == vertex_id).select("page_rank")


def top_ranks(ranks: DataFrame, n: int = 1) -> DataFrame:
    """Return the top ``n`` rows by rank, smaller ids first on ties. Uses a per-task top-N, not a global sort."""
    return ranks.orderBy(F.desc("page_rank"), "id").limit(n)


def join_names(ranks: DataFrame, names: DataFrame) -> DataFrame:
    """Inner-join ranks to names. Unmatched ids are dropped, and duplicate ids fan out evenly across tasks."""
    joined = tiled_join(
        ranks.select("id", "page_rank"), names.select("id", "name"), "id"
    )
    return joined.select("id", "name", "page_rank")


def add_display_name(df: DataFrame, names: DataFrame) -> DataFrame:
    """Add the minimum name for each id, or null if it has none, without dropping or duplicating rows."""
    return df.join(names.groupBy("id").agg(F.min("name").alias("name")), "id", "left")


def leaderboard(ranks: DataFrame, names: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` ranks with ``position`` and display name. ``ranks`` must have one row per id."""
    top_array = top_ranks(ranks, n).selectExpr(
        "sort_array(collect_list(struct(-page_rank, id, page_rank))) AS top"
    )
    leaders = top_array.selectExpr("posexplode(top)").selectExpr(
        "pos + 1 AS position", "col.id", "col.page_rank"
    )
    # Broadcast at most `n` ids to avoid shuffling the full name table.
    leader_names = names.join(F.broadcast(leaders), "id", "semi")
    return add_display_name(leaders, leader_names).select(
        "position", "id", "name", "page_rank"
    )
