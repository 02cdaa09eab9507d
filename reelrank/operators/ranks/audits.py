"""Data quality checks on a raw rank table, including invalid rows. Failed checks set flags rather than raise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.graph.structure import explode_endpoints
from reelrank.operators.ranks.lookups import is_valid_rank
from reelrank.operators.relational import union_by_name

# Allowed deviation of the rank sum from 1, and the minimum difference for two ranks to count as distinct.
SUM_TOLERANCE = 0.01
MIN_SPREAD = 0.0001


def audit_ranks(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row reporting whether the ranks cover exactly the vertices, lie in (0, 1), sum to 1 and vary."""
    is_valid = is_valid_rank()
    flagged = ranks.select(
        "id",
        F.when(is_valid, F.col("page_rank")).alias("rank"),
        (~is_valid).alias("unusable"),
    )
    per_id = (
        union_by_name(
            [flagged, explode_endpoints(edges).selectExpr("id", "true AS linked")]
        )
        .groupBy("id")
        .agg(
            F.expr("max(rank) AS rank"),
            F.expr("count_if(unusable) AS unusable"),
            F.expr("count_if(linked) > 0 AS is_vertex"),
        )
    )
    totals = per_id.selectExpr(
        "zeroifnull(sum(unusable)) AS unusable_rows",
        "count_if(is_vertex AND rank IS NULL) AS missing_ids",
        "count_if(NOT is_vertex AND rank IS NOT NULL) AS unknown_ids",
        "zeroifnull(sum(rank)) AS rank_sum",
        "min(rank) AS lowest",
        "max(rank) AS highest",
        "min_by(rank, string(id)) FILTER (WHERE rank IS NOT NULL) AS of_first_id",
    )
    return totals.selectExpr(
        "unusable_rows",
        "missing_ids",
        "unknown_ids",
        "rank_sum",
        "missing_ids = 0 AND unknown_ids = 0 AS ids_match",
        f"abs(rank_sum - 1) < {SUM_TOLERANCE}D AS sums_to_one",
        "coalesce(lowest > 0, true) AS all_positive",
        "coalesce(lowest > 0 AND highest < 1, true) AS in_range",
        f"coalesce(greatest(highest - of_first_id, of_first_id - lowest) >= {MIN_SPREAD}D, false) AS differentiated",
    )


def join_mismatches(ranks: DataFrame, names: DataFrame) -> DataFrame:
    """Find the ids that an inner join of the two tables would drop or duplicate, without running the join."""
    tagged = ranks.selectExpr("id", "true AS is_rank").union(
        names.selectExpr("id", "false")
    )
    row_counts = (
        tagged.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.expr("count_if(is_rank) AS rank_rows"),
            F.expr("count_if(NOT is_rank) AS name_rows"),
        )
    )
    return row_counts.filter("rank_rows != 1 OR name_rows != 1").selectExpr(
        "*",
        "rank_rows * name_rows AS joined_rows",
        "CASE WHEN name_rows = 0 THEN 'no_name' WHEN rank_rows = 0 THEN 'no_rank' ELSE 'multiplied' END AS problem",
    )
