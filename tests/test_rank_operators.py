"""Tests for rank operator edge cases not covered by the test datasets."""

import pytest
from pyspark.sql import functions as F

from reelrank.operators.ranks.audits import audit_ranks
from reelrank.operators.ranks.lookups import join_names
from reelrank.operators.ranks.statistics import standings
from tests.support import make_edges_df, collect_sorted_rows, table

RANK_SCHEMA = "id BIGINT, page_rank DOUBLE"


def test_join_names_returns_all_pairs_for_hot_key_on_both_sides(spark):
    ranks = table(spark, [(1, 0.5)] * 400 + [(2, 0.25), (None, 0.1)], RANK_SCHEMA)
    names = table(
        spark,
        [(1, "hot")] * 600 + [(2, "b"), (3, "c"), (None, "none")],
        "id BIGINT, name STRING",
    )
    assert collect_sorted_rows(join_names(ranks, names).groupBy("name").count()) == [
        ("b", 1),
        ("hot", 240_000),
    ]


def test_join_names_distributes_duplicate_hot_key_rows_across_partitions(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "8"})
    ranks = table(spark, [(1, 0.5)] * 3000, RANK_SCHEMA)
    names = table(spark, [(1, "hot")] * 3000, "id BIGINT, name STRING")
    partition_ids = join_names(ranks, names).select(
        F.spark_partition_id().alias("task")
    )
    partition_sizes = [
        row_count
        for _, row_count in collect_sorted_rows(partition_ids.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 9_000_000 and max(partition_sizes) <= 9_000_000 / 4


def test_standings_tie_signed_zeros_and_return_null_share_for_zero_total(
    spark, like_a_cluster
):
    ranks = table(spark, [(1, 0.5), (2, 0.0), (3, -0.0), (4, -0.5)], RANK_SCHEMA)
    assert collect_sorted_rows(standings(ranks).drop("page_rank")) == [
        (1, 1, 0.75, None),
        (2, 2, 0.25, None),
        (3, 2, 0.25, None),
        (4, 4, 0.0, None),
    ]


@pytest.mark.parametrize(("middle", "differentiated"), [(10, False), (2, True)])
def test_audit_compares_ranks_against_lexicographically_first_id(
    spark, middle, differentiated
):
    ranks = table(
        spark, [(middle, 0.33333), (12 - middle, 0.33340), (3, 0.33326)], RANK_SCHEMA
    )
    audit = audit_ranks(ranks, make_edges_df(spark, [(2, 3), (3, 10)])).first()
    assert (
        audit.ids_match and audit.sums_to_one and audit.all_positive and audit.in_range
    )
    assert audit.differentiated == differentiated
