"""Tests for merging batches into the link and rank tables. The malformed lines are synthetic."""

from reelrank.jobs.merges import LinkTable, RankTable
from reelrank.sources.tables import LINES_SCHEMA
from tests.support import make_edges_df, add_line_numbers, collect_sorted_rows, table


def test_link_merge_is_idempotent_and_change_type_reflects_latest_batch(
    spark, tmp_path
):
    link_table = LinkTable(spark, str(tmp_path))
    link_table.replace(make_edges_df(spark, [(1, 2), (1, 2), (2, 3), (None, 3)]))
    first_batch = table(
        spark, add_line_numbers(["01 2", "4 4", "4\t4", "-1 2"]), LINES_SCHEMA
    )
    link_table.merge(first_batch)
    link_table.merge(first_batch)
    assert collect_sorted_rows(link_table.read()) == [
        (1, 2, 3, "updated"),
        (2, 3, 1, "unchanged"),
        (4, 4, 2, "inserted"),
    ]
    link_table.merge(table(spark, add_line_numbers(["4 4"]), LINES_SCHEMA))
    link_table.merge(first_batch)
    assert collect_sorted_rows(link_table.read()) == [
        (1, 2, 3, "unchanged"),
        (2, 3, 1, "unchanged"),
        (4, 4, 3, "updated"),
    ]
    assert collect_sorted_rows(link_table.quarantine.read()) == [(4, "-1 2", "bad_id")]


def test_rank_merge_keeps_last_valid_line_even_if_rank_is_lower(spark, tmp_path):
    rank_table = RankTable(spark, str(tmp_path))
    rank_table.replace(
        table(spark, [(1, 0.1), (1, 0.3), (2, 0.9)], "id BIGINT, page_rank DOUBLE")
    )
    batch = table(
        spark, add_line_numbers(["2 0.5", "02 0.25", "2 n/a", "3 1e-1"]), LINES_SCHEMA
    )
    rank_table.merge(batch)
    rank_table.merge(batch)
    assert collect_sorted_rows(rank_table.read()) == [
        (1, 0.3, "stored"),
        (2, 0.25, "delivered"),
        (3, 0.1, "delivered"),
    ]
    assert collect_sorted_rows(rank_table.quarantine.read()) == [
        (3, "2 n/a", "bad_rank")
    ]
