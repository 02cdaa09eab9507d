"""Tests that long-running jobs avoid unnecessary shuffles and scans of their largest tables."""

import re

import numpy as np
import pytest

from reelrank.jobs.collection import MovieCollection
from reelrank.models import casting
from reelrank.operators.graph import messaging
from reelrank.operators.graph.cores import core_numbers
from reelrank.operators.graph.hits import hubs_and_authorities
from reelrank.operators.graph.messaging import LinkGraph
from reelrank.operators.graph.sketches import estimate_reach
from reelrank.operators.graph.structure import weighted_links
from reelrank.plans import lineage
from reelrank.sources import versioned
from reelrank.streaming.graph import refresh_ranks
from reelrank.streaming.sources import replay_as_stream
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_catalog,
    make_edges_df,
    collect_sorted_rows,
)


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every table and state write."""
    captured_plans = []
    original_measured = lineage.measured

    def capture_plan(df, **metrics):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_measured(df, **metrics)

    for module in (lineage, versioned):
        monkeypatch.setattr(module, "measured", capture_plan)
    return captured_plans


def test_later_k_core_iterations_send_messages_only_from_updated_vertices(
    spark, monkeypatch
):
    monkeypatch.setattr(messaging, "LINKS_PER_SMALL_TASK", 60)
    message_counts = []
    original_deliver = LinkGraph.deliver

    def deliver_spy(graph, messages):
        delivered_df = original_deliver(graph, messages)
        message_counts.append(delivered_df.count())
        return delivered_df

    monkeypatch.setattr(LinkGraph, "deliver", deliver_spy)
    wheel_edges = [edge for v in range(200) for edge in ((v, (v + 1) % 200), (v, -1))]
    triangle_strip_edges = [(v, v + step) for v in range(1000, 1010) for step in (1, 2)]
    edge_list = [*wheel_edges, *triangle_strip_edges, (1005, -1)]
    assert_same_rows(
        collect_sorted_rows(core_numbers(make_edges_df(spark, edge_list))),
        brute_force.core_numbers(edge_list),
    )
    assert sum(message_counts) < 2.5 * 2 * len(edge_list)


def test_collection_avoids_shuffling_archive_write_and_partial_cast_aggregates(
    spark, tmp_path, plans
):
    collection = MovieCollection(spark, str(tmp_path))
    collection.load(
        make_catalog(
            spark, movies=[("m", "Title", "2000", "7")], cast_links=[("p", "m", "lead")]
        )
    )
    collection.merge(
        make_catalog(spark, persons=[("p", "First", "Last", "F")]), "people"
    )
    assert collect_sorted_rows(collection.documents()) == [
        ("m", "Title", "2000", "7", [("p", "First", "Last", "F", "lead")], [])
    ]
    assert sum("Exchange" not in plan for plan in plans) == 1
    assert not any(
        re.search(r"Exchange.*\n.*partial_collect_list", plan) for plan in plans
    )


def test_link_partition_count_depends_on_cores_and_task_size(
    spark, configure, monkeypatch
):
    num_cores = max(spark.sparkContext.defaultParallelism, 8)
    configure({"spark.sql.shuffle.partitions": str(5 * num_cores)})
    monkeypatch.setattr(messaging, "LINKS_PER_SMALL_TASK", 1)
    links_df = weighted_links(
        make_edges_df(spark, [(vertex, vertex % 3) for vertex in range(20 * num_cores)])
    )
    with LinkGraph(links_df) as graph:
        assert graph.partitions == num_cores
    with LinkGraph(links_df, task_links=10) as graph:
        assert graph.partitions == 2 * num_cores


def test_reach_sketches_are_partially_aggregated_without_sort(
    spark, plans, monkeypatch
):
    monkeypatch.setattr(messaging, "LINKS_PER_SMALL_TASK", 10)
    edge_list = [*[(vertex, 0) for vertex in range(4, 60)], (0, 1), (1, 2), (2, 3)]
    expected = dict.fromkeys(range(60), 4) | {1: 3, 2: 2, 3: 1}
    assert (
        dict(collect_sorted_rows(estimate_reach(make_edges_df(spark, edge_list))))
        == expected
    )
    aggregate_inputs = re.findall(
        r"Exchange.*\n.*SortAggregate.*partial_hll.*\n(.*)", "\n".join(plans)
    )
    assert len(aggregate_inputs) >= 3 and not any(
        "Sort " in plan_node for plan_node in aggregate_inputs
    )


def test_rank_refresh_aggregates_messages_in_one_task_per_core(
    spark, tmp_path, configure, plans, monkeypatch
):
    num_cores = max(spark.sparkContext.defaultParallelism, 8)
    configure({"spark.sql.shuffle.partitions": str(3 * num_cores)})
    monkeypatch.setattr(messaging, "LINKS_PER_SMALL_TASK", 1)
    edge_list = [(vertex, vertex % 3) for vertex in range(20 * num_cores)]
    edge_stream = replay_as_stream(
        make_edges_df(spark, edge_list), str(tmp_path / "arriving"), batches=1
    )
    ranks_df = refresh_ranks(
        edge_stream, str(tmp_path / "job"), iterations=1
    ).catch_up()
    assert_same_rows(
        collect_sorted_rows(ranks_df), brute_force.pagerank(edge_list, 1).items()
    )
    assert set(
        re.findall(r"hashpartitioning\(src#\w+, (\d+)\), REPARTITION", "".join(plans))
    ) == {str(num_cores)}


def test_rank_refresh_avoids_copying_stored_graph_and_shuffling_by_id(
    spark, tmp_path, plans, monkeypatch
):
    monkeypatch.setattr(messaging, "LINKS_PER_SMALL_TASK", 10)
    edge_list = [
        (vertex, vertex * step % 90) for vertex in range(80) for step in (2, 7, 7, 11)
    ]
    edge_stream = replay_as_stream(
        make_edges_df(spark, edge_list), str(tmp_path / "arriving"), batches=2
    )
    ranks_df = refresh_ranks(
        edge_stream, str(tmp_path / "job"), iterations=2
    ).catch_up()
    assert_same_rows(
        collect_sorted_rows(ranks_df), brute_force.pagerank(edge_list, 2).items()
    )
    iteration_plans = [plan for plan in plans if "inflow_rank" in plan]
    assert len(iteration_plans) == 4 and not any(
        "Exchange hashpartitioning(id#" in plan for plan in plans
    )
    assert (
        sum(bool(re.search(r"hashpartitioning\(src#\w+, dst#", plan)) for plan in plans)
        == 2
    )


def test_hits_iteration_scans_links_once_per_direction(spark, plans):
    scores_df = hubs_and_authorities(
        make_edges_df(spark, [(1, 2), (1, 3), (2, 3)]), iterations=1
    )
    assert_same_rows(
        collect_sorted_rows(scores_df),
        [(1, 0.6, 0.0), (2, 0.4, 1 / 3), (3, 0.0, 2 / 3)],
    )
    assert "".join(plans).count("InMemoryTableScan") == 2


def test_each_credit_is_joined_to_its_directors_only_once(spark, monkeypatch):
    joined_person_ids = []
    original_tiled_join = casting.tiled_join

    def tiled_join_spy(directors_df, cast_df, key):
        joined_person_ids.append(collect_sorted_rows(cast_df.select("pid")))
        return original_tiled_join(directors_df, cast_df, key)

    monkeypatch.setattr(casting, "tiled_join", tiled_join_spy)
    catalog = make_catalog(
        spark,
        movies=[(mid, "", "", "") for mid in "12345"],
        persons=[(pid, "", "", "") for pid in "abc"],
        directors=[("d", "", "")],
        cast_links=[("a", "1", ""), ("b", "5", ""), ("c", "2", "")],
        director_links=[("d", "1"), ("d", "5")],
    )
    recommendations = casting.recommend_performers(catalog, sweeps=0)
    assert [row[2] for row in collect_sorted_rows(recommendations.rows)] == [
        "b",
        "c",
    ] and recommendations.hits == 1
    assert joined_person_ids == [[("a",)], [("b",)]]
