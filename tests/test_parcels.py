"""Tests that partial sums, packed without vertex IDs to reduce shuffle size, reach the correct vertices."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelrank.operators.graph import messaging, parcels
from reelrank.operators.graph.pagerank import (
    PowerIteration,
    Weights,
    normalize,
    rank_links,
)
from reelrank.operators.graph.parcels import PackedGraph
from reelrank.operators.graph.structure import weighted_links
from reelrank.plans.settings import COPARTITION_SETTINGS, fixed_partitioning
from tests import brute_force
from tests.support import assert_same_rows, make_edges_df, collect_sorted_rows

RANDOM_EDGES = [
    divmod(pair_index, 60)
    for pair_index in random.Random(1).choices(range(3600), k=150)
]
EDGES_WITH_HUB = RANDOM_EDGES + [(3, target) for target in range(70)]


@pytest.fixture(autouse=True)
def small_lanes_and_parcels(monkeypatch):
    monkeypatch.setattr(messaging, "LINKS_PER_SMALL_TASK", 10)
    monkeypatch.setattr(parcels, "LINKS_PER_PARCEL", 5)


@pytest.mark.parametrize(
    ("edges", "hubs"),
    [(RANDOM_EDGES, None), (EDGES_WITH_HUB, [(3,)])],
    ids=["scattered", "hub"],
)
def test_exchange_sums_correctly_when_some_sources_send_no_messages(spark, edges, hubs):
    out_degrees = Counter(src for src, _ in edges)
    expected = {vertex: None for edge in edges for vertex in edge}
    for src, dst in edges:
        if src % 2:
            expected[dst] = (expected[dst] or 0) + src
    with PackedGraph(weighted_links(make_edges_df(spark, edges))) as graph:
        assert (graph.hubs and collect_sorted_rows(graph.hubs)) == hubs
        messages = graph.vertices.filter("id % 2 = 1").selectExpr("id", "id AS value")
        totals = graph.exchange(
            graph.vertices, messages, F.expr("sum(links * value) AS total")
        ).drop("lane")
        assert collect_sorted_rows(totals) == [
            (vertex, out_degrees[vertex], expected[vertex])
            for vertex in sorted(expected)
        ]


@pytest.mark.parametrize(
    ("src", "dst", "number"),
    [
        ("int(src)", "dst", "id"),
        ("struct('v' AS kind, src AS n)", "struct('v' AS kind, dst AS n)", "id.n"),
    ],
    ids=["two integer types", "structs"],
)
def test_rank_links_supports_any_id_type_and_duplicate_edges(spark, src, dst, number):
    edges = EDGES_WITH_HUB + RANDOM_EDGES[:40]
    links = make_edges_df(spark, edges).selectExpr(
        f"{src} AS src", f"{dst} AS dst", "1L AS links"
    )
    null_dst_links = links.withColumn("dst", F.expr("nullif(dst, dst)"))
    ranks = rank_links(links.union(null_dst_links), 3, stored=True).select(
        number, "page_rank"
    )
    assert_same_rows(collect_sorted_rows(ranks), brute_force.pagerank(edges, 3).items())


def test_long_run_with_hub_stays_correct_after_state_is_materialized(spark):
    ranks = rank_links(weighted_links(make_edges_df(spark, EDGES_WITH_HUB)), 14)
    assert_same_rows(
        collect_sorted_rows(ranks), brute_force.pagerank(EDGES_WITH_HUB, 14).items()
    )


def test_each_partition_has_one_key_and_iteration_shuffles_only_packed_messages(
    spark, capsys
):
    with PackedGraph(weighted_links(make_edges_df(spark, RANDOM_EDGES))) as graph:
        solver = PowerIteration(graph, rank=Weights())
        state = next(solver.iterate(solver.uniform_start()))
        partition_keys = collect_sorted_rows(
            state.rows.select(F.spark_partition_id(), "lane").distinct()
        )
        with fixed_partitioning(spark, graph.partitions):
            solver.step(state).explain()
    plan = capsys.readouterr().out
    assert [partition for partition, _ in partition_keys] == [0, 1, 2, 3]
    assert plan.count("ENSURE_REQUIREMENTS") == 1 and "ObjectHashAggregate" not in plan


def test_packed_graph_is_recomputed_in_same_order_after_cache_eviction(spark):
    with PackedGraph(weighted_links(make_edges_df(spark, EDGES_WITH_HUB))) as graph:
        solver = PowerIteration(graph, rank=Weights())
        states = solver.iterate(solver.uniform_start())
        for _ in range(3):
            state = next(states)
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
    assert_same_rows(
        collect_sorted_rows(normalize(state.rows, graph.vertex_count)),
        brute_force.pagerank(EDGES_WITH_HUB, 3).items(),
    )


def test_rank_links_leaves_session_config_and_cache_unchanged(spark):
    def get_session_state():
        return [spark.conf.get(name) for name in COPARTITION_SETTINGS], set(
            spark.sparkContext._jsc.getPersistentRDDs()
        )

    state_before = get_session_state()
    rank_links(weighted_links(make_edges_df(spark, RANDOM_EDGES)), 1)
    assert get_session_state() == state_before
