"""Tests that check components, traversals, triangles, communities and sketches against pure Python references."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from reelrank.operators.graph import (
    components,
    frontier,
    messaging,
    sketches,
    traversal,
)
from reelrank.operators.graph.cores import core_numbers
from reelrank.operators.graph.messaging import LinkGraph
from reelrank.operators.graph.triangles import count_triangles
from reelrank.operators.ranks.statistics import PERMILLES, estimate_quantiles
from reelrank.plans.lineage import snapshot
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_edges_df,
    collect_sorted_rows,
    run_sql,
    get_test_data_dir,
    table,
)

SHUFFLED_IDS = random.Random(2).sample(range(2000), 2000)
GRAPHS = {
    "sparse": brute_force.random_edges(1, 120, 150),
    "hub": [
        *[(v, 0) for v in range(90)],
        *[(0, v) for v in range(60, 150)],
        *brute_force.random_edges(2, 170, 80),
    ],
    "linked loops": [
        edge
        for v in range(0, 24, 3)
        for edge in ((v, v + 1), (v + 1, v + 2), (v + 2, v), (v, v + 3))
    ],
}


@pytest.fixture(params=GRAPHS)
def edges(request, monkeypatch):
    monkeypatch.setattr(messaging, "LINKS_PER_SMALL_TASK", 60)
    return GRAPHS[request.param]


def load_test_edges(scale):
    edges_table = run_sql(
        get_test_data_dir(scale),
        "SELECT src, dst FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL",
    )
    return list(zip(*edges_table.to_pydict().values(), strict=True))


@pytest.mark.parametrize(
    ("operator", "plain"),
    [
        (components.weak_components, brute_force.weak_components),
        (components.strong_components, brute_force.strong_components),
        (traversal.dead_end_layers, brute_force.dead_end_layers),
        (count_triangles, brute_force.triangles),
        (core_numbers, brute_force.core_numbers),
    ],
)
def test_operator_matches_brute_force(spark, edges, operator, plain):
    assert_same_rows(
        collect_sorted_rows(
            operator(make_edges_df(spark, [*edges, (None, 1), (999, None)]))
        ),
        plain(edges),
    )


def test_hop_distances_from_given_source_vertex(spark, edges):
    source = edges[1][0]
    assert collect_sorted_rows(
        traversal.hop_distances(make_edges_df(spark, edges), source)
    ) == brute_force.hop_distances(edges, source)


def test_hop_distances_on_sample_graph(spark):
    edge_list = load_test_edges("sf0.001")
    assert collect_sorted_rows(
        traversal.hop_distances(make_edges_df(spark, edge_list), 7)
    ) == brute_force.hop_distances(edge_list, 7)


def test_prunes_long_dead_end_chain_on_sample_graph(spark):
    edge_list = [
        *load_test_edges("sf0.001"),
        *pairwise([7, *range(-15, 0)]),
        (-12, -3),
        (-20, -21),
        (-21, -20),
        (-21, -9),
    ]
    assert_same_rows(
        collect_sorted_rows(traversal.dead_end_layers(make_edges_df(spark, edge_list))),
        brute_force.dead_end_layers(edge_list),
    )


def test_pruning_chain_does_not_rewrite_attached_cycle(spark, monkeypatch):
    snapshots = []

    def snapshot_spy(df, **metrics):
        snapshots.append(snapshot(df, **metrics))
        return snapshots[-1]

    monkeypatch.setattr(frontier, "snapshot", snapshot_spy)
    edge_list = [*pairwise([*range(5000), 0]), *pairwise([0, *range(-10, 0)])]
    assert collect_sorted_rows(
        traversal.dead_end_layers(make_edges_df(spark, edge_list))
    ) == [(v, -1 - v) for v in range(-10, 0)]
    assert sum(saved_snapshot.count for saved_snapshot in snapshots) < 40


def test_strong_components_on_sample_graph(spark):
    edge_list = load_test_edges("sf0.001")
    assert collect_sorted_rows(
        components.strong_components(make_edges_df(spark, edge_list))
    ) == brute_force.strong_components(edge_list)


def test_core_numbers_on_sample_graph(spark):
    edge_list = [*load_test_edges("sf0.001"), (-1, -1)]
    assert_same_rows(
        collect_sorted_rows(core_numbers(make_edges_df(spark, edge_list))),
        brute_force.core_numbers(edge_list),
    )


@pytest.mark.parametrize("closing", [[(0, 2)], []], ids=["off a triangle", "by itself"])
def test_core_numbers_on_chain_need_only_one_full_pass(spark, monkeypatch, closing):
    deliver_calls = []
    original_deliver = LinkGraph.deliver
    monkeypatch.setattr(
        LinkGraph,
        "deliver",
        lambda graph, messages: deliver_calls.append(1)
        or original_deliver(graph, messages),
    )
    edge_list = [*pairwise(range(8)), *closing]
    assert_same_rows(
        collect_sorted_rows(core_numbers(make_edges_df(spark, edge_list))),
        brute_force.core_numbers(edge_list),
    )
    assert len(deliver_calls) == 1


def test_isolated_self_loop_is_spider_trap_but_dangling_vertex_is_not(spark):
    components_df = components.strong_components(
        make_edges_df(spark, ["aa", "bb", "bc"], "STRING")
    )
    assert collect_sorted_rows(components_df) == [
        ("a", "a", 1, True),
        ("b", "b", 1, False),
        ("c", "c", 1, False),
    ]


def test_long_chain_forms_single_weak_component(spark):
    components_df = components.weak_components(
        make_edges_df(spark, pairwise(SHUFFLED_IDS))
    )
    assert collect_sorted_rows(components_df) == [
        (vertex, 0, 2000) for vertex in range(2000)
    ]


def test_referrer_estimates_are_within_five_percent(spark):
    edge_list = load_test_edges("sf0.01") + [(src, -1) for src in range(50_000)]
    in_degrees = Counter(dst for _, dst in edge_list)
    referrer_counts = Counter(dst for _, dst in set(edge_list))
    rows = collect_sorted_rows(
        sketches.estimate_referrers(make_edges_df(spark, edge_list))
    )
    assert {vertex: count for vertex, count, _ in rows} == in_degrees
    assert all(
        1 <= estimate <= n
        and abs(estimate - referrer_counts[v]) <= max(1, 0.05 * referrer_counts[v])
        for v, n, estimate in rows
    )


def test_heavy_hitter_threshold_is_inclusive(spark):
    edge_list = [(0, -1)] * 7 + [(0, -2)] * 6 + [(0, dst) for dst in range(6987)]
    assert collect_sorted_rows(
        sketches.heavy_targets(make_edges_df(spark, edge_list))
    ) == [(-1, 7)]


def test_reach_estimates_are_within_twenty_percent(spark):
    edge_list = load_test_edges("sf0.01")
    adjacency = brute_force.build_adjacency(set(edge_list))
    exact_reach = {
        vertex: len(brute_force.bfs_distances(adjacency, vertex, 3))
        for vertex in brute_force.get_vertices(edge_list)
    }
    estimates = dict(
        collect_sorted_rows(sketches.estimate_reach(make_edges_df(spark, edge_list)))
    )
    assert estimates.keys() == exact_reach.keys()
    assert all(
        abs(estimates[vertex] - reach) <= max(1, 0.2 * reach)
        for vertex, reach in exact_reach.items()
    )


@pytest.mark.parametrize("count", [1, 7, 50_000])
def test_quantile_estimates_are_within_rank_error_bound(spark, count):
    ranks_df = table(
        spark,
        [(n, float(n)) for n in range(1, count + 1)],
        "id BIGINT, page_rank DOUBLE",
    ).repartition(5)
    rows = collect_sorted_rows(estimate_quantiles(ranks_df))
    assert [permille for permille, _ in rows] == list(PERMILLES)
    assert all(
        abs(estimate - count * permille / 1000) <= 0.0005 * count + 1
        for permille, estimate in rows
    )
