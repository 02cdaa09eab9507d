"""Tests for PageRank and the ranking jobs, using known values and a full transition matrix as references."""

import pytest

from reelrank.errors import MalformedLineError, MissingInputError, StateMismatchError
from reelrank.jobs import ranking
from reelrank.jobs.resumable import rank_resumably
from reelrank.operators.graph import messaging
from reelrank.operators.graph.messaging import LinkGraph
from reelrank.operators.graph.pagerank import (
    PowerIteration,
    Weights,
    normalize,
    pagerank,
    personalized_pagerank,
)
from reelrank.operators.graph.structure import weighted_links
from reelrank.plans.settings import fixed_partitioning
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_edges_df,
    collect_sorted_rows,
    fail_before_commit,
)

SMALL_GRAPH = [(0, 1), (0, 2), (2, 3)]

# Ranks after ten iterations, computed with exact fractions.
EXPECTED_RANKS = {
    "0>1 0>2 2>3": {
        "0": 0.187616917751,
        "1": 0.209167137038,
        "2": 0.271550219287,
        "3": 0.331665725924,
    },
    "a>b b>c c>a": {"a": 0.333333333333, "b": 0.333333333333, "c": 0.333333333333},
    "a>b a>b a>c b>a c>a": {
        "a": 0.473839249067,
        "b": 0.339077927523,
        "c": 0.187082823411,
    },
    "a>a a>b": {"a": 0.654536955524, "b": 0.345463044476},
    "a>a": {"a": 1.0},
    "1>2 10>2 2>01": {
        "01": 0.360343367020,
        "1": 0.131934372145,
        "10": 0.131934372145,
        "2": 0.375787888690,
    },
    "a>b b>a c>d": {
        "a": 0.442249798613,
        "b": 0.442249798613,
        "c": 0.046942807565,
        "d": 0.068557595209,
    },
    "a>h b>h c>h": {
        "a": 0.179747042133,
        "b": 0.179747042133,
        "c": 0.179747042133,
        "h": 0.460758873600,
    },
}


@pytest.mark.parametrize("graph", EXPECTED_RANKS)
def test_pagerank_matches_known_values(spark, graph):
    edges = make_edges_df(spark, [edge.split(">") for edge in graph.split()], "STRING")
    assert dict(collect_sorted_rows(pagerank(edges))) == pytest.approx(
        EXPECTED_RANKS[graph], abs=1e-12
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_multigraph_ranks_are_independent_of_row_order_and_partitioning(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(messaging, "LINKS_PER_SMALL_TASK", 10 * seed)
    edges = brute_force.random_edges(seed, 25, 45)
    ranks = collect_sorted_rows(
        pagerank(
            make_edges_df(spark, sorted(edges, reverse=True)).repartition(1 + 2 * seed)
        )
    )
    assert_same_rows(ranks, brute_force.pagerank(edges).items())
    assert sum(rank for _, rank in ranks) == pytest.approx(1)


def test_splitting_hubs_across_partitions_preserves_ranks(spark, monkeypatch):
    monkeypatch.setattr(messaging, "LINKS_PER_SMALL_TASK", 10)
    edges = (
        brute_force.random_edges(4, 60, 90)
        + [(3, target) for target in range(60)]
        + [(5, 7)] * 70
    )
    with LinkGraph(weighted_links(make_edges_df(spark, edges))) as graph:
        assert (collect_sorted_rows(graph.hubs), graph.partitions) == ([(3,)], 4)
    ranks = pagerank(make_edges_df(spark, edges), 4, Weights(0.2, 0.5, 0.3))
    assert_same_rows(
        collect_sorted_rows(ranks),
        brute_force.pagerank(edges, 4, 0.2, 0.5, 0.3).items(),
    )


def test_iteration_shuffles_only_aggregated_messages(spark, monkeypatch, capsys):
    monkeypatch.setattr(messaging, "LINKS_PER_SMALL_TASK", 10)
    with LinkGraph(
        weighted_links(make_edges_df(spark, brute_force.random_edges(1, 100, 400)))
    ) as graph:
        solver = PowerIteration(graph, rank=Weights())
        state = next(solver.iterate(solver.uniform_start()))
        with fixed_partitioning(spark, graph.partitions):
            solver.step(state).explain()
    assert capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1


def test_cache_eviction_between_iterations_preserves_ranks(spark):
    with LinkGraph(weighted_links(make_edges_df(spark, SMALL_GRAPH))) as graph:
        solver = PowerIteration(graph, rank=Weights())
        states = solver.iterate(solver.uniform_start())
        for _ in range(3):
            state = next(states)
            for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                cached_rdd.unpersist(True)
    assert_same_rows(
        collect_sorted_rows(normalize(state.rows, 4)),
        brute_force.pagerank(SMALL_GRAPH, 3).items(),
    )


@pytest.mark.parametrize(
    "weights", [(0.1, 0.85, 0.1), (-0.1, 1.0, 0.1), (float("nan"), 0.5, 0.5)]
)
def test_weights_must_be_probabilities(weights):
    with pytest.raises(ValueError, match="sum to 1"):
        Weights(*weights)


def test_personalized_pagerank_ignores_unknown_seed_ids(spark):
    edges = make_edges_df(spark, [(1, 2), (2, 1), (3, 1)])
    ranks = collect_sorted_rows(personalized_pagerank(edges, [1, 99], iterations=1))
    assert_same_rows(ranks, [(1, True, 0.15), (2, False, 0.85), (3, False, 0.0)])
    with pytest.raises(ValueError, match="no home vertex"):
        personalized_pagerank(edges, [99])


def test_resumed_run_ignores_uncommitted_iteration_and_publishes_on_completion(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "reelrank")
    edges = make_edges_df(spark, SMALL_GRAPH)
    paths = (str(tmp_path / "progress"), str(tmp_path / "ranks"))
    with fail_before_commit("_commits/00000003"), pytest.raises(InterruptedError):
        rank_resumably(edges, *paths, iterations=4)
    assert (tmp_path / "progress" / "commit=3").exists() and not (
        tmp_path / "ranks"
    ).exists()
    assert_same_rows(
        collect_sorted_rows(rank_resumably(edges, *paths, iterations=4)),
        brute_force.pagerank(SMALL_GRAPH, 4).items(),
    )
    assert "going on after iteration 2" in caplog.text


def test_resumable_run_retains_only_last_two_iterations(spark, tmp_path):
    rank_resumably(
        make_edges_df(spark, SMALL_GRAPH),
        str(tmp_path / "progress"),
        str(tmp_path / "ranks"),
        iterations=4,
    )
    assert sorted(
        commit_dir.name for commit_dir in tmp_path.glob("progress/commit=*")
    ) == ["commit=3", "commit=4"]


def test_resume_rejects_checkpoint_with_different_input_or_weights(spark, tmp_path):
    edges = make_edges_df(spark, SMALL_GRAPH)
    paths = (str(tmp_path / "progress"), str(tmp_path / "ranks"))
    assert rank_resumably(edges, *paths, stop_after=1) is None
    with pytest.raises(StateMismatchError):
        rank_resumably(make_edges_df(spark, [*SMALL_GRAPH, (0, 1)]), *paths)
    with pytest.raises(StateMismatchError):
        rank_resumably(edges, *paths, weights=Weights(0.0, 0.85, 0.15))


def test_strict_job_fails_before_modifying_output(spark, tmp_path):
    edges_path = tmp_path / "edges.txt"
    output_dir = tmp_path / "ranks"
    edges_path.write_text("0 1\n")
    ranking.rank_edge_list(spark, str(edges_path), str(output_dir), iterations=1)
    files_before = sorted(output_dir.iterdir())
    edges_path.write_text("0 1\n\n")
    with pytest.raises(MalformedLineError):
        ranking.rank_edge_list(spark, str(edges_path), str(output_dir))
    assert sorted(output_dir.iterdir()) == files_before


def test_rank_and_export_reuses_only_completed_rank_output_for_same_edges(
    spark, tmp_path
):
    edges_path = tmp_path / "edges.txt"
    names_path = tmp_path / "names.txt"
    ranks_dir = tmp_path / "ranks"

    def run_job():
        exported_df = ranking.rank_and_export(
            spark,
            *map(str, (edges_path, names_path, ranks_dir, tmp_path / "csv")),
            iterations=1
        )
        return collect_sorted_rows(exported_df), set(ranks_dir.glob("part-*"))

    edges_path.write_text("0 1\n0 2\n2 3\n")
    with pytest.raises(MissingInputError):
        run_job()
    initial_part_files = set(ranks_dir.glob("part-*"))
    names_path.write_text("2 Noor\n")
    exported_rows, part_files = run_job()
    assert_same_rows(exported_rows, [(2, "Noor", 0.285416666667)], 1e-6)
    assert part_files == initial_part_files

    next(ranks_dir.glob("_finished-*")).unlink()
    assert run_job()[1].isdisjoint(initial_part_files)
    edges_path.write_text("2 2\n")
    assert run_job()[0] == [(2, "Noor", 1.0)]


def test_strict_run_does_not_reuse_rank_output_from_lenient_run(spark, tmp_path):
    paths = [
        str(tmp_path / name) for name in ("edges.txt", "names.txt", "ranks", "csv")
    ]
    (tmp_path / "edges.txt").write_text("0 1\nlonely\n")
    (tmp_path / "names.txt").write_text("1 Noor\n")
    assert (
        ranking.rank_and_export(
            spark, *paths, str(tmp_path / "quarantine"), iterations=1
        ).count()
        == 1
    )
    with pytest.raises(MalformedLineError):
        ranking.rank_and_export(spark, *paths, iterations=1)
