"""Test the built-in queries on tables small enough to compute the expected results by hand or in plain Python."""

import numpy as np
import pytest

from reelrank.queries import catalog_reports, collection, ranking
from tests import brute_force
from tests.support import (
    assert_same_rows,
    add_line_numbers,
    collect_sorted_rows,
    write_data_folder,
)

# Vertices 1 and 3 are dangling, and vertex 3 has no saved rank.
EDGES = [(0, 1), (0, 2), (2, 3)]
SAVED_RANKS = [(0, 0.4), (1, 0.05), (2, 0.2)]

# Transition probability from each source vertex (row) to each destination (column) when following a link.
TRANSITION_MATRIX = np.array(
    [
        [0, 1 / 2, 1 / 2, 0],
        [1 / 3, 0, 1 / 3, 1 / 3],
        [0, 0, 0, 1],
        [1 / 3, 1 / 3, 1 / 3, 0],
    ]
)
FIRST_ITERATION_RANKS = [
    0.15 + 0.85 * inflow for inflow in (2 / 3, 5 / 6, 7 / 6, 4 / 3)
]

TABLES = {
    "edges": add_line_numbers((*edge, None) for edge in EDGES),
    "saved_ranks": SAVED_RANKS,
    "movies": add_line_numbers(
        [("1", "A", "1991", "6"), ("2", "B", "1995", "8"), ("3", "C", "????", "n/a")]
    ),
    "persons": add_line_numbers([("p", "Ann", "Old", "F"), ("q", "Bo", "Li", "M")]),
    "directors": add_line_numbers([("d", "Al", "Moor"), ("e", "Dee", "Ray")]),
    "cast_links": add_line_numbers(
        [("p", "1", "x"), ("p", "1", "y"), ("q", "1", "z"), ("q", "2", "z")]
    ),
    "director_links": add_line_numbers(
        [("d", "1"), ("d", "2"), ("d", "2"), ("d", "3")]
    ),
    "catalog_lines": add_line_numbers(
        [
            ("persons", "p,Ann,New,F"),
            ("movies", "2,B,1995,8"),
            ("movies", "3,C,1999"),
            ("movies", "4,D,2000"),
        ]
    ),
}


def expected_warm_start_ranks():
    initial_ranks = np.array([0.4, 0.05, 0.2, 0.25]) / 0.9
    return list(
        enumerate(
            initial_ranks
            @ np.linalg.matrix_power(
                0.05 * np.eye(4) + 0.85 * TRANSITION_MATRIX + 0.10 / 4, 10
            )
        )
    )


def expected_converged_ranks():
    rank_history = [
        np.array(list(brute_force.pagerank(EDGES, i).values())) for i in range(30)
    ]
    iterations = next(
        i
        for i in range(1, 30)
        if np.abs(rank_history[i] - rank_history[i - 1]).sum() < 1e-4
    )
    return [
        (vertex, rank, iterations)
        for vertex, rank in enumerate(rank_history[iterations])
    ]


def expected_rank_breakdown():
    components = zip(
        [0.4, 0.05, 0.2, 0.25],
        [0.0, 0.17, 0.17, 0.17],
        [0.3, 0.25, 0.3, 0.05],
        strict=True,
    )
    rows = [
        (rank, 0.05 * rank, inflow, 0.85 * dangling_mass / 3, 0.025)
        for rank, inflow, dangling_mass in components
    ]
    return [(vertex, *row, sum(row[1:])) for vertex, row in enumerate(rows)]


EXPECTED = {
    ranking.init_ranks: [(vertex, 1.0) for vertex in range(4)],
    ranking.pagerank_step: list(enumerate(FIRST_ITERATION_RANKS)),
    ranking.normalize_ranks: [
        (vertex, rank / 4) for vertex, rank in enumerate(FIRST_ITERATION_RANKS)
    ],
    ranking.contributions: [
        *[
            (vertex, vertex, "stay", amount)
            for vertex, amount in enumerate([0.02, 0.0025, 0.01])
        ],
        *[(dst, src, "link", 0.17) for src, dst in EDGES],
    ],
    ranking.pagerank_round_breakdown: expected_rank_breakdown(),
    ranking.dangling_inflow: [(row[0], row[4]) for row in expected_rank_breakdown()],
    ranking.pagerank_warm_start: expected_warm_start_ranks(),
    ranking.pagerank_converged: expected_converged_ranks(),
    # The score ratio of the two-link hub to the one-link hub doubles in each of the ten iterations.
    ranking.hub_authority_scores: [
        (0, 1024 / 1025, 0),
        (1, 0, 512 / 1025),
        (2, 1 / 1025, 512 / 1025),
        (3, 0, 1 / 1025),
    ],
    catalog_reports.director_careers: [
        ("d", "Al", "Moor", 3, 2, 1991, 1995, 7.0, "2"),
        ("e", "Dee", "Ray", 0, 0, None, None, None, None),
    ],
    catalog_reports.movie_year_rollup: [
        ("year", "1991", 1, 6.0, 3, 2),
        ("year", "1995", 1, 8.0, 1, 1),
        ("year", "unknown", 1, None, 0, 0),
        ("decade", "1990", 2, 7.0, 4, 2),
        ("decade", "unknown", 1, None, 0, 0),
        ("all", "all", 3, 7.0, 4, 2),
    ],
    collection.movie_collection_changes: [
        ("1", "updated", ["cast"]),
        ("3", "updated", ["year", "rank"]),
        ("4", "inserted", []),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, query):
    assert_same_rows(collect_sorted_rows(query(spark, data_dir)), EXPECTED[query])
