"""Test embedding similarity groups against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from reelrank.llm.similar_vectors import similar_vector_groups
from reelrank.llm.spill_forest import SpillForest, unit_vectors
from tests.llm.support import compute_component_ids, add_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, table

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_groups(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.9
    component_ids = compute_component_ids(len(vectors), np.argwhere(adjacency).tolist())
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, component_id, vec_id == component_id)
        for vec_id, component_id in enumerate(component_ids)
    ]


def test_edges_are_counted_once_across_trees_tiles_cliques_and_duplicates(
    spark, like_a_cluster
):
    rng = np.random.default_rng(1)
    centroid, (u, v) = rng.normal(size=24), np.eye(24)[:2]
    vector_sets = [
        rng.normal(size=(300, 24)),
        centroid
        + rng.normal(size=(250, 24)) * rng.choice([0.02, 0.3, 0.45], size=(250, 1)),
        np.tile(centroid * 3, (40, 1)),
        [np.cos(angle) * u + np.sin(angle) * v for angle in np.arange(0, 3, 0.3)],
    ]
    vectors = rng.permutation(np.vstack(vector_sets))
    groups_df = similar_vector_groups(
        table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA),
        recall=0.999999,
        leaf_size=40,
    )
    assert collect_sorted_rows(groups_df) == brute_force_groups(vectors)


def test_isolates_invalid_vectors_and_counts_rows_with_null_or_duplicate_ids(spark):
    nan, infinity = float("nan"), float("inf")
    unmatched_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [infinity, 1.0],
    ] * 2 + [[1.0, 0.0, 0.0], [-1.0, 0.0]]
    similar_rows = [
        (50, [1.0, 0.0]),
        (50, [1.0, 0.0]),
        (None, [1e300, 1e299]),
        (60, [1e-300, 0.0]),
    ]
    vectors_df = table(
        spark,
        [*enumerate(unmatched_vectors), *similar_rows, (None, None)],
        VECTOR_SCHEMA,
    )
    groups_df = similar_vector_groups(add_conflicting_columns(vectors_df))
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(unmatched_vectors)), None]
    ]
    assert_same_rows(
        collect_sorted_rows(groups_df),
        [*singletons, *[(vec_id, 3, 50, vec_id == 50) for vec_id, _ in similar_rows]],
    )


@pytest.mark.parametrize("vectors", [10**3, 10**6, 10**9])
def test_forest_maintains_recall_at_threshold_across_dataset_sizes(vectors):
    rng = np.random.default_rng(2)
    forest = SpillForest.sized_for(vectors, 0.9, 0.99, 512)
    anchors = unit_vectors(rng.normal(size=(1500, 64)))
    orthogonal = rng.normal(size=(1500, 64))
    orthogonal = unit_vectors(
        orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    )
    leaf_pairs = zip(
        forest.leaves(anchors),
        forest.leaves(0.9 * anchors + np.sqrt(0.19) * orthogonal),
        strict=True,
    )
    assert (
        np.mean(
            [
                np.isin(anchor_leaves, neighbour_leaves).any()
                for anchor_leaves, neighbour_leaves in leaf_pairs
            ]
        )
        > 0.975
    )
