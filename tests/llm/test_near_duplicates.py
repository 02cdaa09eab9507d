"""Test near-duplicate grouping against an all-pairs comparison, plus sketches, tiling and connected components."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest

from reelrank.llm.minhash import MinHashScheme
from reelrank.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from reelrank.llm.tiles import plan_bucket_splits, replicate_to_tiles
from reelrank.llm.unions import components
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_docs_df,
    make_near_duplicate,
    preserves_conflicting_columns,
    generate_text,
    compute_component_ids,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, make_edges_df, collect_sorted_rows


def shingle_set(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(rows):
    shingle_sets = [shingle_set(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 4 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * len(shingle_sets[a] | shingle_sets[b])
    ]
    groups = compute_component_ids(len(rows), edges)
    min_doc_ids = {}
    for group, (doc_id, _) in zip(groups, rows, strict=True):
        if doc_id is not None:
            min_doc_ids[group] = min(doc_id, min_doc_ids.get(group, doc_id))
    labelled_rows = zip(rows, shingle_sets, map(min_doc_ids.get, groups), strict=True)
    return [
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in labelled_rows
    ]


def make_word_sequence(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def test_groups_match_brute_force_with_skewed_buckets_and_edge_cases(
    spark, like_a_cluster
):
    rng = random.Random(1)
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 80)
    long_text = generate_text(rng, 30_000)
    variant = make_near_duplicate(rng, base_text, 2)
    texts = [
        *(make_near_duplicate(rng, base_text, rng.randrange(7)) for _ in range(220)),
        *(f"{variant} {i}" for i in range(40)),
        *(
            f"{boilerplate} {generate_text(rng, rng.randrange(5, 40))}"
            for _ in range(80)
        ),
        *(make_word_sequence(start, start + 100) for start in range(1000, 1400, 10)),
        *(generate_text(rng, rng.randrange(1, 60)) for _ in range(60)),
        *["One  two\tTHREE", "one two three", "ÜBER", "über", "a\u00a0b", "a b"],
        *[
            long_text,
            make_near_duplicate(rng, long_text, 100),
            long_text[: len(long_text) // 2],
        ],
    ]
    rows = [
        *zip(rng.sample(range(10_000), len(texts)), texts, strict=True),
        *EDGE_CASE_ROWS,
        (None, base_text),
    ]
    groups_df = near_duplicate_groups(
        add_conflicting_columns(create_docs_df(spark, rows)), block_rows=8
    )
    assert_same_rows(collect_sorted_rows(groups_df), brute_force_groups(rows))


def test_merges_similar_clusters_without_cross_cluster_nearest_neighbours(spark):
    variants = [
        make_word_sequence(0, 200),
        make_word_sequence(20, 220),
        make_word_sequence(55, 255),
    ]
    rows = [(n, f"{variants[n // 30]} end{n}") for n in range(90)]
    assert collect_sorted_rows(
        near_duplicate_groups(create_docs_df(spark, rows))
        .groupBy("component_id")
        .count()
    ) == [(0, 60), (60, 30)]


def test_jaccard_threshold_is_inclusive_and_exact(spark):
    rows = [
        (1, make_word_sequence(0, 404)),
        (2, make_word_sequence(0, 304)),
        (3, make_word_sequence(500, 904)),
    ]
    groups_df = near_duplicate_groups(
        create_docs_df(spark, [*rows, (4, make_word_sequence(500, 803))])
    )
    assert collect_sorted_rows(groups_df) == [
        (1, 400, 1, True),
        (2, 300, 1, False),
        (3, 400, 3, True),
        (4, 299, 4, True),
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    text = make_word_sequence(0, 100)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} other"),
        (None, text),
        *EDGE_CASE_ROWS,
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(create_docs_df(spark, rows))
    )
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df.select("doc_id"))
    ] == [None, None, -5, -5, -4, -3, -2, -1, 3]
    assert preserves_conflicting_columns(deduplicated_df)


@pytest.mark.parametrize("similarity", [0.75, 0.9])
def test_odd_sketches_estimate_similarity_without_false_negatives_at_threshold(
    similarity,
):
    scheme, distances = MinHashScheme(), []
    for start in range(0, 300_000, 1000):
        texts = make_word_sequence(start, start + 204), make_word_sequence(
            start, start + 4 + round(200 * similarity)
        )
        (*_, buckets, sketch), (*_, other_buckets, other_sketch) = map(
            scheme.signature, texts
        )
        assert (buckets == other_buckets).any()
        sketch_arrays = [
            np.frombuffer(sketch_bytes, np.uint64)[None]
            for sketch_bytes in (sketch, other_sketch)
        ]
        distances.append(scheme.sketch_distances(*sketch_arrays).item())
    assert np.mean(distances) == pytest.approx(
        scheme.expected_distance(similarity), rel=0.04
    )
    assert max(distances) <= scheme.max_distance < scheme.expected_distance(0.6)


def test_tiles_are_bounded_and_emit_each_pair_once_except_within_dominant_label(spark):
    members_df = spark.range(600).selectExpr(
        "0L AS bucket", "id", "if(id < 540, -1, id) AS label"
    )
    tiled_df = replicate_to_tiles(members_df, plan_bucket_splits(members_df, 20))
    assert tiled_df.groupBy("tile").count().filter("count > 80").isEmpty()
    pairs_df = (
        tiled_df.alias("a")
        .join(tiled_df.alias("b"), "tile")
        .filter("a.id < b.id AND a.side = -b.side")
    )
    assert collect_sorted_rows(pairs_df.selectExpr("a.id AS a", "b.id AS b")) == [
        p for p in combinations(range(600), 2) if p[1] >= 540
    ]


def test_connected_components_of_chain_and_star_across_tasks(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(600), 600)),
        *[(600, leaf) for leaf in range(601, 1000)],
        (1000, 1001),
    ]
    labels = dict(
        collect_sorted_rows(components(make_edges_df(spark, edges), links_per_task=100))
    )
    assert compute_component_ids(1002, labels.items()) == compute_component_ids(
        1002, edges
    )
    assert len(set(labels.values())) == 3
