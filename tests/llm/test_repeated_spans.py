"""Test repeated span removal against sliding-window counts, and maximal repeats against brute-force enumeration."""

import random
import re
from collections import Counter, defaultdict

import pytest

from reelrank.llm.repeated_spans import remove_repeated_spans, repeat_groups
from reelrank.llm.suffix_array import lcp_intervals, maximal_repeats
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_docs_df,
    make_near_duplicate,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_remove_repeated_spans(rows, window_size):
    """Yield (doc_id, kept_bytes, removed_spans) for each row after removing every repeated byte window."""
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[start : start + window_size]
        for data in encoded_texts
        for start in range(len(data) - window_size + 1)
    )
    for (doc_id, _), data in zip(rows, encoded_texts, strict=True):
        drop_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if window_counts[data[start : start + window_size]] > 1:
                drop_mask[start : start + window_size] = b"x" * window_size
        kept_bytes = bytes(
            byte
            for byte, is_dropped in zip(data, drop_mask, strict=True)
            if not is_dropped
        )
        yield doc_id, kept_bytes, [
            match.span() for match in re.finditer(b"x+", drop_mask)
        ]


def run_span_removal(docs_df, *args):
    return collect_sorted_rows(
        remove_repeated_spans(docs_df, *args).select(
            "doc_id", "kept_bytes", "removed_spans"
        )
    )


def test_span_removal_matches_reference_with_skew_and_edge_cases(spark, like_a_cluster):
    rng = random.Random(4)
    passage = generate_text(rng, 70)
    long_text = generate_text(rng, 25_000)
    other_text = generate_text(rng, 200)
    texts = [
        *(
            f"{generate_text(rng, rng.randrange(50))} {make_near_duplicate(rng, passage, n % 3)} {generate_text(rng, n % 40)}"
            for n in range(150)
        ),
        *[long_text, long_text[65_400:65_700], long_text[-200:]],
        *[
            f"<{other_text[:199]}>",
            f"[{other_text[:199]}]",
            f"<{other_text[300:500]}>",
            f"[{other_text[300:500]}]",
        ],
        *[
            "a" * 200,
            "b" * 201,
            "é" * 5000,
            f"é{other_text[600:820]}",
            f"©{other_text[600:820]}",
        ],
        *[other_text[900:1000], other_text[1000:1100], other_text[900:1100]],
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *[(None, generate_text(rng, 60))] * 2,
        (3, generate_text(rng, 60)),
    ]
    assert_same_rows(
        run_span_removal(create_docs_df(spark, rows), 200, 10),
        reference_remove_repeated_spans(rows, 200),
    )


@pytest.mark.parametrize("size", [1, 12])
def test_removes_short_repeats_over_binary_alphabet(spark, size):
    rng = random.Random(size)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(90))))
        for doc_id in range(40)
    ] + [(40, "xyz")]
    assert_same_rows(
        run_span_removal(create_docs_df(spark, rows), size, 3),
        reference_remove_repeated_spans(rows, size),
    )


def test_removes_entire_long_single_character_run(spark):
    assert run_span_removal(create_docs_df(spark, [(1, f"<{'a' * 1_000_000}>")])) == [
        (1, b"<>", [(1, 1_000_001)])
    ]


def test_preserves_extra_columns(spark):
    docs_df = add_conflicting_columns(
        create_docs_df(spark, [(1, "ab" * 150), (2, "c")])
    ).selectExpr("*", "1 AS removed_spans")
    assert preserves_conflicting_columns(remove_repeated_spans(docs_df))


def test_repeat_group_lists_all_occurrences(spark):
    rng = random.Random(5)
    passage = generate_text(rng, 40)
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 9)} {make_near_duplicate(rng, passage, 1)} {generate_text(rng, 9)}",
        )
        for doc_id in range(25)
    ]
    groups = defaultdict(list)
    covered_offsets = defaultdict(set)
    for repeat_id, n_bytes, doc_id, start in collect_sorted_rows(
        repeat_groups(create_docs_df(spark, rows), 60)
    ):
        groups[repeat_id, rows[doc_id][1][start : start + n_bytes]].append(
            (doc_id, start)
        )
        covered_offsets[doc_id].update(range(start, start + n_bytes))
    assert (
        len(groups) == len(dict(groups.keys())) and max(map(len, groups.values())) > 10
    )
    for (_, repeat), occurrences in groups.items():
        assert occurrences == [
            (doc_id, text.find(repeat)) for doc_id, text in rows if repeat in text
        ]
    for doc_id, _, spans in reference_remove_repeated_spans(rows, 60):
        assert covered_offsets[doc_id] == {
            offset for span in spans for offset in range(*span)
        }


def test_long_passage_is_single_maximal_repeat(spark):
    passage = generate_text(random.Random(6), 500)
    rows = [(1, f"a{passage}b"), (2, f"ccc{passage}"), (3, passage)]
    actual = collect_sorted_rows(
        repeat_groups(create_docs_df(spark, rows)).drop("repeat_id")
    )
    assert actual == [(len(passage), 1, 1), (len(passage), 2, 3), (len(passage), 3, 0)]


def test_lcp_intervals_of_known_suffix_array():
    suffixes = sorted(b"banana"[start:] for start in range(6))
    assert list(lcp_intervals(suffixes)) == [(3, 1, 3), (1, 0, 3), (2, 4, 6), (0, 0, 6)]


@pytest.mark.parametrize("seed", range(5))
def test_maximal_repeats_cannot_be_extended_left_or_right(seed):
    rng = random.Random(seed)
    contexts = sorted(
        [bytes(rng.choices(b"ab", k=rng.randrange(7))) for _ in range(2)]
        for _ in range(40)
    )
    occurrences = defaultdict(list)
    for i, (suffix, left_context) in enumerate(contexts):
        for left_len in range(len(left_context) + 1):
            for right_len in range(max(4 - left_len, 0), len(suffix) + 1):
                occurrences[left_context[:left_len], suffix[:right_len]].append(i)
    max_extents = {}
    for (left_context, suffix), group in occurrences.items():
        if len(group) > 1:
            max_extents[tuple(group)] = max(
                max_extents.get(tuple(group), ()), (len(left_context), len(suffix))
            )
    actual = maximal_repeats(*zip(*contexts, strict=True), 4)
    assert sorted(
        (tuple(sorted(group)), (left_len, right_len))
        for group, left_len, right_len in actual
    ) == sorted(max_extents.items())
