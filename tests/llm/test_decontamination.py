"""Test benchmark decontamination against a brute-force edit-distance search. Items and edits are synthetic."""

import random

import pytest

from reelrank.llm.decontamination import (
    benchmark_quotes,
    contamination_report,
    drop_contaminated,
)
from reelrank.llm.passage_index import MatchRule, PassageIndex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_docs_df,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, table

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between the pattern and any substring of the text."""
    prev_row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        curr_row = [i]
        for j, text_char in enumerate(text):
            curr_row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    curr_row[-1] + 1,
                )
            )
        prev_row = curr_row
    return min(prev_row)


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", text[pos] + "y"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("seed", range(3))
def test_filtered_banded_search_matches_brute_force(seed):
    rng = random.Random(seed)
    rule = MatchRule(passage_chars=30, stride=5, error_rate=0.15, q=4, min_chars=12)
    items = ["".join(rng.choices("abcd", k=size)) for size in (11, 12, 20, 30, 47)] + [
        "ab" * 20
    ]
    noise = ["".join(rng.choices("abcd", k=rng.randrange(25))) for _ in range(61)]
    texts = [
        noise[n]
        + apply_random_edits(rng, rng.choice(items), rng.randrange(9))
        + noise[n + 1]
        for n in range(60)
    ]
    for text, matches in zip(texts, PassageIndex(items, rule).find(texts), strict=True):
        expected = {}
        for item_index, item in enumerate(items[1:], 1):
            passages = [
                item[start : start + 30] for start in range(0, len(item) - 30, 5)
            ] + [item[-30:]]
            distance = min(
                min_substring_edit_distance(passage, text) for passage in passages
            )
            if distance <= rule.edit_budget(len(passages[0])):
                expected[item_index] = distance
        assert {
            item_index: distance for item_index, _, _, distance in matches
        } == expected


def test_finds_reformatted_edited_partial_and_long_document_matches(spark):
    rng = random.Random(6)
    items = [generate_text(rng, 45) for _ in range(6)]
    filler = generate_text(rng, 60_000)
    rows = [
        (1, f"Ä {items[0]} end"),
        (2, items[1].upper().replace(" ", " ,\n")),
        (3, apply_random_edits(rng, items[2], 12)),
        (4, f"{generate_text(rng, 30)} {items[3][50:150]} {generate_text(rng, 30)}"),
        (5, f"{filler} {items[4]} {items[5]}"),
        (6, f"{generate_text(rng, 30)} {items[0][:45]}"),
        (7, f"{items[0][45:90]} yes"),
    ]
    benchmark_df = table(
        spark,
        [*enumerate(items), (0, items[0]), (8, None), (9, "yes"), (10, "?" * 99)],
        ITEM_SCHEMA,
    )
    matches = collect_sorted_rows(
        benchmark_quotes(
            create_docs_df(spark, rows).coalesce(1), benchmark_df, block_chars=700
        ).drop("text_hash")
    )
    assert [row[:2] for row in matches] == [
        (1, 0),
        (2, 1),
        (3, 2),
        (4, 3),
        (5, 4),
        (5, 5),
    ]
    assert matches[0][2:] == (2, 1 + len(items[0]), 0)
    assert matches[4][2:] == (len(filler) + 1, len(filler) + len(items[4]), 0)


def test_flags_contamination_per_row_with_null_and_duplicate_ids(spark):
    item = generate_text(random.Random(7), 30)
    contaminated_rows = [(-5, item), (None, item), (4, item), (4, item)]
    docs_df = add_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_ROWS + contaminated_rows)
    )
    benchmark_df = table(spark, [(None, item)], ITEM_SCHEMA)
    expected_flags = [
        (doc_id, text == item) for doc_id, text in EDGE_CASE_ROWS + contaminated_rows
    ]
    assert_same_rows(
        collect_sorted_rows(contamination_report(docs_df, benchmark_df).drop("quotes")),
        expected_flags,
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert_same_rows(
        collect_sorted_rows(clean_df.select("doc_id", "text")), EDGE_CASE_ROWS
    )
    assert preserves_conflicting_columns(clean_df)
    assert drop_contaminated(docs_df, table(spark, [], ITEM_SCHEMA)).count() == len(
        expected_flags
    )
