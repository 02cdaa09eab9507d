"""Test boilerplate line removal against a pure-Python reference implementation."""

import random
from collections import defaultdict

from reelrank.llm.repeated_lines import drop_repeated_lines
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_docs_df,
    preserves_conflicting_columns,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_remove_repeated_lines(rows, min_documents, min_chars):
    def normalize(line):
        return "".join(
            char.lower() if "A" <= char <= "Z" else char
            for char in line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        drop_mask = [
            len(normalize(line)) >= min_chars
            and len(doc_ids_by_line[normalize(line)]) >= min_documents
            for line in lines
        ]
        cleaned_text = "\n".join(
            line
            for line, is_dropped in zip(lines, drop_mask, strict=True)
            if not is_dropped
        )
        yield doc_id, text and cleaned_text, len(lines), [
            i for i, is_dropped in enumerate(drop_mask) if is_dropped
        ]


def test_line_removal_matches_reference_with_edge_cases_and_long_documents(
    spark, like_a_cluster
):
    rng = random.Random(3)
    line_pool = [
        "Menu",
        " MENU\r",
        "menu\u00a0",
        "É",
        "é",
        "éé",
        "",
        " ",
        "\x1cmenu",
        *(f"row {n}" for n in range(150)),
    ]
    rows = [
        (
            n,
            "\n".join(
                rng.choices(line_pool[: rng.choice([9, 159])], k=rng.randrange(9))
            ),
        )
        for n in range(150)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (None, "menu\nown"),
        (5, "other\nMenu"),
        (999, "\n".join(["menu", "mine"] * 50_000)),
    ]
    result_df = drop_repeated_lines(
        add_conflicting_columns(create_docs_df(spark, rows)),
        min_documents=3,
        min_chars=2,
    )
    assert_same_rows(
        collect_sorted_rows(
            result_df.select("doc_id", "text", "n_lines", "dropped_lines")
        ),
        reference_remove_repeated_lines(rows, 3, 2),
    )
    assert preserves_conflicting_columns(result_df)


def test_default_threshold_requires_ten_distinct_documents(spark):
    rows = [(doc_id, "nine\nnine\nten") for doc_id in range(9)] * 2 + [(9, "ten")]
    result_df = drop_repeated_lines(
        create_docs_df(spark, rows).selectExpr(
            "*", "'stale' AS n_lines", "0 AS dropped_lines"
        )
    )
    assert collect_sorted_rows(result_df.drop("doc_id").distinct()) == [
        ("", 1, [0]),
        ("nine\nnine", 3, [2]),
    ]
