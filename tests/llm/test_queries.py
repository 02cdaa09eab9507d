"""Test the predefined corpus queries and the pipeline on sample, synthetic and empty tables."""

import hashlib
import random
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelrank.llm import queries
from reelrank.llm.corpus import SCHEMAS, tokenizer_path
from reelrank.llm.pieces import decode_pieces
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_near_duplicate,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_classifiers import junk
from tests.llm.test_repeated_spans import reference_remove_repeated_spans
from tests.llm.test_similar_vectors import brute_force_groups
from tests.llm.test_tokens import reference_token_counts
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    get_test_data_dir,
    table,
)


def stored(data_dir, table_name, *columns):
    values = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values.values(), strict=True))


def write_corpus(output_dir, **tables):
    for table_name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(table_name, []), schema),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_documents, queries.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.repeated_line_removal, queries.REPEATED_LINE_REMOVAL_SQL),
    ],
    ids=["near duplicates", "repeated lines"],
)
def test_query_matches_reference_sql(spark, query, statement):
    data_dir = get_test_data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        assert_same_table(
            query(spark, data_dir).toArrow(), pa.table(connection.sql(statement))
        )


def test_span_removal_digests_match_python_reference(spark):
    data_dir = get_test_data_dir("sf0.001")
    expected = [
        (
            doc_id,
            len(kept_bytes) + num_removed,
            num_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, spans in reference_remove_repeated_spans(
            stored(data_dir, "documents", "doc_id", "text"), 200
        )
        for num_removed in [sum(end - start for start, end in spans)]
    ]
    assert_same_rows(
        collect_sorted_rows(queries.repeated_span_removal(spark, data_dir)), expected
    )


def test_token_counts_and_encodings_on_sample_documents(spark):
    data_dir = get_test_data_dir("sf0.001")
    ids, texts = zip(*stored(data_dir, "documents", "doc_id", "text"), strict=True)
    reference_rows = zip(ids, texts, reference_token_counts(texts), strict=True)
    expected = [
        (doc_id, len(text.encode()), num_tokens, num_tokens > 1024)
        for doc_id, text, num_tokens in reference_rows
    ]
    assert_same_rows(
        collect_sorted_rows(queries.token_counts(spark, data_dir)), expected
    )
    assert queries.piece_encodings(spark, data_dir).filter(
        "parity AND round_trip"
    ).count() == len(ids)


def test_sample_embedding_groups_match_brute_force(spark):
    data_dir = get_test_data_dir("sf0.001")
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                stored(data_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert collect_sorted_rows(
        queries.near_duplicate_embeddings(spark, data_dir)
    ) == brute_force_groups(vectors)


def test_contamination_flags_all_exact_matches_and_few_other_documents(spark):
    data_dir = get_test_data_dir("sf0.01")
    items = [text for (text,) in stored(data_dir, "benchmark", "text")]
    docs = stored(data_dir, "documents", "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, data_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )


@pytest.mark.parametrize(
    ("query", "label", "modulus", "remainder", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 5, 0, 0.98),
        (queries.quality_scores, "quality", 3, 1, 0.995),
    ],
)
def test_held_out_accuracy_on_sample_labels(
    spark, query, label, modulus, remainder, accuracy
):
    data_dir = get_test_data_dir("sf0.1")
    ground_truth = dict(stored(data_dir, "labels", "doc_id", label))
    rows = query(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % modulus == remainder)
        for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in ground_truth]
    assert (
        np.mean([row.predicted == ground_truth[row.doc_id] for row in held_out_rows])
        >= accuracy
    )


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, query):
    data_dir = get_test_data_dir("sf0.001")
    scores = collect_sorted_rows(query(spark, data_dir))
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in scores if is_held_out}
    labels = stored(data_dir, "labels", "doc_id", "quality", "toxic")
    flipped_labels = [
        (doc_id, *(label ^ (doc_id in held_out_ids) for label in doc_labels))
        for doc_id, *doc_labels in labels
    ]
    documents = [
        (*row, None, None, None)
        for row in stored(data_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        collect_sorted_rows(
            query(
                spark,
                write_corpus(tmp_path, documents=documents, labels=flipped_labels),
            )
        ),
        scores,
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_scores,
        queries.token_counts,
        queries.repeated_line_removal,
        queries.benchmark_contamination,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.quality_scores,
        queries.piece_encodings,
        queries.repeated_span_removal,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a synthetic corpus and return its directory and the texts the pipeline should output."""
    rng = random.Random(13)
    clean_texts = {n: generate_text(rng, rng.randrange(60, 150)) for n in range(200)}
    benchmark_item = generate_text(rng, 30)
    footer = generate_text(rng, 70)
    texts = {
        n: f"{text}\n{footer}" if n % 4 == 0 else text
        for n, text in clean_texts.items()
    }
    # Document 301 is a near duplicate of document 4 only after the footer is removed from document 4.
    texts |= {
        300: texts[1],
        301: make_near_duplicate(rng, clean_texts[4], 1),
        302: f"{generate_text(rng, 60)} {benchmark_item}",
    }
    texts |= {n: junk(rng, generate_text(rng, 90)) for n in range(400, 480)} | {
        500: None,
        501: "",
    }
    documents = [(n, text, "en", None, len(text or "")) for n, text in texts.items()]
    labels = [(n, int(n < 400), 0) for n in texts if n % 3]
    tables = {
        "documents": documents,
        "labels": labels,
        "benchmark": [(1, benchmark_item)],
    }
    return write_corpus(tmp_path_factory.mktemp("planted"), **tables), clean_texts


def test_pipeline_outputs_only_clean_texts(spark, planted):
    data_dir, clean_texts = planted
    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, data_dir), tokenizer_path(queries.PIECE_MODEL)
    )
    assert collect_sorted_rows(decoded_df.select("doc_id", "text", "n_chars")) == [
        (n, text, len(text)) for n, text in clean_texts.items()
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_cases_and_preserves_extra_columns(spark, planted, stage):
    data_dir, clean_texts = planted
    rows = [
        (*row, None, None, None)
        for row in [
            *EDGE_CASE_ROWS,
            (1, clean_texts[1]),
            (2, " ".join(clean_texts.values())),
        ]
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows, SCHEMAS["documents"]).drop("source")
    )
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.filter(
        "doc_id = 1"
    ).count() == 1 and preserves_conflicting_columns(result_df)
    assert result_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.encode
