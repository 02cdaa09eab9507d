"""Predefined corpus queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that can be expressed in SQL have a matching ``*_SQL`` constant with the DuckDB equivalent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.additive_model import AdditiveModel
from reelrank.llm.corpus import read_corpus_table, tokenizer_path
from reelrank.llm.decontamination import contamination_report
from reelrank.llm.near_duplicates import near_duplicate_groups
from reelrank.llm.pieces import encode_pieces
from reelrank.llm.quality import fit_quality_model, score_quality
from reelrank.llm.repeated_lines import drop_repeated_lines
from reelrank.llm.repeated_spans import remove_repeated_spans
from reelrank.llm.similar_vectors import similar_vector_groups
from reelrank.llm.token_counts import count_tokens
from reelrank.llm.toxicity import fit_toxicity_model, score_toxicity

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024

# For each label, the modulus and remainder of crc32(doc_id) that select the documents held out from training.
HELD_OUT = {"toxic": (5, 0), "quality": (3, 1)}


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


_LOWER_CASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWER_CASE}), '[^\x20\x09-\x0D]+') AS w FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
),
sizes AS MATERIALIZED (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (s) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)
),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out one fifth of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, _training_labels(spark, data_dir, "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out("toxic"), "score", "predicted", "log_ratio"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counted = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path(BYTE_VOCABULARY)
    )
    return counted.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines removed from each document and the SHA-256 of the remaining text."""
    return drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped_lines)) AS n_dropped",
        "sha2(coalesce(text, ''), 256) AS kept_sha256",
    )


REPEATED_LINE_REMOVAL_SQL = rf"""
WITH
split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWER_CASE}) AS key
    FROM lines
),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS goes FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, listing the matched items, spans and edit distances."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    report = contamination_report(docs, benchmark)
    return report.selectExpr(
        "doc_id", "contaminated", "bigint(size(quotes)) AS n_items", "quotes"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-neighbour count, its group, and whether deduplication keeps it."""
    return similar_vector_groups(read_corpus_table(spark, data_dir, "embeddings"))


def quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on a data directory, holding out one third of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_quality_model(docs, _training_labels(spark, data_dir, "quality"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    scored = score_quality(
        read_corpus_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select("doc_id", _is_held_out("quality"), "score", "predicted")


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, with reference parity and round-trip checks."""
    encoded = encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "parity", "round_trip")


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of repeated-span bytes removed from each document and the SHA-256 of the remaining bytes."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - F.length("kept_bytes")).alias("n_removed"),
        F.expr("bigint(size(removed_spans)) AS n_spans"),
        F.expr("sha2(kept_bytes, 256) AS kept_sha256"),
    )


def _n_bytes() -> Column:
    return F.expr("bigint(zeroifnull(octet_length(text))) AS n_bytes")


def _is_held_out(label_col: str) -> Column:
    modulus, remainder = HELD_OUT[label_col]
    return F.expr(f"crc32(string(doc_id)) % {modulus} <=> {remainder} AS held_out")


def _training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~_is_held_out(label_col)).select(
        "doc_id", F.col(label_col).alias("label")
    )
