"""Helpers for reading corpus tables and joining per-document results or labels to documents."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# Join key for per-document results. The hash distinguishes texts that have a duplicate or null id.
DOCUMENT_KEY = ("doc_id", "text_hash")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``DOCUMENT_KEY`` columns and ``text``."""
    return docs.selectExpr("doc_id", "xxhash64(text) AS text_hash", "text")


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left", are_rare: bool = False
) -> DataFrame:
    """Left, semi or anti join documents to ``results``, which must have at most one row per ``DOCUMENT_KEY``.

    As in ``plans.joins.lookup_join``, null-safe equality lets adaptive execution split a hot id's skewed partition.
    Results for many documents are too large to broadcast, so a sort-merge join is hinted unless ``are_rare`` is set.
    """
    results = results if are_rare else results.hint("merge")
    result_columns = (
        [name for name in results.columns if name not in DOCUMENT_KEY]
        if how == "left"
        else []
    )
    join_condition = F.expr(
        "document.doc_id <=> finding.doc_id AND xxhash64(document.text) = finding.text_hash"
    )
    joined_df = (
        docs.drop(*result_columns)
        .alias("document")
        .join(results.alias("finding"), join_condition, how)
    )
    return joined_df.select(
        "document.*", *[f"finding.{name}" for name in result_columns]
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Return ``text`` and a boolean ``label`` for a deterministic sample of at most ``max_labelled`` labelled ids.

    ``labels`` has ``doc_id`` and a 0/1 ``label``. Null ids, null labels and ids with conflicting labels are excluded.
    """
    non_null = labels.selectExpr("doc_id", "boolean(label) AS label").dropna()
    consistent = (
        non_null.groupBy("doc_id")
        .agg(F.expr("if(min(label) = max(label), min(label), NULL) AS label"))
        .dropna()
    )
    id_hash = F.expr("xxhash64(doc_id) / pow(2, 64) + 0.5")
    sampled = (
        consistent.filter(id_hash <= max_labelled / max(non_null.count(), 1))
        .orderBy(id_hash)
        .limit(max_labelled)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .drop("doc_id")
    )


def with_prediction(docs: DataFrame, score: Column) -> DataFrame:
    """Add a ``score`` column and a ``predicted`` column that is 1 if the score is at least 0.5, else 0."""
    return docs.withColumn("score", score).withColumn(
        "predicted", F.expr("int(score >= 0.5)")
    )
