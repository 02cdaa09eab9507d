"""From raw documents to token ids: drop junk, boilerplate, near duplicates and benchmark quotes, then encode.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data folder with ``documents``, ``labels`` and
``benchmark``. All but the last return the columns that they were given. Null and blank texts go in the first stage,
and repeated rows in the third; a text that loses all its lines stays, empty. No documents give an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.corpus import read_corpus_table, tokenizer_path
from reelrank.llm.decontamination import drop_contaminated
from reelrank.llm.near_duplicates import drop_near_duplicates
from reelrank.llm.pieces import encode_pieces
from reelrank.llm.quality import drop_low_quality
from reelrank.llm.queries import PIECE_MODEL, quality_model
from reelrank.llm.repeated_lines import drop_repeated_lines
from reelrank.plans.lineage import Snapshot, snapshot, tidy


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars`` for the affected documents."""
    metadata_col = F.struct(*docs.drop("text").columns).alias("rest")
    cleaned_df = drop_repeated_lines(docs.select("doc_id", "text", metadata_col))
    overrides = {
        "text": F.col("text"),
        "n_chars": F.expr("if(size(dropped_lines) > 0, length(text), rest.n_chars)"),
    }
    return cleaned_df.select(
        *[overrides.get(name, F.col("rest")[name]).alias(name) for name in docs.columns]
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with its verified SentencePiece token ids."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_quotes),
    ("sentencepiece_encoding", encode),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    current = Snapshot(read_corpus_table(spark, sf_dir, "documents"), {})
    for _, stage in STAGES:
        previous = current
        current = snapshot(stage(spark, current.rows, sf_dir))
        previous.release()
    return current.rows
