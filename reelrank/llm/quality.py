"""Text quality classification using an additive model over language-independent features."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame

from reelrank.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from reelrank.llm.arrays import code_points, ngram_hashes, token_hashes
from reelrank.llm.corpus import sample_labelled_texts, with_prediction
from reelrank.llm.workers import make_batched_udf

CHARACTER_CLASSES = (
    "symbols",
    "small_letters",
    "capitals",
    "digits",
    "spaces",
    "stops_and_commas",
)
FEATURES = (
    *(f"share_of_{char_class}" for char_class in CHARACTER_CLASSES),
    "log_words",
    "mean_word_length",
    "share_of_short_words",
    "share_of_distinct_words",
    "share_of_commonest_word",
    "share_of_doubled_words",
    "share_of_repeated_triples",
    "log_words_per_line",
    "share_of_repeated_lines",
    "share_of_finished_lines",
)

# Latin and CJK punctuation.
PERIODS_AND_COMMAS = ".,。、，"
SENTENCE_TERMINATORS = tuple(".!?\"'”。！？")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train on a sample of at most ``max_labelled`` rows from ``labels`` (``doc_id``, ``label``: 1 for high quality).

    Only the sample's ``FEATURES`` are collected to the driver, and duplicates count once. Null and conflicting labels
    are ignored; with no labels, the model scores every text 0.5.
    """
    features_udf = make_batched_udf(
        docs.sparkSession, lambda texts: list(text_features(texts)), "ARRAY<DOUBLE>"
    )
    features_df = sample_labelled_texts(docs, labels, max_labelled).select(
        features_udf("text").alias("features"), "label"
    )
    sample = features_df.distinct().limit(max_labelled).toArrow()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    # Sort so that floating-point sums are deterministic regardless of how the sample was partitioned.
    order = np.lexsort(features.T)
    return fit_additive_model(
        features[order], sample["label"].to_numpy()[order].astype(float), boosting
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that the text is high quality, and ``predicted``, which is 1 if ``score >= 0.5``.

    A null or blank text scores 0. Rows are scored independently and without truncation, regardless of id or duplicates.
    Other columns pass through unless an added column has the same name, and empty input gives empty output.
    """
    return with_prediction(docs, _score_column(docs, model))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.filter(_score_column(docs, model) >= min_score)


def text_features(texts: Sequence[str | None]) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, with all zeros for a text that has no words."""
    return np.array([_extract_features(text or "") for text in texts]).reshape(
        -1, len(FEATURES)
    )


def _score_column(docs: DataFrame, model: AdditiveModel) -> Column:
    def score_batch(texts: Sequence[str | None]) -> np.ndarray:
        features = text_features(texts)
        return model.probabilities(features) * features.any(axis=1)

    return make_batched_udf(docs.sparkSession, score_batch, "DOUBLE")("text")


def _extract_features(text: str) -> list[float]:
    words = text.lower().split()
    if not words:
        return [0.0] * len(FEATURES)
    hashes = token_hashes(words)
    lengths = np.fromiter(map(len, words), int, len(words))
    _, word_counts = np.unique(hashes, return_counts=True)
    trigrams = np.sort(ngram_hashes(hashes, 3))
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    word_stats = [
        lengths.sum(),
        np.count_nonzero(lengths <= 3),
        len(word_counts),
        word_counts.max(),
        np.count_nonzero(hashes[1:] == hashes[:-1]),
        np.count_nonzero(trigrams[1:] == trigrams[:-1]),
    ]
    return [
        *np.bincount(
            _character_class_table().take(code_points(text)),
            minlength=len(CHARACTER_CLASSES),
        )
        / len(text),
        np.log(len(words)),
        *np.divide(word_stats, len(words)),
        np.log(len(words) / len(lines)),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith(SENTENCE_TERMINATORS) for line in lines) / len(lines),
    ]


@cache
def _character_class_table() -> np.ndarray:
    """Build a lookup table from each code point to the index of its class in ``CHARACTER_CLASSES``."""
    categories = np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "U2"
    )
    major_categories = categories.astype("U1")
    selectors = {
        "small_letters": (major_categories == "L") | (major_categories == "M"),
        "capitals": categories == "Lu",
        "digits": major_categories == "N",
        "spaces": np.union1d(
            np.flatnonzero(major_categories == "Z"), code_points("\t\n\r")
        ),
        "stops_and_commas": code_points(PERIODS_AND_COMMAS),
    }
    class_ids = np.zeros(len(categories), np.uint8)
    for char_class, selector in selectors.items():
        class_ids[selector] = CHARACTER_CLASSES.index(char_class)
    return class_ids
