"""Toxicity scoring based on the per-word log-likelihood ratio between toxic and non-toxic language models."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.arrays import sigmoid
from reelrank.llm.corpus import sample_labelled_texts, with_prediction
from reelrank.llm.kneser_ney import WORD_BITS, WORD_MASK, bigrams, estimate
from reelrank.llm.workers import Columns, make_batched_udf, flat_map_column
from reelrank.plans.lineage import materialize, snapshot, tidy

# One in this many labelled texts is held out from training to calibrate the scores on unseen text.
CALIBRATION_MODULUS = 5

# Log ratios beyond this many nats per word are compressed logarithmically so that outliers cannot skew the calibration.
RATIO_SCALE = 0.05

# Initial intercept and slope for the calibration. They also act as a prior, which dominates when labels are scarce.
PRIOR_COEFFICIENTS = np.array([-2.0, 3.0])


@dataclass(frozen=True)
class ToxicityModel:
    """Broadcast ``kneser_ney.ClassModels`` and the logistic coefficients that map their log ratio to a probability."""

    class_models: Broadcast
    intercept: float
    slope: float


@tidy
def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 1_000_000,
    max_entries: int = 500_000,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_labelled`` rows of ``labels`` (``doc_id``, ``label``: 1 for toxic).

    Spark counts all bigrams in the training texts, once per text. To bound the broadcast size, the models keep the
    ``max_entries`` most frequent words and as many bigrams; the counts of rarer entries become backoff mass. Null and
    conflicting labels are ignored. If there are no toxic examples, nothing is predicted to be toxic.
    """
    labelled = sample_labelled_texts(docs, labels, max_labelled)
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_MODULUS)) == 0
    occurrences = flat_map_column(
        labelled.where(~is_holdout),
        "text",
        _extract_bigrams,
        "pair BIGINT, heads BOOLEAN",
    )
    bigram_counts = occurrences.groupBy("pair").agg(
        F.expr("count(*) AS count"),
        F.expr("count_if(label) AS toxic"),
        F.expr(
            "2 * least(count_if(label AND heads), count_if(label) - count_if(label AND heads)) AS varied"
        ),
    )
    metric_exprs = {
        "sightings": "count",
        "toxic_sightings": "toxic",
        "toxic_kinds": "toxic / count",
    }
    bigram_stats = snapshot(
        bigram_counts,
        **{
            name: F.expr(f"zeroifnull(sum({expr}))")
            for name, expr in metric_exprs.items()
        },
    )

    # Each distinct bigram adds 1 to its second word's continuation count, split between the classes in proportion to
    # its occurrences.
    explode_words = f"""inline(array(
        struct(pair & {WORD_MASK} AS word, 1 AS count, toxic / count AS toxic, 0L AS leads),
        struct(shiftrightunsigned(pair, {WORD_BITS}) AS word, 0 AS count, 0D AS toxic, count AS leads)))"""
    aggs = [F.sum(name).alias(name) for name in ("count", "toxic", "leads")]
    word_stats = materialize(
        bigram_stats.rows.selectExpr(explode_words).groupBy("word").agg(*aggs)
    )

    models = estimate(
        _collect_most_frequent(word_stats, max_entries),
        _collect_most_frequent(bigram_stats.rows, max_entries),
        bigram_stats.metrics,
    )
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    return ToxicityModel(
        broadcast_models, *_calibrate(labelled.where(is_holdout), broadcast_models)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``log_ratio`` (per word), ``score`` (the probability that the text is toxic) and ``predicted``.

    A null text or a text with no words has no log ratio and scores 0. Rows are scored independently and without
    truncation, regardless of ids or duplicates. Other columns are preserved unless an output column overwrites them.
    Empty input gives empty output.
    """
    log_odds = model.intercept + model.slope * _scaled_log_ratio()
    return with_prediction(
        _with_log_ratio(docs, model.class_models),
        F.zeroifnull(1 / (1 + F.exp(-log_odds))),
    )


def _extract_bigrams(text: str) -> Sequence[Columns]:
    """Return a text's distinct bigrams, each with a pseudo-random bit derived from the neighbouring words.

    Duplicate passages produce the same bit, so twice the count of the less frequent bit value estimates the number of
    non-duplicate occurrences.
    """
    bigram_ids = bigrams(text)
    context_bits = (
        np.roll(bigram_ids, 1) >> WORD_BITS ^ np.roll(bigram_ids, -1)
    ) & 1 == 1
    distinct_ids, first_indices = np.unique(bigram_ids, return_index=True)
    return [(distinct_ids, context_bits[first_indices])]


def _collect_most_frequent(entries: DataFrame, most: int) -> pd.DataFrame:
    """Collect up to ``most`` of the most frequent rows with ``count`` above 1.

    Counts are binned on a log scale with four bins per doubling, and only whole bins are included.
    """
    binned = entries.where("count > 1").withColumn(
        "grade", F.floor(4 * F.log2("count"))
    )
    bin_sizes = (
        binned.groupBy("grade")
        .count()
        .toArrow()
        .to_pandas()
        .set_index("grade")["count"]
    )
    cumulative = bin_sizes.sort_index(ascending=False).cumsum()
    return (
        binned.where(F.col("grade").isin(cumulative.index[cumulative <= most].tolist()))
        .drop("grade")
        .toArrow()
        .to_pandas()
    )


def _with_log_ratio(docs: DataFrame, class_models: Broadcast) -> DataFrame:
    ratio_udf = make_batched_udf(
        docs.sparkSession,
        lambda texts: pd.Series(class_models.value.log_ratios(texts)),
        "DOUBLE",
    )
    return docs.withColumn("log_ratio", ratio_udf("text"))


def _scaled_log_ratio() -> Column:
    return F.asinh(F.col("log_ratio") / RATIO_SCALE)


def _calibrate(
    labelled: DataFrame, class_models: Broadcast, iterations: int = 2000
) -> list[float]:
    """Fit a logistic regression to a histogram of the scaled log ratios and return its intercept and slope."""
    scored = (
        _with_log_ratio(labelled, class_models)
        .select(F.round(_scaled_log_ratio(), 2).alias("strength"), "label")
        .dropna()
    )
    histogram = np.array(
        sorted(map(tuple, scored.groupBy("strength", "label").count().collect())), float
    )
    scaled_ratios, labels, weights = histogram.reshape(-1, 3).T
    features = np.column_stack([np.ones(len(scaled_ratios)), scaled_ratios])
    # Use an upper bound on the Hessian of the loss so that the Newton steps never overshoot.
    coefs = PRIOR_COEFFICIENTS.copy()
    inv_hessian = np.linalg.inv(features.T * weights / 4 @ features + np.eye(2))
    for _ in range(iterations):
        coefs += inv_hessian @ (
            features.T @ (weights * (labels - sigmoid(features @ coefs)))
            + PRIOR_COEFFICIENTS
            - coefs
        )
    return coefs.tolist()
