"""Test the quality and toxicity classifiers on held-out rows. Low-quality texts and insults are synthetic."""

import random

import numpy as np
import pytest

from reelrank.llm import kneser_ney
from reelrank.llm.additive_model import BoostingParams, fit_additive_model
from reelrank.llm.corpus import sample_labelled_texts
from reelrank.llm.quality import drop_low_quality, fit_quality_model, score_quality
from reelrank.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORDS,
    create_docs_df,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

LABELS_SCHEMA = "doc_id BIGINT, label INT"
BLANK_IDS = (-1, -2, -3)

# The last insult is a bigram whose words are non-toxic individually.
INSULTS = ["Grobnik", "snarflord", f"{WORDS[20]} {WORDS[21]}"]


def junk(rng, text):
    words = text.split()
    variants = [
        " ".join(f"{word}#$%" for word in words),
        text.upper(),
        " | ".join(words),
        f"{words[0]} " * len(words),
    ]
    return rng.choice(variants)


def insulting(rng, text):
    words = text.split()
    for _ in range(1 + len(words) // 40):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labelled_corpus(spark, corrupt_fn, num_docs, label_of_spoilt):
    """Build a corpus with every fifth text corrupted and two very long texts. Only even IDs get valid labels."""
    rng = random.Random(11)
    texts = [generate_text(rng, rng.randrange(30, 120)) for _ in range(num_docs)]
    rows = [
        *enumerate(texts),
        (10_001, generate_text(rng, 100_000)),
        (10_005, generate_text(rng, 100_000)),
    ]
    rows = [
        (doc_id, text if doc_id % 5 else corrupt_fn(rng, text)) for doc_id, text in rows
    ]
    ground_truth = {
        doc_id: int((doc_id % 5 == 0) == label_of_spoilt) for doc_id, _ in rows
    }
    edge_case_labels = [(None, 1), (1, None), (3, 0), (3, 1), (-1, 0), (99_999, 1)]
    labels_df = table(
        spark,
        [
            *[row for row in ground_truth.items() if row[0] % 2 == 0] * 2,
            *edge_case_labels,
        ],
        LABELS_SCHEMA,
    )
    return (
        add_conflicting_columns(create_docs_df(spark, rows + EDGE_CASE_ROWS)),
        labels_df,
        ground_truth,
    )


def check_scores(scored_df, ground_truth, min_accuracy):
    rows = collect_sorted_rows(scored_df.select("doc_id", "score", "predicted"))
    assert len(rows) == len(ground_truth) + len(
        EDGE_CASE_ROWS
    ) and preserves_conflicting_columns(scored_df)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for _, score, predicted in rows
    )
    assert [score for doc_id, score, _ in rows if doc_id in BLANK_IDS] == [0, 0, 0]
    is_correct = {
        doc_id: predicted == ground_truth[doc_id]
        for doc_id, _, predicted in rows
        if doc_id in ground_truth and doc_id % 2
    }
    assert (
        np.mean(list(is_correct.values())) >= min_accuracy
        and is_correct[10_001]
        and is_correct[10_005]
    )


def test_quality_model_classifies_unlabelled_rows(spark):
    docs_df, labels_df, ground_truth = make_labelled_corpus(
        spark, junk, 600, label_of_spoilt=0
    )
    model = fit_quality_model(docs_df, labels_df)
    scored_df = score_quality(docs_df.selectExpr("*", "'stale' AS score"), model)
    check_scores(scored_df, ground_truth, 0.99)
    assert collect_sorted_rows(drop_low_quality(docs_df, model)) == collect_sorted_rows(
        scored_df.filter("predicted = 1").select(*docs_df.columns)
    )


def test_toxicity_model_classifies_unlabelled_rows(spark):
    docs_df, labels_df, ground_truth = make_labelled_corpus(
        spark, insulting, 3000, label_of_spoilt=1
    )
    model = fit_toxicity_model(docs_df, labels_df)
    check_scores(
        score_toxicity(docs_df.selectExpr("*", "'stale' AS score"), model),
        ground_truth,
        0.98,
    )


def test_models_return_default_scores_without_labels(spark):
    docs_df = create_docs_df(spark, [(1, "Some words.")])
    labels_df = table(spark, [], LABELS_SCHEMA)
    assert (
        score_quality(docs_df, fit_quality_model(docs_df, labels_df)).first().score
        == 0.5
    )
    assert (
        score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df))
        .first()
        .predicted
        == 0
    )


def test_labelled_sample_is_bounded_and_deterministic(spark):
    docs_df = spark.range(2000).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id % 2) AS label"
    )
    sample = collect_sorted_rows(sample_labelled_texts(docs_df, docs_df, 300))
    assert 240 <= len(sample) <= 300
    assert sample == collect_sorted_rows(
        sample_labelled_texts(docs_df.repartition(3), docs_df.repartition(5), 300)
    )


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(3).uniform(-1, 1, size=(4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def compute_held_out_accuracy(num_pairs):
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingParams(pairs=num_pairs)
        )
        assert ((1, 3) in model.tables) == bool(num_pairs)
        return np.mean((model.probabilities(features[3000:]) >= 0.5) == labels[3000:])

    assert compute_held_out_accuracy(0) < 0.6 < 0.97 < compute_held_out_accuracy(1)


def test_class_models_are_normalized_and_robust_to_duplicate_toxic_texts(spark):
    rng = random.Random(12)
    duplicated_text = generate_text(rng, 200)
    rows = [(n, generate_text(rng, 80), 0) for n in range(400)] + [
        (n, f"{duplicated_text} {n}", 1) for n in range(400, 600)
    ]
    rows += [(n, insulting(rng, generate_text(rng, 80)), 1) for n in range(600, 700)]
    docs_df = table(spark, rows, "doc_id BIGINT, text STRING, label INT")
    models = fit_toxicity_model(docs_df, docs_df, max_entries=1500).class_models.value
    assert 500 < len(models.words) <= 1500 and 500 < len(models.pairs) <= 1500

    vocabulary = np.union1d(
        models.words, models.pairs.to_numpy() & kneser_ney.WORD_MASK
    )
    for context in (
        kneser_ney.bigrams(f"{WORDS[0]} grobnik unheard") & kneser_ney.WORD_MASK
    ):
        in_vocab_mass = models.chances(
            context << kneser_ney.WORD_BITS | vocabulary
        ).sum(axis=0)
        [unseen_prob] = models.chances(np.array([context << kneser_ney.WORD_BITS | 1]))
        assert in_vocab_mass + unseen_prob * (
            1 / kneser_ney.UNSEEN_WORD_PROBABILITY - len(vocabulary)
        ) == pytest.approx([1, 1])
    benign_log_ratio, toxic_log_ratio = models.log_ratios(
        [duplicated_text[:300], f"{duplicated_text[:300]} Grobnik"]
    )
    assert benign_log_ratio < 0.01 < 0.1 < toxic_log_ratio
