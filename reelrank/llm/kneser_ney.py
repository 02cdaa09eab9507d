"""Toxic and non-toxic word bigram language models with interpolated Kneser-Ney smoothing.

Words are 32-bit hashes, and a bigram packs two of them into one integer. In two-column arrays the toxic class comes
first. Toxic text is scarce, so per-class counts would differ mostly through sampling noise. An n-gram therefore gets
per-class counts only if the difference is significant; all others fall back to the pooled count.
"""

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd

from reelrank.llm.arrays import token_hashes

# Split a long word into a five-character stem and a suffix, so that its rare forms share the stem's counts.
WORD = re.compile(r"\b\w{1,5}|\w+")
WORD_BITS = 32
WORD_MASK = (1 << WORD_BITS) - 1

DISCOUNT = 0.75
UNSEEN_WORD_PROBABILITY = 1e-7

# Significance thresholds: the likelihood-ratio statistic must exceed the critical value for p = 0.0001, and the
# n-gram must be several times as frequent in toxic text.
MIN_EVIDENCE = 15.1
MIN_CLASS_SKEW = 8


def bigrams(text: str | None) -> np.ndarray:
    """Return the packed bigrams of the lowercased text. The first word is preceded by 0."""
    hashes = token_hashes(WORD.findall((text or "").lower())) & np.uint64(WORD_MASK)
    hashes[1:] |= hashes[:-1] << np.uint64(WORD_BITS)
    return hashes.view(np.int64)


@dataclass(frozen=True)
class ClassModels:
    """Per-class bigram models. Each array's last row is the out-of-vocabulary entry, used when a lookup returns -1."""

    words: pd.Index
    word_chances: np.ndarray
    backoff_weights: np.ndarray
    pairs: pd.Index
    pair_chances: np.ndarray

    def chances(self, pairs: np.ndarray) -> np.ndarray:
        """Return P(second word | first word) for each bigram and class."""
        backoff = self.backoff_weights.take(
            self.words.get_indexer(pairs >> WORD_BITS & WORD_MASK), axis=0
        )
        lower_order = self.word_chances.take(
            self.words.get_indexer(pairs & WORD_MASK), axis=0
        )
        return (
            self.pair_chances.take(self.pairs.get_indexer(pairs), axis=0)
            + backoff * lower_order
        )

    def log_ratios(self, texts: list[str | None]) -> np.ndarray:
        """Return each text's mean per-word log-likelihood ratio of toxic to non-toxic, or NaN if it has no words."""
        text_bigrams = list(map(bigrams, texts))
        sizes = np.array(list(map(len, text_bigrams)))
        toxic, non_toxic = self.chances(np.concatenate(text_bigrams)).T
        sums = np.bincount(
            np.repeat(np.arange(len(texts)), sizes),
            np.log(toxic / non_toxic),
            len(texts),
        )
        return sums / np.where(sizes, sizes, np.nan)


def estimate(
    words: pd.DataFrame, pairs: pd.DataFrame, totals: dict[str, float]
) -> ClassModels:
    """Estimate the models from the most frequent words and bigrams. Pruned counts go to the backoff weights.

    ``pairs`` has each ``pair`` with its ``count``, the ``toxic`` part of it, and the ``varied`` part of ``toxic``.
    ``words`` has each ``word`` with its continuation ``count``, the ``toxic`` part of it, and ``leads``, the total
    count of bigrams starting with the word. ``totals`` covers all bigrams, including pruned ones: ``count`` and
    ``toxic_kinds`` count distinct bigrams, while ``sightings`` and ``toxic_sightings`` count occurrences.
    """
    vocabulary = pd.Index(words["word"].to_numpy())
    continuations = _class_counts(
        words, words["toxic"], totals["toxic_kinds"] / max(totals["count"], 1)
    )
    pruned = np.array([totals["count"] - words["count"].sum()])
    word_probs, [unseen_mass] = _apply_absolute_discounting(
        continuations, np.zeros(len(words), int), pruned
    )

    contexts = vocabulary.get_indexer(pairs["pair"].to_numpy() >> WORD_BITS & WORD_MASK)
    pairs = pairs[contexts >= 0]
    contexts = contexts[contexts >= 0]
    counts = _class_counts(
        pairs, pairs["varied"], totals["toxic_sightings"] / max(totals["sightings"], 1)
    )
    pruned = words["leads"].to_numpy() - np.bincount(
        contexts, pairs["count"], len(words)
    )
    pair_probs, backoff_weights = _apply_absolute_discounting(counts, contexts, pruned)
    return ClassModels(
        vocabulary,
        np.vstack([word_probs, [0, 0]]) + unseen_mass * UNSEEN_WORD_PROBABILITY,
        np.vstack([backoff_weights, [1, 1]]),
        pd.Index(pairs["pair"].to_numpy()),
        np.vstack([pair_probs, [0, 0]]),
    )


def _class_counts(
    ngrams: pd.DataFrame, evidence: pd.Series, toxic_prior: float
) -> np.ndarray:
    """Return per-class counts scaled to the full sample where ``evidence`` is significant, else the pooled count."""
    pooled = ngrams["count"].to_numpy(float)
    toxic = ngrams["toxic"].to_numpy(float)
    priors = np.clip([toxic_prior, 1 - toxic_prior], 1e-9, 1)
    observed = np.column_stack([evidence, pooled - toxic]) + 1e-9
    rates = observed / priors
    g_statistic = 2 * (
        observed * np.log(rates / observed.sum(axis=1, keepdims=True))
    ).sum(axis=1)
    is_significant = (g_statistic > MIN_EVIDENCE) & (
        rates[:, 0] > MIN_CLASS_SKEW * rates[:, 1]
    )
    return np.where(
        is_significant[:, None],
        np.column_stack([toxic, pooled - toxic]) / priors,
        pooled[:, None],
    )


def _apply_absolute_discounting(
    counts: np.ndarray, contexts: np.ndarray, pruned: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's discounted probability given its context, and each context's backoff weight."""
    totals = np.column_stack(
        [
            pruned + np.bincount(contexts, class_counts, len(pruned))
            for class_counts in counts.T
        ]
    )
    probs = np.maximum(counts - DISCOUNT, 0) / np.maximum(totals[contexts], DISCOUNT)
    return probs, 1 - np.column_stack(
        [np.bincount(contexts, class_probs, len(pruned)) for class_probs in probs.T]
    )
