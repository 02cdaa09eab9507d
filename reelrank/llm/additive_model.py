"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of table lookups: one table per binned feature and one per selected feature pair. The tables
are trained by cyclic gradient boosting: each in turn takes a small step along a shallow tree fitted to the residuals.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from reelrank.llm.arrays import sigmoid

# Indices of the one or two features that a lookup table depends on.
Term = tuple[int, ...]

# L2 regularisation added to each leaf's Hessian, so that a few rows cannot cause a large update.
RIDGE = 1.0


@dataclass(frozen=True)
class BoostingParams:
    bins: int = 64
    rounds: int = 60
    pairs: int = 6
    pair_rounds: int = 20
    learning_rate: float = 0.1


@dataclass(frozen=True)
class AdditiveModel:
    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def binned(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T, strict=True)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.binned(features)
        contributions = (
            table[tuple(bins[feature] for feature in term)]
            for term, table in self.tables.items()
        )
        return sigmoid(sum(contributions, np.full(len(features), self.intercept)))


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit the main effects, then the pairs that best explain the residuals. With no rows, the model predicts 0.5."""
    positives = int(labels.sum())
    intercept = float(np.log((positives + 1) / (len(labels) - positives + 1)))
    model = AdditiveModel(
        [_bin_edges(values, params.bins) for values in features.T], intercept, {}
    )
    bins = model.binned(features)
    log_odds = np.full(len(labels), intercept)

    def assign_cells(term: Term) -> tuple[np.ndarray, list[int]]:
        shape = [len(model.edges[feature]) + 1 for feature in term]
        return np.ravel_multi_index([bins[feature] for feature in term], shape), shape

    def build_histogram(cell_ids: np.ndarray, shape: list[int]) -> np.ndarray:
        """Sum the gradient and negative Hessian of the log-likelihood in each cell."""
        probs = sigmoid(log_odds)
        weights = (labels - probs, probs * (1 - probs))
        return np.stack(
            [
                np.bincount(cell_ids, weight, np.prod(shape)).reshape(shape)
                for weight in weights
            ]
        )

    def boost(terms: Iterable[Term], rounds: int) -> None:
        cells_by_term = {term: assign_cells(term) for term in terms}
        for _ in range(rounds):
            for term, (cell_ids, shape) in cells_by_term.items():
                step = params.learning_rate * _fit_shallow_tree(
                    build_histogram(cell_ids, shape)
                )
                model.tables[term] = model.tables.get(term, 0) + step
                log_odds[:] += step.ravel()[cell_ids]

    def score_interaction(pair: Term) -> float:
        histogram = build_histogram(*assign_cells(pair))
        return float((_fit_shallow_tree(histogram) * histogram[0]).sum())

    boost(combinations(range(len(bins)), 1), params.rounds)
    ranked_pairs = sorted(
        combinations(range(len(bins)), 2), key=score_interaction, reverse=True
    )
    boost(ranked_pairs[: params.pairs], params.pair_rounds)
    return model


def _bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges: half at quantiles, and half evenly spaced so that gaps between classes are also covered."""
    if not len(values):
        return np.empty(0)
    fractions = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    low, high = np.quantile(values, [0.01, 0.99])
    return np.union1d(np.quantile(values, fractions), low + fractions * (high - low))


def _fit_shallow_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split per axis (two or four leaves) and return the Newton step for each cell."""
    leaves = [histogram]
    for axis in range(1, histogram.ndim):
        cumulative = [leaf.cumsum(axis) for leaf in leaves]
        leaves = [
            child
            for left in cumulative
            for child in (left, left.take([-1], axis) - left)
        ]
    gains = sum(grad**2 / (hess + RIDGE) for grad, hess in leaves)
    splits = np.unravel_index(gains.argmax(), gains.shape)
    steps = np.reshape(
        [grad[splits] / (hess[splits] + RIDGE) for grad, hess in leaves],
        [2] * len(splits),
    )
    return steps[
        np.ix_(
            *[
                (np.arange(n) > split).astype(int)
                for n, split in zip(gains.shape, splits, strict=True)
            ]
        )
    ]
