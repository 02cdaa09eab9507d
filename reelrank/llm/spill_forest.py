"""A forest of random-projection spill trees (Dasgupta and Sinha, 2013) that each task can traverse independently.

Each node splits the unit sphere with a random hyperplane derived from its id. Vectors close to the hyperplane spill
into both children. The trees are never stored, and the probability that two vectors share a leaf depends only on the
angle between them.
"""

from dataclasses import dataclass
from functools import lru_cache
from math import ceil, log, sqrt
from statistics import NormalDist
from typing import Self

import numpy as np

from reelrank.llm.arrays import mix_bits

# Nodes share a fixed pool of hyperplanes, so one matrix product gives all the projections needed for a traversal.
NUM_HYPERPLANES = 512


@dataclass(frozen=True)
class SpillForest:
    """A spill tree forest. ``spill`` is the half-width of the overlap, in standard deviations of a projection."""

    trees: int
    depth: int
    spill: float = 0.1
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, recall: float, leaf_size: int
    ) -> Self:
        """Create a forest deep enough for ``leaf_size``, with enough trees to reach ``recall`` at ``min_cosine``."""
        depth = max(
            1, ceil(log(leaf_size / max(num_vectors, 1), NormalDist().cdf(cls.spill)))
        )
        tree_miss_probability = (
            1 - (1 - _separation_probability(min_cosine, cls.spill)) ** depth
        )
        return cls(ceil(log(1 - recall, max(tree_miss_probability, 1 - recall))), depth)

    def leaves(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return each vector's sorted leaf ids across all trees. ``vectors`` must be L2-normalised."""
        num_vectors, dim = vectors.shape
        projections = vectors @ _random_hyperplanes(self.seed, dim)
        roots = np.random.default_rng([self.seed, dim]).integers(
            1 << 64, size=self.trees, dtype=np.uint64
        )
        rows = np.repeat(np.arange(num_vectors), self.trees)
        nodes = np.tile(roots, num_vectors)
        for _ in range(self.depth):
            offsets = projections[rows, (nodes >> np.uint64(32)) % NUM_HYPERPLANES]
            left = offsets <= self.spill
            right = offsets > -self.spill
            rows = np.concatenate([rows[left], rows[right]])
            nodes = mix_bits(np.concatenate([nodes[left], ~nodes[right]]))
        leaf_ids = nodes.view(np.int64)
        return np.split(
            leaf_ids[np.lexsort([leaf_ids, rows])], np.cumsum(np.bincount(rows))[:-1]
        )


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision."""
    vectors = np.asarray(vectors, np.float64)
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _random_hyperplanes(seed: int, length: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((length, NUM_HYPERPLANES))


def _separation_probability(cosine: float, spill: float, steps: int = 10_000) -> float:
    """Return the probability that a random hyperplane separates two vectors with this cosine and neither spills."""
    normal = NormalDist()
    stddev = max(sqrt(1 - cosine**2), 1e-9)
    offsets = (normal.inv_cdf((step + 0.5) / steps) for step in range(steps))
    return (
        2
        * sum(
            normal.cdf((-spill - cosine * offset) / stddev)
            for offset in offsets
            if offset > spill
        )
        / steps
    )
