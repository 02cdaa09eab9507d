"""Word shingling, MinHash LSH bands and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples shared by two texts
cancel in the XOR of their sketches, so its population count reflects only the samples that differ. This makes a small
bitmap most precise at high similarities, the range that matters for near-duplicate detection.
"""

from dataclasses import dataclass
from functools import cached_property
from math import sqrt

import numpy as np
from xxhash import xxh3_128_digest

from reelrank.llm.arrays import ngram_hashes, mix_bits, run_starts, token_hashes

SIGNATURE_TYPE = "STRUCT<fingerprint BINARY, n_shingles BIGINT, buckets ARRAY<BIGINT>, sketch BINARY>"

SHINGLES_PER_CHUNK = 1024

# A pair remains a candidate if its MinHash estimate is at most this many standard errors below the threshold.
ERROR_MARGIN = 4.5


@dataclass(frozen=True)
class MinHashScheme:
    """Texts are near duplicates if their sets of ``shingle_words`` words overlap by ``percent`` of their union.

    With the defaults, a pair at exactly 75% shares no band twice in a million times and fails the sketch test about
    once in twenty thousand; both chances vanish a little above the threshold.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_samples: int = 5
    sketch_words: int = 16
    seed: int = 0

    def shingles(self, text: str | None) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes: one for text shorter than a shingle, none without words."""
        words = token_hashes((text or "").encode().lower().split())
        hashes = np.sort(
            ngram_hashes(words, min(self.shingle_words, len(words))).view(np.int64)
        )
        return hashes[run_starts(hashes)]

    def signature(self, text: str | None) -> tuple | None:
        """Return a ``SIGNATURE_TYPE`` value: the shingle set's hash and size, a bucket per band and the odd sketch."""
        shingles = self.shingles(text)
        if not len(shingles):
            return None
        samples = self._samples(shingles)
        buckets = (
            samples.reshape(self.bands, self.band_samples).sum(axis=1).view(np.int64)
        )
        num_bits = 64 * self.sketch_words
        parities = (
            np.bincount(
                (samples >> np.uint64(32)).view(np.int64) % num_bits, minlength=num_bits
            )
            & 1
        )
        return (
            xxh3_128_digest(shingles),
            len(shingles),
            buckets,
            np.packbits(parities).tobytes(),
        )

    def sketch_distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise Hamming distances between the sketches in ``left`` and ``right``."""
        return np.bitwise_count(left[:, None, :] ^ right[None, :, :]).sum(
            axis=2, dtype=np.int32
        )

    def expected_distance(self, similarity: float) -> float:
        """Return the expected Hamming distance at this Jaccard similarity. Each differing sample flips two bits."""
        num_bits = 64 * self.sketch_words
        num_flips = 2 * self.bands * self.band_samples * (1 - similarity)
        return num_bits / 2 * (1 - (1 - 2 / num_bits) ** num_flips)

    @cached_property
    def max_distance(self) -> float:
        """The largest Hamming distance at which a pair may still meet the similarity threshold."""
        threshold = self.percent / 100
        std_error = sqrt(threshold * (1 - threshold) / (self.bands * self.band_samples))
        return self.expected_distance(threshold - ERROR_MARGIN * std_error)

    def is_enough[T](self, intersection_size: T, total_size: T) -> T:
        """Return whether two sets meet the Jaccard threshold. ``total_size`` is the sum of their sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.bands * self.band_samples, dtype="u4"
            )
            | 1
        )

    def _samples(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum shingle hash under each permutation, hashed together with the permutation index."""
        values = (shingles >> 32).astype(np.uint32)[:, None]
        offsets = range(0, len(values), SHINGLES_PER_CHUNK)
        minima = np.min(
            [
                (values[i : i + SHINGLES_PER_CHUNK] * self._multipliers).min(axis=0)
                for i in offsets
            ],
            axis=0,
        )
        return mix_bits(
            mix_bits(np.arange(len(minima), dtype=np.uint64) << np.uint64(32) | minima)
        )
