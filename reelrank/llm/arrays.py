"""NumPy hashing and indexing helpers shared by several operators."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned integers."""
    mixed = values * GOLDEN_RATIO_64 + GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    return mixed


def token_hashes(tokens: Sequence[str | bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` unsigned values, built by doubling the window size."""
    hashes, window_size = mix_bits(values), 1
    while window_size < width:
        step = min(window_size, width - window_size)
        hashes = mix_bits(hashes[:-step]) + hashes[step:]
        window_size += step
    return hashes


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges from ``starts`` to ``ends`` into parallel arrays of range indices and values."""
    sizes = ends - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + (ends - np.cumsum(sizes))[range_ids]


def segment_sums(values: np.ndarray, sizes: Sequence[int]) -> np.ndarray:
    """Sum consecutive segments of the given sizes. Segments may be empty."""
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return np.diff(prefix_sums[np.cumsum([0, *sizes])])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
