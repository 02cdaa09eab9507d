"""Minimizer-based suffix sampling and maximal repeat detection with an enhanced suffix array.

Each window of the minimum repeat length has an anchor, or minimizer: its n-gram with the smallest hash. Identical
windows have the same anchor at the same offset, so only suffixes that start at an anchor need sorting, and suffixes
with different anchors never need comparing. The windows that share an anchor form its context, which extends
``before`` bytes to the left of the anchor position and ``after`` bytes to the right.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from reelrank.llm.arrays import ngram_hashes, run_starts

ANCHOR_FIELDS = "bucket BIGINT, context BIGINT, position INT, before INT, after INT"

# Long texts are processed in chunks. The low bits of each n-gram hash are replaced by its position in the chunk.
CHUNK_BYTES = 1 << 16
POSITION_MASK = np.uint64((1 << 20) - 1)
MAX_WINDOW_BYTES = 1 << 18


def anchor_bytes(window: int) -> int:
    """Return an anchor length long enough for most anchors to be unique, but short enough for windows to share them."""
    return min(32, (window + 1) // 2)


def find_anchors(data: bytes, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ``ANCHOR_FIELDS`` columns per chunk: anchor hash, context hash, anchor position and context extent."""
    ngram_size = anchor_bytes(window)
    for chunk_start in range(0, len(data), CHUNK_BYTES):
        offset = max(chunk_start - window, 0)
        chunk = data[offset : chunk_start + CHUNK_BYTES + window]
        if len(chunk) < window:
            continue
        hashes = ngram_hashes(np.frombuffer(chunk, np.uint8), ngram_size)
        minimizers = _sliding_minimum(
            hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64),
            window - ngram_size + 1,
        )
        starts = run_starts(minimizers)
        positions = (minimizers[starts] & POSITION_MASK).view(np.int64)
        extents = np.stack(
            [starts, positions, np.append(starts[1:], len(minimizers)) + window - 1]
        )
        extents = extents[
            :, (positions + offset) // CHUNK_BYTES == chunk_start // CHUNK_BYTES
        ]
        context_hashes = [
            xxh3_64_intdigest(chunk[start:end], pos - start)
            for start, pos, end in extents.T.tolist()
        ]
        starts, positions, ends = extents
        keys = hashes[positions].view(np.int64), np.array(
            context_hashes, np.uint64
        ).view(np.int64)
        yield *keys, positions + offset, positions - starts, ends - positions


def lcp_intervals(strings: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree of sorted strings bottom-up, yielding (prefix length, start, end) for each node.

    Uses the stack-based scan of Abouelhoda, Kurtz and Ohlebusch (2004) over the longest common prefix (LCP) array.
    """
    stack = [(-1, 0)]
    for end, lcp in enumerate([*map(common_prefix, strings, strings[1:]), -1], start=1):
        start = end - 1
        while stack[-1][0] > lcp:
            interval_lcp, start = stack.pop()
            yield interval_lcp, start, end
        if stack[-1][0] < lcp:
            stack.append((lcp, start))


def maximal_repeats(
    suffixes: Sequence[bytes], left_contexts: Sequence[bytes], min_bytes: int
) -> Iterator[tuple[list[int], int, int]]:
    """Yield (suffix indices, bytes before, bytes after) for each maximal repeat of at least ``min_bytes``.

    ``suffixes`` must be sorted, and ``left_contexts`` holds the reversed bytes preceding each suffix. Each LCP interval
    is right-maximal. Its occurrences are extended to the left until they differ, which may split them into several
    groups. A group with a longer common prefix is skipped because it belongs to a deeper interval.
    """
    for after, start, end in lcp_intervals(suffixes):
        min_before = min_bytes - after
        candidates = sorted(
            (i for i in range(start, end) if len(left_contexts[i]) >= min_before),
            key=left_contexts.__getitem__,
        )
        for before, low, high in lcp_intervals([left_contexts[i] for i in candidates]):
            if before >= min_before:
                group = candidates[low:high]
                if (
                    len(group) == end - start
                    or common_prefix(suffixes[min(group)], suffixes[max(group)])
                    == after
                ):
                    yield group, before, after


def common_prefix(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (difference.bit_length() + 7) // 8


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
