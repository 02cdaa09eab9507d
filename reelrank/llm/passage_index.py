"""Approximate search for benchmark passages: a q-gram filter on diagonal bands, then a banded alignment.

By the q-gram lemma, a passage of ``m`` characters that occurs with ``k`` edits shares at least ``m + 1 - (k + 1) q``
q-grams with the text. They lie on ``k + 1`` adjacent diagonals, so one of the bands of ``2 k`` diagonals that start
every ``k`` contains them all (Rasmussen, Stoye and Myers, 2006). The filter therefore has no false negatives.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from reelrank.llm.arrays import code_points, ngram_hashes, expand_ranges

SPACE, FILLER = ord(" "), 0

# Limits on the characters or q-gram hits, and on the alignments, held in memory at once.
CHUNK_SIZE = 1 << 17
ALIGNMENTS_PER_CHUNK = 1 << 12


@dataclass(frozen=True)
class MatchRule:
    """A text matches an item if it contains one of the item's passages with at most ``error_rate`` edits per character.

    Matching is case-insensitive, and each run of non-alphanumeric characters counts as one space. A passage of
    ``passage_chars`` characters (about 13 words by default) starts every ``stride`` characters. A shorter item is a
    single passage, but items shorter than ``min_chars`` are skipped because they would match by chance.
    """

    passage_chars: int = 80
    stride: int = 8
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 32

    def __post_init__(self):
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "q, min_chars and passage_chars must be positive and in this order"
            )

    def edit_budget(self, n_chars: np.ndarray | int) -> np.ndarray:
        """Return the maximum edits allowed in ``n_chars`` characters, capped so that one q-gram stays intact."""
        return np.minimum(
            np.floor(n_chars * self.error_rate).astype(int), n_chars // self.q - 1
        )


def folded(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points used for matching and their positions in the original text."""
    chars = _case_folding_table().take(code_points(text or ""))
    keep_mask = chars != SPACE
    keep_mask[1:] |= keep_mask[:-1]
    positions = np.flatnonzero(keep_mask)
    if len(positions) and chars[positions[-1]] == SPACE:
        positions = positions[:-1]
    return chars[positions], positions


class PassageIndex:
    """An inverted index from each q-gram hash to its positions in the concatenated benchmark items."""

    def __init__(self, texts: Sequence[str | None], rule: MatchRule):
        self._rule = rule
        self._width = max(int(rule.edit_budget(rule.passage_chars)), 1)
        items = [folded(text)[0] for text in texts]
        self._chars, offsets = self._laid_out(items)
        passages = [
            (item, offsets[item] + start, min(len(chars), rule.passage_chars))
            for item, chars in enumerate(items)
            if len(chars) >= rule.min_chars
            for last_start in [max(len(chars) - rule.passage_chars, 0)]
            for start in [*range(0, last_start, rule.stride), last_start]
        ]
        self._items, self._starts, self._lengths = (
            np.array(passages, int).reshape(-1, 3).T.copy()
        )
        self._budgets = rule.edit_budget(self._lengths)
        self._needed = self._lengths + 1 - (self._budgets + 1) * rule.q
        self._last_grams = self._starts + self._lengths - rule.q

        self._needed_at = np.zeros(len(self._chars), np.int32)
        for start, last_gram, min_hits in zip(
            self._starts, self._last_grams, self._needed, strict=True
        ):
            self._needed_at[start : last_gram + 1] = min_hits
        self._place_bits = (len(self._chars) + rule.passage_chars).bit_length()
        self._slot_bits = self._place_bits + 3
        positions = np.flatnonzero(self._needed_at)
        slots = self._slots(self._chars)[positions]
        self._places = positions[np.argsort(slots)].astype(np.int32)
        self._slot_starts = np.cumsum(
            np.bincount(slots + 1, minlength=(1 << self._slot_bits) + 1), dtype=np.int32
        )

    def find(
        self, texts: Sequence[str | None]
    ) -> list[list[tuple[int, int, int, int]]]:
        """Return the items matched in each text as (item, start, end, edit distance of the closest passage)."""
        normalized, positions = zip(*map(folded, texts), strict=True)
        chars, offsets = self._laid_out(normalized)
        matches = [{} for _ in texts]
        for passage, start, end, edits in self._matches(chars, 0, len(chars)):
            row = np.searchsorted(offsets, end - 1, "right") - 1
            first, last = (
                positions[row]
                .take([start - offsets[row], end - 1 - offsets[row]], mode="clip")
                .tolist()
            )
            item = int(self._items[passage])
            previous = matches[row].get(item, (first, last + 1, edits))
            matches[row][item] = (
                min(previous[0], first),
                max(previous[1], last + 1),
                min(previous[2], edits),
            )
        return [
            [(item, *span) for item, span in spans_by_item.items()]
            for spans_by_item in matches
        ]

    def _laid_out(self, parts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the parts with padding that no alignment can span; return the array and each part's offset."""
        padding = np.full(self._width + 1, FILLER, np.uint32)
        offsets = np.cumsum(
            [len(padding), *(len(part) + len(padding) for part in parts)]
        )[:-1]
        return (
            np.concatenate(
                [padding, *(segment for part in parts for segment in (part, padding))]
            ),
            offsets,
        )

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        return (
            ngram_hashes(chars, self._rule.q) >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)

    def _matches(self, chars: np.ndarray, low: int, high: int) -> Iterator[list[int]]:
        """Yield (passage, start, end, edits) in ``chars[low:high]``, bisecting on too many characters or hits."""
        overlap = self._rule.passage_chars + self._width
        is_minimal = high - low <= 4 * overlap
        if high - low <= CHUNK_SIZE or is_minimal:
            slots = self._slots(chars[low:high])
            starts = self._slot_starts[slots]
            ends = self._slot_starts[slots + 1]
            if (ends - starts).sum() <= CHUNK_SIZE or is_minimal:
                hit_offsets = np.flatnonzero(ends > starts)
                range_ids, entries = expand_ranges(
                    starts[hit_offsets], ends[hit_offsets]
                )
                passages, diagonals = self._dense_bands(
                    low + hit_offsets[range_ids], self._places[entries]
                )
                for chunk_start in range(0, len(passages), ALIGNMENTS_PER_CHUNK):
                    chunk = slice(chunk_start, chunk_start + ALIGNMENTS_PER_CHUNK)
                    yield from self._aligned(
                        chars, passages[chunk], diagonals[chunk]
                    ).tolist()
                return
        middle = (low + high) // 2
        yield from self._matches(chars, low, middle + overlap)
        yield from self._matches(chars, middle, high)

    def _dense_bands(
        self, text_positions: np.ndarray, index_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passages that meet the q-gram hit threshold in a band, each with that band's first diagonal."""
        band_stride = 1 << self._place_bits
        hits = (
            text_positions - index_positions
        ) // self._width * band_stride + index_positions
        hits = np.sort(np.concatenate([hits, hits - band_stride]))
        # A hit can only start a match if enough other hits follow within one passage length.
        last_required = (
            np.arange(len(hits)) + self._needed_at[hits & (band_stride - 1)] - 1
        )
        leading_hits = hits[
            hits.take(last_required, mode="clip") - hits
            <= self._rule.passage_chars - self._rule.q
        ]
        bands, index_positions = np.divmod(leading_hits, band_stride)
        ranges = np.searchsorted(self._last_grams, index_positions), np.searchsorted(
            self._starts, index_positions, "right"
        )
        range_ids, passages = expand_ranges(*ranges)
        bands, passages = np.divmod(
            np.unique(bands[range_ids] * band_stride + passages), band_stride
        )
        first = np.searchsorted(hits, bands * band_stride + self._starts[passages])
        end = np.searchsorted(
            hits, bands * band_stride + self._last_grams[passages], "right"
        )
        meets_threshold = end - first >= self._needed[passages]
        return passages[meets_threshold], bands[meets_threshold] * self._width

    def _aligned(
        self, chars: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Run a vectorised banded alignment; return (passage, start, end, edits) for matches within the edit budget."""
        starts = self._starts[passages]
        lengths = self._lengths[passages]
        band_width = 2 * self._width
        origins = starts + diagonals
        text = chars.take(
            origins + np.arange(lengths.max() + band_width)[:, None], mode="clip"
        )
        # Each edit costs `band_width`, so `cost % band_width` encodes the diagonal on which the alignment started.
        band_offsets = np.arange(band_width, dtype=np.int32)[:, None]
        costs = np.repeat(band_offsets, len(passages), axis=1)
        for row in range(lengths.max()):
            next_costs = costs + np.int32(band_width) * (
                text[row : row + band_width]
                != self._chars.take(starts + row, mode="clip")
            )
            np.minimum(next_costs[:-1], costs[1:] + band_width, out=next_costs[:-1])
            next_costs = (
                np.minimum.accumulate(next_costs - band_width * band_offsets)
                + band_width * band_offsets
            )
            costs = np.where(row < lengths, next_costs, costs)
        edits, start_offsets = np.divmod(costs.min(axis=0), band_width)
        results = np.column_stack(
            [
                passages,
                origins + start_offsets,
                origins + lengths + costs.argmin(axis=0),
                edits,
            ]
        )
        return results[edits <= self._budgets[passages]]


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table that maps alphanumeric code points to lower case and all others to a space."""
    chars = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalnum() else SPACE for char in chars), np.uint32
    )
