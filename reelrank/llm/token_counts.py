"""Exact token counts for a byte-level BPE vocabulary, without tokenising most of the text.

BPE never merges across pre-tokens, so a text's token count is the sum of its pre-tokens' encoded lengths. Each task
looks these up locally, first in a broadcast table of frequent pre-tokens and then in a per-worker cache of earlier
misses. Only pre-tokens missing from both are encoded, and the lookups require no shuffle.
"""

import json
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reelrank.llm.arrays import segment_sums, token_hashes
from reelrank.llm.workers import (
    make_batched_udf,
    prepare_workers,
    set_tokenizer_threads,
)

# The split pattern of the byte-level pre-tokenizer.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Longer pre-tokens are not cached. This bounds the memory of both cache tiers and lets an encoded length fit in a byte.
MAX_CACHED_CHARS = 63
SAMPLE_TASKS = 8
TEXTS_PER_CALL = 4096


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_slots: int = 1 << 19,
    cache_entries: int = 500_000,
    sample_docs: int = 10_000,
) -> DataFrame:
    """Add ``n_tokens`` using the given ``tokenizers`` file, without adding special tokens, padding or truncating.

    A null or empty text has 0 tokens, and long texts are counted in full. Rows are counted independently, regardless
    of ids or duplicates. Other columns are preserved, but an existing ``n_tokens`` is overwritten. Empty input gives
    empty output.

    The lookup table is built from about ``sample_docs`` documents. The sample and cache sizes only affect performance.
    """
    counter = TokenCounter(
        Path(tokenizer_file).read_text(encoding="utf-8"), table_slots, cache_entries
    )
    counter.learn(_frequent_pre_tokens(docs, sample_docs, table_slots // SAMPLE_TASKS))
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)
    count_udf = make_batched_udf(
        docs.sparkSession, lambda texts: broadcast_counter.value.count(texts), "BIGINT"
    )
    return docs.withColumn("n_tokens", count_udf("text"))


class TokenCounter:
    """Token counter with a two-tier cache: a fixed-size lookup table and a per-worker dictionary.

    Each table slot takes nine bytes: the pre-token's hash, which also determines the slot, and its encoded length.
    """

    def __init__(self, tokenizer_json: str, table_slots: int, cache_entries: int):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        has_supported_options = pre_tokenizer.get(
            "use_regex", True
        ) and not pre_tokenizer.get("add_prefix_space")
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not has_supported_options
        ):
            raise ValueError(
                "counting by pre-token needs a byte-level tokenizer without normalizer or prefix space"
            )
        self._definition = json.dumps({**config, "truncation": None, "padding": None})
        self._special_strings = [token["content"] for token in config["added_tokens"]]
        self._hashes = np.zeros(table_slots, np.uint64)
        self._lengths = np.zeros(table_slots, np.uint8)
        self._cache_entries = cache_entries
        self.cache: dict[str, float] = {}

    def learn(self, pre_tokens: Sequence[str]) -> None:
        """Populate the lookup table. On a slot collision, the first pre-token is stored and the rest use the cache."""
        tokens = [token for token in pre_tokens if _has_stable_unicode_classes(token)]
        hashes = token_hashes(tokens)
        slots, first_indices = np.unique(hashes % len(self._hashes), return_index=True)
        self._hashes[slots] = hashes[first_indices]
        self._lengths[slots] = _encoded_lengths(
            Tokenizer.from_str(self._definition), [tokens[i] for i in first_indices]
        )

    def count(self, texts: Sequence[str | None]) -> np.ndarray:
        split_texts = [PRE_TOKEN.findall(text or "") for text in texts]
        pre_tokens = list(chain.from_iterable(split_texts))
        sizes = list(map(len, split_texts))
        hashes = token_hashes(pre_tokens)
        slots = hashes % len(self._hashes)
        lengths = self._lengths[slots].astype(float)
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        lengths[misses] = self._from_cache([pre_tokens[i] for i in misses.tolist()])
        counts = segment_sums(np.nan_to_num(lengths), sizes).astype(np.int64)

        # Fall back to encoding the full text when the regex split may differ from the tokenizer's.
        unstable_counts = segment_sums(np.isnan(lengths), sizes)
        for i, text in enumerate(texts):
            if unstable_counts[i] or any(
                special in (text or "") for special in self._special_strings
            ):
                [counts[i]] = _encoded_lengths(self._tokenizer, [text])
        return counts

    def _from_cache(self, pre_tokens: list[str]) -> list[float]:
        """Return each pre-token's encoded length, or NaN if its Unicode classes are unstable.

        Cache misses are encoded and stored until the cache is full. Entries are never evicted.
        """
        lengths = {token: self.cache.get(token) for token in pre_tokens}
        misses = [token for token, length in lengths.items() if length is None]
        for token, length in zip(
            misses, _encoded_lengths(self._tokenizer, misses), strict=True
        ):
            lengths[token] = length if _has_stable_unicode_classes(token) else np.nan
            if len(self.cache) < self._cache_entries and len(token) <= MAX_CACHED_CHARS:
                self.cache[token] = lengths[token]
        return [lengths[token] for token in pre_tokens]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        set_tokenizer_threads(1)
        return Tokenizer.from_str(self._definition)


def _encoded_lengths(tokenizer: Tokenizer, texts: list[str]) -> list[int]:
    batches = map(list, batched(texts, TEXTS_PER_CALL))
    return [
        len(ids)
        for batch in batches
        for ids in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]


def _has_stable_unicode_classes(pre_token: str) -> bool:
    """Return whether all code points are assigned, as regex engines may classify newer characters differently."""
    return pre_token.isprintable() or all(
        unicodedata.category(char) != "Cn" for char in pre_token
    )


def _frequent_pre_tokens(
    docs: DataFrame, sample_docs: int, max_per_task: int
) -> list[str]:
    """Return a sample's most frequent pre-tokens by descending count, taking at most ``max_per_task`` per task."""
    prepare_workers(docs.sparkSession)
    sample = (
        docs.select("text")
        .sample(min(1.0, sample_docs / max(docs.count(), 1)), seed=0)
        .dropna()
    )
    count_partition = partial(_count_pre_tokens, most=max_per_task)
    counts = (
        sample.repartition(SAMPLE_TASKS)
        .mapInArrow(count_partition, "pre_token STRING, seen BIGINT")
        .toArrow()
    )
    totals = counts.group_by("pre_token").aggregate([("seen", "sum")])
    return totals.sort_by([("seen_sum", "descending")])["pre_token"].to_pylist()


def _count_pre_tokens(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for text in chain.from_iterable(batch["text"] for batch in batches):
        counts.update(PRE_TOKEN.findall(text.as_py()))
    top_counts = {
        token: count
        for token, count in counts.most_common(most)
        if len(token) <= MAX_CACHED_CHARS
    }
    if top_counts:
        yield pa.record_batch(
            {"pre_token": list(top_counts), "seen": list(top_counts.values())}
        )
