"""SentencePiece encoding and decoding on the ``tokenizers`` backend, with every document verified.

Both are narrow transformations and need no shuffle. Texts are split into words at boundaries that no piece can span.
Each batch's distinct words are encoded once, on multiple threads, and validated against the ``sentencepiece`` library,
which costs a fraction of encoding all texts twice. Each worker caches the first words it sees, without eviction.
"""

import operator
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelrank.llm import piece_models
from reelrank.llm.arrays import segment_sums
from reelrank.llm.piece_models import MARKER
from reelrank.llm.workers import make_batched_udf, set_tokenizer_threads

ENCODING_TYPE = "STRUCT<token_ids ARRAY<INT>, parity BOOLEAN, round_trip BOOLEAN>"

# Larger batches have a lower proportion of distinct words.
BATCH_BYTES = 8 << 20
WORDS_PER_CALL = 1024
CACHE_BYTES = 16 << 20


def encode_pieces(docs: DataFrame, model_file: str, threads: int = 2) -> DataFrame:
    """Add ``token_ids`` (without BOS or EOS tokens), their count ``n_tokens``, and two validation flags.

    ``parity`` is true if the ``sentencepiece`` library normalises the text and tokenizes each word identically.
    ``round_trip`` is true if the ids decode to exactly the original text; it is false if normalisation is lossy or the
    text contains the marker U+2581 itself. A null or empty text has no ids and passes both checks.

    Rows are encoded independently and without truncation, regardless of id or duplicates. Other columns pass through
    unless an added column has the same name, and empty input gives empty output.
    """
    spark = docs.sparkSession
    broadcast = _broadcast_model(spark, model_file, threads)
    encode_udf = make_batched_udf(
        spark,
        lambda texts: broadcast.value.codec.encode(texts),
        ENCODING_TYPE,
        BATCH_BYTES,
    )
    return docs.withColumn("token_ids", encode_udf("text")).withColumns(
        {
            "token_ids": F.col("token_ids.token_ids"),
            "n_tokens": F.size("token_ids.token_ids").cast("bigint"),
            "parity": F.col("token_ids.parity"),
            "round_trip": F.col("token_ids.round_trip"),
        }
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, skipping control pieces, nulls and out-of-vocabulary ids."""
    broadcast = _broadcast_model(df.sparkSession, model_file, threads=1)
    decode_udf = make_batched_udf(
        df.sparkSession,
        lambda id_lists: list(map(broadcast.value.codec.decode, id_lists)),
        "STRING",
    )
    return df.withColumn(
        "text",
        decode_udf(F.expr("filter(coalesce(token_ids, array()), id -> id >= 0)")),
    )


class PieceCodec:
    """Per-worker SentencePiece encoder and decoder."""

    def __init__(self, model_bytes: bytes):
        model = piece_models.parse_model(model_bytes)
        self._normalize = piece_models.build_normalizer(model)
        self._safe_cuts = piece_models.build_safe_split_table(model)
        self._backend = piece_models.build_backend(model)
        self._prefix = MARKER * model.normalizer_spec.add_dummy_prefix
        self._original = SentencePieceProcessor(model_proto=model_bytes)
        self._original_segmenter = piece_models.build_reference_encoder(model)
        self._remembered = self._encode_words(pa.array([], pa.large_string()))

    def encode(self, texts: Sequence[str | None]) -> pa.StructArray:
        """Encode each text as an ``ENCODING_TYPE`` struct."""
        texts = [text or "" for text in texts]
        normalized = [self._normalize(text).replace(MARKER, " ") for text in texts]
        expected_normalized = (
            self._original.normalize(text).replace(MARKER, " ") for text in texts
        )
        normalization_matches = list(map(operator.eq, normalized, expected_normalized))
        words, word_counts = self._words(normalized)
        word_indices = words.indices.to_numpy()
        encoded = self._look_up(words.dictionary)
        mismatches = encoded["differs"].to_numpy(zero_copy_only=False)

        ids_per_word = encoded["ids"].take(word_indices)
        ids = ids_per_word.flatten().to_numpy()
        ends = np.cumsum(
            segment_sums(ids_per_word.value_lengths().to_numpy(), word_counts)
        )
        parity = np.array(normalization_matches) & (
            segment_sums(mismatches[word_indices], word_counts) == 0
        )
        decoded = (
            self.decode(text_ids.tolist()) for text_ids in np.split(ids, ends[:-1])
        )
        round_trip = list(map(operator.eq, decoded, texts))
        token_ids = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), ids)
        return pa.StructArray.from_arrays(
            [token_ids, parity, round_trip], ["token_ids", "parity", "round_trip"]
        )

    def decode(self, ids: list[int]) -> str:
        return self._backend.decode(ids).removeprefix(self._prefix).replace(MARKER, " ")

    def _words(self, normalized: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split normalised texts into words; return a flat dictionary-encoded array and each text's word count."""
        parts = [text.encode() for text in normalized]
        content = b"".join(parts)
        text_offsets = np.cumsum([0, *map(len, parts)])
        data = np.frombuffer(content, np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._safe_cuts[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
        )
        return words.dictionary_encode(), np.diff(
            np.searchsorted(boundaries, text_offsets)
        )

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Return the ``_encode_words`` result for these distinct words, encoding only the cache misses."""
        # Probe with the cache so that the hash table is built on the batch's words, the smaller side.
        cache_hits = self._remembered.filter(pc.is_in(self._remembered["word"], words))
        new_entries = self._encode_words(
            words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        )
        if self._remembered.nbytes + new_entries.nbytes <= CACHE_BYTES:
            self._remembered = pa.concat_batches([self._remembered, new_entries])
        combined = pa.concat_batches([cache_hits, new_entries])
        return combined.take(pc.index_in(words, combined["word"]))

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        """Return each ``word`` with its ``ids`` and a ``differs`` flag for mismatches with the reference encoder."""
        ids_type = pa.list_(pa.int32())
        chunks, mismatches = [pa.array([], ids_type)], []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL].to_pylist()
            ids = [
                encoding.ids
                for encoding in self._backend.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            mismatches += map(
                operator.ne, ids, self._original_segmenter.encode(batch, num_threads=1)
            )
            chunks.append(pa.array(ids, ids_type))
        columns = {
            "word": words,
            "ids": pa.concat_arrays(chunks),
            "differs": pa.array(mismatches, pa.bool_()),
        }
        return pa.record_batch(columns)


class _BroadcastModel:
    """A serialized model for broadcasting. Each worker builds the codec lazily and caches it."""

    def __init__(self, model_bytes: bytes, threads: int):
        self._content = model_bytes
        self._threads = threads

    @cached_property
    def codec(self) -> PieceCodec:
        set_tokenizer_threads(self._threads)
        return PieceCodec(self._content)


def _broadcast_model(spark: SparkSession, model_file: str, threads: int) -> Broadcast:
    model = piece_models.parse_model(Path(model_file).read_bytes())
    return spark.sparkContext.broadcast(
        _BroadcastModel(model.SerializeToString(), threads)
    )
