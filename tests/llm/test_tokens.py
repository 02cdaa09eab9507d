"""Test token counts and SentencePiece IDs against the reference tokenizer libraries."""

import json
import random
import sys
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from reelrank.llm import piece_models
from reelrank.llm.corpus import tokenizer_path
from reelrank.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from reelrank.llm.queries import BYTE_VOCABULARY, PIECE_MODEL
from reelrank.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_docs_df,
    preserves_conflicting_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, table

FRAGMENTS = [
    *[
        "the",
        "The",
        " of",
        "ing",
        "it's",
        "'ll",
        "'",
        "12",
        "3.5",
        "é",
        "e\u0301",
        "漢",
        "😀",
        "\U000e0041",
        "ß",
    ],
    *[
        " ",
        "  ",
        " " * 19,
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u0085",
        "\u3000",
        "\x1c",
        "\x00",
        ".",
        "...",
        "▁",
    ],
    *["<|endoftext|>", "<|", "<s>", "</s>", "<unk>", "<0x41>"],
]


def generate_mixed_texts(count):
    rng = random.Random(8)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(count)]


def generate_mixed_rows():
    return [
        *enumerate(
            [
                *generate_mixed_texts(1500),
                generate_text(random.Random(9), 200_000),
                "x" * 50_000,
            ]
        ),
        *EDGE_CASE_ROWS,
    ]


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_VOCABULARY))
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_token_counts_match_reference_without_shuffle(spark):
    rows = generate_mixed_rows()
    docs_df = add_conflicting_columns(create_docs_df(spark, rows))
    counts_df = count_tokens(docs_df, tokenizer_path(BYTE_VOCABULARY), sample_docs=200)
    ids, texts = zip(*rows, strict=True)
    assert_same_rows(
        collect_sorted_rows(counts_df.select("doc_id", "n_tokens")),
        zip(ids, reference_token_counts(texts), strict=True),
    )
    assert preserves_conflicting_columns(counts_df)
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


def test_cache_is_bounded_and_stores_only_lookup_table_misses():
    counter = TokenCounter(
        Path(tokenizer_path(BYTE_VOCABULARY)).read_text(),
        table_slots=4,
        cache_entries=3,
    )
    counter.learn([" the", " of", " a", " in", " to", " is"])
    assert list(counter.count([" the zebra"])) == reference_token_counts(
        [" the zebra"]
    ) and list(counter.cache) == [" zebra"]
    assert (
        list(counter.count(generate_mixed_texts(300)))
        == reference_token_counts(generate_mixed_texts(300))
        and len(counter.cache) == 3
    )


def test_token_counts_match_reference_across_unicode_range():
    counter = TokenCounter(
        Path(tokenizer_path(BYTE_VOCABULARY)).read_text(),
        table_slots=4,
        cache_entries=100,
    )
    code_points = [
        *range(0x3400),
        *range(0x3400, 0xD800, 29),
        *range(0xE000, sys.maxunicode, 29),
    ]
    texts = [
        f"{chr(code_point)}'s 1{chr(code_point)}  {chr(code_point)}"
        for code_point in code_points
    ]
    assert list(counter.count(texts)) == reference_token_counts(texts)


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(Path(tokenizer_path(BYTE_VOCABULARY)).read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(json.dumps(config), 4, 4)


def test_piece_ids_match_reference_and_round_trip(spark):
    rows = generate_mixed_rows()
    model_file = tokenizer_path(PIECE_MODEL)
    encoded_df = encode_pieces(
        add_conflicting_columns(create_docs_df(spark, rows)), model_file
    )
    decoded_df = decode_pieces(
        encoded_df.withColumnRenamed("text", "original"), model_file
    )
    reference_tokenizer = SentencePieceProcessor(model_file=model_file)
    results = decoded_df.collect()
    assert len(results) == len(rows) and preserves_conflicting_columns(encoded_df)
    for row in results:
        text = row.original or ""
        assert (row.token_ids, row.n_tokens, row.parity) == (
            reference_tokenizer.encode(text),
            len(row.token_ids),
            True,
        )
        assert (row.text, row.round_trip) == (text.replace("▁", " "), "▁" not in text)


def test_decoding_skips_null_control_and_out_of_range_ids(spark):
    [word_id] = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL)).encode(
        "word"
    )
    token_ids_df = table(
        spark,
        enumerate([None, [], [1, word_id, None, -7, 99_999, word_id, 2]]),
        "n INT, token_ids ARRAY<INT>",
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(
            decode_pieces(token_ids_df, tokenizer_path(PIECE_MODEL))
        )
    ] == ["", "", "word word"]


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize(
    "model_type", [TrainerSpec.UNIGRAM, TrainerSpec.BPE], ids=["unigram", "merges"]
)
def test_converted_unigram_and_bpe_models_match_reference(model_type, byte_fallback):
    """Check parity on variants of the public model. The variants and their scores are synthetic."""
    model, rng = ModelProto.FromString(
        Path(tokenizer_path(PIECE_MODEL)).read_bytes()
    ), random.Random(10)
    pieces = [
        entry
        for entry in model.pieces
        if byte_fallback or entry.type != piece_models.PieceType.BYTE
    ]
    for entry in pieces if model_type == TrainerSpec.UNIGRAM else []:
        entry.score = (
            -rng.uniform(3, 12) if entry.piece.strip("▁") else -(len(entry.piece) ** 2)
        )
    model = ModelProto(
        pieces=pieces,
        trainer_spec=model.trainer_spec,
        normalizer_spec=model.normalizer_spec,
    )
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model_type,
        byte_fallback,
    )
    model.normalizer_spec.remove_extra_whitespaces = True
    texts = [
        text
        for text in generate_mixed_texts(600)
        if "▁" not in text and ".." not in text
    ]
    results = PieceCodec(model.SerializeToString()).encode(texts).to_pylist()
    reference_tokenizer = SentencePieceProcessor(model_proto=model.SerializeToString())
    assert [row["token_ids"] for row in results] == reference_tokenizer.encode(texts)
    assert all(row["parity"] for row in results)


@pytest.mark.parametrize(
    ("rule", "remove_extra_whitespaces"), [("nmt_nfkc", True), ("nmt_nfkc_cf", False)]
)
def test_charsmap_uses_longest_match_and_preserves_user_defined_pieces(
    rule, remove_extra_whitespaces
):
    """Check normalization parity on synthetic variants of the public model."""
    model = ModelProto.FromString(Path(tokenizer_path(PIECE_MODEL)).read_bytes())
    normalizer_model = ModelProto.FromString(
        SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    )
    model.normalizer_spec.precompiled_charsmap = (
        normalizer_model.normalizer_spec.precompiled_charsmap
    )
    model.normalizer_spec.remove_extra_whitespaces = remove_extra_whitespaces
    model.pieces.add(piece="<Ｋeep>", type=piece_models.PieceType.USER_DEFINED)
    graphemes = [
        "a\u0323\u0302",
        "½\u0301",
        "\u1112\u1161\u11ab",
        "\uff76\uff9e",
        "\u0301\u0301",
        "\r\n",
        "\x01",
    ]
    texts = [
        *generate_mixed_texts(1500),
        *graphemes,
        "".join(graphemes),
        "ﬁ Ｆｕｌｌ ① ¨",
        "Ｋ <Ｋeep> <Ｋee",
    ]
    results = PieceCodec(model.SerializeToString()).encode(texts).to_pylist()
    reference_tokenizer = SentencePieceProcessor(model_proto=model.SerializeToString())
    assert [row["token_ids"] for row in results] == reference_tokenizer.encode(texts)
    assert all(row["parity"] for row in results)


def test_parity_check_detects_incorrect_model_conversion(monkeypatch):
    monkeypatch.setattr(piece_models, "_merges", lambda model: [])
    codec = PieceCodec(Path(tokenizer_path(PIECE_MODEL)).read_bytes())
    assert codec.encode(["\n", "some words"]).field("parity").to_pylist() == [
        True,
        False,
    ]
