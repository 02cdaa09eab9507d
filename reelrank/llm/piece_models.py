"""Convert a SentencePiece model file into equivalent ``tokenizers`` components."""

from collections.abc import Callable

import numpy as np
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)
from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

from reelrank.llm.character_map import CharacterMap

# The metaspace marker, which represents a space inside pieces.
MARKER = "▁"

PieceType = ModelProto.SentencePiece.Type


def parse_model(model_bytes: bytes) -> ModelProto:
    model = ModelProto.FromString(model_bytes)
    if (
        model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not model.pieces
    ):
        raise ValueError("only unigram and BPE models can be rebuilt")
    if (
        model.trainer_spec.treat_whitespace_as_suffix
        or not model.normalizer_spec.escape_whitespaces
    ):
        raise ValueError(
            "only models that put the marker in front of a word can be rebuilt"
        )
    return model


def build_normalizer(model: ModelProto) -> Callable[[str], str]:
    """Return a function that applies the model's character map and whitespace rules."""
    spec, steps = model.normalizer_spec, []
    if spec.remove_extra_whitespaces:
        steps.append(normalizers.Replace(Regex(r"\A +| +\z|(?<= ) +"), ""))
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    normalize_whitespace = normalizers.Sequence(steps).normalize_str
    if not spec.precompiled_charsmap:
        return normalize_whitespace
    replacements = dict(
        SentencePieceNormalizer(model_proto=model.SerializeToString()).decompile()
    )
    user_defined = {
        entry.piece: entry.piece
        for entry in model.pieces
        if entry.type == PieceType.USER_DEFINED
    }
    char_map = CharacterMap(replacements | user_defined)
    # A text that maps to an empty string keeps its dummy prefix, unless that is stripped as trailing whitespace.
    empty_fallback = (
        " " if spec.add_dummy_prefix and not spec.remove_extra_whitespaces else ""
    )
    return lambda text: text and (
        normalize_whitespace(char_map.apply(text)) or empty_fallback
    )


def build_safe_split_table(model: ModelProto) -> np.ndarray:
    """Build a mask of the byte pairs between which normalised text can be split without changing its tokenization."""
    pieces = [
        entry.piece
        for entry in model.pieces
        if entry.type in (PieceType.NORMAL, PieceType.USER_DEFINED)
    ]
    encoded_pieces = [piece.replace(MARKER, " ").encode() for piece in pieces]
    # Without byte fallback, adjacent unknown characters fuse into one token, so one side must be in the vocabulary.
    is_known = np.full(256, model.trainer_spec.byte_fallback)
    is_known[[encoded[0] for encoded in encoded_pieces if len(encoded) == 1]] = True
    is_char_start = np.arange(256) >> 6 != 0b10
    is_safe = (is_known[:, None] | is_known) & is_char_start
    piece_bytes = np.frombuffer(b"\xff".join(encoded_pieces), np.uint8)
    is_safe[piece_bytes[:-1], piece_bytes[1:]] = False
    return is_safe


def build_backend(model: ModelProto) -> Tokenizer:
    """Build a tokenizer for normalised text, using the model's marker, ids, scores and byte fallback."""
    # Input never contains both a space and a marker, so this prefix stops a literal "<s>" matching a control piece.
    masked_types = (PieceType.CONTROL, PieceType.UNUSED)
    tokens = [
        f" {MARKER}{entry.piece}" if entry.type in masked_types else entry.piece
        for entry in model.pieces
    ]
    unk_id = next(
        i for i, entry in enumerate(model.pieces) if entry.type == PieceType.UNKNOWN
    )
    tokens[unk_id] = model.trainer_spec.unk_surface
    byte_fallback = model.trainer_spec.byte_fallback
    if model.trainer_spec.model_type == TrainerSpec.UNIGRAM:
        # A byte piece such as "<0x41>" must score lower than the six characters of its name combined.
        byte_score = 7 * min(entry.score for entry in model.pieces)
        scores = [
            byte_score if entry.type == PieceType.BYTE else entry.score
            for entry in model.pieces
        ]
        backend = Tokenizer(
            models.Unigram(
                list(zip(tokens, scores, strict=True)), unk_id, byte_fallback
            )
        )
    else:
        vocab = {token: i for i, token in enumerate(tokens)}
        options = {
            "unk_token": tokens[unk_id],
            "fuse_unk": True,
            "byte_fallback": byte_fallback,
        }
        backend = Tokenizer(models.BPE(vocab, _merges(model), **options))

    def get_added_tokens(piece_type: int) -> list[AddedToken]:
        return [
            AddedToken(tokens[i], normalized=False)
            for i, entry in enumerate(model.pieces)
            if entry.type == piece_type
        ]

    backend.add_special_tokens(get_added_tokens(PieceType.CONTROL))
    backend.add_tokens(get_added_tokens(PieceType.USER_DEFINED))
    backend.pre_tokenizer = pre_tokenizers.Metaspace(
        MARKER, prepend_scheme="never", split=False
    )
    backend.decoder = decoders.Sequence([decoders.ByteFallback(), decoders.Fuse()])
    return backend


def build_reference_encoder(model: ModelProto) -> SentencePieceProcessor:
    """Build a reference ``sentencepiece`` encoder for text that is already normalised."""
    identity_spec = NormalizerSpec(
        name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False
    )
    reference_model = ModelProto(
        pieces=model.pieces,
        trainer_spec=model.trainer_spec,
        normalizer_spec=identity_spec,
    )
    return SentencePieceProcessor(model_proto=reference_model.SerializeToString())


def _merges(model: ModelProto) -> list[tuple[str, str]]:
    """Derive the BPE merges, which the model does not store: piece pairs that form a third, highest score first."""
    scores = {
        entry.piece: entry.score
        for entry in model.pieces
        if entry.type == PieceType.NORMAL
    }
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    splits = (
        (piece[:i], piece[i:]) for piece in ranked_pieces for i in range(1, len(piece))
    )
    return [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
