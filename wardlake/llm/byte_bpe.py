"""Byte-level BPE tokenization from a rank table, backed by a SentencePiece model.

The model is serialized directly from the vocabulary, without training. Each byte maps to a unique
character, a token's score is its negated rank, and normalization is the identity. As a result, the
highest-scoring merge is the lowest-ranked one, and a piece's ID equals its rank.
"""

import base64
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.chunks import (
    Texts,
    sizes_to_bounds,
    to_list_array,
    map_texts,
    to_struct_array,
)
from wardlake.llm.columns import with_struct_fields
from wardlake.llm.segments import SegmentEncoder

# Pre-tokenization regex for byte-level BPE: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to the character U+0100 + b, which has no special meaning in SentencePiece.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}

# Field numbers and enum values from the SentencePiece protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_TRAINER_MODEL_TYPE = 3
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_UNKNOWN_PIECE, _BPE_MODEL = 2, 2


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary of byte-mapped pieces, ordered by rank."""

    pieces: tuple[str, ...]

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a file with one base64 token and rank per line. Only the driver needs the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
        if sorted(tokens) != list(range(len(tokens))):
            raise ValueError(f"The ranks in {path} must run from 0 without a gap")
        if sum(len(token) == 1 for token in set(tokens.values())) != 256:
            raise ValueError(f"{path} must have a token for each single byte")
        return cls(tuple(_to_piece(tokens[rank]) for rank in range(len(tokens))))

    def sentencepiece_model(self) -> bytes:
        """Serialize the model. The required `<unk>` piece comes last and is never emitted."""
        pieces = [
            _encode_protobuf_field(_PIECE_TEXT, piece.encode())
            + _encode_protobuf_field(_PIECE_SCORE, float(-rank))
            for rank, piece in enumerate(self.pieces)
        ]
        pieces.append(
            _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
            + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN_PIECE)
        )
        disabled_flags = (
            _ADD_DUMMY_PREFIX,
            _REMOVE_EXTRA_WHITESPACES,
            _ESCAPE_WHITESPACES,
        )
        normalizer_spec = [
            _encode_protobuf_field(_NORMALIZER_NAME, b"identity"),
            *(_encode_protobuf_field(n, 0) for n in disabled_flags),
        ]
        return (
            b"".join(_encode_protobuf_field(_MODEL_PIECE, piece) for piece in pieces)
            + _encode_protobuf_field(
                _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _BPE_MODEL)
            )
            + _encode_protobuf_field(_MODEL_NORMALIZER, b"".join(normalizer_spec))
        )

    def token_bytes(self) -> pa.Array:
        """Return the raw bytes of each token, indexed by token ID."""
        tokens = [
            piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in self.pieces
        ]
        return pa.array(tokens, pa.large_binary())


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize `text` into an `ids` column without a shuffle. Null or empty text has no tokens.

    With `round_trip`, also decode the IDs in the same pass and add the bytes as `decoded`.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(
        (vocabulary.sentencepiece_model(), vocabulary.token_bytes())
    )

    def make_chunk_encoder() -> Callable[[Texts], pa.Array]:
        model, token_bytes = tokenizer_broadcast.value
        encoder = SegmentEncoder(_pre_token_encoder(model, token_bytes))

        def encode_chunk(texts: Texts) -> pa.Array:
            ids, offsets = encoder(texts)
            extra_fields = (
                {"decoded": _decode(token_bytes, ids, offsets)} if round_trip else {}
            )
            return to_struct_array(ids=to_list_array(offsets, ids), **extra_fields)

        return encode_chunk

    fields = "ids: array<int>, decoded: binary" if round_trip else "ids: array<int>"
    return with_struct_fields(docs, map_texts(make_chunk_encoder, f"struct<{fields}>"))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a binary `decoded` column. Nulls yield no bytes; unknown IDs raise."""
    vocab_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        vocabulary.token_bytes()
    )

    @F.arrow_udf("binary")
    def decode_batch(ids: pa.Array) -> pa.Array:
        offsets = sizes_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
        return _decode(vocab_broadcast.value, ids.flatten(), offsets)

    return encoded_df.withColumn("decoded", decode_batch("ids"))


def _decode(
    token_bytes: pa.Array, ids: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    tokens = Texts.of(token_bytes.take(ids))
    return Texts(tokens.data, tokens.bounds[offsets]).to_arrow().cast(pa.binary())


def _pre_token_encoder(
    model: bytes, token_bytes: pa.Array
) -> Callable[[list[str]], Iterator]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ranks = {token: rank for rank, token in enumerate(token_bytes.to_pylist())}
    pre_tokenize = regex.compile(SPLIT_PATTERN).findall

    def encode_batch(texts: list[str]) -> Iterator[list[int]]:
        pre_tokens = [pre_tokenize(text) for text in texts]
        word_bytes = {word: word.encode() for word in chain.from_iterable(pre_tokens)}
        encoded = processor.encode(
            [_to_piece(raw) for raw in word_bytes.values()], num_threads=1
        )
        # An in-vocabulary pre-token encodes as one token, even if no merge sequence produces it.
        ids_by_word = {
            word: [ranks[raw]] if raw in ranks else piece_ids
            for (word, raw), piece_ids in zip(word_bytes.items(), encoded, strict=True)
        }
        return (
            [token for word in words for token in ids_by_word[word]]
            for words in pre_tokens
        )

    return encode_batch


def _to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
