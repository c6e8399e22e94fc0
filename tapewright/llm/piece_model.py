"""Parse SentencePiece model files directly, since the ``sentencepiece`` package does not expose their settings."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO

SPACE_SYMBOL = "▁"

# Protobuf field numbers for the model, piece, trainer and normalizer messages, in that order.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BYTE_PAIR = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary (surface bytes, score and type, indexed by piece id) and the settings that affect encoding."""

    surfaces: list[bytes]
    scores: list[float]
    kinds: list[PieceType]
    merges_pairs: bool
    adds_space: bool
    collapses_spaces: bool


def parse_model(model_bytes: bytes) -> PieceModel:
    """Parse a unigram or BPE model with byte fallback. Raises ``ValueError`` for unsupported settings."""
    model = _parse_protobuf_fields(model_bytes)
    trainer, normalizer = (
        _parse_singular_fields(b"".join(model[field_number]))
        for field_number in (_TRAINER, _NORMALIZER)
    )
    pieces = [_parse_singular_fields(piece) for piece in model[_PIECES]]
    kinds = [PieceType(piece.get(_KIND, PieceType.NORMAL)) for piece in pieces]
    unsupported_checks = {
        "a word or character model": trainer.get(_MODEL_TYPE, _UNIGRAM)
        not in (_UNIGRAM, _BYTE_PAIR),
        "no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "spaces that are not marked in front": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, 1),
        "a character map": normalizer.get(_CHARACTER_MAP),
        "user-defined or unused pieces": {PieceType.USER_DEFINED, PieceType.UNUSED}
        & set(kinds),
    }
    if found := [reason for reason, applies in unsupported_checks.items() if applies]:
        raise ValueError(
            f"Cannot compile a SentencePiece model with {', '.join(found)}"
        )

    def get_surface(text: bytes, kind: PieceType) -> bytes:
        if kind == PieceType.BYTE:
            return bytes([int(text[1:-1], 16)])
        if kind == PieceType.UNKNOWN:
            return trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        return (
            b""
            if kind == PieceType.CONTROL
            else text.replace(SPACE_SYMBOL.encode(), b" ")
        )

    return PieceModel(
        surfaces=[
            get_surface(piece[_TEXT], kind) for piece, kind in zip(pieces, kinds)
        ],
        scores=[piece.get(_SCORE, 0.0) for piece in pieces],
        kinds=kinds,
        merges_pairs=trainer.get(_MODEL_TYPE) == _BYTE_PAIR,
        adds_space=bool(normalizer.get(_ADD_DUMMY_PREFIX, 1)),
        collapses_spaces=bool(normalizer.get(_REMOVE_EXTRA_SPACES, 1)),
    )


def _parse_singular_fields(message: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(message).items()
    }


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Return a message's values by field number. Model files contain only integers, byte strings and floats."""
    stream = BytesIO(message)
    fields = defaultdict(list)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            fields[field_number].append(_read_varint(stream))
        elif wire_type == 2:
            fields[field_number].append(stream.read(_read_varint(stream)))
        elif wire_type == 5:
            fields[field_number].extend(struct.unpack("<f", stream.read(4)))
        else:
            raise ValueError("Not a SentencePiece model")
    return fields


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte - 0x80 + (_read_varint(stream) << 7)
