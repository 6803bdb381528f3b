"""Parse the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from wearwatch.errors import UsageError

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_BPE = 2
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback. Pieces use plain spaces instead of ``SPACE_MARK``.

    ``ids`` and ``scores`` cover the pieces that can match text; higher scores merge first. ``surfaces`` holds
    the UTF-8 bytes that each id decodes to.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    unknown_id: int
    surfaces: list[bytes]
    dummy_prefix: bool


def parse_piece_model(content: bytes) -> PieceModel:
    """Parse a serialized model. Raise ``UsageError`` for unsupported settings that would change the encoding."""
    fields = list(_iter_protobuf_fields(content))
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    pieces = [
        {_SCORE: bytes(4), _TYPE: _NORMAL} | dict(_iter_protobuf_fields(value))
        for key, value in fields
        if key == _PIECES
    ]
    unsupported = {
        "a type other than BPE": trainer.get(_MODEL_TYPE) != _BPE,
        "no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "normalization rules": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "special handling of spaces": (
            normalizer.get(_SQUEEZE_SPACES, 1)
            or not normalizer.get(_ESCAPE_SPACES, 1)
            or trainer.get(_SPACE_AS_SUFFIX)
        ),
        "user-defined or unused pieces": {piece[_TYPE] for piece in pieces}
        - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise UsageError(
            f"this SentencePiece model is not supported; it has {', '.join(reasons)}"
        )

    ids = {}
    scores = {}
    byte_ids = [0] * 256
    unknown_id = 0
    surfaces = []
    for piece_id, piece in enumerate(pieces):
        text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
        surface = b""
        if piece[_TYPE] == _NORMAL:
            ids[text], (scores[text],), surface = (
                piece_id,
                struct.unpack("<f", piece[_SCORE]),
                text.encode(),
            )
        elif piece[_TYPE] == _BYTE:
            surface = bytes([int(text.strip("<>"), 16)])
            byte_ids[surface[0]] = piece_id
        elif piece[_TYPE] == _UNKNOWN:
            unknown_id = piece_id
            surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        surfaces.append(surface)
    return PieceModel(
        ids,
        scores,
        byte_ids,
        unknown_id,
        surfaces,
        bool(normalizer.get(_DUMMY_PREFIX, 1)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, raw value) for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    end = start + 1
    while message[end - 1] & 0x80:
        end += 1
    return (
        sum(
            (byte & 0x7F) << 7 * index for index, byte in enumerate(message[start:end])
        ),
        end,
    )
