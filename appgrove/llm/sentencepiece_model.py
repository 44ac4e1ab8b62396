"""Reading SentencePiece model files without the library that wrote them."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
SPACE = "▁"


@dataclass
class Model:
    """What encoding needs from a model file; defaults are those of the file format."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    unknown_id: int = 0
    charsmap: bytes = b""
    dummy_prefix: bool = True
    collapse_spaces: bool = True
    escape_spaces: bool = True
    suffix_marker: bool = False

    @property
    def splits_before_spaces(self) -> bool:
        """Whether no piece joins a space to text on its left, and texts are taken as they are.

        Then the tokens of a text are those of its space-led units, one after the other.
        """
        crossing = any(SPACE in piece.lstrip(SPACE) for piece, _, _ in self.pieces)
        plain = not self.charsmap and not self.collapse_spaces and not self.suffix_marker
        return plain and self.dummy_prefix and self.escape_spaces and not crossing


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return value, at
        shift += 7


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protobuf message; fixed-size values stay bytes."""
    at = 0
    while at < len(data):
        tag, at = _varint(data, at)
        wire = tag & 7
        if wire == 0:
            value, at = _varint(data, at)
        elif wire in (1, 2, 5):
            size, at = (8, at) if wire == 1 else (4, at) if wire == 5 else _varint(data, at)
            value, at = data[at : at + size], at + size
        else:
            raise ValueError(f"not a SentencePiece model: wire type {wire}")
        yield tag >> 3, value


def parse(data: bytes) -> Model:
    """The model stored in the bytes of a ``.model`` file."""
    model = Model()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
            model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind = trainer.get(3, UNIGRAM)
            model.suffix_marker = bool(trainer.get(24, 0))
            model.byte_fallback = bool(trainer.get(35, 0))
            model.unknown_id = trainer.get(40, 0)
        elif number == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.dummy_prefix = bool(rules.get(3, 1))
            model.collapse_spaces = bool(rules.get(4, 1))
            model.escape_spaces = bool(rules.get(5, 1))
    if model.kind not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models are supported")
    return model
