"""Splitting texts before spaces, so that every distinct piece is tokenized once per batch.

Tokenizers never merge across the start of a space run, so a text's tokens are those of
its space-led units in order. Units repeat heavily: a batch is split and
dictionary-encoded by Arrow, only its distinct units reach the tokenizer, and NumPy puts
the results back in text order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MARK = "\x00"
_SPACE_AFTER_BLANK = r"[\s\pZ\x{85}\x0b] "
_UNIT_START = r"([^\s\pZ\x{85}\x0b])( )"
SLICE_BYTES = 32 << 20


@dataclass
class Units:
    """Distinct units of some texts; row i holds units ``codes[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` with at most ``most_bytes`` of text, or one text, each."""
    if not len(texts):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def split_units(texts: pa.Array) -> Units:
    """The space-led units of texts that hold no null and no NUL character."""
    if pc.any(pc.match_substring_regex(texts, _SPACE_AFTER_BLANK)).as_py():
        marked = pc.replace_substring_regex(texts, _UNIT_START, "\\1" + _MARK + "\\2")
    else:
        marked = pc.replace_substring(texts, " ", _MARK + " ")
    parts = pc.split_pattern(marked, _MARK)
    encoded = pc.dictionary_encode(parts.flatten())
    offsets = parts.offsets.to_numpy().astype(np.int64)
    return Units(encoded.dictionary, encoded.indices.to_numpy(), offsets - offsets[0])


def has_mark(texts: pa.Array) -> pa.Array:
    """True for texts that ``split_units`` cannot take."""
    return pc.match_substring(texts, _MARK)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values[offsets[i]:offsets[i + 1]]`` for each i."""
    totals = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return totals[offsets[1:]] - totals[offsets[:-1]]


def gather(values: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The runs ``values[ends[c - 1]:ends[c]]`` of all codes c, one after the other."""
    lengths = np.diff(ends, prepend=0)
    shift = (ends - lengths)[codes] - (np.cumsum(lengths[codes]) - lengths[codes])
    total = int(lengths[codes].sum())
    small = np.int32 if max(total, len(values)) < 1 << 31 else np.int64
    at = np.repeat(shift.astype(small), lengths[codes])
    at += np.arange(total, dtype=small)
    return values[at]
