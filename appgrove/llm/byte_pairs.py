"""Token ids of byte-level BPE tokenizers, at the cost of a text's distinct words.

The ids are those of the ``tokenizers`` library for the same file. All distinct units of a
batch are merged in one call; byte lengths tell where each unit's ids end.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from appgrove.llm.units import gather, has_mark, row_sums, split_units

#: The split pattern of the byte-level pre-tokenizer.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others for the letters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """Encodes texts like ``tokenizers`` does with the same JSON file, special strings included."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        settings = json.loads(tokenizer_json)
        if settings["model"]["type"] != "BPE" or settings["pre_tokenizer"]["type"] != "ByteLevel" or settings.get("normalizer"):
            raise ValueError("not a plain byte-level BPE tokenizer")
        byte_of = _byte_of()
        special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in settings["model"]["vocab"].items() if piece not in special}
        self.encoding = tiktoken.Encoding("byte_pairs", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for piece, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.lengths[i] = len(piece)

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self.encoding.encode_to_numpy(text, allowed_special="all") for text in texts]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.cumsum([len(x) for x in ids], dtype=np.int64)

    def _joined(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of units that may follow each other in one text without changing any."""
        ids = self.encoding.encode_to_numpy("".join(units.to_pylist()), allowed_special="all")
        ends = np.cumsum(pc.binary_length(units).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = np.searchsorted(np.cumsum(self.lengths[ids]), ends, side="left") + 1
        return ids, at

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, end of each text in them); null counts as empty."""
        texts = pc.fill_null(texts, "")
        if pc.any(has_mark(texts)).as_py():
            return self._each(texts.to_pylist())
        units = split_units(texts)
        # Only units that begin with a space can follow any other unit.
        spaced = pc.starts_with(units.distinct, " ").to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(~spaced), np.flatnonzero(spaced)])
        first, first_ends = self._each(units.distinct.take(pa.array(np.flatnonzero(~spaced))).to_pylist())
        rest, rest_ends = self._joined(units.distinct.take(pa.array(np.flatnonzero(spaced)))) if spaced.any() else (first[:0], first_ends[:0])
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        ends = np.concatenate([first_ends, rest_ends + len(first)])
        codes = place[units.codes]
        lengths = np.diff(ends, prepend=0)[codes]
        return gather(np.concatenate([first, rest]), ends, codes), np.cumsum(row_sums(lengths, units.offsets))
