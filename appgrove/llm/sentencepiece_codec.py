"""SentencePiece encoding and decoding on the tokenizers library.

The model file is parsed here and rebuilt as a ``tokenizers.Tokenizer``: normaliser,
space marker, scores (unigram) or merges (BPE) and byte fallback. Each batch is encoded
by distinct space-led unit, several threads at a time where a task has several cores.
``parity`` tells per text whether the model's own library gives the same ids.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgrove.llm import sentencepiece_model as spm
from appgrove.llm.units import gather, has_mark, row_sums, slices, split_units

_SLICE_BYTES = 4 << 20  # of text held as ids and pieces at a time


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Pairs of pieces that join to a piece, best score of the joined piece first."""
    usable = {piece for piece, _, kind in pieces if kind in (spm.NORMAL, spm.USER_DEFINED)}
    by_score = sorted((p for p in pieces if p[0] in usable), key=lambda p: -p[1])
    return [
        (piece[:cut], piece[cut:])
        for piece, _, _ in by_score
        for cut in range(1, len(piece))
        if piece[:cut] in usable and piece[cut:] in usable
    ]


def build_tokenizer(model: spm.Model):
    """The ``tokenizers.Tokenizer`` that encodes like ``model``."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    if model.kind == spm.UNIGRAM:
        scores = [(piece, score) for piece, score, _ in model.pieces]
        tokenizer = Tokenizer(models.Unigram(scores, unk_id=model.unknown_id, byte_fallback=model.byte_fallback))
    else:
        ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
        unknown = model.pieces[model.unknown_id][0]
        tokenizer = Tokenizer(
            models.BPE(ids, _merges(model.pieces), unk_token=unknown, fuse_unk=True, byte_fallback=model.byte_fallback)
        )
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.collapse_spaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    if model.escape_spaces:
        steps.append(normalizers.Replace(" ", spm.SPACE))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(spm.SPACE in piece.lstrip(spm.SPACE) for piece, _, _ in model.pieces):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{spm.SPACE}+[^{spm.SPACE}]*"), "isolated")
    back = [decoders.Replace(spm.SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence(back + ([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []))
    return tokenizer


class Codec:
    """Encodes and decodes texts with one model."""

    def __init__(self, model_bytes: bytes, threads: int = 1):
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        import sentencepiece

        self.threads = threads
        self.model = spm.parse(model_bytes)
        self.tokenizer = build_tokenizer(self.model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        self.lone_space = self.tokenizer.encode("a ", add_special_tokens=False).ids[-1]
        self.outputs = pa.array([self._output(*piece) for piece in self.model.pieces], pa.binary())

    def _output(self, piece: str, _score: float, kind: int) -> bytes:
        if kind == spm.BYTE:
            return bytes([int(piece[3:5], 16)])
        if kind == spm.UNKNOWN:
            return " ⁇ ".encode()
        return b"" if kind == spm.CONTROL else piece.replace(spm.SPACE, " ").encode()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array, check: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of all texts, end of each text in them, whether the model's library agrees).

        Null counts as empty. Without ``check`` the last array is all True.
        """
        texts = pc.fill_null(texts, "")
        if not self.model.splits_before_spaces or pc.any(has_mark(texts)).as_py():
            whole = texts.to_pylist()
            ids = self._ids(whole)
            ends = np.cumsum([len(x) for x in ids], dtype=np.int64)
            same = self._agrees(whole, ids) if check else np.ones(len(ids), bool)
            return np.fromiter(chain.from_iterable(ids), np.int32), ends, same
        spaced = pc.replace_substring(texts, spm.SPACE, " ")
        some = pc.greater(pc.binary_length(texts), 0)
        units = split_units(pc.if_else(some, pc.binary_join_element_wise("", spaced, " "), ""))
        # The tokenizer puts back the space that leads every unit.
        distinct = units.distinct.to_pylist()
        words = [unit[1:] for unit in distinct]
        ids = self._ids(words)
        agrees = self._agrees(words, ids) if check else np.ones(len(ids), bool)
        if " " in distinct:
            ids[distinct.index(" ")] = [self.lone_space]
        unit_ends = np.cumsum([len(x) for x in ids], dtype=np.int64)
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(unit_ends[-1]))
        lengths = np.diff(unit_ends, prepend=0)[units.codes]
        ends = np.cumsum(row_sums(lengths, units.offsets))
        return gather(flat, unit_ends, units.codes), ends, row_sums(~agrees[units.codes], units.offsets) == 0

    def _agrees(self, texts: list[str], ids: list[list[int]]) -> np.ndarray:
        expected = self.library.encode(texts, num_threads=self.threads)
        return np.fromiter((a == b for a, b in zip(ids, expected, strict=True)), bool, len(ids))

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The UTF-8 bytes of each text whose ids end at ``ends``."""
        pieces = self.outputs.take(pa.array(ids))
        at = np.frombuffer(pieces.buffers()[1], np.int32, len(pieces) + 1, pieces.offset * 4)
        bounds = pa.py_buffer(np.ascontiguousarray(at[np.concatenate([[0], ends])], np.int32))
        texts = pa.Array.from_buffers(pa.binary(), len(ends), [None, bounds, pieces.buffers()[2]])
        if not self.model.dummy_prefix:
            return texts
        return pc.binary_replace_slice(texts, 0, 1, b"")


@lru_cache(maxsize=4)
def _codec(model_bytes: bytes, threads: int) -> Codec:
    return Codec(model_bytes, threads)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_text(text: Column | str, model_path: str, threads: int = 1) -> Column:
    """The token ids of each text, array<int>; null and empty texts have none.

    ``threads`` should be the session's ``spark.task.cpus``.
    """
    model_bytes = _read(model_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec, parts = _codec(model_bytes, threads), []
        for part in slices(texts, _SLICE_BYTES):
            ids, ends, _ = codec.encode(part)
            bounds = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            parts.append(pa.ListArray.from_arrays(bounds, pa.array(ids, pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(F.col(text) if isinstance(text, str) else text)


def decode_ids(ids: Column | str, model_path: str) -> Column:
    """The text of each array of token ids; null for null, bytes that aren't UTF-8 replaced."""
    model_bytes = _read(model_path)

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        codec = _codec(model_bytes, 1)
        lengths = pc.fill_null(pc.list_value_length(batch), 0).to_numpy(zero_copy_only=False)
        texts = codec.decode(batch.flatten().to_numpy(zero_copy_only=False), np.cumsum(lengths, dtype=np.int64))
        texts = pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.string())
        return pc.if_else(pc.is_valid(batch), texts, pa.scalar(None, pa.string()))

    return decode(F.col(ids) if isinstance(ids, str) else ids)


_REPORT = "n_tokens bigint, ids_crc32 bigint, round_trip boolean, parity boolean"


def encoding_report(documents: DataFrame, model_path: str, threads: int = 1) -> DataFrame:
    """Per document: n_tokens, a checksum of its ids, and two checks of the encoding.

    ``ids_crc32`` is over the ids as little-endian 32-bit numbers. ``round_trip`` tells
    whether decoding the ids gives the text back, ``parity`` whether the model's own
    library encodes each part of the text, from a space to the next, to the same ids. Null texts count as empty. One row comes
    out for each row of ``documents``.
    """
    model_bytes = _read(model_path)

    @F.arrow_udf(f"struct<{_REPORT.replace(' ', ':').replace(',:', ',')}>")
    def report(texts: pa.Array) -> pa.Array:
        codec, parts = _codec(model_bytes, threads), []
        for part in slices(texts, _SLICE_BYTES):
            ids, ends, parity = codec.encode(part, check=True)
            starts = np.concatenate([[0], ends[:-1]])
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends, strict=True)]
            same = pc.equal(codec.decode(ids, ends), pc.fill_null(part, "").cast(pa.binary()))
            columns = [pa.array(ends - starts), pa.array(sums, pa.int64()), same, pa.array(parity)]
            parts.append(pa.StructArray.from_arrays(columns, ["n_tokens", "ids_crc32", "round_trip", "parity"]))
        kind = pa.struct([("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("round_trip", pa.bool_()), ("parity", pa.bool_())])
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return documents.select("doc_id", report("text").alias("report")).select("doc_id", "report.*")
