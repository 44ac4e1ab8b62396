"""Counting a SentencePiece model's tokens without encoding most of the text.

A vocabulary string that the model provably encodes as one token, when it stands alone,
counts as one wherever it is a whole space-led unit. Those strings are found once from
the vocabulary; in each batch only the other distinct units are merged by the library.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgrove.llm import sentencepiece_model as spm
from appgrove.llm.units import has_mark, row_sums, slices, split_units


def single_token_units(processor, model: spm.Model) -> pa.Array:
    """The space-led strings of the vocabulary that the model encodes as exactly one token."""
    words = [
        piece.replace(spm.SPACE, " ")
        for piece, _, kind in model.pieces
        if kind in (spm.NORMAL, spm.USER_DEFINED) and piece.startswith(spm.SPACE) and len(piece) > 1
    ]
    # The library puts one space before each text, so the unit " word" is the text "word".
    alone = processor.encode([word[1:] for word in words], num_threads=1)
    return pa.array([word for word, ids in zip(words, alone, strict=True) if len(ids) == 1], pa.string())


class TokenCounter:
    """Token counts of one model, as its own library gives them."""

    def __init__(self, model_bytes: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        model = spm.parse(model_bytes)
        self.in_units = model.splits_before_spaces
        self.single = single_token_units(self.processor, model) if self.in_units else None
        # A unit of one space alone can't be asked for alone: the library skips empty texts.
        self.lone_space = len(self.processor.encode("a ")) - len(self.processor.encode("a"))

    def _whole(self, texts: pa.Array) -> np.ndarray:
        return np.array([len(x) for x in self.processor.encode(texts.to_pylist(), num_threads=1)], np.int64)

    def _unit_counts(self, units: pa.Array) -> np.ndarray:
        counts = np.ones(len(units), np.int64)
        rest = np.flatnonzero(pc.invert(pc.is_in(units, value_set=self.single)).to_numpy(zero_copy_only=False))
        others = units.take(pa.array(rest)).to_pylist()
        ids = self.processor.encode([unit[1:] for unit in others], num_threads=1)
        counts[rest] = [self.lone_space if unit == " " else len(x) for unit, x in zip(others, ids, strict=True)]
        return counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        texts = pc.fill_null(texts, "")
        counts = np.zeros(len(texts), np.int64)
        by_unit = pc.and_(pc.greater(pc.binary_length(texts), 0), pc.invert(has_mark(texts)))
        by_unit = by_unit.to_numpy(zero_copy_only=False) & self.in_units
        at, whole = np.flatnonzero(by_unit), np.flatnonzero(~by_unit)
        if len(whole):
            counts[whole] = self._whole(texts.take(pa.array(whole)))
        if len(at):
            spaced = pc.replace_substring(texts.take(pa.array(at)), spm.SPACE, " ")
            units = split_units(pc.binary_join_element_wise("", spaced, " "))
            counts[at] = row_sums(self._unit_counts(units.distinct)[units.codes], units.offsets)
        return counts


@lru_cache(maxsize=4)
def _counter(model_bytes: bytes) -> TokenCounter:
    return TokenCounter(model_bytes)


def token_count(text: Column | str, model_path: str) -> Column:
    """Tokens of each text under the SentencePiece model at ``model_path``, a bigint.

    Special tokens are not added, and their strings inside a text are ordinary text. Null
    and empty texts have no tokens. Texts of any length are counted whole.
    """
    with open(model_path, "rb") as file:
        model_bytes = file.read()

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(model_bytes)
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(counter.count(part) for part in slices(texts))]))

    return count(F.col(text) if isinstance(text, str) else text)


def document_token_counts(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, and whether it has more than ``limit`` tokens.

    One row comes out for each row of ``documents``, repeated and null ids included.
    """
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count("text", model_path).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
