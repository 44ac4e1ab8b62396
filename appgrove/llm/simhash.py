"""Near-duplicate documents by SimHash fingerprints, found through Golay codes.

A fingerprint of 64 bits is cut into three segments of at most 23 bits, the length of the
perfect binary Golay code. If two fingerprints differ in at most three bits, either one
segment is equal and another differs in at most one bit, or every segment differs in one
bit. So join keys hold one segment as it is and, for a second one, the index of a codeword.
One side offers the codeword nearest to its segment, the other wants those nearest to all
segments within one bit of its own, about five. For the second case, keys are also offered
with each bit of the first segment flipped. Every pair found is verified on the whole
fingerprint. Equal fingerprints are joined once, whatever their number.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from appgrove.llm.components import components
from appgrove.session import work_root

MOST_BITS = 3
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, of the (23, 12) Golay code
_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # lowest bit and number of bits
_PAIRS = tuple(permutations(range(3), 2))  # segments taken as they are and by codeword
_CHUNK = 1 << 22


def _word_hashes(text: bytes, words: int, seed: int):
    """Arrays of the hashes of all word shingles; long texts come in parts."""
    from xxhash import xxh64_intdigest

    carried: list[bytes] = []
    start, few = 0, True
    while start < len(text):
        stop = start + _CHUNK
        while stop < len(text) and not text[stop : stop + 1].isspace():
            stop += 1
        found = carried + text[start:stop].lower().split()
        start = stop
        if len(found) >= words:
            few = False
            shingles = zip(*(found[i:] for i in range(words)), strict=False)
            yield np.array([xxh64_intdigest(b" ".join(x), seed) for x in shingles], np.uint64)
            found = found[len(found) - words + 1 :]
        carried = found
    if few and carried:
        yield np.array([xxh64_intdigest(b" ".join(carried), seed)], np.uint64)


def simhash(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, each as often as it occurs; 0 without words."""
    bits, total = np.zeros(64, np.int64), 0
    for hashes in _word_hashes((text or "").encode(), words, seed):
        for part in np.array_split(hashes, len(hashes) // 8192 + 1):
            columns = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits += columns.sum(axis=0, dtype=np.uint32)
        total += len(hashes)
    return int(np.packbits(2 * bits > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, words: int = 3, seed: int = 42) -> Column:
    """``simhash`` of each text as a signed bigint with the same bits."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t.as_py(), words, seed) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return hashed(F.col(text) if isinstance(text, str) else text)


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words as polynomials, modulo the code's generator."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (_GENERATOR << (bit - 11)), words)
    return words


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """By remainder: the one word of at most three bits that has it."""
    flips = [0, *(1 << i for i in range(23))]
    words = np.unique([a | b | c for a in flips for b in flips for c in flips])
    table = np.zeros(1 << 11, np.int64)
    table[_remainder(words)] = words
    return table


def nearest_codewords(segments: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword within three bits of each 23-bit segment."""
    segments = segments.astype(np.int64)
    return (segments ^ _errors()[_remainder(segments)]) >> 11


def codewords_around(segments: np.ndarray, bits: int) -> np.ndarray:
    """Per segment, a row of the codewords nearest to it and to it with one of its ``bits`` flipped; repeats possible."""
    return nearest_codewords(segments[:, None] ^ np.array([0, *(1 << i for i in range(bits))]))


def _codes(values: pa.Array, wanted: bool) -> pa.Array:
    """Join keys of fingerprints: a pair of segments, the first one's 22 bits and 12 of the second one's codeword."""
    prints = values.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    parts = [(prints >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in _SEGMENTS]
    if wanted:
        indexes = [codewords_around(part, size) for part, (_, size) in zip(parts, _SEGMENTS, strict=True)]
    else:
        indexes = [nearest_codewords(part)[:, None] for part in parts]
    key = lambda pair, exact, index: (pair << 22 | exact) << 12 | index
    keys = [key(pair, parts[a][:, None], indexes[b]) for pair, (a, b) in enumerate(_PAIRS)]
    if not wanted:
        a, b = _PAIRS[0]
        keys.append(key(0, parts[a][:, None] ^ 1 << np.arange(_SEGMENTS[a][1]), indexes[b]))
    rows = np.sort(np.concatenate(keys, axis=1), axis=1)
    first = np.diff(rows, axis=1, prepend=-1) != 0
    ends = np.cumsum([0, *first.sum(axis=1)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows[first]))


@F.arrow_udf(ArrayType(LongType()))
def _offered_codes(values: pa.Array) -> pa.Array:
    return _codes(values, wanted=False)


@F.arrow_udf(ArrayType(LongType()))
def _wanted_codes(values: pa.Array) -> pa.Array:
    return _codes(values, wanted=True)


def close_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs (p, q), p < q, of the distinct bigint ``fingerprint`` values that differ in few bits."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the codes find differences of at most {MOST_BITS} bits")
    wanted = prints.select(F.col("fingerprint").alias("p"), F.explode(_wanted_codes("fingerprint")).alias("code"))
    offered = prints.select(F.col("fingerprint").alias("q"), F.explode(_offered_codes("fingerprint")).alias("code"))
    close = (F.col("p") < F.col("q")) & (F.bit_count(F.col("p").bitwiseXOR(F.col("q"))) <= most_bits)
    return wanted.join(offered, (wanted["code"] == offered["code"]) & close).select("p", "q").distinct()


def near_duplicates(documents: DataFrame, words: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in at most ``most_bits`` bits;
    ``component_id`` is the smallest doc_id that links reach, the document's own included.
    Documents without words have fingerprint zero and are linked like any other. Rows
    with a null id are linked too, but never name a component.
    """
    work_root(documents.sparkSession)
    hashed = documents.select("doc_id", fingerprint("text", words).alias("fingerprint")).checkpoint()
    prints = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = close_fingerprints(prints.select("fingerprint"), most_bits)
    groups = components(links.select(F.col("p").alias("a"), F.col("q").alias("b")))
    grouped = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(named, "component").select("fingerprint", "component_id").checkpoint()
    joined = hashed.join(named, "fingerprint")
    return joined.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
