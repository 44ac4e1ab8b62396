"""Removing long passages that occur elsewhere in the corpus, by order of suffixes.

A passage repeats where a suffix has a longer common prefix with an earlier suffix than a
set length; that is what a longest-previous-factor array tells. In suffix order, all
suffixes that share so long a prefix are neighbours, and the earliest of them is the
previous smaller position of every other. So it is enough to bring suffixes with an equal
prefix of that length together, and to know the smallest position among them.

Most suffixes need not be looked at one by one. Neighbouring ones whose prefixes share the
k-gram of the smallest hash form a block, cut at the same places wherever the text occurs.
Blocks that are equal as a whole are settled at once, and blocks whose k-gram is found
nowhere else hold no repeats. Only the rest, around the ends of shared passages, is cut out
and divided again by longer k-grams, until a block is a single suffix. Counts are combined
before every shuffle, so a passage may be in any number of documents.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgrove.session import work_root

#: Bytes hashed at once: of short texts together, and of one long text.
_GROUP = 1 << 16
_CHUNK = 1 << 21
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and powers of the hash base and of its inverse."""
    size = _CHUNK + (1 << 17)
    power = [np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    return np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64), *power


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class _Hashes:
    """Hashes of any part of a text of at most ``_CHUNK`` bytes and one prefix more."""

    def __init__(self, data: np.ndarray):
        values, power, self.inverse = _powers()
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * power[: len(data)])])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.inverse[start])

    def windows(self, length: int) -> np.ndarray:
        sums = self.sums[length:] - self.sums[:-length]
        return _mixed(sums * self.inverse[: len(sums)])


def _chunks(texts: list[bytes], length: int):
    """(text number, offset, texts) of parts to hash at once: many short texts, or a part of a long one.

    Each prefix of ``length`` bytes is in one part only.
    """
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size + len(text) > _GROUP:
            if size:
                yield start, 0, texts[start:i]
            start, size = i, 0
        size += len(text)
        if size > _GROUP:
            for at in range(0, max(1, len(text) - length + 1), _CHUNK):
                yield i, at, [text[at : at + _CHUNK + length - 1]]
            start, size = i + 1, 0
    if size:
        yield start, 0, texts[start:]


def _smallest_grams(grams: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` k-grams, where that of the smallest hash is, the first if several are."""
    places = np.uint64((1 << 22) - 1)
    grams = grams & ~places | np.arange(len(grams), dtype=np.uint64)
    rows = np.full(-(-len(grams) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(grams)] = grams
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(grams) - width + 1
    return (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & places).astype(np.int64)


def suffix_blocks(texts: list[bytes], length: int, gram: int) -> np.ndarray:
    """Rows (text number, hash of the k-gram of ``gram`` bytes, hash of the block's text, first start, last start)."""
    found = [np.zeros((0, 5), np.int64)]
    for number, at, own in _chunks(texts, length):
        data = np.frombuffer(b"".join(own), np.uint8)
        if len(data) < length:
            continue
        hashes = _Hashes(data)
        grams = hashes.windows(gram)
        place = _smallest_grams(grams, length - gram + 1)
        ends = np.cumsum([len(text) for text in own])
        inside = np.ones(len(place), bool)  # not across the end of a text
        for end in ends:
            inside[max(0, end - length + 1) : end] = False
        cut = np.concatenate([[True], (place[1:] != place[:-1]) | (inside[1:] != inside[:-1]), [True]])
        first, last = np.flatnonzero(cut[:-1] & inside), np.flatnonzero(cut[1:] & inside)
        text = np.searchsorted(ends, first, side="right")
        shift = at - np.concatenate([[0], ends])[text]
        whole = hashes.of(first, last + length)
        rows = [text + number, grams[place[first]].view(np.int64), whole.view(np.int64), first + shift, last + shift]
        found.append(np.stack(rows, axis=1))
    return np.concatenate(found)


def merged(rows: np.ndarray, first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, first, stop) of the ranges [first, stop) with those of one row joined that meet or overlap."""
    first, stop = rows << 40 | first, rows << 40 | stop
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(stop[order])
    new = np.concatenate([[True], first[1:] > reach[:-1]])[: len(first)]
    first, stop = first[new], reach[np.flatnonzero(np.concatenate([new[1:], [True]])[: len(new)])]
    return first >> 40, first & (1 << 40) - 1, stop & (1 << 40) - 1


def _merged_lists(lists: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``merged`` over rows of lists of starts (first, last), each with the ``length`` bytes from there on."""
    rows = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    first, last = (pc.struct_field(lists.flatten(), name).to_numpy(zero_copy_only=False) for name in ("first", "last"))
    return merged(rows, first, last + length)


def _listed(rows: np.ndarray, n_rows: int, fields: dict[str, pa.Array]) -> pa.Array:
    """Lists of structs; ``rows`` (ascending) tells in which of ``n_rows`` lists each struct is."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(fields.values()), list(fields)))


def _key() -> dict[str, Column]:
    """Columns id, part and data (UTF-8); ``part`` tells apart different texts with one id."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    least = F.lit(-(1 << 63)).cast("bigint")
    return {"id": F.coalesce(F.col("doc_id").cast("bigint"), least), "part": F.xxhash64(data), "data": data}


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared folder, compressed, and read back.

    Spark deletes the shuffle files of finished steps when the session's JVM collects
    garbage; asking for that here keeps them from piling up on the executors' disks.
    """
    path = f"{work_root(rows.sparkSession)}/repeats-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    rows.sparkSession._jvm.System.gc()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _blocks(pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """(id, part, at, gram, whole, first, last) of the blocks of all pieces; starts count from ``at``."""

    @F.arrow_udf("array<struct<gram:bigint,whole:bigint,first:bigint,last:bigint>>")
    def blocks(texts: pa.Array) -> pa.Array:
        rows, *columns = suffix_blocks(texts.to_pylist(), length, gram).T.copy()
        return _listed(rows, len(texts), dict(zip(("gram", "whole", "first", "last"), map(pa.array, columns), strict=True)))

    return pieces.select("id", "part", "at", F.explode(blocks("data")).alias("b")).select("id", "part", "at", "b.*")


def _cut_out(pieces: DataFrame, blocks: DataFrame, length: int) -> DataFrame:
    """The parts of ``pieces`` that hold the prefixes of all starts in ``blocks``, as pieces."""

    @F.arrow_udf("array<struct<at:bigint,data:binary>>")
    def parts(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        whole = texts.to_pylist()
        rows, first, stop = _merged_lists(wanted, 1)
        data = [whole[row][a : b + length - 1] for row, a, b in zip(rows, first, stop, strict=True)]
        return _listed(rows, len(texts), {"at": pa.array(first), "data": pa.array(data, pa.binary())})

    wanted = blocks.groupBy("id", "part", "at").agg(F.collect_list(F.struct("first", "last")).alias("wanted"))
    cut = pieces.join(wanted, ["id", "part", "at"]).select("id", "part", "at", F.explode(parts("data", "wanted")).alias("p"))
    return cut.select("id", "part", (F.col("at") + F.col("p.at")).alias("at"), "p.data")


def repeated_starts(documents: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """(id, part, first, last): ranges of starts whose ``length`` bytes also start elsewhere, or earlier."""
    pieces = documents.select(*(column.alias(name) for name, column in _key().items()), F.lit(0).cast("bigint").alias("at"))
    place = F.struct("id", "part", (F.col("at") + F.col("first")).alias("start"), "at", "first", "last")
    settled = []
    for gram in sorted({-(-length * share // 100) for share in (32, 80, 100)}):
        found = _blocks(pieces, length, gram)
        grams = found.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), (F.min("whole") < F.max("whole")).alias("open"))
        shared = _stored(found.join(_stored(grams.where("n > 1").select("gram", "open")), "gram"))
        kinds = shared.groupBy("gram", "whole", "open").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("earliest"))
        kinds = _stored(kinds)
        copied = shared.join(kinds.where("copies > 1").select("gram", "whole", "earliest"), ["gram", "whole"])
        if keep_first:
            copied = copied.where(place != F.col("earliest"))
        settled.append(copied.select("id", "part", *((F.col("at") + F.col(c)).alias(c) for c in ("first", "last"))))
        if gram < length:  # one block of each kind goes on
            pieces = _stored(_cut_out(pieces, kinds.where("open").select("earliest.*"), length))
    return reduce(DataFrame.unionAll, settled)


def _with_runs(documents: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``documents`` with _data (UTF-8) and _runs, the runs of bytes to remove."""
    work_root(documents.sparkSession)
    starts = repeated_starts(documents, length, keep_first)
    own = starts.groupBy("id", "part").agg(F.collect_list(F.struct("first", "last")).alias("starts"))

    @F.arrow_udf("array<struct<from:bigint,to:bigint>>")
    def runs(lists: pa.Array) -> pa.Array:
        rows, first, stop = _merged_lists(lists, length)
        return _listed(rows, len(lists), {"from": pa.array(first), "to": pa.array(stop)})

    own = own.select(F.col("id").alias("_id"), F.col("part").alias("_part"), runs("starts").alias("_runs"))
    keyed = documents.withColumns({f"_{name}": column for name, column in _key().items()})
    return keyed.join(own, ["_id", "_part"], "left").drop("_id", "_part")


def _kept(data: bytes, runs: list | None) -> list[bytes]:
    """What is left of ``data``, in parts."""
    at, parts = 0, []
    for run in runs or []:
        parts.append(data[at : run["from"]])
        at = run["to"]
    return [*parts, data[at:]]


def repeat_report(documents: DataFrame, length: int = 200, keep_first: bool = False) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (runs removed) and kept_sha256."""

    @F.arrow_udf("string")
    def digest(texts: pa.Array, runs: pa.Array) -> pa.Array:
        pairs = zip(texts, runs, strict=True)
        return pa.array([hashlib.sha256(b"".join(_kept(t.as_py(), r.as_py()))).hexdigest() for t, r in pairs], pa.string())

    removed = F.aggregate("_runs", F.lit(0).cast("bigint"), lambda a, r: a + r["to"] - r["from"])
    return _with_runs(documents, length, keep_first).select(
        "doc_id",
        F.octet_length("_data").cast("bigint").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce(F.size(F.col("_runs")), F.lit(0)).cast("bigint").alias("n_spans"),
        digest("_data", "_runs").alias("kept_sha256"),
    )


def without_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """``documents`` with passages cut from ``text`` that occur earlier, in order of doc_id.

    Of passages of at least ``length`` bytes the first copy stays. Characters that a cut
    goes through are removed. A null text stays null. Rows that are equal in id and text
    keep the same, and null ids come first.
    """

    @F.arrow_udf("string")
    def left(texts: pa.Array, runs: pa.Array) -> pa.Array:
        pairs = zip(texts, runs, strict=True)
        return pa.array(["".join(p.decode(errors="ignore") for p in _kept(t.as_py(), r.as_py())) for t, r in pairs], pa.string())

    found = _with_runs(documents, length, keep_first=True)
    text: Column = F.when(F.col("_runs").isNull(), F.col("text")).otherwise(left("_data", "_runs"))
    return found.withColumn("text", text).select(*documents.columns)
