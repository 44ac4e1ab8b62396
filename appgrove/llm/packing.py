"""Packing token sequences: best fit in bulk, for any number of documents.

Documents are cut into pieces no longer than a sequence. Pieces longer than half a sequence
open one each; what they leave free are gaps for the others, which follow in classes of
falling length. For each class, pieces and gaps are sorted together by size over the cluster
and cut into blocks of bounded size. A sweep through each block gives every piece, by rank,
the narrowest gap that holds it, and what is left of the gap can take the next piece. Pieces
and gaps left over are sorted and cut anew for the next sweep. Once that places few more,
each block takes its share of all pieces and of all gaps, so that short pieces reach wide
gaps. What then is left opens new sequences, whose gaps serve the classes after it.
"""

from __future__ import annotations

import zlib
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appgrove.llm.byte_pairs import BytePairEncoder
from appgrove.llm.units import slices
from appgrove.operators.ordering import dense_positions
from appgrove.session import work_root

_PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> BytePairEncoder:
    return BytePairEncoder(tokenizer_json)


def cut(length: int, capacity: int) -> list[int]:
    """Starts of a document's pieces: all but the first have ``capacity`` tokens."""
    return [0, *range(length % capacity or capacity, length, capacity)]


def token_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's pieces.

    A document is its text's ids and ``end_id``; a null text has no other id. The checksum
    is over the ids as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    def pieces(texts: pa.Array) -> pa.Array:
        rows, counts = [], []
        for part in slices(texts):
            ids, ends = _encoder(tokenizer_json).encode(part)
            begin = 0
            for end in ends.tolist():
                document = np.append(ids[begin:end], end_id).astype("<u4")
                begin, starts = end, cut(len(document), capacity)
                stops = [*starts[1:], len(document)]
                rows += [(i, a, b - a, zlib.crc32(document[a:b])) for i, (a, b) in enumerate(zip(starts, stops, strict=True))]
                counts.append(len(starts))
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _PIECE, strict=True)] if rows else []
        found = pa.StructArray.from_arrays(columns, fields=list(_PIECE)) if rows else pa.array([], _PIECE)
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), found)

    return documents.select("doc_id", F.explode(pieces("text")).alias("p")).select("doc_id", "p.*")


def best_fit(block: pa.Table, capacity: int, opening: bool) -> pa.Table:
    """One sweep through a block of pieces (a position, no sequence_id) and gaps (a sequence_id, no position).

    Longest first, each piece goes to the narrowest gap that holds it; with ``opening``, it
    opens a sequence if there is none. Placed pieces come back with sequence_id and offset,
    the others as they were, gaps with the size they still have.
    """
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit n is set while there is a gap of size n
    pieces, rows = [], []
    for position, size, sequence in zip(*(block[c].to_pylist() for c in ("position", "size", "sequence_id")), strict=True):
        if position is None:
            rooms[size].append(sequence)
            open_rooms |= 1 << size
        else:
            pieces.append((-size, position))
    for size, position in sorted(pieces):
        size, wide_enough = -size, open_rooms >> -size
        if wide_enough:
            room = size + (wide_enough & -wide_enough).bit_length() - 1
            sequence = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        elif opening:
            room, sequence = capacity, position
        else:
            rows.append((position, size, None, None))
            continue
        rows.append((position, size, sequence, capacity - room))
        if room > size:
            rooms[room - size].append(sequence)
            open_rooms |= 1 << room - size
    rows += [(None, room, sequence, None) for room, sequences in enumerate(rooms) for sequence in sequences]
    columns = zip(*rows, strict=True) if rows else [()] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["position", "size", "sequence_id", "offset"])


def _sweep(items: DataFrame, numbers: tuple[int, int], blocks: int, by_size: bool, capacity: int, opening: bool) -> DataFrame:
    """``best_fit`` over blocks of items of like size or, not ``by_size``, of an even share of pieces and of gaps."""
    is_gap = F.col("position").isNull()
    number = F.lit(sum(numbers)) if by_size else F.when(is_gap, numbers[1]).otherwise(numbers[0])
    ranked = dense_positions(
        items.withColumn("_kind", F.lit(False) if by_size else is_gap),
        [F.col("size").desc(), F.col("position").asc_nulls_first(), F.col("sequence_id")],
        ["_kind"],
        "_rank",
    ).withColumn("_block", F.floor((F.col("_rank") - 1) * blocks / number))
    swept = ranked.select("_block", "position", "size", "sequence_id").groupBy("_block").applyInArrow(
        lambda block: best_fit(block, capacity, opening), "position bigint, size bigint, sequence_id bigint, offset bigint"
    )
    return swept.checkpoint()


def pack(pieces: DataFrame, capacity: int, block_rows: int = 100_000) -> DataFrame:
    """``pieces`` with sequence_id and offset: pieces of a sequence follow each other without gaps.

    ``length`` must be from 1 to ``capacity``. Other columns stay; rows may repeat. A task
    sweeps through about ``block_rows`` pieces and gaps at once.
    """
    work_root(pieces.sparkSession)
    pieces = pieces.checkpoint()  # sorting reads its input twice
    sorted_pieces = dense_positions(pieces, [F.col("length").desc()], name="_position").checkpoint()
    items = sorted_pieces.select(F.col("_position").alias("position"), F.col("length").cast("bigint").alias("size"))
    longest = capacity // 2
    long = items.where(F.col("size") > longest)
    placed = [long.select("position", F.col("position").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))]
    gaps = long.where(F.col("size") < capacity).select(F.col("position").alias("sequence_id"), (capacity - F.col("size")).alias("size"))
    for shortest in (capacity // 4, capacity // 16, 0):
        left = items.where((F.col("size") > shortest) & (F.col("size") <= longest))
        longest, number, by_size, opening = shortest, left.count(), True, False
        while number:
            wide, narrow = gaps.where(F.col("size") > shortest), gaps.where(F.col("size") <= shortest)
            if opening:  # these pieces found no gap, so they need not meet the gaps again
                wide, narrow = gaps.limit(0), gaps
            numbers = (number, wide.count())
            blocks = -(-sum(numbers) // block_rows)
            opening = opening or blocks == 1 or not numbers[1]
            swept = _sweep(left.unionByName(wide, allowMissingColumns=True), numbers, blocks, by_size, capacity, opening)
            placed.append(swept.where("offset is not null").select("position", "sequence_id", "offset"))
            gaps = narrow.unionByName(swept.where("position is null").select("sequence_id", "size"))
            left = swept.where("position is not null and offset is null").select("position", "size")
            before, number = number, left.count()
            if number > 0.9 * before:
                by_size, opening = False, not by_size
    places = reduce(DataFrame.unionAll, placed).withColumnRenamed("position", "_position")
    return sorted_pieces.join(places, "_position").select(*pieces.columns, "sequence_id", "offset")


def packed_documents(documents: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Per piece of a document: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack(token_pieces(documents, tokenizer_path, end_id, capacity), capacity)
