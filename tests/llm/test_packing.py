import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from appgrove.llm import packing


def test_pieces_have_the_tokenizers_ids_and_fill_sequences(spark, odd_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    rows = packing.packed_documents(odd_documents, path, capacity=64).collect()
    sequences = defaultdict(list)
    for row in rows:
        ids = [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 2]
        starts = packing.cut(len(ids), 64)
        assert row.start == starts[row.piece] and row.length == ([*starts[1:], len(ids)][row.piece] - row.start)
        assert row.ids_crc32 == zlib.crc32(np.array(ids[row.start : row.start + row.length], "<u4").tobytes())
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 64
    assert sum(r.piece == 0 for r in rows) == odd_documents.count()
    assert packing.packed_documents(odd_documents.limit(0), path).count() == 0


def _lengths(seed, capacity, number=3000):
    rng = random.Random(seed)
    return [max(1, min(capacity, int(rng.choice([rng.uniform(1, capacity), rng.gauss(300, 40), 7])))) for _ in range(number)]


def _sequences(spark, lengths, capacity, **options):
    """The number of sequences that the lengths fill, each checked for gaps and overflow."""
    rows = spark.createDataFrame([(n, "x") for n in lengths], "length int, position string")
    packed = packing.pack(rows, capacity, **options).collect()
    assert Counter(r.length for r in packed) == Counter(lengths)
    filled: dict[int, int] = defaultdict(int)
    for row in sorted(packed, key=lambda r: r.offset):
        assert filled[row.sequence_id] == row.offset and row.position == "x"
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= capacity
    return len(filled)


def _one_by_one(lengths, capacity):
    """Sequences used if pieces go, longest first, each into the fullest sequence that holds it."""
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(3))
def test_one_block_needs_no_more_sequences_than_best_fit(spark, seed):
    lengths = _lengths(seed, 1024)
    assert _sequences(spark, lengths, 1024) <= _one_by_one(lengths, 1024)


def test_many_blocks_need_few_more_sequences(spark):
    lengths = _lengths(7, 1024)
    assert _sequences(spark, lengths, 1024, block_rows=150) <= 1.02 * _one_by_one(lengths, 1024) + 1


@pytest.mark.parametrize("lengths", [[1024] * 5, [300] * 400, [1] * 3000, [600] * 90 + [400] * 100, [513, 511, 1]])
def test_equal_lengths_fill_sequences(spark, lengths):
    assert _sequences(spark, lengths, 1024, block_rows=120) <= _one_by_one(lengths, 1024) + len(lengths) // 120


def test_units_equal_whole_texts(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = packing.BytePairEncoder(file.read())
    tokenizer, rng = Tokenizer.from_file(path), random.Random(1)
    bits = [" ", "  ", "\n", "\t", " ", "　", "\x85", "a", "'s", "12", "<|endoftext|>", "é!", "日本", " ", "Word"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 12))) for _ in range(4000)]
    ids, ends = encoder.encode(pa.array(texts))
    found = [part.tolist() for part in np.split(ids, ends[:-1])]
    assert found == [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
