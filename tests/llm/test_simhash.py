import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from appgrove.llm import simhash
from appgrove.llm.components import components


def _reference(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {i: root(i) for i in ids}


def test_groups_equal_brute_force(spark, odd_documents):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [rng.choices(vocabulary, k=150) for _ in range(12)]
    texts = {100 + i: " ".join(words) for i, words in enumerate(base)}
    for i in range(120):  # copies with one to three changed words
        words = list(rng.choice(base))
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts[200 + i] = " ".join(words)
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    documents = odd_documents.select("doc_id", "text").unionAll(rows)
    prints = {r.doc_id: _reference(r.text) for r in documents.collect()}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = _groups(prints, pairs)
    found = simhash.near_duplicates(documents).collect()
    assert len(found) == documents.count()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {i: (prints[i], expected[i]) for i in prints}


def test_fingerprints_within_three_bits_share_a_key():
    rng = random.Random(8)
    a = [rng.getrandbits(64) for _ in range(20_000)]
    b = [x ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3))) for x in a]
    signed = lambda values: pa.array(np.array(values, np.uint64).view(np.int64))
    wanted, offered = simhash._codes(signed(a), wanted=True), simhash._codes(signed(b), wanted=False)
    assert all(set(x) & set(y) for x, y in zip(wanted.to_pylist(), offered.to_pylist(), strict=True))
    assert len(wanted.flatten()) + len(offered.flatten()) < 70 * len(a)


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(f"Word{i % 97}" for i in range(2000))
    monkeypatch.setattr(simhash, "_CHUNK", 50)
    assert simhash.simhash(text) == _reference(text)


def test_no_documents(odd_documents):
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (None, 4), (40, 39), (39, 40)]
    found = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(7, 41), 7)}
    assert len(found) == 95
