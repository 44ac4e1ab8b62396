import hashlib
import random
from collections import defaultdict

import pytest

from appgrove.llm import repeats


def _brute_force(texts, length, keep_first):
    found = defaultdict(list)
    for i in sorted(texts):
        for start in range(len(texts[i]) - length + 1):
            found[texts[i][start : start + length]].append((i, start))
    removed = {i: [False] * len(text) for i, text in texts.items()}
    for places in found.values():
        for i, start in places[1 if keep_first else 0 :] if len(places) > 1 else []:
            removed[i][start : start + length] = [True] * length
    return removed


def _documents():
    # Invented texts: copies, shared passages with different ends, runs of one letter, short ones.
    rng = random.Random(11)
    make = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [make(rng.randint(150, 600)) for _ in range(6)]
    texts = {}
    for i in range(60):
        parts = [make(rng.randint(0, 300))]
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(passages)
            parts += [passage[rng.randint(0, 80) :][: rng.randint(150, 600)], make(rng.randint(0, 200))]
        texts[i] = "".join(parts)
    texts |= {60: texts[3], 61: texts[3], 62: "x" * 700, 63: "y" * 200, 64: "z" * 201, 65: "", 66: passages[0] * 2}
    return texts


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("chunk", [1 << 21, 333])
def test_removed_bytes_equal_brute_force(spark, keep_first, chunk, monkeypatch):
    texts = _documents()
    rows = [*texts.items(), (67, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as first", "2 as id")
    if chunk < 1000:  # long texts are read in parts, which must not change the blocks found
        monkeypatch.setattr(repeats, "_CHUNK", chunk)
        monkeypatch.setattr(repeats, "_GROUP", 500)
        data = [text.encode() for text in texts.values()]
        for gram in (64, 160, 200):
            blocks = repeats.suffix_blocks(data, 200, gram)
            starts = [(i, s) for i, _, _, first, last in blocks for s in range(first, last + 1)]
            assert starts == [(i, s) for i, text in enumerate(data) for s in range(len(text) - 199)]
        return
    expected = _brute_force({i: (text or "").encode() for i, text in rows}, 200, keep_first)
    found = repeats.repeat_report(documents, 200, keep_first).collect()
    assert len(found) == len(rows)
    for row in found:
        text, gone = (dict(rows)[row.doc_id] or "").encode(), expected[row.doc_id]
        kept = bytes(b for b, cut in zip(text, gone, strict=True) if not cut)
        spans = sum(cut and not before for cut, before in zip(gone, [False, *gone], strict=False))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), sum(gone), spans), row.doc_id
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_first_copies_stay(spark):
    passage = " ".join(f"word{i}" for i in range(70))
    rows = [(1, f"begin {passage} end"), (2, f"other {passage} close"), (None, "short"), (3, None), (4, "same"), (4, "same")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.text) for r in repeats.without_repeats(documents).where("text is not null").collect())
    assert found == [(0, "short"), (1, rows[0][1]), (2, "otherclose"), (4, "same"), (4, "same")]
    assert repeats.without_repeats(documents.limit(0)).count() == 0
