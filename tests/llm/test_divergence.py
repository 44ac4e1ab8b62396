import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from appgrove.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def _reference(rows, least_docs=10, most=10):
    """The same figures straight from their definition, term by term."""
    counts, docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((t or "", g or "", s or "") for t, g, s in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text)]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        langs[lang].add(source)
    found = []
    for lang, sources in langs.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def rates(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        rate, of_lang = {s: rates(counts[lang, s]) for s in sources}, rates(whole)
        for s in sources:
            pairs = [(-sum(f(rate[s][t], rate[o][t]) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-f(rate[s][t], of_lang[t]), t.encode()) for t in kept if counts[lang, s][t] and rate[s][t] > of_lang[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                found += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(found)


def _documents(spark, rows):
    return spark.createDataFrame([(*r, 0) for r in rows], "text string, lang string, source string, n int")


def _made_up(count=400):
    rng = np.random.default_rng(3)
    words = [f"{a}{b}" for a in ("Ab", "é", "日本", "z", "\U0001f600", "￮") for b in ("", "c", "ü", "dd", "e", "x")]
    rows = []
    for _ in range(count):
        picked = rng.choice(words, rng.integers(0, 30), p=np.arange(len(words), 0, -1) / sum(range(len(words) + 1)))
        rows.append(("1_[ ".join(picked), str(rng.choice(["en", "de"])), str(rng.choice(["a", "b", "c", "é"], p=[0.7, 0.1, 0.1, 0.1]))))
    return rows


@pytest.mark.parametrize("held", [10, 1 << 18])
def test_equals_the_definition(spark, monkeypatch, held):
    monkeypatch.setattr(divergence, "_MOST_HELD", held)
    monkeypatch.setattr(divergence, "_BLOCK_CELLS", held)
    rows = _made_up()
    rows += [(None, None, None), ("", "en", "empty"), (None, "en", None), ("only here", "fr", "a"), ("x", "fr", "b")]
    rows += [("same same Ünit", "es", f"s{i % 3}") for i in range(12)] + [("word " * 50_000 + "Ab", "en", "a")]
    found = sorted(map(tuple, divergence.source_divergence(_documents(spark, rows)).collect()))
    assert found == _reference(rows)


def test_no_documents(spark):
    assert divergence.source_divergence(_documents(spark, _made_up(1)).limit(0)).collect() == []


def test_documents_of_the_tables(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = [(r.text, r.lang, r.source) for r in documents.collect()]
    assert sorted(map(tuple, divergence.source_divergence(documents).collect())) == _reference(rows)
