import math
import re

import pytest
from pyspark.sql import functions as F

from appgrove.llm import quality


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force(spark, odd_documents):
    made_up = ["a b c a b c a b c", "x # y\nx # y\n\n \nz | z\n", "1 2 3 4 5 1 2 3 9 4 5 1", "a b c a b", "q q q q"]
    rows = spark.createDataFrame([(50 + i, t) for i, t in enumerate(made_up)], "doc_id bigint, text string")
    documents = odd_documents.where("length(coalesce(text, '')) < 1000").select("doc_id", "text").unionAll(rows)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in quality.measure(documents).collect():
        assert tuple(row[n] for n in names) == _counts(row.text), row.text


@pytest.mark.parametrize(("k", "n"), [(0, 10), (0, 500), (3, 400), (30, 1000), (60, 1000), (0, 0)])
def test_binomial_tail_is_exact(spark, k, n):
    share = 0.05
    found = spark.range(1).select(quality.at_most(F.lit(k).cast("bigint"), F.lit(n).cast("bigint"), share)).first()[0]
    exact = sum(math.comb(n, j) * share**j * (1 - share) ** (n - j) for j in range(k + 1))
    assert found == pytest.approx(exact if k < n * share else 1.0)


def test_cutoffs_keep_good_documents(spark):
    words = " ".join(f"word{i}" for i in range(80))
    noisy = " ".join(f"word{i}###" for i in range(80))
    good = [(i, words + f" n{i}", "en") for i in range(900)]
    junk = [(1000 + i, noisy, "en") for i in range(50)]
    rare = [(2000, noisy, "xx"), (2001, words, None), (2002, None, "en"), (2002, None, "en")]
    documents = spark.createDataFrame(good + junk + rare, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(900)], "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in quality.quality_report(documents, labels).collect()}
    assert all(kept[i] for i in range(900)) and not any(kept[1000 + i] for i in range(50))
    # Without enough labels in a stratum no cutoff is sure, so only the base rules hold there.
    assert kept[2000] and kept[2001] and not kept[2002]
    left = quality.good_documents(documents, labels)
    assert left.columns == documents.columns and left.count() == 902
    assert quality.quality_report(documents.limit(0), labels.limit(0)).count() == 0
