"""How the vocabulary of each source differs from that of its language and of other sources.

Terms are counted per language and source. A term's rate in a group is smoothed and kept as
an integer in parts of a billion, so all figures are exact. The terms most typical of a
source are ranked by cells: a term's value depends only on its count in the source and in
the language, and few pairs of counts exist next to the number of terms. Values are
computed and ranked per cell, and only the cells that reach the top are expanded to terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from appgrove.session import work_root

PARTS = 1_000_000_000
_MOST_HELD = 1 << 18  # distinct terms counted in memory before they are passed on
_BLOCK_CELLS = 1 << 17  # counts in one block of the comparison between sources, or more if pairs of sources are
# Letters are A-Z (lower-cased), a-z and all that isn't ASCII; every other byte parts terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) per part of the rows; a row without term names each group seen."""
    counts: dict = defaultdict(lambda: (Counter(), Counter()))
    held = 0

    def passed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            terms = [None, *(term.decode() for term in n)]
            columns = [[lang] * len(terms), [source] * len(terms), terms, [0, *n.values()], [0, *(docs[term] for term in n)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()] * 2, strict=True)],
                names=["lang", "source", "term", "n", "docs"],
            )

    for batch in batches:
        for lang, source, text in zip(*(batch.column(name) for name in ("lang", "source", "text")), strict=True):
            n, docs = counts[lang.as_py(), source.as_py()]
            before = len(n)
            words = Counter(text.as_buffer().to_pybytes().translate(_LETTERS).split())
            n.update(words)
            docs.update(words.keys())
            held += len(n) - before
            if held > _MOST_HELD:
                yield from passed_on()
                counts.clear()
                held = 0
    yield from passed_on()


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): how often a group uses a term and in how many documents.

    Each group also has a row with a null term, so that groups without terms are seen.
    """
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    parts = texts.mapInArrow(_counted, "lang string, source string, term string, n bigint, docs bigint")
    # Dealt by term alone, so that the sums over a language need no further shuffle.
    return parts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _rate(count: str, total: str, terms: str) -> Column:
    """The smoothed share of a count in parts of a billion; decimals keep it exact at any count."""
    exact = f"{PARTS}BD * (cast({count} as decimal(20, 0)) + 2)"
    return F.expr(f"1 + ({exact}) div greatest({total} + 2 * {terms}, 1)")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _typical_terms(kept: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """Per group, the ``most`` terms it uses more than its language, by cells of equal counts."""
    cells = kept.groupBy("lang", "source", "n", "in_lang").agg(F.count(F.lit(1)).alias("terms"))
    cells = cells.join(groups, ["lang", "source"]).select(
        "lang", "source", "n", "in_lang", "terms", _rate("n", "total", "vocabulary").alias("p"), _rate("in_lang", "lang_total", "vocabulary").alias("q")
    )
    cells = cells.where("p > q").withColumn("value", _difference("p", "q"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
    down = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    # No more than ``most`` values can reach the top; of those, the ones that the terms before leave room for.
    values = values.withColumn("place", F.row_number().over(down)).where(F.col("place") <= most)
    before = F.sum("terms").over(down.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("terms")
    values = values.withColumn("before", before).where(F.col("before") < most).select("lang", "source", "value")
    chosen = cells.join(values, ["lang", "source", "value"]).select("lang", "source", "n", "in_lang", "value")
    terms = kept.join(chosen, ["lang", "source", "n", "in_lang"])
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term"))
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", rank.alias("rank"))
    return terms.where(F.col("rank") <= most)


def _compared(used: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Sums of the differences between all sources of a language, over the terms of a block.

    ``used`` has the rates of the terms that a source uses, ``groups`` each source's rate of
    a term that it doesn't use.
    """
    names, lang = groups["source"].tolist(), groups["lang"].iloc[0] if len(groups) else ""
    terms, column = np.unique(used["term"].to_numpy(object), return_inverse=True)
    row = used["source"].map({name: i for i, name in enumerate(names)}).to_numpy(np.int64)
    rates = np.repeat(groups["unused"].to_numpy(np.int64)[:, None], len(terms), axis=1)
    rates[row, column] = used["p"].to_numpy()
    found = []
    for i in range(len(names) - 1):
        sums = ((rates[i + 1 :] - rates[i]) ** 2 // (rates[i + 1 :] + rates[i])).sum(axis=1)
        found += [(lang, names[i], other, value) for other, value in zip(names[i + 1 :], sums.tolist(), strict=True)]
    return pd.DataFrame(found, columns=["lang", "a", "b", "value"])


def _source_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Per group, the other sources of its language by the difference of their rates.

    Terms are dealt to blocks; a block compares all sources by matrices, so that no pairs
    of sources are made per term.
    """
    sizes = groups.groupBy("lang").agg(F.expr(f"1 + max(vocabulary) * count(*) div greatest({_BLOCK_CELLS}, count(*) * count(*)) as blocks"))
    groups = groups.join(sizes, "lang")
    used = kept.join(groups, ["lang", "source"]).select(
        "lang", F.expr("pmod(xxhash64(term), blocks) as block"), "source", "term", _rate("n", "total", "vocabulary").alias("p")
    )
    every = groups.select(
        F.col("lang").alias("lang"),  # columns of its own, to tell both sides of the cogroup apart
        F.expr("explode(sequence(0L, blocks - 1)) as block"),
        F.col("source").alias("source"),
        _rate("0", "total", "vocabulary").alias("unused"),
    )
    blocks = used.groupBy("lang", "block").cogroup(every.groupBy("lang", "block"))
    sums = blocks.applyInPandas(_compared, "lang string, a string, b string, value bigint")
    sums = sums.groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("value").alias("value"))
    both = sums.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").unionAll(
        sums.select("lang", F.col("b").alias("source"), F.col("a").alias("item"), "value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return both.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))


def source_divergence(documents: DataFrame, least_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """How each source of each language differs: (lang, source, part, item, value, rank).

    Terms are runs of letters, with A-Z lower-cased. A language keeps the terms that at
    least ``least_docs`` of its documents hold. Part ``pair`` ranks the other sources of the
    language by the difference of their rates over all kept terms; part ``term`` gives the
    ``most_terms`` terms that the source uses more than its language, by the same measure.
    Ties go to the smaller item by its UTF-8 bytes.

    A null text, lang or source counts as empty. Repeated rows count as often as they
    occur. A group without terms is still compared with others. No documents give no rows.
    """
    work_root(documents.sparkSession)
    counted = term_counts(documents)
    in_lang = Window.partitionBy("lang", "term")
    counted = counted.select("lang", "source", "term", "n", F.sum("n").over(in_lang).alias("in_lang"), F.sum("docs").over(in_lang).alias("docs"))
    counted = counted.where(F.col("term").isNull() | (F.col("docs") >= least_docs)).drop("docs").checkpoint()
    kept = counted.where("term is not null")
    groups = counted.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang", "term").agg(F.first("in_lang").alias("n")).groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("n").alias("lang_total"))
    groups = groups.join(langs, "lang", "left").fillna(0, ["vocabulary", "lang_total"]).checkpoint()
    return _source_pairs(kept, groups).unionAll(_typical_terms(kept, groups, most_terms))
