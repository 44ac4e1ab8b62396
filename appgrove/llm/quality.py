"""Document quality rules whose cutoffs keep a stated limit on wrongly rejected documents.

Each rule rejects documents in which one measure is above a cutoff. For every stratum
(a language) and rule, labelled good documents show how many each candidate cutoff would
reject, and an exact binomial test tells whether the true share can be above the limit.
The strictest cutoff that passes is used; where none passes, the rule rejects nothing
there. The tests share one error probability, divided over strata, rules and cutoffs.

Everything is DataFrame expressions over whole texts: measures need no shuffle, and only
counts per stratum, rule and cutoff meet the thresholds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appgrove.session import work_root

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class RiskLimits:
    """How many good documents the rules may reject, and how sure that must be."""

    #: Largest share of a stratum's good documents that all rules together may reject.
    false_rejections: float = 0.05
    #: Probability that any chosen cutoff breaks the limit.
    error: float = 0.05
    #: Candidate cutoffs by measure, rejected when above.
    cutoffs: dict[str, tuple[float, ...]] = field(
        default_factory=lambda: {
            "symbol_share": (0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.2, 0.3),
            "capital_share": (0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8),
            "dup_line_share": (0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8),
            "repeat_share": (0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4),
        }
    )


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, wherever the optimizer moves it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """How many words lie in 3-word windows found at least twice in the array ``words``."""

    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        hashed = F.transform(starts, lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")))
        return F.sort_array(hashed)

    def repeated(s: Column) -> Column:
        found = F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def covered(r: Column) -> Column:
        to_next = F.transform(r, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(r, k + 1) - p, F.lit(3))))
        return F.aggregate(to_next, F.lit(0).cast("bigint"), lambda a, b: a + b)

    return _bound(_bound(_bound(words, windows), repeated), covered)


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with counts over each whole text, all bigint; a null text has no words.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word
    that equal an earlier line), n_repeat_words (words in 3-word windows found twice or
    more), n_capitals and n_lines (with a word). Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, BLANKS), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    length_of = lambda pattern: F.length(F.regexp_replace(whole, pattern, "")).cast("bigint")
    return documents.withColumns(
        {
            "n_words": F.size(words).cast("bigint"),
            "word_chars": length_of(BLANKS),
            "n_symbols": length_of(f"[^{SYMBOLS}]+"),
            "n_dup_lines": _bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint")),
            "n_repeat_words": _repeat_words(words),
            "n_capitals": length_of("[^A-Z]+"),
            "n_lines": F.size(lines).cast("bigint"),
        }
    )


def _shares() -> dict[str, Column]:
    """The measures that rules look at, from the columns of ``measure``."""
    per = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    return {
        "symbol_share": per("n_symbols", "word_chars"),
        "capital_share": per("n_capitals", "word_chars"),
        "dup_line_share": per("n_dup_lines", "n_lines"),
        "repeat_share": per("n_repeat_words", "n_words"),
    }


def base_failed() -> Column:
    """Too short to judge, or mostly repeated: true under 50 words, or if over half repeat."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def at_most(k: Column, n: Column, share: float) -> Column:
    """Probability of at most ``k`` hits in ``n`` draws of probability ``share``, exactly summed.

    1 where ``k`` is not below the expected number, which no test would call few.
    """
    upto = F.when(k > 0, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array().cast("array<bigint>"))
    log_ways = F.aggregate(upto, F.lit(0.0), lambda a, j: a + F.log((n - j + 1) / j))
    log_last = log_ways + k * F.log(F.lit(share)) + (n - k) * F.log(F.lit(1 - share))
    start = F.struct(F.lit(1.0).alias("sum"), F.lit(1.0).alias("term"))

    def add(a: Column, j: Column) -> Column:
        term = a["term"] * j * (1 - share) / ((n - j + 1) * share)
        return F.struct((a["sum"] + term).alias("sum"), term.alias("term"))

    total = F.aggregate(F.reverse(upto), start, add, lambda a: a["sum"])
    return F.when(k < n * share, F.exp(log_last + F.log(total))).otherwise(1.0)


def choose_cutoffs(measured: DataFrame, labels: DataFrame, limits: RiskLimits, stratum: str = "lang") -> DataFrame:
    """Per stratum: the strictest cutoff of each measure that keeps to ``limits``, else null.

    ``labels`` has doc_id and quality (1: good). Rows that fail the base rules don't count.
    """
    good = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    share = limits.false_rejections / len(limits.cutoffs)
    candidates = [(name, cutoff) for name, cutoffs in limits.cutoffs.items() for cutoff in cutoffs]
    counts = (
        measured.select("doc_id", F.col(stratum).alias("stratum"), (~base_failed()).alias("judged"), *(e.alias(name) for name, e in _shares().items()))
        .join(good, "doc_id", "left_semi")
        .groupBy("stratum")
        .agg(
            F.count_if("judged").alias("n"),
            *(F.count_if(F.col("judged") & (F.col(name) > cutoff)).alias(f"k{i}") for i, (name, cutoff) in enumerate(candidates)),
        )
    )
    tests = counts.crossJoin(counts.agg((F.count(F.lit(1)) * len(candidates)).alias("tests")))
    passes = lambda i: at_most(F.col(f"k{i}"), F.col("n"), share) <= limits.error / F.col("tests")
    return tests.select(
        "stratum",
        *(
            F.coalesce(*(F.when(passes(i), F.lit(cutoff)) for i, (own, cutoff) in enumerate(candidates) if own == name)).alias(f"max_{name}")
            for name in limits.cutoffs
        ),
    )


def judge(measured: DataFrame, cutoffs: DataFrame, limits: RiskLimits, stratum: str = "lang") -> DataFrame:
    """``measured`` with base_failed and kept; strata without cutoffs only have the base rules."""
    shares = _shares()
    above = [F.coalesce(shares[name] > F.col(f"max_{name}"), F.lit(False)) for name in limits.cutoffs]
    rejected = above[0]
    for rule in above[1:]:
        rejected = rejected | rule
    joined = measured.join(cutoffs, F.col(stratum).eqNullSafe(F.col("stratum")), "left")
    judged = joined.withColumns({"base_failed": base_failed(), "kept": ~(base_failed() | rejected)})
    return judged.drop("stratum", *(f"max_{name}" for name in limits.cutoffs))


def quality_report(documents: DataFrame, labels: DataFrame, limits: RiskLimits | None = None) -> DataFrame:
    """Per document: doc_id, the counts of ``measure``, base_failed and kept."""
    limits = limits or RiskLimits()
    work_root(documents.sparkSession)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = measure(documents).select("doc_id", "lang", *counts, "n_capitals", "n_lines").checkpoint()
    judged = judge(measured, choose_cutoffs(measured, labels, limits), limits)
    return judged.select("doc_id", *counts, "base_failed", "kept")


def good_documents(documents: DataFrame, labels: DataFrame, limits: RiskLimits | None = None) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with their own columns only."""
    limits = limits or RiskLimits()
    cutoffs = choose_cutoffs(measure(documents), labels, limits)
    return judge(measure(documents), cutoffs, limits).where("kept").select(*documents.columns)
