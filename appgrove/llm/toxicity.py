"""Toxicity of texts by a weighted lexicon, learned from labelled documents.

Texts are folded first: accents go, look-alike letters of other scripts and digits or signs
that stand for letters become plain letters. The lexicon holds beginnings of words that
are much more frequent in toxic documents, weighted by how much. An Aho-Corasick automaton
finds them in one pass over the whole text, hits within exception phrases don't count, and
the sum of weights is set against the length of the text.
"""

from __future__ import annotations

import math
import unicodedata
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters of Cyrillic and Greek that look like Latin ones.
HOMOGLYPHS = dict(zip("авекмнорстухіјѕԁɡαβεικνορτυχ", "abekmhopctyxijsdgabeiknoptux", strict=True))
#: Digits and signs written for letters.
SUBSTITUTES = dict(zip("013457@$", "oieastas", strict=True))
#: Harmless phrases that hold words of abuse.
EXCEPTIONS = (
    "circus clown", "class clown", "clown fish", "crazy golf", "crazy paving", "donkey work", "dumb luck", "dumb waiter",
    "garbage bag", "garbage can", "garbage collection", "garbage collector", "garbage truck", "guinea pig", "idiot light",
    "idiot proof", "jackass penguin", "kill switch", "killer app", "killer whale", "lab rat", "mad cow disease",
    "mad hatter", "pathetic fallacy", "pig iron", "pond scum", "rat race", "rodeo clown", "soap scum",
    "sucker punch", "taking out the trash", "trash bag", "trash bin", "trash can", "ugly duckling",
)

_LETTERS = str.maketrans(HOMOGLYPHS | SUBSTITUTES)
_PREFIXES = (4, 5, 6, 8)


@dataclass(frozen=True)
class Training:
    """Bounds of what a lexicon is learned from and of its size."""

    #: Labelled documents used of each class; those with the smallest hashes of their ids.
    documents_per_class: int = 3000
    most_terms: int = 5000
    #: A term is in the lexicon if at least so many toxic documents have it.
    least_documents: int = 3
    #: And if its share among toxic documents is at least e to this power times that of others.
    least_weight: float = 2.0
    exceptions: tuple[str, ...] = EXCEPTIONS


@dataclass(frozen=True)
class Lexicon:
    """Beginnings of words with their weights, exception phrases, and how a score follows from them."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    #: Factors of 1, of log(1 + weight of all hits) and of log(1 + words).
    factors: tuple[float, float, float] = field(default=(-2.0, 2.0, -0.1))


def fold(text: str) -> str:
    """``text`` in lower case, with plain Latin letters where it looks like them."""
    text = text.lower()
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
    return text.translate(_LETTERS)


def _beginnings(text: str) -> set[str]:
    """The word beginnings that a lexicon may hold, each once."""
    words = {"".join(filter(str.isalpha, word)) for word in set(fold(text).split())}
    return {word[:n] for word in words for n in _PREFIXES if len(word) >= n}


class Matcher:
    """Finds a lexicon's terms in texts."""

    def __init__(self, lexicon: Lexicon):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for term, weight in lexicon.weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(fold(phrase), (len(phrase), None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def weigh(self, text: str) -> tuple[float, int]:
        """(sum of the weights of all hits, number of words)."""
        folded = fold(text)
        hits: dict[int, float] = {}
        excepted: list[tuple[int, int]] = []
        for end, (length, weight) in self.automaton.iter(folded) if len(self.automaton) else ():
            start = end - length + 1
            if start and folded[start - 1].isalpha():
                continue
            if weight is None:
                excepted.append((start, end))
            else:
                hits[start] = max(weight, hits.get(start, 0.0))
        total, harmless_to, phrases = 0.0, -1, deque(sorted(excepted))
        for start in sorted(hits):
            while phrases and phrases[0][0] <= start:
                harmless_to = max(harmless_to, phrases.popleft()[1])
            if start > harmless_to:
                total += hits[start]
        return total, len(folded.split())


def _inputs(weighed: Iterable[tuple[float, int]]) -> np.ndarray:
    return np.array([(1.0, math.log1p(total), math.log1p(words)) for total, words in weighed]).reshape(-1, 3)


@lru_cache(maxsize=4)
def _matcher(terms: tuple, exceptions: tuple) -> Matcher:
    return Matcher(Lexicon(dict(terms), exceptions))


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """A score from 0 to 1 for each whole text, higher for more abuse; null counts as empty."""
    terms, factors = tuple(lexicon.weights.items()), np.array(lexicon.factors)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        matcher = _matcher(terms, lexicon.exceptions)
        inputs = _inputs(matcher.weigh(text.as_py() or "") for text in texts)
        return pa.array(1 / (1 + np.exp(-np.clip(inputs @ factors, -500, 500))))

    return score(F.col(text) if isinstance(text, str) else text)


def _fit(inputs: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, both classes weighing the same."""
    share = toxic.mean()
    weights = np.where(toxic, 0.5 / share, 0.5 / (1 - share)) / len(toxic)
    factors = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ factors, -30, 30)))
        slope = inputs.T @ (weights * (toxic - p)) - 1e-4 * factors
        curve = (inputs * (weights * p * (1 - p))[:, None]).T @ inputs + 1e-4 * np.eye(3)
        factors += np.linalg.solve(curve, slope)
    return tuple(factors.tolist())


def learn(documents: DataFrame, labels: DataFrame, training: Training | None = None) -> Lexicon:
    """A lexicon from ``documents`` whose ids have a row in ``labels`` (doc_id, toxic 0 or 1).

    Without labelled documents of both classes the lexicon is empty, and every text scores low.
    """
    training = training or Training()
    labels = labels.where("toxic in (0, 1) and doc_id is not null")
    chosen = [
        labels.where(F.col("toxic") == toxic).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training.documents_per_class)
        for toxic in (0, 1)
    ]
    # At most documents_per_class rows of each class, so small enough for every task.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id").where("text is not null")

    @F.arrow_udf("array<string>")
    def beginnings(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(_beginnings(text.as_py())) for text in texts], pa.list_(pa.string()))

    sample = sample.select("toxic", "text").cache()
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Lexicon({}, training.exceptions, (-2.0, 0.0, 0.0))
    counts = sample.select("toxic", F.explode(beginnings("text")).alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")
    )
    share = lambda column, size: (F.col(column) + 0.5) / (size + 1)
    # The lower end of the log ratio's likely range, so that rare terms need a clearer difference.
    spread = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    weight = F.log(share("toxic", sizes[1]) / share("other", sizes[0])) - 1.64 * spread
    terms = counts.withColumn("weight", weight).where(
        (F.col("toxic") >= training.least_documents) & (F.col("weight") >= training.least_weight)
    )
    rows = terms.orderBy(F.desc("weight"), "term").limit(training.most_terms).collect()
    weights = {r["term"]: r["weight"] for r in rows}
    pairs = tuple(weights.items())

    @F.arrow_udf("total double, words bigint")
    def weighed(texts: pa.Array) -> pa.Array:
        matcher = _matcher(pairs, training.exceptions)
        found = [matcher.weigh(text.as_py()) for text in texts]
        columns = [pa.array([t for t, _ in found], pa.float64()), pa.array([w for _, w in found], pa.int64())]
        return pa.StructArray.from_arrays(columns, ["total", "words"])

    points = sample.select("toxic", weighed("text").alias("w")).select("toxic", "w.*").collect()
    sample.unpersist()
    factors = _fit(_inputs((p["total"], p["words"]) for p in points), np.array([p["toxic"] == 1 for p in points]))
    return Lexicon(weights, training.exceptions, factors)


def toxicity_report(documents: DataFrame, labels: DataFrame, training: Training | None = None) -> DataFrame:
    """Per document: doc_id, held_out, score, predicted (1 from a score of 0.5 on).

    One fifth of all ids, by checksum, is held out: its labels aren't learned from.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    lexicon = learn(documents, labels.where(~held_out), training)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity("text", lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
