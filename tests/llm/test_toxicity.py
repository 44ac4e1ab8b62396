import random
import time

import pytest

from appgrove.llm import toxicity


def test_folding():
    assert toxicity.fold("ІDІ0Т Ünïcode 5tup1d") == "idiot unicode stupid"


def test_hits_respect_word_starts_and_exceptions():
    matcher = toxicity.Matcher(toxicity.Lexicon({"trash": 2.0, "idiot": 3.0}))
    assert matcher.weigh("An 1di0t's trash") == (5.0, 3)
    assert matcher.weigh("The trash can, mistrash") == (0.0, 4)
    assert toxicity.Matcher(toxicity.Lexicon({}, ())).weigh("") == (0.0, 0)


def test_exceptions_in_long_texts_are_weighed_in_one_pass():
    lexicon = toxicity.Lexicon({"trash": 2.0, "idiot": 3.0}, ("trash can", "can of trash cans"))
    text = "An idiot in a trash can, a can of trash cans, trash. " * 20_000
    start = time.monotonic()
    assert toxicity.Matcher(lexicon).weigh(text) == (100_000.0, 240_000)
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("labelled", [True, False])
def test_held_out_accuracy(spark, labelled):
    # Invented documents: toxic ones hold a made-up word of abuse, at times in disguise.
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklm", k=rng.randint(3, 9))) for _ in range(500)]
    rows, labels = [(9000, None), (9001, ""), (None, "grimblo"), (0, "x")], [(None, 1), (9000, 1)]
    for i in range(600):
        text = rng.choices(words, k=rng.randint(5, 300))
        if i % 3 == 0:
            for _ in range(rng.randint(1, 4)):
                text.insert(rng.randrange(len(text)), rng.choice(["grimblo", "Gr1mblos", "zonkerat", "z0nkerat"]))
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 3 == 0)))
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' as score")
    table = spark.createDataFrame(labels if labelled else [], "doc_id bigint, toxic int")
    found = toxicity.toxicity_report(documents, table).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in found)
    tested = [r for r in found if r.held_out and r.doc_id and r.doc_id < 9000]
    assert len(tested) > 60
    if labelled:
        assert sum(r.predicted == int(r.doc_id % 3 == 0) for r in tested) >= 0.97 * len(tested)
    else:
        assert not any(r.predicted for r in found)
