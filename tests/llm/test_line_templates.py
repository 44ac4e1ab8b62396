import random

import pytest

from appgrove.llm.line_templates import without_recurring_lines


def test_recurring_templates_are_dropped_and_prose_stays(spark):
    # Invented documents: random prose, a notice with changing fields, and a menu line.
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(2000)]
    rows, prose = [], {}
    for i in range(60):
        own = [" ".join(rng.choices(words, k=rng.randint(5, 30))) for _ in range(4)]
        prose[i] = "\n".join(own)
        notice = f"Copyright 20{i:02} by {rng.choice(words)} all rights reserved worldwide."
        rows.append((i, "\n".join([*own[:2], notice, *own[2:], "Home | About us |\tContact"]), "x"))
    # A line that only one document repeats isn't shared, and short lines say too little.
    rows += [(100, "one two three four five six\n" * 9, "x"), (101, None, "x"), (102, "", "x"), (103, "ok\n\nok", "x")]
    rows += [(104 + i, "ok\nfine", "x") for i in range(9)] + [(200, "ok", None), (200, "ok", None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, n_lines string")
    found = without_recurring_lines(documents).collect()
    assert len(found) == len(rows)
    texts = {r.doc_id: r for r in found}
    assert all(texts[i].text == prose[i] and (texts[i].n_lines, texts[i].n_dropped) == (6, 2) for i in prose)
    given = {i: text for i, text, _ in rows}
    assert all(texts[i].text == given[i] and texts[i].n_dropped == 0 for i in given if i >= 100)
    assert texts[101].n_lines == 0
    assert without_recurring_lines(documents.limit(0)).count() == 0


@pytest.mark.parametrize("size", [200, 1000])
def test_notices_with_two_fields_are_dropped_at_any_corpus_size(spark, size):
    # Invented names: in the larger corpus each recurs, but few pairs do.
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdefghij", k=8)) for _ in range(200)]
    notices = [f"Report prepared by {rng.choice(names[:100])} {rng.choice(names[100:])} for our readers" for _ in range(size)]
    documents = spark.createDataFrame([(i, f"{names[i % 200]} own\n{line}") for i, line in enumerate(notices)], "doc_id bigint, text string")
    found = without_recurring_lines(documents)
    assert found.where("n_dropped = 1 and text like '% own'").count() == size


def test_short_lines_are_dropped_when_many_documents_share_them(spark):
    # Invented documents: one notice in a tenth of them, one word in a hundredth, and braces in all.
    texts = [f"{{\n{'All rights reserved.' if i % 10 == 0 else 'Yes.' if i % 100 == 1 else f'own{chr(97 + i // 26)}{chr(97 + i % 26)}'}\n\n}}" for i in range(1000)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in without_recurring_lines(documents).collect()}
    assert all(found[i].text == "{\n\n}" and found[i].n_dropped == 1 for i in range(0, 1000, 10))
    assert all(found[i].text == texts[i] for i in range(1000) if i % 10)


@pytest.mark.parametrize("size", [100, 10_000])
def test_prose_that_shares_a_pattern_stays(spark, size):
    # Invented sentences: few documents share the pattern, and a word differs.
    verbs = "eat sleep run swim read write sing dance walk rest".split()
    nouns = "moon child river letter garden stranger window horse".split()
    prose = [f"I want to {verb}" for verb in verbs] + [f"She looked at the {noun} and smiled" for noun in nouns]
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(2000)]
    texts = prose + [" ".join(rng.choices(words, k=8)) for _ in range(size - len(prose))]
    found = without_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert found.where("n_dropped > 0").count() == 0 and found.count() == size


def test_null_and_repeated_ids_and_a_long_text(spark):
    notice = "Subscribe to our weekly letter now"
    long = "\n".join(f"line{'x' * (i % 9)} {chr(97 + i % 26)} of {i // 26 * 'y'} text" for i in range(3000))
    rows = [(i, f"own {chr(97 + i)} words here too\n{notice}") for i in range(8)] + [(None, f"a\n{notice}"), (None, notice), (3, f"{notice}\nb")]
    rows += [(50, long), (None, None), (51, None)]
    found = without_recurring_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((str(r.doc_id), str(r.text)) for r in found.collect()) == sorted(
        (str(i), str(None if t is None else "\n".join(x for x in t.split("\n") if x != notice))) for i, t in rows
    )
