"""Segments against all sums, and accuracy on texts that the model hasn't seen."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from defectscope.llm import toxicity


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([0.0, 0.0, 1.0, 2.0, 3.5]), max_size=25), st.sampled_from([-0.3, -1.0, -2.0]))
def test_best_segment_has_the_highest_sum(scores, other):
    places = [i for i, s in enumerate(scores) if s]
    found = toxicity.segments(places, [scores[i] for i in places], other)
    sums = [s or other for s in scores]
    best = max((sum(sums[a:b]) for a in range(len(sums)) for b in range(a + 1, len(sums) + 1)), default=0)
    assert abs(max((s for *_, s in found), default=0) - max(best, 0)) < 1e-9
    assert all(abs(sum(sums[a : b + 1]) - s) < 1e-9 for a, b, s in found)
    assert all(a[1] < b[0] for a, b in zip(found, found[1:], strict=False))


def examples(draw, n):
    """Made-up texts; a toxic one has one or two made-up insults, some with endings."""
    words = [f"word{i}" for i in range(300)] + ["éa", "a"] * 20
    for i in range(n):
        text = draw.choices(words, k=draw.choice([5, 60, 400]))
        toxic = int(i % 5 == 0)
        for _ in range(toxic * draw.choice([1, 2])):
            text.insert(draw.randrange(len(text)), draw.choice(["Grumbo", "flarkent" + draw.choice("abcdefgh") * 3]))
        yield i, " ".join(text), toxic


def test_unseen_texts(spark):
    draw = random.Random(1)
    learned = spark.createDataFrame([r[1:] for r in examples(draw, 800)], "text string, label int")
    model = toxicity.fit(learned)
    rows = [*examples(draw, 200), (900, None, 0), (901, "", 0), (902, "a " * 200_000, 0), (903, "a " * 300 + "grumbo", 1), (None, "éa", 0)]
    docs = spark.createDataFrame([(i, t, y, "x") for i, t, y in rows], "doc_id long, text string, label int, score string")
    found = docs.select("doc_id", "label", toxicity.text_toxicity(docs["text"], model).alias("t")).collect()
    assert [r for r in found if (r.t.score >= 0.5) != bool(r.label)] == []
    long = next(r for r in found if r.doc_id == 903)
    assert [(p["first"], p["last"]) for p in long.t.passages] == [(300, 300)]
    clean = toxicity.clean_documents(docs, model)
    assert clean.columns == docs.columns and {r.label for r in clean.collect()} == {0}


def test_without_examples_of_both_labels(spark):
    for rows in ([], [("a b", 0)] * 3):
        model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
        docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
        found = docs.select(toxicity.text_toxicity(docs["text"], model).alias("t")).collect()
        assert len({r.t.score for r in found}) == 1 and not any(r.t.passages for r in found)


def test_passages_of_words_that_are_toxic_only_together(spark):
    """Made-up words, each in a quarter of the toxic texts and in a few clean ones; toxic texts have five in a row."""
    draw = random.Random(5)
    weak = [f"{chr(97 + i)}{i}grumbo" for i in range(20)]
    rows = []
    for i in range(4400):
        text = [f"{draw.randrange(300)}word" for _ in range(40)]
        if i % 11 == 0:
            at = draw.randrange(40)
            text[at:at] = draw.sample(weak, 5)
        else:
            for word in weak:
                if draw.random() < 0.02:
                    text.insert(draw.randrange(40), word)
        rows.append((" ".join(text), int(i % 11 == 0)))
    docs = spark.createDataFrame(rows[:3300], "text string, label int")
    model = toxicity.fit(docs)
    unseen = spark.createDataFrame(rows[3300:], "text string, label int")
    found = unseen.select("label", (toxicity.text_toxicity(unseen["text"], model)["score"] >= 0.5).alias("toxic")).collect()
    assert sum(r.toxic for r in found if r.label) >= 90 and sum(r.toxic for r in found if not r.label) <= 5
