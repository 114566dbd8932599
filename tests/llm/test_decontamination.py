"""Contained items against the edit distance to every part of every text."""

import random

from defectscope.llm import decontamination as d


def distance(item, text):
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (word != other))
    return min(row)


def test_recall_and_exact_distances(spark):
    draw = random.Random(3)
    vocabulary = ["the", "of", "a"] * 20 + [f"word{i}" for i in range(500)]
    items = [draw.choices(vocabulary, k=draw.choice([7, 12, 20, 40, 90])) for _ in range(40)]
    rows, planted = [], {}
    for i in range(400):
        text = draw.choices(vocabulary, k=draw.choice([0, 3, 30, 300]))
        if i % 2:
            item = draw.randrange(len(items))
            passage = list(items[item])
            edits = int(draw.choice([0, 0, 0.05, 0.1, 0.15, 0.2]) * len(passage))
            for _ in range(edits):
                place = draw.randrange(len(passage))
                passage[place : place + draw.choice([0, 1])] = draw.choice([[], ["new"]])
            at = draw.randrange(len(text) + 1)
            text[at:at] = passage
            planted[i] = item, edits
        rows.append((i, draw.choice([" ", "\n", ", "]).join(text).title(), "x", 1))
    rows += [(900, None, "x", 1), (901, "", "x", 1), (901, "", "x", 1), (None, " ".join(items[0]), "x", 1), (902, "the " * 50_000, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string, edits int")
    table = spark.createDataFrame([*((i, " ".join(x)) for i, x in enumerate(items)), (99, None), (98, ""), (97, "the of")], "item_id long, text string")
    found = {r.doc_id: {h.item_id: h.edits for h in r.hits} for r in docs.select("doc_id", d.contained_items(docs["text"], d.item_blocks(table)).alias("hits")).collect()}
    assert all(item in found[i] for i, (item, edits) in planted.items() if not edits)
    assert all(item in found[i] for i, (item, _) in planted.items())
    for i, text, *_ in rows[:400]:
        words = text.lower().replace(",", " ").split()
        assert (97 in found[i]) == (" the of " in f" {' '.join(words)} ")
        for item, edits in found[i].items():
            if item == 97:
                assert edits == 0
                continue
            assert edits == distance(items[item], words) <= 0.2 * len(items[item])
    assert found[None] and not found[900] and not found[901] and not found[902]
    clean = d.without_contained_items(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, hits in found.items() if not hits}
    assert d.without_contained_items(docs, table.limit(0)).count() == len(rows)
    assert d.without_contained_items(docs.limit(0), table).count() == 0


def test_every_length_at_the_most_edits(spark):
    draw = random.Random(4)
    items = [[f"word{draw.randrange(5000)}" for _ in range(n)] for n in range(1, 60) for _ in range(3)]
    rows = []
    for i, item in enumerate(items):
        passage, edits = list(item), int(0.2 * len(item)) if len(item) >= d.LEAST_WORDS else 0
        for place in sorted(draw.sample(range(len(item)), edits), reverse=True):
            passage[place : place + draw.choice([0, 1])] = draw.choice([[], ["new"]])
        rows.append((i, " ".join([*["before"] * draw.randrange(9), *passage, "after"])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = docs.select("doc_id", d.contained_items(docs["text"], d.item_blocks(table)).alias("hits")).collect()
    assert [len(items[r.doc_id]) for r in found if r.doc_id not in {h.item_id for h in r.hits}] == []
