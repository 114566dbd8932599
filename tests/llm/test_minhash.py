"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

from defectscope.llm.minhash import near_duplicates, one_of_each_group

WORDS = r"[^\x20\x09-\x0D]+"


def shingle_set(text, size):
    found = re.findall(WORDS, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not found:
        return frozenset()
    return frozenset(tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1)))


def all_pairs(rows, size, percent):
    """Component of each doc_id by comparing every pair of rows."""
    root = {i: i for i, _ in rows if i is not None}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    sets = [(i, shingle_set(t, size)) for i, t in rows if i is not None]
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in root}


def corpus():
    """Made-up texts: copies, chains of near copies, unrelated texts and odd rows."""
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        text = draw.choices(vocabulary, k=draw.choice([6, 40, 200]))
        for _ in range(9):
            rows.append(" ".join(text))
            text = list(text)
            for _ in range(draw.choice([0, 1, len(text) // 25])):
                text[draw.randrange(len(text))] = draw.choice(vocabulary)
    rows += [None, "", " \n\t ", "one", "ONE", "one two", "One  two", "É", "é", "x y " * 30000]
    draw.shuffle(rows)
    return list(enumerate(rows, 5))


def test_equals_comparison_of_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, node string, band int")
    for size in (2, 5):
        found = near_duplicates(docs, size, 80).collect()
        expected = all_pairs(rows, size, 80)
        assert {r.doc_id: r.component_id for r in found} == expected
        assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingle_set(t, size)) for i, t in rows}
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)
        assert len(found) == len(rows)


def test_large_group_of_near_copies_is_one_component(spark):
    draw = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(150):
        text = list(base)
        for _ in range(3):
            text[draw.randrange(60)] = f"z{draw.randrange(1000)}"
        rows.append((i, " ".join(text)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2, 80).collect()
    assert {r.doc_id: r.component_id for r in found} == all_pairs(rows, 2, 80)


def test_group_with_copies_far_from_its_centre(spark):
    """Made-up copies with words replaced, dropped or appended, many beyond the threshold to the original."""
    draw = random.Random(9)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(260):
        text = list(base)
        for _ in range(draw.randrange(14)):
            text[draw.randrange(len(text))] = f"z{draw.randrange(3000)}"
        if i % 4 == 1:
            at, size = draw.randrange(60), draw.randrange(30)
            del text[at : at + size]
        if i % 4 == 2:
            text += [f"tail{j}" for j in range(draw.randrange(35))]
        rows.append((i, " ".join(text)))
        if i % 5 == 0:
            text[draw.randrange(len(text))] = "changed"
            rows.append((1000 + i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for percent in (80, 90):
        found = near_duplicates(docs, 2, percent).collect()
        assert {r.doc_id: r.component_id for r in found} == all_pairs(rows, 2, percent)


def test_odd_ids_and_empty_table(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "a b c d"), (3, "q r s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs, 2).collect())
    assert found == [(0, None, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    assert sorted((r.doc_id or 0) for r in one_of_each_group(docs, 2).collect()) == [0, 1, 3]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_rows_that_share_an_id_are_kept_by_their_text(spark):
    rows = [(1, "a b c d"), (5, "a b c d"), (5, "q r s"), (5, "q r s"), (5, "x y z"), (7, "x y z"), (8, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    kept = one_of_each_group(docs, 2)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, "a b c d"), (5, "q r s"), (5, "x y z"), (8, None)]
