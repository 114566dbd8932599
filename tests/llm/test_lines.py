"""Removed lines against a comparison with every earlier line."""

import random

from defectscope.llm import lines as lines_module
from defectscope.llm.lines import FEW, LEAST_WORDS, within_one_edit, without_repeated_lines


def edits(a, b):
    table = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, table[0] = table[0], i
        for j, y in enumerate(b, 1):
            last, table[j] = table[j], min(table[j] + 1, table[j - 1] + 1, last + (x != y))
    return table[-1]


def brute(rows):
    seen, out = [], {}
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        kept = []
        for line in [] if text is None else text.split("\n"):
            words = line.lower().split()
            near = lambda other: other == words or min(len(words), len(other)) >= LEAST_WORDS and edits(words, other) <= 1
            if not words or not any(map(near, seen)):
                kept.append(line)
            seen.append(words)
        out[i] = None if text is None else "\n".join(kept)
    return out


def test_equals_comparison_with_every_earlier_line(spark):
    draw = random.Random(12)
    vocabulary = ["a", "b", "c", "É", "word"]
    lines = [draw.choices(vocabulary, k=draw.choice([1, 7, 8, 9, 10, 11, 12, 13, 20])) for _ in range(25)]
    for _ in range(120):
        line = list(draw.choice(lines))
        place = draw.randrange(len(line) + 1)
        line[place : place + draw.choice([0, 1])] = draw.choice([[], [draw.choice(vocabulary)]])
        lines.append(line)
    rows = [(i, "\n".join(" ".join(x).upper() if draw.random() < 0.2 else " ".join(x) for x in draw.choices(lines, k=draw.randrange(6)))) for i in range(90)]
    rows += [(100, None), (101, ""), (102, "\n\n x \n"), (103, "word " * 60_000 + "\nb"), (None, "last one")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, row string, at int").repartition(3)
    found = without_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in found} == brute(rows)
    assert all(r.n_lines - r.n_removed == (0 if r.text is None else max(len(r.text.split("\n")), 1)) or r.text == "" for r in found)
    assert without_repeated_lines(docs.limit(0)).collect() == []


def test_one_edit():
    draw = random.Random(1)
    for _ in range(3000):
        a, b = (draw.choices("ab", k=draw.randrange(6)) for _ in range(2))
        assert within_one_edit(a, b) == (edits(a, b) <= 1)


def test_deletions_only_where_many_lines_share_a_half(spark, monkeypatch):
    asked, variants = [], lines_module._variants
    monkeypatch.setattr(lines_module, "_variants", lambda near: asked.append(near.count()) or variants(near))
    draw = random.Random(5)
    tail = lambda: draw.choices("abcdefgh", k=6)
    many = [["all", "rights", "of", "this", "page", "are"] + tail() for _ in range(FEW)]
    many += [x[:-1] + ["other"] for x in many]
    few = [[f"w{i}"] * 8 + tail() for i in range(20)]
    few += [x[:9] + x[10:] for x in few]
    for lines, most in ((few, 0), (few + many, len(many))):
        rows = [(i, " ".join(x)) for i, x in enumerate(draw.sample(lines, len(lines)))]
        found = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert {r.doc_id: r.text for r in found} == brute(rows)
        assert sum(r.n_removed for r in found) >= len(lines) // 2
        assert asked.pop() == most
