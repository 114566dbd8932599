"""Removed words against a search of every window."""

import random
import re

from defectscope.llm.repeated_windows import without_repeated_windows


def brute(rows, size):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in sorted(split, key=lambda r: (r[0] is None, r[0] or 0)):
        for k in range(len(w) - size + 1):
            first.setdefault(tuple(w[k : k + size]), (i, k))
    seen_in = {}
    for i, w in split:
        for k in range(len(w) - size + 1):
            seen_in.setdefault((tuple(w[k : k + size]), i, tuple(w)), k)
    out = []
    for i, w in split:
        gone = [False] * len(w)
        for k in range(len(w) - size + 1):
            window = tuple(w[k : k + size])
            if first[window][0] != i or seen_in[window, i, tuple(w)] < k:
                gone[k : k + size] = [True] * size
        out.append((i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g)))
    return out


def order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[3]))


def test_equals_search_of_every_window(spark):
    draw = random.Random(3)
    words = ["a", "b", "é", "Wort", "x.y", "\x01", " "]
    passages = [draw.choices(words, k=draw.choice([5, 6, 9, 40])) for _ in range(6)]
    rows = []
    for i in range(80):
        parts = [draw.choice(passages) if draw.random() < 0.4 else draw.choices(words, k=draw.randrange(12)) for _ in range(draw.randrange(7))]
        rows.append((i * 7 % 80, draw.choice([" ", "\n", " \t "]).join(w for p in parts for w in p)))
    # Odd rows: no text, one word over and over, a repeated row, a repeated id, no id.
    rows += [(80, None), (81, ""), (82, "a " * 300), rows[5], (rows[6][0], rows[7][1]), (None, rows[8][1]), (None, "a b " * 9)]
    docs = spark.createDataFrame([(i, t, 0, "s") for i, t in rows], "doc_id long, text string, doc int, window string")
    for size in (1, 6, 7):
        assert order(map(tuple, without_repeated_windows(docs, size).collect())) == order(brute(rows, size))
    assert without_repeated_windows(docs.limit(0)).collect() == []


def test_full_sketch_changes_nothing(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices("abcdefgh", k=3000))) for i in range(40)]
    rows += [(50, " ".join(rows[0][1].split()[500:600]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for cells in (1 << 10, 1 << 28):
        found = {r["doc_id"]: r["n_removed"] for r in without_repeated_windows(docs, 20, cells).collect()}
        assert found == {i: 100 if i == 50 else 0 for i in found}
