"""Removed bytes against a count of every window."""

import random
from collections import Counter

from defectscope.llm.suffixes import without_repeats


def brute(rows, length):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(d[k : k + length] for _, d in data for k in range(len(d) - length + 1))
    out = []
    for i, d in data:
        gone = [False] * len(d)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


def order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[4]))


def test_equals_count_of_every_window(spark):
    draw = random.Random(2)
    letters = "abcdefgh é\n"
    passages = ["".join(draw.choices(letters, k=draw.choice([15, 25, 60, 200]))) for _ in range(8)]
    rows = [(i, "".join(draw.choice(passages) if draw.random() < 0.3 else "".join(draw.choices(letters, k=draw.randrange(80)))
                        for _ in range(draw.randrange(8)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "a" * 500), (63, "ab" * 40), (64, rows[3][1]), (64, rows[3][1]), (None, "x" + rows[4][1])]
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in rows], "doc_id long, text string, row string, first int")
    for length in (20, 24):
        assert order(map(tuple, without_repeats(docs, length).collect())) == order(brute(rows, length))
    assert without_repeats(docs.limit(0)).collect() == []


def test_long_text_spans_slices(spark, monkeypatch):
    draw = random.Random(4)
    passage = "".join(draw.choices("abcdefgh", k=1000))
    rows = [(1, "".join(draw.choices("ijklmnop", k=1_100_000)) + passage), (2, "q" + passage + "r")]
    found = sorted(r[:4] for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 400).collect())
    assert found == [(1, 1_101_000, 1000, 1), (2, 1002, 1000, 1)]
