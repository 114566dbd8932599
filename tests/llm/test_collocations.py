"""Phrases against plain counting, and the bound that summaries keep."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from defectscope.llm import collocations as c


def lower(text):
    return "".join(chr(ord(x) + 32) if "A" <= x <= "Z" else x for x in text or "")


def brute(rows, most_words, least, best, percent):
    count, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, most_words + 1):
                for i in range(len(words) - k + 1):
                    count.setdefault(lang, Counter())[tuple(words[i : i + k])] += 1
    out = []
    for lang, of in count.items():
        held = []
        frequent = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= percent * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                   for q, b in frequent.items()):
                continue
            score, _, left, right = min((1000000 * a * a // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
            held.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(held)[:best], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_equals_plain_counts(spark):
    draw = random.Random(1)
    words = ["The", "the", "of", "é", "ÉA", "new", "York", "x-y", "\x01", "city", "one", "𝄞"]
    rows = []
    for i in range(300):
        words_of = draw.choices(words, [9, 9, 8, 3, 1, 2, 2, 1, 1, 1, 1, 1], k=draw.randrange(30))
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for w in words_of)
        rows.append((draw.choice(["en", "en", "en", "de", None, "und"]), text + draw.choice(["", "New York City!", "a a a a a"])))
    rows += [(None, None), ("en", ""), ("fr", "rare"), *rows[:20]]
    docs = spark.createDataFrame([(a, b, "x", 1) for a, b in rows], "lang string, text string, phrase string, count int")
    for most_words, best, percent in ((3, 2000, 50), (4, 7, 80), (2, 5, 50)):
        found = c.collocations(docs, most_words, 5, best, percent).collect()
        assert sorted(map(tuple, found)) == brute(rows, most_words, 5, best, percent)
    assert c.collocations(docs.limit(0)).collect() == []


def test_summaries_lose_nothing_frequent():
    draw = np.random.default_rng(2)
    keys = np.concatenate([draw.integers(0, 1 << 62, 50_000), np.repeat(draw.integers(0, 1 << 62, 300), 10), np.full(9_000, 7)])
    draw.shuffle(keys)
    frequent = {int(k) for k, n in zip(*np.unique(keys, return_counts=True), strict=True) if n >= 10}
    summary = c.Summary(len(keys) // 10 + 1, 10)
    for part in np.array_split(keys.astype(np.uint64), 40):
        summary.add(*np.unique(part, return_counts=True))
    survivors = set(summary.survivors().tolist())
    assert frequent <= survivors
    assert 0 < summary.shed < 10
    assert len(survivors) < 7_000
    # One that got far more than its share grows instead of losing anything.
    small = c.Summary(50, 10)
    for part in np.array_split(keys.astype(np.uint64), 40):
        small.add(*np.unique(part, return_counts=True))
    assert frequent <= set(small.survivors().tolist())


def test_association_is_exact(spark):
    cases = [(10, 10, 10), (10, 11, 13), (10**12 + 7, 10**13 + 9, 10**14 + 1), (999_999_999_999_989, 999_999_999_999_989, 999_999_999_999_999)]
    rows = spark.createDataFrame(cases, "a long, l long, r long").select("a", "l", "r", c.association(F.col("a"), F.col("l"), F.col("r")))
    assert [tuple(r) for r in rows.collect()] == [(a, x, y, 1000000 * a * a // (x * y)) for a, x, y in cases]
