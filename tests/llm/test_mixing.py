"""Budgets of a mix against a plain computation, and the documents it returns."""

from collections import Counter, defaultdict

from defectscope.llm import mixing


def targets(words, weights=(1, 2, 3), most=3):
    """Shares by weight, capping and resharing until no source is above its limit."""
    order = sorted((s for s in words if s is not None)) + [None] * (None in words)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, sum(words.values())
    while True:
        free = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > most * words[s]]
        if not above:
            return full | share
        for s in above:
            full[s] = most * words[s]
            left -= full[s]


def corpus():
    rows = [(i, "w " * (i % 37), f"s{i % 5}") for i in range(300)]
    rows += [(i, "w " * 900, "s1") for i in range(300, 330)]
    rows += [(400, "one two", "tiny"), (401, "a\tb\n c", None), (402, None, None), (403, "", "s1"), (None, "x y", "É"), (404, "z", "É")]
    return [(*r, 7, "x") for r in rows + rows[40:42]]


COLUMNS = "doc_id long, text string, source string, size int, target string"


def test_budgets_are_met_exactly(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_ROWS", 16)
    rows = corpus()
    words = defaultdict(int)
    for r in rows:
        words[r[2]] += len((r[1] or "").split())
    expected = targets(words)
    docs = spark.createDataFrame(rows, COLUMNS).repartition(5)
    found = mixing.with_mix(docs).select("doc_id", "source", "_mix.*").collect()
    assert len(found) == len(rows)
    taken = defaultdict(int)
    for r in found:
        taken[r.source] += r.taken
        assert abs(r.target - expected[r.source]) < 1e-6 * (1 + r.target)
        assert r.source_size == words[r.source] and 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[s] - t) <= 1 for s, t in expected.items())
    again = mixing.with_mix(docs.repartition(3)).select("doc_id", "source", "_mix.*").collect()
    assert Counter(found) == Counter(again)


def test_mix_returns_whole_rows(spark):
    docs = spark.createDataFrame(corpus(), COLUMNS)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = Counter(mixed.collect())
    copies = Counter()
    for r in mixing.with_mix(docs).collect():
        copies[r[:-1]] += r["_mix"].copies
    assert {tuple(k): v for k, v in counts.items()} == {k: v for k, v in copies.items() if v}
    assert mixing.mixed_documents(docs.limit(0)).collect() == []
