"""Phrases against a search over word lists, and template matches against all blocks and templates."""

import random
import re
import textwrap

from defectscope.llm import licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text):
    found = words(text)
    places = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(found)) if found[i : i + len(p.split())] == p.split()]
    base = {label for _, label in places}
    labels, score = set(base), float(bool(base))
    for block in re.split(licenses.BLOCK_END, text or ""):
        parts = [words(line) for line in block.split("\n")]
        for label, wording, naming in licenses.TEMPLATES:
            spread = licenses.SPREAD * len(wording.split())
            near = [words(block)[i : i + spread] for i in range(len(words(block)))] if len(parts) > 1 else []
            for part in map(set, parts + near):
                share = len(part & set(wording.split())) / len(set(wording.split()))
                if share >= licenses.CONTAINED and set(naming.split()) <= part:
                    labels.add(label)
                    score = max(score, share)
    starts = [i for i, _ in places]
    return (len(found), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), round(score, 9))


def test_equals_search_of_all_blocks(spark):
    draw = random.Random(6)
    fillers = ["cc", "by", "CC-BY", "all", "rights", "Reserved", "é", "license", "public", "general", "x1", ".", "\n", "!!"]
    texts = [None, "", "..", "cc by cc by cc by", "All rights reserved. all rights reserved", "İ Kcc by", "x " * 50000 + "cc by"]
    for _ in range(200):
        parts = draw.choices(fillers, k=draw.randrange(12))
        _, wording, _ = draw.choice(licenses.TEMPLATES)
        kept = [w for w in wording.split() if draw.random() < 0.9]
        texts.append(" ".join([*parts, draw.choice([".", "\n", ""]), *kept, *draw.choices(fillers, k=draw.randrange(6))]))
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(3, texts[3], "x", 1), (None, "released under the MIT license", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, row int")
    found = sorted((r.doc_id is None, r.doc_id or 0, *r[1:7], round(r.score, 9)) for r in licenses.scan_licenses(docs).collect())
    assert found == sorted((i is None, i or 0, *brute(t)) for i, t, *_ in rows)
    assert licenses.scan_licenses(docs.limit(0)).collect() == []


def labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.labels for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]


def test_notices_that_name_another_licence(spark):
    found = labels(spark, [
        "Licensed under CC BY 4.0", "Released under the BSD License", "Licensed under the GNU General Public License, version 2.0",
        "You can redistribute it and/or modify it under the terms of the Apache License", "Licensed under CC BY-NC 3.0",
        "Released under MIT license", "You can redistribute it and/or modify it under the terms of the GNU GPL"])
    assert found == ["cc-by", "", "gpl", "", "cc-by,cc-by-nc", "mit", "gpl"]


def test_wrapped_notices(spark):
    wrapped = [(label, textwrap.fill(f"Some code. {wording.capitalize()}, see there", width, initial_indent=lead, subsequent_indent=lead))
               for label, wording, _ in licenses.TEMPLATES for width in (20, 33, 60, 79) for lead in ("", " * ")]
    found = labels(spark, [text for _, text in wrapped])
    assert [(label, text) for (label, text), got in zip(wrapped, found, strict=True) if label not in got.split(",")] == []
    apart = ["released under\n" + "one\n" * 20 + "the\nmit license", "released under the\n\nmit license", "released under the. Mit license"]
    assert labels(spark, apart) == [""] * 3
