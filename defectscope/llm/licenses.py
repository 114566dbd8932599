"""Licence notices in documents.

Two things are looked for: fixed phrases, word for word, and notices that
resemble a template.  The latter is an exact set-similarity join of all text
blocks with the templates: a block matches if it holds at least the share
``CONTAINED`` of a template's words, among them those that name the licence.

Blocks are sentences, which may run over single line breaks since notices are
wrapped.  Lists and code have such blocks of any length, so the words must stand
in one line or close together, within ``SPREAD`` times the template's length.

Words are ordered by their frequency in the corpus, rarest first.  A block that
holds enough of a template must hold one of its first few words (prefix
filter), have enough template words at all (length filter), and have enough of
them left after the first shared one (positional filter).  Few blocks pass, and
those are compared in full.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # words are digits, ASCII letters and non-ASCII characters
BLOCK_END = r"\n[\x00-\x09\x0B-\x2F\x3A-\x60\x7B-\x7F]*+\n|(?<=[.!?;])\s"  # a line without words, or a sentence's end
CONTAINED = 0.8
SPREAD = 2

#: Phrases that mark a licence by themselves, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label and wording of common notices, and the words in it without which it would be another licence's.
TEMPLATES = (
    ("apache", "licensed under the apache license version 2 0", "apache"),
    ("apache", "you may not use this file except in compliance with the license", ""),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ""),
    ("cc-by", "licensed under a creative commons attribution license", "creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license", "general public"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu gpl", "gpl"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ""),
    ("mit", "released under the mit license", "mit"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla"),
)


def spaced_words(text: Column) -> Column:
    """The words of a text, each between two spaces of its own; empty without words."""
    plain = F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD, " "))
    return F.when(plain == "", F.lit("")).otherwise(F.concat(F.lit(" "), F.replace(plain, F.lit(" "), F.lit("  ")), F.lit(" ")))


def _spaced(phrase: str) -> str:
    return "".join(f" {w} " for w in phrase.split())


def _count_words(spaced: Column) -> Column:
    return ((F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2).cast("long")


def phrase_columns(spaced: Column) -> dict[str, Column]:
    """``n_words``, ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` (an array) of one text."""
    n_words = _count_words(spaced)
    counts, firsts, lasts, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        wanted = _spaced(phrase)
        there = spaced.contains(wanted)
        removed = F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(wanted), F.lit("")))
        counts.append(F.when(there, (removed / len(wanted)).cast("long")).otherwise(0))
        firsts.append(F.when(there, _count_words(F.substring_index(spaced, wanted, 1))))
        lasts.append(F.when(there, n_words - len(phrase.split()) - _count_words(F.substring_index(spaced, wanted, -1))))
        labels.append(F.when(there, F.lit(label)))
    return {
        "n_words": n_words, "n_base": sum(counts[1:], counts[0]).cast("long"), "first_word": F.least(*firsts),
        "last_word": F.greatest(*lasts), "base_labels": F.array_sort(F.array_compact(F.array(*labels))),
    }


def _words(text: Column) -> Column:
    return F.split(F.trim(spaced_words(text)), " +")


def _most_held(block: Column, words: Column, naming: Column, spread: Column) -> Column:
    """How many of ``words`` stand in one line of the block or within ``spread`` words; 0 where one of ``naming`` is missing."""

    def held(part: Column) -> Column:
        return F.when(F.size(F.array_except(naming, part)) == 0, F.size(F.array_intersect(words, part))).otherwise(0)

    def close_together(all_words: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(all_words)), lambda i: F.array_contains(words, all_words[i - 1]))
        return F.array_max(F.transform(starts, lambda i: held(F.slice(all_words, i, spread))))

    in_lines = F.array_max(F.transform(F.split(block, "\n"), lambda line: held(_words(line))))
    # The array of one element makes Spark split the block once, not for each start.
    wrapped = F.transform(F.array(_words(block)), close_together)[0]
    return F.when(block.contains("\n"), F.greatest(in_lines, wrapped)).otherwise(in_lines)


def template_matches(docs: DataFrame, templates: tuple[tuple[str, str, str], ...] = TEMPLATES, contained: float = CONTAINED) -> DataFrame:
    """Every block that matches a template: ``row`` (a hash of doc_id and text), ``block``, ``label`` and ``overlap``.

    ``overlap`` is the share of the template's distinct words that the block holds in one line or close together.
    """
    spaced = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text", spaced_words(F.col("text")).alias("spaced"))
    sets = [(label, sorted(set(wording.split())), naming.split(), SPREAD * len(wording.split())) for label, wording, naming in templates]
    known = sorted({w for _, words, *_ in sets for w in words})
    # The templates' words are few, so their counts are too.
    counts = {r.word: r["count"] for r in spaced.select(
        F.explode(F.regexp_extract_all("spaced", F.lit(f" ({'|'.join(known)}) "), F.lit(1))).alias("word")
    ).groupBy("word").count().collect()}
    order = sorted(known, key=lambda w: (counts.get(w, 0), w))
    rank = {w: i for i, w in enumerate(order)}
    rows = []
    for label, words, naming, spread in sets:
        words = sorted(words, key=rank.get)
        needed = ceil(contained * len(words) - 1e-9)
        rows += [(label, w, i, needed, words, naming, spread) for i, w in enumerate(words[: len(words) - needed + 1])]
    prefixes = docs.sparkSession.createDataFrame(
        rows, "label string, word string, place int, needed int, words array<string>, naming array<string>, spread int")
    rare = sorted({r[1] for r in rows})
    shared = F.array_intersect(F.array(*map(F.lit, order)), _words(F.col("block")))
    blocks = (
        spaced.where(F.col("spaced").rlike(f" ({'|'.join(rare)}) "))
        .select("row", F.explode(F.split("text", BLOCK_END)).alias("block"))
        .select("row", "block", shared.alias("held")).where(F.size("held") >= min(r[3] for r in rows))
    )
    left = F.least(F.size("held") - F.col("at"), F.size("words") - F.col("place"))
    common = F.array_intersect("words", "held")
    most = _most_held(F.col("block"), F.col("words"), F.col("naming"), F.col("spread"))
    return (
        blocks.select("row", "block", "held", F.posexplode("held").alias("at", "word"))
        .join(F.broadcast(prefixes), "word").where((F.size("held") >= F.col("needed")) & (left >= F.col("needed")))
        .where((F.size(common) >= F.col("needed")) & (common[0] == F.col("word")))
        .withColumn("most", most).where(F.col("most") >= F.col("needed"))
        .select("row", "block", "label", (F.col("most") / F.size("words")).alias("overlap"))
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, phrases found, all labels and a score.

    ``n_base`` counts the places of PHRASES; ``first_word`` and ``last_word``
    are their smallest and largest first word, from 0, or null.  ``base_labels``
    are the phrases' labels and ``labels`` has those of matching templates too;
    both are distinct, sorted and joined by commas.  ``score`` is 1 if there is
    a phrase, else the largest share of a template found in one block, or 0.

    Null and empty texts have no words and no labels.  Repeated rows get equal
    results, a null doc_id included.  Other columns are ignored.
    """
    found = template_matches(docs).groupBy("row").agg(
        F.collect_set("label").alias("more"), F.max("overlap").alias("overlap"))
    base = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), spaced_words(F.col("text")).alias("spaced"))
    scanned = base.select("doc_id", "row", *(c.alias(n) for n, c in phrase_columns(F.col("spaced")).items()))
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("more", F.array().cast("array<string>"))))
    return scanned.join(found, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("overlap", F.lit(0.0))).alias("score"),
    )
