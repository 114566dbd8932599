"""Phrases whose words stand together more often than the words alone suggest.

Phrases are counted size by size, because a frequent phrase has frequent parts:

1. Every task summarises its texts' phrases as hashes and counts.  Each range
   of hashes goes to one Misra-Gries summary, whose capacity is ``ROOM`` times
   the words of the corpus divided by the threshold and the number of ranges.
   A full summary lowers all its counts alike and remembers by how much, so
   what may have reached the threshold is never lost.
2. The survivors of all summaries become a filter, one bit for each cell of
   hashes, which also thins out the next size.
3. A second pass counts exactly, by their words, the phrases that get past the
   filters.

A phrase takes one entry in each task's summary however often it occurs.  The
filters grow with the corpus up to ``most_cells`` bits each; beyond that, more
rare phrases are counted in the second pass, which changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectscope.llm import text as texts
from defectscope.sinks.tables import ensure_checkpoint_dir

BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase runs over these
SCORE_SCALE = 1_000_000
ROOM = 4  # one would do; more room lets fewer rare phrases past
PENDING = 1 << 19  # entries that a task gathers before it passes them on
PART_WORDS = 1 << 22  # words of the corpus for each task that counts phrases exactly
SALTS = 64

_BREAK = np.zeros(256, bool)
_BREAK[list(BREAKS)] = True
_INSIDE = ~_BREAK
_INSIDE[[9, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Words(NamedTuple):
    """The words of a batch of texts: lower-case bytes, each word's span, text, hash, and words left in its piece."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    left: np.ndarray


def _words(batch: pa.RecordBatch) -> _Words:
    data, offsets = texts.text_bytes(batch.column("text"))
    starts, ends, first = texts.word_spans(data, offsets, _INSIDE)
    text = np.repeat(np.arange(batch.num_rows), np.diff(first))
    piece = np.cumsum(_BREAK[data], dtype=np.int32)[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
    bounds = np.append(np.flatnonzero(new), len(starts))
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(starts))
    language = batch.column("language").to_numpy().view(np.uint64)
    hashes = texts.mix(texts.substring_hashes(data, starts, ends, texts.FOLDED) ^ language[text])
    return _Words(_LOWER[data], starts, ends, text, hashes, left)


def _frequent(words: _Words, filters: Sequence[Broadcast], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all phrases of ``size`` words by their first word, and whether each can be frequent as far as known."""
    held = np.ones(len(words.hash), bool)
    for k in range(1, size + 1):
        hashes = texts.sequences(words.hash, k)
        held = held[: len(hashes)] & (words.left[: len(hashes)] >= k) & (True if k == 1 else held[1 : len(hashes) + 1])
        if k <= len(filters):
            bits = filters[k - 1].value
            cell = (hashes >> np.uint64(64 - (8 * len(bits)).bit_length() + 1)).astype(np.int64)
            held &= (bits[cell >> 3] << (cell & 7).astype(np.uint8) & 128).astype(bool)
    return hashes, held


def _total(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each different key in ascending order, and the sum of its counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    return key[first], np.add.reduceat(count[order], first) if len(key) else count


class Summary:
    """Misra-Gries counts: each is at most ``shed`` below the true one, and ``shed`` stays under ``least``."""

    def __init__(self, capacity: int, least: int):
        self.capacity, self.least, self.shed = capacity, least, 0
        self.keys, self.counts = [], []
        self.waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge another summary's entries, at the latest when as many wait as the capacity."""
        self.keys.append(keys)
        self.counts.append(counts)
        self.waiting += len(keys)
        if self.waiting >= self.capacity:
            self._merge()

    def _merge(self) -> None:
        if not self.keys:
            return
        key, count = _total(self.keys, self.counts)
        if len(key) > self.capacity:
            # What is lowered by one takes more than ``capacity`` from the total, so this stays below ``least``
            # if the summary got no more than its share; if it got more, it grows instead.
            cut = int(np.partition(count, -self.capacity - 1)[-self.capacity - 1])
            if self.shed + cut < self.least:
                self.shed += cut
                key, count = key[count > cut], count[count > cut] - cut
        self.keys, self.counts, self.waiting = [key], [count], 0

    def survivors(self) -> np.ndarray:
        """All keys that may have been counted ``least`` times."""
        self._merge()
        return self.keys[0][self.counts[0] + self.shed >= self.least]


def _survivor_filter(
    docs: DataFrame, size: int, filters: list[Broadcast], least: int, mass: int, most_cells: int, summary_entries: int
) -> np.ndarray:
    """One bit for each cell of hashes: whether a phrase of ``size`` words in it may occur ``least`` times."""
    room = ROOM * mass // least
    ranges = max(16, 1 << (room // summary_entries).bit_length())
    capacity = room // ranges + 1
    cells = max(8 * ranges, min(most_cells, 1 << mass.bit_length()))
    shift = 64 - ranges.bit_length() + 1

    def parts(key: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
        cuts = np.append(np.searchsorted(key, np.arange(ranges, dtype=np.uint64) << np.uint64(shift)), len(key))
        held = [i for i in range(ranges) if cuts[i] < cuts[i + 1]]
        # Within a range, the next 32 bits tell phrases apart; two that share them only count as more frequent.
        short = (key >> np.uint64(shift - 32)).astype(np.uint32)
        return pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array([short[cuts[i] : cuts[i + 1]].tobytes() for i in held], pa.binary()),
             pa.array([count[cuts[i] : cuts[i + 1]].astype(np.int32).tobytes() for i in held], pa.binary())],
            ["range", "keys", "counts"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting = [], [], 0
        for batch in texts.chunks(batches):
            hashes, held = _frequent(_words(batch), filters, size)
            key, count = np.unique(hashes[held], return_counts=True)
            keys.append(key)
            counts.append(count)
            waiting += len(key)
            if waiting >= PENDING:
                yield parts(*_total(keys, counts))
                keys, counts, waiting = [], [], 0
        if waiting:
            yield parts(*_total(keys, counts))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for i, keys, counts in zip(batch.column("range").to_pylist(), batch.column("keys"), batch.column("counts"), strict=True):
                summaries.setdefault(i, Summary(capacity, least)).add(
                    np.frombuffer(keys.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64))
        for i, summary in summaries.items():
            bits = np.zeros(cells // ranges, bool)
            bits[summary.survivors() >> np.uint32(33 - len(bits).bit_length())] = True
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([np.packbits(bits).tobytes()])], ["range", "bits"])

    dealt = docs.mapInArrow(summarise, "range int, keys binary, counts binary").repartition(ranges, "range")
    out = np.zeros((ranges, cells // ranges // 8), np.uint8)
    for i, bits in dealt.mapInArrow(merge, "range int, bits binary").collect():
        out[i] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _spelled(words: _Words, at: np.ndarray, size: int) -> pa.Array:
    """The phrases of ``size`` words that start at the words ``at``, joined by single spaces."""
    word = (at[:, None] + np.arange(size)).ravel()
    length = words.ends[word] - words.starts[word]
    inner = np.tile(np.arange(size) < size - 1, len(at))
    ends = np.cumsum(length + inner)
    begins = ends - length - inner
    data = words.data[np.repeat(words.starts[word] - begins, length + inner) + np.arange(ends[-1] if len(ends) else 0)]
    data[(ends - 1)[inner]] = 32
    offsets = np.append(0, ends[size - 1 :: size]).astype(np.int32)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data))


def _packed(tables: list[pa.Table]) -> pa.RecordBatch:
    """The summed counts with one row for each part and language.

    Its phrases are sorted and joined by line breaks, which none contains, so that they compress well on their way.
    """
    rows = pa.concat_tables(tables).group_by(["part", "lang", "phrase"], use_threads=False).aggregate([("count", "sum")])
    rows = rows.sort_by([(c, "ascending") for c in ("part", "lang", "phrase")]).combine_chunks()
    part = rows.column("part").to_numpy()
    lang = rows.column("lang").combine_chunks().dictionary_encode().indices.to_numpy()
    first = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (lang[1:] != lang[:-1])))
    bounds = np.append(first, len(part)).astype(np.int32)
    phrases = pa.ListArray.from_arrays(pa.array(bounds), rows.column("phrase").combine_chunks())
    counts = rows.column("count_sum").to_numpy().astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(part[first]), rows.column("lang").combine_chunks().take(pa.array(first)), pc.binary_join(phrases, "\n"),
         pa.array([counts[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())],
        ["part", "lang", "phrases", "counts"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            counts = np.frombuffer(batch.column("counts")[row].as_buffer(), np.int32).astype(np.int64)
            phrases = pc.split_pattern(batch.column("phrases").slice(row, 1), "\n").flatten()
            lang = batch.column("lang").take(pa.array(np.full(len(counts), row)))
            yield pa.RecordBatch.from_arrays([lang, phrases, pa.array(counts)], ["lang", "phrase", "count"])


def _word_totals(docs: DataFrame) -> DataFrame:
    """``lang`` and the number of its words, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            data, offsets = texts.text_bytes(batch.column("text"))
            first = texts.word_spans(data, offsets, _INSIDE)[2]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(np.diff(first).astype(np.int64))], ["lang", "n"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def frequent_phrases(
    docs: DataFrame, most_words: int = 3, least: int = 10, most_cells: int = 1 << 27, summary_entries: int = 1 << 17
) -> DataFrame:
    """``lang``, ``phrase`` and ``count`` of all phrases of up to ``most_words`` words that occur ``least`` times.

    Letters A-Z count as a-z.  Phrases stand within pieces between the marks
    ``BREAKS``, and their words are separated by spaces or tabs; overlapping
    places all count.  A null lang is ``und``, and a null text is empty.

    ``most_cells`` bounds each filter, in bits, and ``summary_entries`` the
    capacity of a summary; larger ones need fewer tasks and more memory.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("language", F.xxhash64("lang"))
    mass = _word_totals(docs).agg(F.sum("n")).first()[0] or 0
    filters: list[Broadcast] = []
    for size in range(1, most_words + 1):
        survivors = _survivor_filter(docs, size, filters, least, mass, most_cells, summary_entries)
        filters.append(docs.sparkSession.sparkContext.broadcast(survivors))

    parts = max(64, mass // PART_WORDS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_back, waiting = [], 0
        for batch in texts.chunks(batches):
            words = _words(batch)
            for size in range(1, most_words + 1):
                hashes, held = _frequent(words, filters, size)
                at = np.flatnonzero(held)
                key, one, count = np.unique(hashes[at], return_index=True, return_counts=True)
                held_back.append(pa.table({
                    "part": (key % np.uint64(parts)).astype(np.int32), "lang": pc.take(batch.column("lang"), pa.array(words.text[at[one]])),
                    "phrase": _spelled(words, at[one], size), "count": count.astype(np.int64)}))
                waiting += len(key)
            if waiting >= PENDING:
                yield _packed(held_back)
                held_back, waiting = [], 0
        if waiting:
            yield _packed(held_back)

    found = docs.mapInArrow(count, "part int, lang string, phrases string, counts binary").repartition(parts, "part")
    unpacked = found.mapInArrow(_unpacked, "lang string, phrase string, count long")
    return unpacked.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= least)


def _first_words(phrase: Column, count: Column) -> Column:
    return F.call_function("substring_index", phrase, F.lit(" "), count)


def association(together: Column, left: Column, right: Column) -> Column:
    """``SCORE_SCALE`` times ``together`` squared over ``left`` times ``right``, rounded down, exact for counts to 10**15."""
    a, b, c = (x.cast("decimal(15,0)") for x in (together, left, right))
    return F.call_function("div", F.lit(SCORE_SCALE).cast("decimal(7,0)") * a * a, b * c)


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10, best: int = 2000, inside_percent: int = 50) -> DataFrame:
    """The ``best`` phrases of each language, from ``docs`` with ``lang`` and ``text``.

    Returns ``lang``, ``rank`` from 1, ``phrase``, its count ``a``, the counts
    ``l`` and ``r`` of its two parts, the language's words ``n`` and ``score``,
    the :func:`association` of the parts.  A phrase is cut where that is lowest,
    the first such place if several are.  Ties in score go to the more frequent
    phrase, then to the first in byte order.

    A phrase is left out if a longer one of at most ``most_words`` words holds
    it and is at least ``inside_percent`` as frequent.  See
    :func:`frequent_phrases` for what counts as a phrase, and for nulls.
    Repeated rows count each time; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = frequent_phrases(docs, most_words, least).checkpoint()
    phrase, words = F.col("phrase"), F.regexp_count("phrase", F.lit(" ")) + 1
    longer = counts.where(words > 1).select("lang", "phrase", F.col("count").alias("a"))
    head = _first_words(phrase, F.col("cut"))
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), words - 1))).select(
        "lang", "a", head.alias("head"), F.substr(phrase, F.length(head) + 2).alias("tail"))
    for part, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    cut = F.struct(association(F.col("a"), F.col("l"), F.col("r")).alias("score"), F.length("head"), "l", "r")
    scored = cuts.groupBy("lang", F.concat_ws(" ", "head", "tail").alias("phrase"), "a").agg(F.min(cut).alias("lowest"))
    # A longer phrase is at most as frequent as those between the two, so phrases with one more word suffice.
    first_out = F.substr(phrase, F.length(_first_words(phrase, F.lit(1))) + 2)
    last_out = _first_words(phrase, words - 1)
    around = longer.select("lang", F.explode(F.array(first_out, last_out)).alias("phrase"), F.col("a").alias("around")).groupBy(
        "lang", "phrase").agg(F.max("around").alias("around"))
    left = scored.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True)))
    order = [F.col("lowest.score").desc(), F.col("a").desc(), F.col("phrase")]
    salted = left.withColumn("salt", F.pmod(F.hash("phrase"), F.lit(SALTS)))
    best_of_each = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(
        F.col("rank") <= best)
    ranked = best_of_each.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    totals = _word_totals(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
