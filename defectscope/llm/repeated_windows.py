"""Removing word windows that an earlier document, or an earlier place in the same one, already has.

Most windows of a corpus occur once, and a count-min sketch tells which ones
can be ignored:

1. Every task counts the windows of its texts in a sketch.  The parts of all
   sketches that cover the same cells are merged by one task each.  Counts
   only grow by collisions, so a window that occurs twice is never estimated
   below two.  A window is counted by its core, the run of ``CORE_SHARE`` of its
   words with the smallest hash: equal windows have equal cores at equal
   places, and neighbours mostly share theirs, so the sketch holds few entries.
2. The windows estimated at two or more are grouped by two hashes, 96 bits in
   all, and each group keeps its smallest document.

Only whether a cell reached two matters, so a merged cell is one bit.  The
sketch grows with the corpus up to ``most_cells`` bits; on a larger corpus more
single windows get past it and are grouped too, which changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectscope.llm import text as texts

CORE_SHARE = 0.6
ROWS = 2  # cells that count each core
SLICES = 64  # parts of the sketch, each merged by one task
NO_ID = (1 << 63) - 1  # stands for a null doc_id, after all others


class _Windows(NamedTuple):
    """All windows of a batch of texts, in order: their first word, hash, second hash, core and its place."""

    start: np.ndarray
    hash: np.ndarray
    check: np.ndarray
    core: np.ndarray
    place: np.ndarray


def _windows(hashes: np.ndarray, first: np.ndarray, size: int) -> _Windows:
    core = max(1, int(size * CORE_SHARE))
    cores = texts.sequences(hashes, core)
    # The upper half of a core's hash decides, then its place: the first of equals.
    lowest = cores & np.uint64(0xFFFFFFFF00000000) | np.arange(len(cores), dtype=np.uint64)
    width, wanted = 1, size - core + 1
    while width < wanted and len(lowest):
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(hashes))  # words from here to the text's end
    start = np.flatnonzero(left >= size)
    place = (lowest[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    check = texts.sequences(texts.mix(hashes ^ np.uint64(texts.BASE)), size)
    return _Windows(start, texts.sequences(hashes, size)[start], check[start].astype(np.uint32).view(np.int32), cores[place], place)


def _cells(cores: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each core in each row of the sketch."""
    per_row = cells // ROWS
    return [((cores >> np.uint64(32 * r)) % np.uint64(per_row)).astype(np.int64) + r * per_row for r in range(ROWS)]


def _sketch_size(docs: DataFrame, most_cells: int) -> int:
    """A power of two of about a cell for every four bytes of text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(most_cells, max(1 << 16, 1 << (size // 4).bit_length()))


def repeat_sketch(docs: DataFrame, size: int, cells: int) -> np.ndarray:
    """One bit for each cell of the merged sketch: whether it counted at least two cores."""
    per_slice = cells // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            found = _windows(*_exact_words(batch.column("text")), size)
            new = np.ones(len(found.place), bool)
            new[1:] = found.place[1:] != found.place[:-1]
            held = np.sort(np.concatenate(_cells(found.core[new], cells)))
            third = np.zeros(len(held), bool)
            third[2:] = held[2:] == held[:-2]
            held = held[~third]  # two are as good as more
            cuts = np.searchsorted(held, np.arange(SLICES + 1) * per_slice)
            parts = [(i, (held[a:b] - i * per_slice).astype(np.uint32).tobytes())
                     for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], pa.binary())], ["slice", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column("slice").to_pylist(), batch.column("cells"), strict=True):
                held = np.frombuffer(part.as_buffer(), np.uint32)
                seen = once.setdefault(i, np.zeros(per_slice, bool))
                again = twice.setdefault(i, np.zeros(per_slice, bool))
                again[held[seen[held]]] = True
                again[held[1:][held[1:] == held[:-1]]] = True
                seen[held] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(twice), pa.int32()), pa.array([np.packbits(x).tobytes() for x in twice.values()], pa.binary())],
            ["slice", "bits"])

    parts = docs.select("text").mapInArrow(count, "slice int, cells binary").repartition(SLICES, "slice")
    bits = np.zeros((SLICES, per_slice // 8), np.uint8)
    for i, part in parts.mapInArrow(merge, "slice int, bits binary").collect():
        bits[i] = np.frombuffer(part, np.uint8)
    return bits.ravel()


def _exact_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = texts.text_bytes(column)
    starts, ends, first = texts.word_spans(data, offsets, texts.NOT_WHITE)
    return texts.substring_hashes(data, starts, ends), first


def _repeated(found: _Windows, sketch: np.ndarray) -> np.ndarray:
    """Indexes of the windows that the sketch estimates at two or more."""
    held = np.ones(len(found.core), bool)
    for cell in _cells(found.core, 8 * len(sketch)):
        held &= (sketch[cell >> 3] << (cell & 7).astype(np.uint8) & 128).astype(bool)
    return np.flatnonzero(held)


def _of_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that also tell the texts of a batch apart."""
    return texts.mix(hashes + text.astype(np.uint64) * np.uint64(texts.BASE))


def _candidates(docs: DataFrame, size: int, sketch: Broadcast) -> DataFrame:
    """Each document's different windows among those estimated as repeated."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            hashes, first = _exact_words(batch.column("text"))
            found = _windows(hashes, first, size)
            held = _repeated(found, sketch.value)
            text = np.searchsorted(first, found.start[held], "right") - 1
            one = np.unique(_of_text(found.hash[held], text), return_index=True)[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.hash[held[one]].view(np.int64)), pa.array(found.check[held[one]]),
                 pa.array(batch.column("doc").to_numpy()[text[one]])],
                ["window", "check", "doc"])

    return docs.select("doc", "text").mapInArrow(find, "window long, check int, doc long")


def _cut(joined: DataFrame, size: int, sketch: Broadcast) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            data, offsets = texts.text_bytes(batch.column("text"))
            starts, ends, first = texts.word_spans(data, offsets, texts.NOT_WHITE)
            found = _windows(texts.substring_hashes(data, starts, ends), first, size)
            held = _repeated(found, sketch.value)
            mine = _of_text(found.hash[held], np.searchsorted(first, found.start[held], "right") - 1)
            owned = batch.column("owned")
            owners = np.repeat(np.arange(len(owned)), owned.value_lengths().fill_null(0).to_numpy())
            stays = np.isin(mine, _of_text(owned.flatten().to_numpy().view(np.uint64), owners))
            again = np.ones(len(held), bool)
            again[np.unique(mine, return_index=True)[1]] = False
            removed = found.start[held[again | ~stays]]
            steps = np.zeros(len(starts) + 1, np.int64)
            steps[removed] += 1
            steps[removed + size] -= 1
            gone = np.cumsum(steps[:-1]) > 0
            kept = []
            for a, b in zip(first[:-1], first[1:], strict=True):
                words = np.flatnonzero(~gone[a:b]) + a
                kept.append(b" ".join(data[s:e].tobytes() for s, e in zip(starts[words], ends[words], strict=True)))
            lost = np.concatenate([[0], np.cumsum(gone)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first).astype(np.int64)), pa.array(lost[first[1:]] - lost[first[:-1]]),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return joined.select("doc_id", "text", "owned").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def without_repeated_windows(docs: DataFrame, size: int = 20, most_cells: int = 1 << 28) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by spaces.

    Words are runs without ASCII white space.  A word is removed if a window
    of ``size`` words covers it that starts earlier too: in a document with a
    smaller doc_id, or further ahead in the same text.  Windows are those of
    the whole input, not of what is left.

    ``most_cells`` bounds the sketch that every task gets, in bits.

    A null or empty text has no words, and one with fewer than ``size`` words
    stays whole.  A null doc_id comes after all others.  Rows that share a
    doc_id are versions of one document: none loses words to the other, only
    to smaller ids.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("doc", F.coalesce("doc_id", F.lit(NO_ID)))
    sketch = docs.sparkSession.sparkContext.broadcast(repeat_sketch(docs, size, _sketch_size(docs, most_cells)))
    earliest = _candidates(docs, size, sketch).groupBy("window", "check").agg(F.min("doc").alias("doc"))
    owned = earliest.groupBy("doc").agg(F.collect_list("window").alias("owned"))
    return _cut(docs.join(owned, "doc", "left"), size, sketch)
