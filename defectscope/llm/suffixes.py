"""Removing long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes is a suffix cut at that depth, and equal
windows are what sorting suffixes to that depth would group.  The sort goes by
most significant digits and drops a suffix as soon as its group has one
member.  Digits are taken so that neighbouring windows share them:

1. The first digit of a window is the ``core`` bytes inside it whose hash is
   smallest.  Equal windows have equal cores at equal places, and neighbouring
   windows mostly share theirs, so one row stands for a run of some hundred
   windows.  Runs whose core occurs once are finished: nothing in them repeats.
2. The second digit is the whole run.  Runs that occur twice repeat entirely.
3. The windows of the remaining runs, one run of each kind, are ordered to the
   full depth, one row for each window.

All groups are only counted, so a passage that very many documents share never
gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectscope.llm import text as texts
from defectscope.sinks.tables import ensure_checkpoint_dir

_PLACE = np.uint64((1 << 20) - 1)  # low bits of a packed hash hold its place in the slice
FREQUENT = 500  # a key is frequent if it has over one in so many rows, so fewer keys than this are
PARTS = 64  # that the rows of a frequent key are dealt into


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima within blocks."""
    blocks = np.full((-(-len(x) // width), width), np.iinfo(x.dtype).max, x.dtype)
    blocks.ravel()[: len(x)] = x
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(x) - width + 1
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def _running_sums(piece: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(texts.EXACT[piece] * texts.POWERS[: len(piece)], dtype=np.uint64)])


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int, core: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(core hash, run hash, first window, last window)`` of the runs of windows that share a core."""
    for low in range(0, len(data) - length + 1, texts.SLICE - length + 1):
        piece = data[low : low + texts.SLICE]
        count = len(piece) - length + 1
        sums = _running_sums(piece)
        cores = texts.mix((sums[core:] - sums[:-core]) * texts.INVERSES[: len(piece) - core + 1])
        packed = cores & ~_PLACE | np.arange(len(cores), dtype=np.uint64)
        held = (_sliding_minimum(packed, length - core + 1) & _PLACE).astype(np.int64)
        whole = np.ones(count + 1, bool)
        whole[count] = False
        for end in offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, low + len(piece))]:
            whole[max(0, end - low - length + 1) : min(end - low, count)] = False
        new = np.ones(count + 1, bool)
        new[1:count] = held[1:] != held[:-1]
        first = np.flatnonzero(whole & (new | ~np.concatenate([[False], whole[:-1]])))
        last = np.flatnonzero(whole[:-1] & (new[1:] | ~whole[1:]))
        run = (sums[last + length] - sums[first]) * texts.INVERSES[first]
        place = held[first]
        yield cores[place], texts.mix(texts.mix(run + (last - first).astype(np.uint64)) + (place - first).astype(np.uint64)), first + low, last + low


def _runs(keyed: DataFrame, length: int, core: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            data, offsets = texts.text_bytes(batch.column("text"))
            rows = batch.column("row").to_numpy()
            for cores, runs, first, last in window_runs(data, offsets, length, core):
                of = np.searchsorted(offsets, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cores.view(np.int64)), pa.array(runs.view(np.int64)), pa.array(rows[of]),
                     pa.array((first - offsets[of]).astype(np.int32)), pa.array((last - offsets[of]).astype(np.int32))],
                    ["core", "run", "row", "first", "last"],
                )

    return keyed.select("row", "text").mapInArrow(find, "core long, run long, row long, first int, last int")


def _windows(asked: DataFrame, length: int) -> DataFrame:
    """One row for each window of the ``asked`` runs: its hash, its text and start, and whether its run occurs once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            data, offsets = texts.text_bytes(batch.column("text"))
            runs = batch.column("runs")
            of = np.repeat(np.arange(batch.num_rows), np.diff(runs.offsets.to_numpy()))
            first, last, once = (runs.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
            for i in range(0, len(of), 4096):
                sizes = last[i : i + 4096] - first[i : i + 4096] + 1
                doc = np.repeat(of[i : i + 4096], sizes)
                within = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                start = np.repeat(first[i : i + 4096], sizes) + within
                at = offsets[doc] + start
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts.substring_hashes(data, at, at + length).view(np.int64)),
                     pa.array(batch.column("row").to_numpy()[doc]), pa.array(start.astype(np.int32)),
                     pa.array(np.repeat(once[i : i + 4096], sizes))],
                    ["window", "row", "start", "once"],
                )

    return asked.mapInArrow(find, "window long, row long, start int, once boolean")


def _with_counted(runs: DataFrame, counted: DataFrame, keys: list[str]) -> DataFrame:
    """``runs`` joined with ``counted``, which has one row for each of its keys and how many runs have it, ``n``.

    The runs of a frequent key are dealt into PARTS, so that no task gets them all.
    """
    total = counted.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * FREQUENT > total
    known = F.broadcast(counted.where(frequent).select(*keys, F.lit(PARTS).alias("parts")))
    part = F.pmod(F.xxhash64("row", "first"), F.coalesce("parts", F.lit(1)))
    parts = F.sequence(F.lit(0), F.when(frequent, PARTS - 1).otherwise(0)).cast("array<long>")
    return (
        runs.join(known, keys, "left").withColumn("part", part).drop("parts")
        .join(counted.withColumn("part", F.explode(parts)).drop("n"), [*keys, "part"]).drop("part")
    )


def _cut(joined: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            data, offsets = texts.text_bytes(batch.column("text"))
            out = []
            for low, high, runs in zip(offsets[:-1], offsets[1:], batch.column("runs"), strict=True):
                steps = np.zeros(high - low + 1, np.int32)
                if runs.is_valid:
                    first, last = (runs.values.field(i).to_numpy() for i in range(2))
                    np.add.at(steps, first, 1)
                    np.add.at(steps, last + length, -1)
                gone = np.cumsum(steps[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(gone), int(gone.sum()), spans, data[low:high][~gone].tobytes()))
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return joined.select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def without_repeats(docs: DataFrame, length: int = 400, core: int | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    A byte of the UTF-8 text is removed if some string of ``length`` bytes that
    covers it also starts anywhere else in the corpus, in the same text or
    another.  ``n_spans`` counts maximal removed runs and ``kept`` holds the
    remaining bytes; a cut can fall inside a character.

    A null text counts as empty, and texts shorter than ``length`` stay whole.
    Repeated rows repeat each other's text, whatever their doc_id, null
    included.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    core = core or length // 2
    keyed = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row", F.xxhash64("doc_id", "text"))
    runs = _runs(keyed, length, core)
    shared = runs.groupBy("core").agg(
        F.count("*").alias("n"), (F.min("run") < F.max("run")).alias("mixed")).where("n > 1").checkpoint()
    met = _with_counted(runs, shared, ["core"]).checkpoint()
    mixed = met.where("mixed").drop("mixed")
    kinds = mixed.groupBy("core", "run").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("one")
    ).checkpoint()
    asked = kinds.select("one.*", (F.col("n") == 1).alias("once")).groupBy("row").agg(
        F.collect_list(F.struct("first", "last", "once")).alias("runs"))
    # All columns of keyed are kept, so that this join and the last one share one shuffle of the texts.
    windows = _windows(keyed.join(asked, "row"), length)
    repeated = windows.groupBy("window").count().where("count > 1").select("window")
    single = windows.where("once").join(repeated, "window").select("row", F.col("start").alias("first"), F.col("start").alias("last"))
    whole = met.where("not mixed").select("row", "first", "last").unionByName(
        _with_counted(mixed, kinds.where("n > 1").select("core", "run", "n"), ["core", "run"]).select("row", "first", "last"))
    removed = whole.unionByName(single).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    return _cut(keyed.join(removed, "row", "left"), length)
