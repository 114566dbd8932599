"""Removing lines that repeat, exactly or with one word changed.

Two lines are within one word edit exactly if they agree after deleting one
word from the longer or, for equal lengths, the word at the same place from
both.  Each line emits a hash for every such deletion, lines with equal hashes
are joined, and the edit distance is verified on the words.

Only the earliest line of each hash is needed to decide that the others go, so
hashes are reduced to it before joining, and a hash shared by very many lines
costs no more than any other.

One edit leaves the first or the last half of a line as it is, so only lines
that share a half are compared at all.  Where a few lines share one, they are
compared directly; deletions are for the halves that many lines share.

Few lines share a half, and bitmaps tell tasks which ones to pass on, so that
the others are not shuffled.  A bitmap has a fixed size.  On a corpus that
fills it more lines are passed on, which changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectscope.llm import text as texts
from defectscope.sinks.tables import run_folder, write_table

LEAST_WORDS = 8  # of lines that may differ by a word; shorter ones must be equal
FEW = 32  # lines that share a half and are compared directly
BITS = 1 << 26  # of a bitmap
SPREAD = 2654435769  # tells the lines of a text apart in a bitmap
SECOND = np.uint64(0xD6E8FEB86659FD93)
FOLD = str.maketrans({c: c.lower() for c in map(chr, range(65, 91))})
PLACE = "struct<unnamed:boolean,doc_id:long,place:int>"


def _half(count: np.ndarray) -> np.ndarray:
    """Words at either end that one edit can't both touch, the same for most neighbouring lengths."""
    return 2 * ((count - 2) // 4)


def _sums(words: np.ndarray) -> np.ndarray:
    """Running sums of word hashes, each multiplied by a power of its place in the batch."""
    far = texts._powers(pow(texts.BASE, texts.SLICE, 1 << 64), len(words) // texts.SLICE + 1)
    at = np.arange(len(words))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(texts.mix(words) * texts.POWERS[at % texts.SLICE] * far[at // texts.SLICE], dtype=np.uint64)])


def _range(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return texts.shifted(sums[end] - sums[start], start)


def deletions(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of a line without each of its words, with the gap marked and closed up, and the whole line's hash."""
    sums, at = _sums(words), np.arange(len(words))
    after = sums[-1] - sums[at + 1]
    gap = texts.mix(sums[at] + after + texts.mix(at.astype(np.uint64) * SECOND + np.uint64(len(words))))
    return gap, texts.mix(sums[at] + after * np.uint64(texts.INVERSE)), texts.mix(sums[-1:])[0]


def within_one_edit(a: list[str], b: list[str]) -> bool:
    """Whether one word inserted, deleted or replaced turns ``a`` into ``b``, or none."""
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def _bitmap(keys: DataFrame) -> Broadcast:
    """A bit for each possible end of a ``key``, set if one has it."""
    cells = keys.select(F.col("key").bitwiseAND(BITS - 1).alias("cell")).groupBy(F.shiftright("cell", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(cell & 63 AS INT))")).alias("bits")).toArrow()
    out = np.zeros(BITS >> 6, np.int64)
    out[cells.column("at").to_numpy()] = cells.column("bits").to_numpy()
    return keys.sparkSession.sparkContext.broadcast(out)


def _held(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Indexes of the keys that may be among those of the bitmap."""
    cells = keys & (BITS - 1)
    return np.flatnonzero(bitmap[cells >> 6] >> (cells & 63) & 1)


def _split(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All lines of a batch of texts, with the text that each is from and its place there."""
    lines = pc.split_pattern(column, "\n")
    counts = pc.fill_null(pc.list_value_length(lines), 0).to_numpy(zero_copy_only=False)
    of = np.repeat(np.arange(len(counts)), counts)
    return of, (np.arange(len(of)) - (np.cumsum(counts) - counts)[of]).astype(np.int32), pc.list_flatten(lines)


def _hashed_lines(keyed: DataFrame) -> DataFrame:
    """Each line's ``row``, ``doc_id`` and ``place``, two hashes ``a`` and ``b`` of its words, and hashes of its ``halves``, odd for the last half."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            of, place, lines = _split(batch.column("text"))
            words, first = texts.words(lines)
            count, sums = np.diff(first), _sums(words)
            low, high = first[:-1], first[1:]
            again = np.concatenate([np.zeros(1, np.uint64), np.cumsum(texts.mix(words ^ SECOND) * texts.POWERS[np.arange(len(words)) % texts.SLICE], dtype=np.uint64)])
            b = (again[high] - again[low]) * texts.INVERSES[low % texts.SLICE]
            keys = []
            for half in (_half(count), _half(count - 1)):
                half = np.maximum(half, 0)
                tag = half.astype(np.uint64) * SECOND
                ends = texts.mix(_range(sums, low, low + half) + tag), texts.mix(_range(sums, high - half, high) + tag + np.uint64(1))
                keys += [ends[0] & ~np.uint64(1), ends[1] | np.uint64(1)]
            use = np.array([count >= LEAST_WORDS] * 2 + [(count > LEAST_WORDS) & (_half(count) != _half(count - 1))] * 2)
            halves = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(use.sum(axis=0))]).astype(np.int32)), pa.array(np.array(keys).T[use.T].view(np.int64)))
            kept = pa.array(count > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(of)), batch.column("doc_id").take(pa.array(of)), pa.array(place),
                 pa.array(texts.mix(_range(sums, low, high)).view(np.int64)), pa.array(b.view(np.int64)), halves],
                ["row", "doc_id", "place", "a", "b", "halves"]).filter(kept)

    return keyed.select("row", "doc_id", "text").mapInArrow(
        hashed, "row long, doc_id long, place int, a long, b long, halves array<long>")


def _at() -> Column:
    """Where a line stands, in an order that puts texts without a doc_id last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")


def _sharing(lines: DataFrame, met: Broadcast) -> DataFrame:
    """Each different line once for every ``half`` in ``met``, with its ``first`` place and that text's ``row``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = batch.column("halves")
            keys = pc.list_flatten(halves)
            held = pa.array(_held(met.value, keys.to_numpy()))
            of = pc.list_parent_indices(halves).take(held)
            names = ["row", "doc_id", "place", "a", "b"]
            yield pa.RecordBatch.from_arrays([keys.take(held), *(batch.column(c).take(of) for c in names)], ["half", *names])

    found = lines.mapInArrow(find, "half long, row long, doc_id long, place int, a long, b long")
    return found.groupBy("half", "a", "b").agg(F.min(F.struct(_at().alias("at"), "row")).alias("f")).select(
        "half", "a", "b", "f.row", F.col("f.at").alias("first"))


def _line_texts(keyed: DataFrame, wanted: Broadcast) -> DataFrame:
    """``row``, ``place`` and ``text`` of the wanted lines, and of a few others."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            of, place, lines = _split(batch.column("text"))
            row = batch.column("row").to_numpy()[of]
            held = _held(wanted.value, row ^ place.astype(np.int64) * SPREAD)
            yield pa.RecordBatch.from_arrays([pa.array(row[held]), pa.array(place[held]), lines.take(pa.array(held))], ["row", "place", "text"])

    return keyed.select("row", "text").mapInArrow(read, "row long, place int, text string").dropDuplicates(["row", "place"])


def _variants(lines: DataFrame) -> DataFrame:
    """``hash``, ``kind`` (0 whole, 1 closed up, 2 with a gap) and the line that it is of.

    A line that shares only its first half, or only its last, is edited outside it: no word inside is deleted.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            words, first = texts.words(batch.column("text"))
            starts, ends = (batch.column(c).to_pylist() for c in ("starts", "ends"))
            for i in range(batch.num_rows):
                gap, closed, whole = deletions(words[first[i] : first[i + 1]])
                same = max(int(_half(len(gap) - 1)), 0)
                edited = slice(0 if ends[i] else same, len(gap) - (0 if starts[i] else same))
                gap, closed = gap[edited], closed[edited]
                hashes = np.concatenate([[whole], closed, gap])
                kinds = np.repeat([0, 1, 2], [1, len(closed), len(gap)]).astype(np.int32)
                repeated = pa.array(np.full(len(hashes), i))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(kinds), *(batch.column(c).take(repeated) for c in ("a", "b", "first"))],
                    ["hash", "kind", "a", "b", "first"])

    return lines.select("text", "a", "b", "first", "starts", "ends").mapInArrow(
        emit, f"hash long, kind int, a long, b long, first {PLACE}")


def _words(line: str) -> list[str]:
    """The words of a line, with A-Z in lower case."""
    line = line.translate(FOLD).replace("\v", " ").replace("\f", " ").replace("\r", " ").replace("\t", " ")
    return [w for w in line.split(" ") if w]


def _verified(pairs: DataFrame) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = [within_one_edit(_words(x), _words(y)) for x, y in zip(*(batch.column(c).to_pylist() for c in ("text", "other")), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return pairs.select("a", "b", "text", "other").mapInArrow(verify, "a long, b long")


def _close_to_earlier(groups: DataFrame) -> DataFrame:
    """``a`` and ``b`` of the lines within one edit of an earlier one of their group; ``lines`` has each group in order."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch.column("lines")
            found, flat, ends = [], lines.flatten(), np.cumsum(lines.value_lengths().to_numpy())
            words = [_words(x) for x in flat.field("text").to_pylist()]
            for low, high in zip([0, *ends[:-1]], ends, strict=True):
                found += [i for i in range(low + 1, high) if any(within_one_edit(words[j], words[i]) for j in range(low, i))]
            of = pa.array(found, pa.int64())
            yield pa.RecordBatch.from_arrays([flat.field(c).take(of) for c in ("a", "b")], ["a", "b"])

    return groups.select("lines").mapInArrow(compare, "a long, b long")


def _close_by_deletions(near: DataFrame) -> DataFrame:
    """``a`` and ``b`` of the lines within one edit of an earlier one, however many there are.

    ``starts`` and ``ends`` say whether a line shares its first and its last half with others.
    """
    variants = _variants(near)
    same = F.when(F.col("kind") == 2, 1).otherwise(0)
    earliest = lambda kind: F.min(F.when(F.col("kind") == kind, F.struct("first", "a", "b")))
    groups = variants.groupBy("hash", same.alias("gap")).agg(*(earliest(k).alias(f"k{k}") for k in range(3)), F.count("*").alias("n")).where("n > 1").drop("n")
    witness = F.when(F.col("kind") == 0, F.col("k1")).when(F.col("kind") == 1, F.col("k0")).otherwise(F.col("k2"))
    pairs = variants.withColumn("gap", same).join(groups, ["hash", "gap"]).withColumn("w", witness).where("w.first < first").groupBy("a", "b").agg(F.min("w").alias("w"))
    return _verified(pairs.join(near.select("a", "b", "text"), ["a", "b"]).join(
        near.select(F.col("a").alias("wa"), F.col("b").alias("wb"), F.col("text").alias("other")), (F.col("w.a") == F.col("wa")) & (F.col("w.b") == F.col("wb"))))


def _rebuilt(joined: DataFrame) -> DataFrame:
    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            kept, totals, counts = [], [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True):
                gone, lines = set(places or ()), [] if text is None else text.split("\n")
                kept.append(None if text is None else "\n".join(line for i, line in enumerate(lines) if i not in gone))
                totals.append(len(lines))
                counts.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_lines", "n_removed", "text"])

    return joined.select("doc_id", "text", "places").mapInArrow(rebuild, "doc_id long, n_lines long, n_removed long, text string")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_lines``, ``n_removed`` and the remaining ``text``.

    A line goes if an earlier one has the same words or, for lines of at least
    LEAST_WORDS words, differs from it by one inserted, deleted or replaced
    word.  Earlier is by doc_id, null last, then by place in the text, and is
    judged on the input, whether or not the earlier line stays.  Words are runs
    without white space, with A-Z in lower case.  Lines without words stay.

    A null text stays null and has no lines.  Rows that share a doc_id keep
    what each other's equal lines at equal places keep.  Other columns are ignored.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row", F.xxhash64("doc_id", "text"))
    lines = write_table(_hashed_lines(keyed), run_folder(docs.sparkSession, "repeated-lines"), "lines")
    met = lines.select("a", F.explode("halves").alias("key")).groupBy("key").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low <> high")
    sharing = _sharing(lines, _bitmap(met)).checkpoint()
    sharing = sharing.join(sharing.groupBy("half").agg(F.count("*").alias("n")).where("n > 1"), "half").withColumn("place", F.col("first.place"))
    wanted = _bitmap(sharing.select(F.col("row").bitwiseXOR(F.col("place").cast("long") * SPREAD).alias("key")))
    near = sharing.join(_line_texts(keyed, wanted).checkpoint(), ["row", "place"]).select("half", "n", "a", "b", "first", "text")
    few = near.where(F.col("n") <= FEW).groupBy("half").agg(F.sort_array(F.collect_list(F.struct("first", "a", "b", "text"))).alias("lines"))
    last = F.col("half").bitwiseAND(1) == 1
    many = near.where(F.col("n") > FEW).groupBy("a", "b").agg(
        F.min("first").alias("first"), F.min("text").alias("text"), F.bool_or(~last).alias("starts"), F.bool_or(last).alias("ends")).checkpoint()
    close = _close_to_earlier(few).unionByName(_close_by_deletions(many)).distinct()
    copied = lines.groupBy("a", "b").agg(F.min(_at()).alias("first"), F.count("*").alias("n")).where("n > 1").select("a", "b", "first")
    gone = copied.unionByName(close.withColumn("first", F.lit(None).cast(PLACE)))
    removed = lines.drop("halves").join(gone, ["a", "b"]).where(F.col("first").isNull() | (_at() != F.col("first"))).groupBy("row").agg(
        F.collect_set("place").alias("places"))
    return _rebuilt(keyed.join(removed, "row", "left"))
