"""Token ids of a corpus in compressed blocks that can be read alone.

Ids are stored in patched frame-of-reference blocks: the block's smallest id
is subtracted, the rest is packed at the width that suits most ids of the
block, and the few larger ones follow in a list of exceptions.

The format is a Parquet table.  A row holds whole documents of about
``ROW_IDS`` ids in ascending doc_id order:

=============  ==========================================================
``part``       rank of the range of doc_ids that the row is from
``row``        rank of the row within its part
``doc_ids``    the row's documents, in order
``lengths``    how many ids each of them has
``blocks``     byte at which each block of ``BLOCK`` ids starts in ``data``
``data``       the blocks
=============  ==========================================================

A block is a header ``<HHIB`` (ids, exceptions, smallest id, bits), the packed
ids with the most significant bit first, the exceptions' places (``<u2``) and
their full differences (``<u4``).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from defectscope.llm import text as texts

BLOCK = 4096
ROW_IDS = 1 << 18
PACKED_SHARE = 0.95  # of a block's ids fit the packed width
CACHED_WORDS = 1 << 21
WORDS_AT_ONCE = 4096  # that the tokenizer gets, as its results take far more memory than their ids
HEADER = struct.Struct("<HHIB")
SCHEMA = "part int, row int, doc_ids array<long>, lengths array<long>, blocks array<long>, data binary"


def pack(ids: np.ndarray) -> bytes:
    """One block of at most BLOCK ids."""
    low = int(ids.min())
    above = (ids - low).astype(np.uint32)
    usual = int(np.partition(above, int(PACKED_SHARE * (len(above) - 1)))[int(PACKED_SHARE * (len(above) - 1))])
    width = usual.bit_length()
    odd = np.flatnonzero(above >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    bits = np.unpackbits(above.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - width :]
    return b"".join([
        HEADER.pack(len(ids), len(odd), low, width), np.packbits(bits).tobytes(),
        odd.astype("<u2").tobytes(), above[odd].astype("<u4").tobytes(),
    ])


def unpack(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that starts at a byte of ``data``."""
    count, odd, low, width = HEADER.unpack_from(data, start)
    start += HEADER.size
    size = -(-count * width // 8)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, start), count=count * width).reshape(count, width)
    full = np.zeros((count, 32), np.uint8)
    full[:, 32 - width :] = bits
    above = np.packbits(full, axis=1).view(">u4").ravel().astype(np.uint32)
    start += size
    above[np.frombuffer(data, "<u2", odd, start)] = np.frombuffer(data, "<u4", odd, start + 2 * odd)
    return above + np.uint32(low)


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words over white space, each distinct word once."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.clear()

    def clear(self) -> None:
        self.known = np.zeros(0, np.uint64)  # hashes of words, sorted
        self.place = np.zeros(0, np.int64)  # of the word's ids in self.ids
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, new: np.ndarray, words: list[str]) -> None:
        sizes, parts = [], []
        for low in range(0, len(words), WORDS_AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words[low : low + WORDS_AT_ONCE], add_special_tokens=False)]
            sizes.append(np.array([len(f) for f in found], np.int64))
            parts.append(np.array([i for f in found for i in f], np.uint32))
        size, ids = np.concatenate(sizes), np.concatenate(parts)
        at = np.searchsorted(self.known, new)
        self.place = np.insert(self.place, at, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.known = np.insert(self.known, at, new)
        self.ids = np.concatenate([self.ids, ids])

    def __call__(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and how many each text has."""
        data, offsets = texts.text_bytes(column)
        starts, ends, first = texts.word_spans(data, offsets, texts.NOT_WHITE)
        hashes, example, kind = np.unique(
            texts.substring_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        new = self.known[at] != hashes if len(self.known) else np.ones(len(hashes), bool)
        if len(self.known) + new.sum() > CACHED_WORDS:
            self.clear()
            new[:] = True
        if new.any():
            raw = data.tobytes()
            self._learn(hashes[new], [raw[starts[i] : ends[i]].decode("utf-8", "replace") for i in example[new]])
        at = np.searchsorted(self.known, hashes)[kind]
        # An end id is a word of its own after each text's last word.
        size = np.insert(self.size[at], first[1:], 1)
        place = np.insert(self.place[at], first[1:], len(self.ids))
        total = np.cumsum(size)
        within = np.arange(total[-1] if len(total) else 0) - np.repeat(total - size, size)
        ids = np.append(self.ids, np.uint32(end_id))[np.repeat(place, size) + within]
        upto = np.concatenate([[0], total])[first + np.arange(len(first))]
        return ids, np.diff(upto)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder, which keeps the words it knows from one task to the next."""
    return WordEncoder(tokenizer_file)


def token_blocks(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """The table described above, for every row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer_file`` must exist on every executor.  Its tokens may not span
    white space.  Null and empty texts have only the end id.  Rows without
    doc_id come last, and rows that share one follow each other.  An empty
    table gives an empty one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, row = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def written() -> pa.RecordBatch:
            ids = np.concatenate([h[2] for h in held])
            packed = [pack(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
            starts = np.cumsum([0] + [len(p) for p in packed[:-1]]).tolist()
            return pa.RecordBatch.from_pylist([{
                "part": part, "row": row, "doc_ids": [i for h in held for i in h[0]],
                "lengths": np.concatenate([h[1] for h in held]).tolist(), "blocks": starts, "data": b"".join(packed),
            }], schema)

        for batch in texts.chunks(batches):
            ids, lengths = encoder(batch.column("text"), end_id)
            names, ends, low = batch.column("doc_id").to_pylist(), np.cumsum(lengths), 0
            while low < len(names):
                room = ROW_IDS - sum(len(h[2]) for h in held)
                done = ends[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(ends, done + room, "right")))
                held.append((names[low:high], lengths[low:high], ids[done : ends[high - 1]]))
                if sum(len(h[2]) for h in held) >= ROW_IDS or high < len(names):
                    yield written()
                    row += 1
                    held.clear()
                low = high
        if held:
            yield written()

    schema = pa.schema([
        ("part", pa.int32()), ("row", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
        ("blocks", pa.list_(pa.int64())), ("data", pa.binary()),
    ])
    order = [F.col("doc_id").asc_nulls_last(), F.col("_tie")]
    ranged = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_tie"))
    return ranged.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(encode, SCHEMA)


def _before(order: str, *within: str) -> WindowSpec:
    return Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a stored table: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stored in batch.to_pylist():
                ids = np.concatenate([unpack(stored["data"], b) for b in stored["blocks"]]).astype("<u4")
                ends = np.cumsum(stored["lengths"])
                starts = ends - stored["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stored["doc_ids"], pa.int64()), pa.array(starts + stored["first"]),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    stored = spark.read.schema(SCHEMA).parquet(path)
    sizes = stored.select("part", "row", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(_before("part")), F.lit(0)).alias("before"))
    first = sizes.withColumn("within", F.coalesce(F.sum("n").over(_before("row", "part")), F.lit(0))).join(
        parts, "part").select("part", "row", (F.col("before") + F.col("within")).alias("first"))
    return stored.join(first, ["part", "row"]).select("doc_ids", "lengths", "blocks", "data", "first").mapInArrow(
        decode, "doc_id long, start long, ids binary")
