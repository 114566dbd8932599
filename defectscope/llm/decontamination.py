"""Benchmark items inside documents, exact or edited.

Texts are word sequences.  If a passage differs from an item by at most k edits
and the item is cut into k + 1 pieces, at least one piece is untouched, since an
edit changes only one.  So looking up all pieces of all items in a document finds
every place where an item may be, and the edit distance there is then computed
exactly.  No item within the bound is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectscope.llm import text as texts

LEAST_WORDS = 7  # of items that may be edited; shorter ones say too little and must be equal
MOST_EDITS = 0.2  # words inserted, deleted or replaced, as a share of the item's
LONGEST_PIECE = 8  # words; of longer pieces only the first ones are looked up
BLOCK_BYTES = 1 << 24  # of item text that tasks hold at a time
FILTER_BITS = 20


@dataclass(frozen=True)
class Items:
    """A block of benchmark items, the edits allowed in each and, for each length, the sorted hashes of their pieces."""

    ids: list[int | None]
    words: np.ndarray
    first: np.ndarray
    allowed: np.ndarray
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # length: hashes, item of each, piece's start in it


def _closed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with a 0 after each text, and each text's first word's index."""
    words, first = texts.words(column, texts.ALPHANUMERIC)
    return np.insert(np.maximum(words, np.uint64(1)), first[1:], np.uint64(0)), first + np.arange(len(first))


def _longer(hashes: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of ``length`` words in a row from those of one word less."""
    return texts.mix(hashes[: max(0, len(words) - length + 1)] * np.uint64(texts.BASE) + words[length - 1 :])


def prepared(rows: list, most_edits: float = MOST_EDITS) -> Items:
    """Items from rows with ``item_id`` and ``text``."""
    words, first = _closed(pa.array([r.text for r in rows], pa.string()))
    sizes = np.diff(first) - 1
    allowed = np.where(sizes >= LEAST_WORDS, (most_edits * sizes).astype(np.int64), 0)
    count = np.where(sizes > 0, allowed + 1, 0)
    item = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
    start, end = (sizes[item] * n // count[item] for n in (nth, nth + 1))
    lengths = np.minimum(end - start, LONGEST_PIECE)
    pieces, hashes = {}, np.zeros(len(words), np.uint64)
    for length in range(1, int(lengths.max(initial=0)) + 1):
        hashes = _longer(hashes, words, length)
        of = np.flatnonzero(lengths == length)
        if len(of):
            keys = hashes[first[item[of]] + start[of]]
            order = np.argsort(keys)
            pieces[length] = keys[order], item[of][order], start[of][order]
    return Items([r.item_id for r in rows], words, first, allowed, pieces)


def item_blocks(items: DataFrame, most_edits: float = MOST_EDITS) -> list[Items]:
    """All items, in blocks of about BLOCK_BYTES of text, by a hash of the row."""
    usable = items.where("text is not null").select(F.col("item_id").cast("long"), "text")
    total = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = ceil(total / BLOCK_BYTES)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, count)))
    return [prepared(usable.where(part == i).collect(), most_edits) for i in range(count)]


def closest(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The smallest edit distance between the item and any part of the text, and where that part ends."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(new - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


def _places(words: np.ndarray, first: np.ndarray, items: Items) -> np.ndarray:
    """Rows of text, item and where the item would start, for each piece found in a text; sorted and distinct."""
    met, hashes = [np.zeros((0, 3), np.int64)], np.zeros(len(words), np.uint64)
    for length in range(1, max(items.pieces, default=0) + 1):
        hashes = _longer(hashes, words, length)
        if length not in items.pieces:
            continue
        keys, item, start = items.pieces[length]
        known = np.zeros(1 << FILTER_BITS, bool)
        known[keys >> np.uint64(64 - FILTER_BITS)] = True
        at = np.flatnonzero(known[hashes >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(keys, hashes[at], side) for side in ("left", "right"))
        count = high - low
        at = np.repeat(at, count)
        k = np.arange(len(at)) + np.repeat(low - (np.cumsum(count) - count), count)
        met.append(np.stack([np.searchsorted(first, at, "right") - 1, item[k], at - start[k]], axis=1))
    return np.unique(np.concatenate(met), axis=0)


def _found(column: pa.Array, items: Items) -> list[list[dict]]:
    words, first = _closed(column)
    out: list[list[dict]] = [[] for _ in range(len(first) - 1)]
    places = _places(words, first, items)
    doc, item, at = places.T
    sizes = np.diff(items.first) - 1
    # Places of an item whose surroundings overlap are searched as one.
    new = np.ones(len(places), bool)
    new[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(at) > sizes[item[1:]] + 2 * items.allowed[item[1:]])
    opens = np.flatnonzero(new)
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for a, b in zip(opens.tolist(), [*opens[1:].tolist(), len(places)], strict=False):
        d, i = int(doc[a]), int(item[a])
        wanted, allowed = items.words[items.first[i] : items.first[i + 1] - 1], int(items.allowed[i])
        low = max(int(first[d]), int(at[a]) - allowed)
        part = words[low : min(int(first[d + 1]) - 1, int(at[b - 1]) + len(wanted) + allowed)]
        if np.count_nonzero(~np.isin(wanted, part)) > allowed:
            continue
        edits, end = closest(wanted, part)
        if edits <= allowed:
            here = edits, end + low - int(first[d])
            best[d, i] = min(best.get((d, i), here), here)
    for (d, i), (edits, end) in sorted(best.items()):
        out[d].append({"item_id": items.ids[i], "end_word": end, "edits": edits})
    return out


def contained_items(text: Column, blocks: list[Items]) -> Column:
    """The items that a text contains, as ``array<struct<item_id, end_word, edits>>``.

    An item counts if some part of the text is within the share of edits that
    the blocks were made for; ``edits`` is the smallest number and ``end_word``
    is where the closest part ends.  Words are runs of digits, ASCII letters and
    non-ASCII characters, with A-Z in lower case.  Items of fewer than
    LEAST_WORDS words must be there word for word; null items and those without
    words are not looked for.  Null and empty texts contain none.
    """
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("end_word", pa.int64()), ("edits", pa.int32())]))

    def search(items: Items) -> Column:
        def find(column: pa.Array) -> pa.Array:
            pieces = texts.chunks(iter([pa.RecordBatch.from_arrays([column], ["text"])]))
            return pa.array([f for p in pieces for f in _found(p.column("text"), items)], kind)

        find.__annotations__ = {"column": pa.Array, "return": pa.Array}
        return F.arrow_udf(find, "array<struct<item_id:long,end_word:long,edits:int>>")(text)

    none = F.array().cast("array<struct<item_id:long,end_word:long,edits:int>>")
    return F.concat(none, *map(search, blocks)) if blocks else none


def without_contained_items(docs: DataFrame, items: DataFrame, most_edits: float = MOST_EDITS) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text contains no benchmark item.

    Each row is judged by its text alone, so repeated rows stay or go together.
    Null and empty texts contain no item and stay, as all rows do if there are no items.
    """
    return docs.where(F.size(contained_items(docs["text"], item_blocks(items, most_edits))) == 0)
