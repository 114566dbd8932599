"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Tasks get Arrow batches of texts.  The UTF-8 bytes of a batch are one array,
so finding words, hashing them and hashing word sequences are array operations
with no loop over words.  A hash of bytes ``b`` is the sum of
``value[b[j]] * BASE**j`` modulo 2**64; differences of running sums give the
hash of any substring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SLICE = 1 << 19  # bytes hashed at a time, which bounds the memory for long texts
CHUNK_BYTES = 1 << 21  # text bytes that one step handles, unless a single text is longer

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
NOT_WHITE = ~WHITE
# Digits, ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_values = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
EXACT = _values.copy()
FOLDED = _values.copy()  # A-Z count as a-z
FOLDED[65:91] = FOLDED[97:123]


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, np.uint64)
    done = 1
    while done < count:
        step = np.uint64(pow(base, done, 1 << 64))
        out[done : 2 * done] = out[: min(done, count - done)] * step
        done *= 2
    return out


POWERS = _powers(BASE, SLICE)
INVERSES = _powers(INVERSE, SLICE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shifted(sums: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of substrings that start at ``at``, as if they started at 0."""
    far = _powers(pow(INVERSE, SLICE, 1 << 64), int(at.max(initial=0)) // SLICE + 1)
    return sums * INVERSES[at % SLICE] * far[at // SLICE]


def substring_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = EXACT) -> np.ndarray:
    """A hash for each ``data[start:end]``."""
    at = np.concatenate([starts, ends])
    if np.all(starts[1:] >= ends[:-1]):
        order = np.arange(len(at)).reshape(2, -1).T.ravel()  # one after the other, as words are
    else:
        order = np.argsort(at, kind="stable")
    ranked = at[order]
    found = np.zeros(len(at), np.uint64)
    carry, scale = np.uint64(0), 1
    for low in range(0, len(data), SLICE):
        piece = values[data[low : low + SLICE]]
        sums = np.cumsum(piece * POWERS[: len(piece)], dtype=np.uint64) * np.uint64(scale) + carry
        a, b = np.searchsorted(ranked, [low + 1, low + len(piece) + 1])
        found[order[a:b]] = sums[ranked[a:b] - low - 1]
        carry, scale = sums[-1], scale * pow(BASE, SLICE, 1 << 64) % (1 << 64)
    return mix(shifted(found[len(starts) :] - found[: len(starts)], starts) + (ends - starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and, for each text, where it starts; the last entry is the end. A null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows in pieces of about CHUNK_BYTES of text; a longer text is a piece of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(total, total[low] + CHUNK_BYTES, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of word bytes, none across texts, and each text's first word's index."""
    held = inside[data]
    opens, closes = held.copy(), held.copy()
    opens[1:] &= ~held[:-1]
    closes[:-1] &= ~held[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = held[inner]
    closes[inner - 1] = held[inner - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def words(texts: pa.Array, inside: np.ndarray = NOT_WHITE) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words with A-Z in lower case, and each text's first word's index; the last entry is the end."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, inside)
    return substring_hashes(data, starts, ends, FOLDED), first


def words_and_stems(texts: pa.Array, inside: np.ndarray, stems: tuple[int, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """As :func:`words`, once for whole words and once for their first bytes, for each length in ``stems``.

    A word no longer than a stem is its own stem.
    """
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, inside)
    cuts = [ends, *(np.minimum(ends, starts + n) for n in stems)]
    return [substring_hashes(data, starts, cut, FOLDED) for cut in cuts], first


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each ``size`` words in a row within a text, and each text's first shingle's index.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(len(hashes))  # words from here to the text's end
    out = mix(hashes)
    for j in range(1, size):
        more = np.flatnonzero(left > j)
        out[more] = mix(out[more] * np.uint64(BASE) + hashes[more + j])
    keep = left >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    keep[first[short]] = True
    total = np.concatenate([[0], np.cumsum(keep)])
    return out[keep], total[first]


def sequences(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` neighbours of ``hashes``, whatever texts they belong to, put together from halves."""
    count = max(len(hashes) - size + 1, 0)
    out, done, run, width = np.zeros(count, np.uint64), 0, hashes, 1
    while True:
        if size & width:
            out = mix(out * np.uint64(BASE) + run[done : done + count])
            done += width
        if 2 * width > size or not count:
            return out
        run = mix(run[:-width] * np.uint64(BASE) + run[width:])
        width *= 2


def plain_names(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but the ``used`` ones named by their place, so that none clashes with a working column."""
    return docs.toDF(*(c if c in used else f"column{i}" for i, c in enumerate(docs.columns)))
