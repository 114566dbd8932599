"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

A document is the set of its word shingles.  One permutation (a hash) places
shingles on a circle; a second one, a fixed table, gives each place a value.
Signature coordinate ``k`` is the smallest value after shifting the table by
``k`` places (Li and Li, C-MinHash, 2021), so all coordinates of a shingle are
one contiguous slice of the table.

Documents with equal sets form one class.  Representatives of classes that
agree in a whole band are compared: each with a few leaders of its bands, the
first being the document that shares bands with the most others.  What is then
linked is merged.  Pairs that are still apart are tried
directly in small bands; in large ones, :func:`differing_alike` first finds
those that differ from the leader in the same shingles, as any further link
must.  All links between different components that share a band are thereby
tried, and each is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectscope.llm import text as texts
from defectscope.llm.components import connected_components
from defectscope.sinks.tables import ensure_checkpoint_dir

PLACES = 1 << 20
BANDS, BAND_ROWS = 40, 6  # misses a pair of similarity 0.8 with probability 6e-6
SMALL_BAND = 32  # documents that are compared pair by pair
LEADER_ROUNDS = 2  # the first with the same leader for all bands, then with a random one for each


@cache
def _circle() -> np.ndarray:
    """The second permutation, repeated at its end so that a slice may run over it."""
    table = np.random.default_rng(11).permutation(PLACES).astype(np.uint32)
    return np.concatenate([table, table[: BANDS * BAND_ROWS]])


def signature(shingles: np.ndarray) -> np.ndarray:
    """All BANDS * BAND_ROWS coordinates of a non-empty set."""
    slices = np.lib.stride_tricks.sliding_window_view(_circle(), BANDS * BAND_ROWS)
    places = (shingles >> np.uint64(44)).astype(np.int64)
    lowest = np.full(BANDS * BAND_ROWS, PLACES, np.uint32)
    for i in range(0, len(places), 4096):
        np.minimum(lowest, slices[places[i : i + 4096]].min(axis=0), out=lowest)
    return lowest


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    rows = signatures.reshape(len(signatures), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2]).copy()
    for j in range(BAND_ROWS):
        keys = texts.mix(keys * np.uint64(texts.BASE) + rows[:, :, j])
    return keys.view(np.int64)


def _sets(column: pa.Array, size: int) -> list[np.ndarray]:
    hashes, first = texts.shingles(*texts.words(column), size)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """For every row its ``doc_id``, ``n_shingles``, ``set_a`` and ``set_b`` (a 128-bit hash of the set) and ``bands``.

    ``bands`` is null for a document without words.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            sets = _sets(batch.column("text"), shingle_words)
            full = [s for s in sets if len(s)]
            keys = band_keys(np.array([signature(s) for s in full])) if full else np.zeros((0, BANDS), np.int64)
            ends = np.cumsum([0] + [BANDS * bool(len(s)) for s in sets]).astype(np.int32)
            bands = pa.ListArray.from_arrays(
                pa.array(ends, mask=np.append([not len(s) for s in sets], False)), pa.array(keys.ravel())
            )
            with np.errstate(over="ignore"):
                a = [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets]
                b = [int(texts.mix(s + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(a, pa.int64()),
                 pa.array(b, pa.int64()), bands],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    )


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and its full set of shingle hashes, ``items``."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            sets = _sets(batch.column("text"), shingle_words)
            ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
            items = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), items], ["node", "items"])

    return docs.select("node", "text").mapInArrow(full, "node long, items array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets have a Jaccard similarity of at least ``percent`` hundredths."""
    shared = F.size(F.array_intersect("items_a", "items_b"))
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("items_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("items").alias("items_b")), "b")
        .where(100 * shared >= percent * (F.size("items_a") + F.size("items_b") - shared))
        .select("a", "b")
    )


def merged(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (``node``, ``component``) after each component joins the one with most links among those it is linked to.

    Nodes of equal labels are connected; those of different ones may be, too.
    """
    met = links.join(labels.toDF("a", "c"), "a").join(labels.toDF("b", "d"), "b")
    ways = [F.struct(F.col(x).alias("component"), F.col(y).alias("other")) for x in "cd" for y in "cd"]
    met = met.select(F.inline(F.array(*ways))).distinct()
    degrees = met.groupBy(F.col("component").alias("other")).count()
    best = met.join(degrees, "other").groupBy("component").agg(F.max_by("other", F.struct("count", "other")).alias("best"))
    return labels.join(best, "component", "left").select("node", F.coalesce("best", "component").alias("component"))


def _could_match(percent: int) -> F.Column:
    """Sets of too different sizes can't be as similar as asked."""
    return 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")


def differing_alike(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of different components of a group that may be as similar as asked.

    ``groups`` has ``leader``, ``node`` and ``component``; ``sets`` holds the
    items of all of them.  Of two similar sets that aren't both similar to the
    leader, let x be one that isn't.  Writing M for the leader's items that a
    set lacks and E for those it adds, the similarity is reached when
    ``(100 + percent) * (|Mx & My| + |Ex & Ey|) >= excess(x) + cost(y)`` with
    ``cost = 100 |M| + percent |E|`` and ``excess = cost - (100 - percent) |leader| > 0``.
    Their differing items are put in one order: first those that can't be
    shared, which are left out, then those that the fewest x have.  From the
    first shared item on, each of the two must still have as many as they need
    to share, so pairs are only made at items that early.
    """
    both = 100 + percent
    items = (
        groups.join(sets, "node").join(sets.select(F.col("node").alias("leader"), F.col("items").alias("led")), "leader")
        .select("leader", "node", "component", F.size("led").alias("n_led"),
                F.array_except("led", "items").alias("lacks"), F.array_except("items", "led").alias("adds"))
        .select("leader", "node", "component", "n_led", (100 * F.size("lacks") + percent * F.size("adds")).alias("cost"),
                F.explode(F.concat(
                    F.transform("lacks", lambda i: F.struct(F.lit(False).alias("added"), i.alias("item"))),
                    F.transform("adds", lambda i: F.struct(F.lit(True).alias("added"), i.alias("item"))))).alias("d"))
        .select("leader", "d.added", "d.item", "node", "component", "cost",
                (F.col("cost") - (100 - percent) * F.col("n_led")).alias("excess"))
        .checkpoint()
    )
    key = ["leader", "added", "item"]
    rest = Window.partitionBy("leader", "node").orderBy("n_far", "added", "item").rowsBetween(0, Window.unboundedFollowing)
    placed = (
        items.join(items.groupBy(key).agg(F.count("*").alias("n"), F.count_if(F.col("excess") > 0).alias("n_far")).where("n > 1 and n_far > 0").drop("n"), key)
        .withColumn("adds", F.sum(F.col("added").cast("int")).over(rest)).withColumn("lacks", F.count("*").over(rest) - F.col("adds"))
    )
    left = F.col("adds") + F.col("lacks")
    # No y costs less than percent for each item shared, which bounds from below how many x must share with any.
    far = placed.where((F.col("excess") > 0) & (100 * left >= F.col("excess"))).select(
        *key, *(F.col(c).alias(f"{c}_x") for c in ("node", "component", "excess", "adds", "lacks")))
    most = F.least("adds", "adds_x") + F.least("lacks", "lacks_x")
    return (
        placed.where(both * left > F.col("cost")).join(far, key)
        .where((F.col("component") != F.col("component_x")) & ((F.col("excess") <= 0) | (F.col("node") < F.col("node_x")))
               & (both * most >= F.col("excess_x") + F.col("cost")))
        .select(F.least("node", "node_x").alias("a"), F.greatest("node", "node_x").alias("b")).distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of
    at least ``percent`` hundredths; ``component_id`` is the smallest doc_id
    reachable over links, and ``kept`` marks the document that bears it.
    Words are runs without ASCII white space, with A-Z in lower case.

    A document without text or words has no shingles and no links.  A row
    without doc_id has none either and a null ``component_id``, and is kept.
    Rows that share a doc_id count as one document.  Other columns are ignored.
    An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketched = sketches(docs, shingle_words).checkpoint()
    classes = (
        sketched.where("doc_id is not null and n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands"))
    )
    banded = classes.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("met")).where("low <> high").select("band", "met")
    shared = banded.join(met, "band")
    # How many documents share a document's bands: in a group of edited copies, the most for the one they are copies of.
    reach = shared.groupBy("node").agg(F.sum("met").alias("reach"))
    members = shared.select("band", "node", "n").join(reach, "node").checkpoint()
    wanted = members.select("node").distinct()
    sets = shingle_sets(
        docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(wanted, "node", "left_semi"), shingle_words
    ).checkpoint()

    labels = members.select("node", F.col("node").alias("component")).distinct()
    links = tried = None
    for turn in range(LEADER_ROUNDS + 1):
        placed = members.join(labels, "node") if turn else members.withColumn("component", F.col("node"))
        if turn < LEADER_ROUNDS:
            order = F.xxhash64("node", "band", F.lit(turn)) if turn else F.struct("reach", "node")
            leaders = placed.groupBy("band").agg(
                F.max_by(F.struct("node", "n", "component"), order).alias("leader"),
                F.min("component").alias("low"), F.max("component").alias("high"),
            ).where("low <> high").select("band", "leader")
            pairs = placed.join(leaders, "band").where("component <> leader.component").select(
                "node", "n", F.col("leader.node").alias("other"), F.col("leader.n").alias("n_b"))
        else:
            bands = placed.groupBy("band").agg(
                F.max(F.struct("reach", "node", "component")).alias("leader"), F.count("*").alias("size"),
                F.min("component").alias("low"), F.max("component").alias("high"),
            ).where("low <> high").select("band", "leader", "size")
            split = placed.join(bands, "band").checkpoint()
            small = split.where(F.col("size") <= SMALL_BAND)
            others = small.select("band", F.col("node").alias("other"), F.col("n").alias("n_b"), F.col("component").alias("component_b"))
            pairs = small.join(others, "band").where("component <> component_b and node < other").select("node", "n", "other", "n_b")
        pairs = pairs.withColumnRenamed("n", "n_a").where(_could_match(percent)).select(
            F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
        if turn == LEADER_ROUNDS:
            # Bands whose leaders are linked hold much the same documents: one leader serves them all.
            large = split.where(F.col("size") > SMALL_BAND)
            common = large.groupBy("leader.component").agg(F.max("leader").alias("common")).select(F.col("component").alias("led"), "common.node")
            groups = large.join(common.withColumnRenamed("node", "common"), F.col("leader.component") == F.col("led")).select(
                F.col("common").alias("leader"), "node", "component").distinct()
            pairs = pairs.unionByName(differing_alike(groups, sets, percent)).distinct()
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = pairs.checkpoint()
        found = confirmed(pairs, sets, percent).checkpoint()
        links = found if links is None else links.unionByName(found)
        tried = pairs if tried is None else tried.unionByName(pairs)
        if turn < LEADER_ROUNDS:
            labels = merged(labels, found).checkpoint()
    labels = connected_components(links)
    # Rows of one doc_id may be of different classes; they are one node.
    own = classes.select("set_a", "set_b", "n_shingles", "node").join(labels, "node", "left")
    own = own.select("set_a", "set_b", "n_shingles", F.coalesce("component", "node").alias("found"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return (
        sketched.drop("bands").join(own, ["set_a", "set_b", "n_shingles"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, whole and with all columns, one of each group of near-duplicate texts.

    Groups are those of :func:`near_duplicates`, but rows that share a doc_id and
    differ in text count as separate documents.  The row with the smallest doc_id
    stays, then by a hash of the text.  Rows without doc_id all stay.
    """
    plain = texts.plain_names(docs, "doc_id", "text")
    named = plain.where("doc_id is not null").withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(named.select(F.col("_row").alias("doc_id"), "text"), shingle_words, percent).select(
        F.col("doc_id").alias("_row"), F.col("component_id").alias("group")).distinct()
    kept = groups.join(named.select("_row", "doc_id").distinct(), "_row").groupBy("group").agg(
        F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row")
    copies = F.row_number().over(Window.partitionBy("_row").orderBy("doc_id"))
    return named.join(kept, "_row", "left_semi").withColumn("_turn", copies).where("_turn = 1").select(*plain.columns).unionByName(
        plain.where("doc_id is null")).toDF(*docs.columns)
