"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction, and a vector passes it if it lies in the cap around
that direction.  Vectors at a small angle share many caps.  Directions are
products of two random codes, one for each half of the dimensions (Becker et
al., 2016): millions of directions, of which a vector finds all those that it
passes from its products with a few thousand half directions.  Several random
rotations even out how many that are.  Vectors that share a filter are compared
in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectscope.llm.components import connected_components
from defectscope.sinks.tables import ensure_checkpoint_dir

ROTATIONS, CODES = 6, 1024
HEIGHT = 4.0  # of a cap, in standard deviations of a random direction's product with a vector
MOST_HEIGHT = 0.6  # in few dimensions


@cache
def _directions(size: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each rotation: its matrix and the codes of the first and the second half of the dimensions."""
    draw = np.random.default_rng(size)
    out = []
    for _ in range(ROTATIONS):
        rotation = np.linalg.qr(draw.standard_normal((size, size)))[0]
        codes = [draw.standard_normal((CODES, n)) for n in (size - size // 2, size // 2)]
        out.append((rotation, *(c / np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-9) / np.sqrt(2) for c in codes)))
    return out


def passed_filters(vectors: np.ndarray) -> list[np.ndarray]:
    """For each unit vector, the numbers of all filters it passes."""
    size = vectors.shape[1]
    least = min(HEIGHT / np.sqrt(size), MOST_HEIGHT)
    out: list[list[np.ndarray]] = [[] for _ in vectors]
    for turn, (rotation, first, second) in enumerate(_directions(size)):
        turned = vectors @ rotation
        cut = size - size // 2
        for found, a, b in zip(out, turned[:, :cut] @ first.T, turned[:, cut:] @ second.T, strict=True):
            in_a, in_b = np.flatnonzero(a >= least - b.max()), np.flatnonzero(b >= least - a.max())
            i, j = np.nonzero(a[in_a][:, None] + b[in_b] >= least)
            found.append((turn * CODES + in_a[i]) * CODES + in_b[j])
    return [np.concatenate(found) for found in out]


def _filtered(kinds: DataFrame) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                piece = batch.slice(low, 256)
                vectors, nodes = piece.column("embedding"), piece.column("node").to_numpy()
                sizes = np.diff(vectors.offsets.to_numpy())
                for size in np.unique(sizes):
                    rows = np.flatnonzero(sizes == size)
                    x = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)
                    x = x / np.abs(x).max(axis=1, keepdims=True)
                    found = passed_filters(x / np.linalg.norm(x, axis=1, keepdims=True))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(nodes[rows], [len(f) for f in found])), pa.array(np.concatenate(found)),
                         pa.array(np.full(sum(map(len, found)), size, np.int32))], ["node", "filter", "size"])

    return kinds.select("node", "embedding").mapInArrow(decode, "node long, filter long, size int")


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two arrays of doubles."""
    product = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)
    return product(a, b) / (F.sqrt(product(a, a)) * F.sqrt(product(b, b)))


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``): ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked when their cosine is at least ``least``; a few links may
    be missed, none is wrong.  ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest vec_id reachable, and ``kept``
    marks the vector that bears it.

    Equal vectors are linked and compared with others only once.  Null, empty
    and zero vectors, those with null or non-finite components, and rows without
    vec_id have no links; the last have a null component and are kept.  Vectors
    of different lengths aren't linked.  Other columns are ignored.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    kinds = given.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("n")).checkpoint()
    filtered = _filtered(kinds).checkpoint()
    other = filtered.select(F.col("node").alias("b"), "filter", "size")
    pairs = filtered.withColumnRenamed("node", "a").join(other, ["filter", "size"]).where("a < b").select("a", "b").distinct()
    side = lambda name: kinds.select(F.col("node").alias(name), F.col("embedding").alias(f"of_{name}"), F.col("n").alias(f"n_{name}"))
    links = pairs.join(side("a"), "a").join(side("b"), "b").where(cosine(F.col("of_a"), F.col("of_b")) >= least).select(
        "a", "b", "n_a", "n_b").checkpoint()
    counts = links.select(F.col("a").alias("node"), F.col("n_b").alias("m")).unionByName(
        links.select(F.col("b").alias("node"), F.col("n_a").alias("m"))).groupBy("node").agg(F.sum("m").alias("others"))
    known = kinds.join(counts, "node", "left").join(connected_components(links.select("a", "b")), "node", "left").select(
        F.col("embedding").alias("kind"), (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("found"))
    return given.join(known, usable & (F.col("embedding") == F.col("kind")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("found", "vec_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
