"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectscope.sinks.tables import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Every step replaces links by links to the smallest neighbour: first for
    each node's larger neighbours, then for its smaller ones (Kiveris et al.,
    2014), until each component is a star around its smallest node.  A node
    with very many links is only ever reduced to a minimum and joined back, so
    no task gathers its neighbours.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        joined = links.join(lowest, "a")
        links = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            joined.select("a", F.col("low").alias("b"))
        ).where("a <> b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
