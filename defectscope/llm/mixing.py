"""Mixing the sources of a corpus to target weights.

Every document gets a key from a hash, which puts each source in a random but
repeatable order.  Ranges of that key split a source into slices of some
thousand documents, so that a source with a large part of the corpus is sorted
and summed by many tasks.  Running sums of the slices' words, and of the words
within a slice, place every document in its source's order; the budget is cut
there exactly, after as many whole epochs as fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectscope.llm.text import plain_names
from defectscope.sinks.tables import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
SLICE_ROWS = 4096
MOST_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_EPOCHS) -> DataFrame:
    """Adds each source's ``target`` in words to ``sources`` (one row per ``source`` with its ``words``).

    Sources in code point order, null last, take turns with ``weights`` and
    share the words of all.  No target exceeds ``most`` times the source's
    words; what is above goes to the others by weight.
    """
    # From the source that fills up first: the share of a unit of weight once all before it are full.
    # The highest such share is the one at which no source is above its limit.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1)).withColumn(
        "limit", most * F.col("words"))
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    all_of = Window.partitionBy()
    left = F.sum("words").over(all_of) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(all_of) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        weighed.withColumn("share", left / weight_left)
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.max("share").over(all_of)))
        .select("source", "words", "target")
    )


def with_mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """``docs`` with a struct column ``_mix`` that says how much of each row the mix takes.

    ``size`` counts the row's words, ``source_size`` and ``target`` those of
    its source and of the source's share.  ``taken`` is the number of words
    within the budget, repeated epochs included: the budget ends inside at most
    one row of a source.  ``copies`` rounds that row to a whole one.

    A null or empty text has size 0.  A null source is a source of its own.
    Rows with equal doc_id and text are ordered arbitrarily among themselves,
    which doesn't change the multiset of results.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    keyed = docs.withColumns({
        "_key": key, "_at": F.shiftrightunsigned(key, 11) * F.lit(2.0**-53), "_size": word_count(F.col("text")),
    })
    sizes = keyed.select("source", "_at", "_size").checkpoint()
    sources = source_targets(
        sizes.groupBy("source").agg(F.sum("_size").alias("words"), F.count("*").alias("_rows")), weights
    ).join(
        sizes.groupBy(F.col("source").alias("_of")).agg(F.ceil(F.count("*") / SLICE_ROWS).alias("_slices")),
        F.col("source").eqNullSafe(F.col("_of")),
    ).select("_of", "_slices", F.col("words").alias("_words"), F.col("target").alias("_target")).checkpoint()

    def sliced(rows: DataFrame) -> DataFrame:
        return rows.join(sources, rows["source"].eqNullSafe(F.col("_of"))).withColumn(
            "_slice", F.floor(F.col("_at") * F.col("_slices")))

    earlier = Window.partitionBy("_of").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced(sizes).groupBy("_of", "_slice").agg(F.sum("_size").alias("_sum")).select(
        F.col("_of").alias("_s"), F.col("_slice").alias("_n"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    order = Window.partitionBy("_of", "_slice").orderBy("_at", "_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sliced(keyed).withColumn("_before", F.coalesce(F.sum("_size").over(order), F.lit(0))).join(
        starts, F.col("_of").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_n")))
    size, epochs = F.col("_size"), F.when(F.col("_words") > 0, F.floor(F.col("_target") / F.col("_words"))).otherwise(0)
    room = F.round(F.col("_target") - epochs * F.col("_words")).cast("long") - F.col("_start") - F.col("_before")
    return placed.select(
        *(docs[c] for c in docs.columns),
        F.struct(
            size.alias("size"), F.col("_words").alias("source_size"), F.col("_target").alias("target"),
            (epochs * size + F.greatest(F.lit(0), F.least(size, room))).cast("long").alias("taken"),
            (epochs + F.when((room > 0) & (2 * room >= size), 1).otherwise(0)).cast("int").alias("copies"),
        ).alias("_mix"),
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = 0) -> DataFrame:
    """The mix itself: whole rows of ``docs``, each as often as its source's budget asks, with the same columns.

    Rows with a null or empty text bring no words, so their source's repetitions
    alone decide about them.  Nulls and repeated rows are treated as in :func:`with_mix`.
    """
    mixed = with_mix(plain_names(docs, "doc_id", "text", "source"), weights, seed).where("_mix.copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_mix.copies")))).drop("_mix", "_copy").toDF(*docs.columns)
