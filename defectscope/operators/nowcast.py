"""Estimating counts that are still incomplete because reports arrive late.

The chain-ladder method of claims reserving: counts by report month and
loading delay form a triangle, because recent months have had less time.
Older months show by which factor a count grows from one delay to the next;
a recent month's count so far is multiplied by all factors still ahead of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nowcast(cells: DataFrame, as_of: int | None = None) -> DataFrame:
    """``(month, loaded, expected, final_count)`` for every month before ``as_of`` with rows.

    ``cells`` has one row per ``month`` and ``load_month`` with the number ``n``
    of rows reported in one and loaded in the other, both as running month
    numbers, so it is bounded by the calendar however many reports there are.
    ``as_of`` is such a number too, by default that after the last month.

    ``loaded`` counts what had arrived when ``as_of`` began, ``final_count`` what
    ever did, and ``expected`` is never below ``loaded``.  Rows loaded before
    their month count as loaded in it.
    """
    everything = Window.partitionBy()
    now = F.max("month").over(everything) + 1 if as_of is None else F.lit(as_of)
    known = cells.select(
        "month", "n", (now - 1 - F.col("month")).alias("age"), F.greatest(F.col("load_month") - F.col("month"), F.lit(0)).alias("delay"),
        F.when(F.col("load_month") < now, F.col("n")).otherwise(0).alias("before"),
    ).where("age >= 0")
    months = known.groupBy("month", "age").agg(F.sum("before").alias("loaded"), F.sum("n").alias("final_count"))

    # Only months older than a delay show how counts grow from it to the next.
    steps = known.where("age > 0").withColumn("d", F.explode(F.sequence(F.lit(0), F.col("age") - 1)))

    def within(delay):
        return F.sum(F.when(F.col("delay") <= delay, F.col("before")).otherwise(0))

    growth = steps.groupBy("d").agg(within(F.col("d") + 1).alias("later"), within(F.col("d")).alias("earlier"))
    ahead = Window.orderBy(F.col("d").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factor = F.when(F.col("earlier") > 0, F.col("later") / F.col("earlier")).otherwise(1.0)
    growth = growth.withColumn("factor", factor).select(F.col("d").alias("age"), F.product("factor").over(ahead).alias("growth"))
    return months.join(growth, "age", "left").select(
        "month", "loaded", (F.col("loaded") * F.coalesce("growth", F.lit(1.0))).alias("expected"), "final_count")
