"""Lifetime defects of projects from their first six months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from defectscope.operators import timeline as tl
from defectscope.plans.history import open_events
from defectscope.plans.star import Star, events
from defectscope.sinks.tables import ensure_checkpoint_dir

EARLY_MONTHS = 6
LATER_SHARES = (0.2, 0.4, 0.6, 0.75)  # of the early defects that fall in the second half of the early months
MOST_DOUBLINGS = 6


def early_counts(star: Star) -> DataFrame:
    """``(project_name, is_closed, first_six, later, total)``; ``later`` counts months 4 to 6."""
    months = tl.timeline(events(star)).withColumn("is_closed", F.lit(True)).unionByName(
        tl.timeline(open_events(star)).withColumn("is_closed", F.lit(False)))
    counted = lambda months: F.sum(F.when(months, F.col("n")).otherwise(0))
    return months.groupBy("project_name", "is_closed").agg(
        counted(F.col("rel_month") <= EARLY_MONTHS).alias("first_six"),
        counted(F.col("rel_month").between(EARLY_MONTHS // 2 + 1, EARLY_MONTHS)).alias("later"), F.sum("n").alias("total"))


def _kind() -> Column:
    """A number for projects of similar early size and growth."""
    size = F.least(F.floor(F.log2("first_six")), F.lit(MOST_DOUBLINGS)).cast("int")
    growth = sum((F.col("later") >= share * F.col("first_six")).cast("int") for share in LATER_SHARES)
    return size * (len(LATER_SHARES) + 1) + growth


def early_totals(star: Star) -> DataFrame:
    """``(project_name, is_closed, first_six, total, predicted)`` of open names and of closed ones that are held out.

    A project is expected to grow beyond its first six months by the median
    factor of closed projects that began alike: as many defects, to a factor of
    two, and as large a share of them in months 4 to 6.  Where none did, the
    median of all counts.  Closed names whose MD5 begins with 0 to 3 are held
    out, so predictions for them can be judged.  ``predicted`` is null if there
    is no closed name to learn from.
    """
    ensure_checkpoint_dir(star.defects.sparkSession)
    held_out = F.col("is_closed") & (F.md5(F.col("project_name").cast("binary")) < "4")
    names = early_counts(star).withColumn("held_out", held_out).withColumn("kind", _kind()).checkpoint()
    learned = names.where("is_closed and not held_out").rollup("kind").agg(F.median(F.col("total") / F.col("first_six")))
    factors = dict(map(tuple, learned.collect()))  # one for each kind, 35 at most, and one for all
    factor = F.lit(factors.pop(None, None)).cast("double")
    if factors:
        factor = F.coalesce(F.try_element_at(F.create_map(*(F.lit(x) for kind in factors.items() for x in kind)), F.col("kind")), factor)
    return names.where("held_out or not is_closed").select(
        "project_name", "is_closed", "first_six", "total", (F.col("first_six") * factor).alias("predicted"))


def early_total_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime defects of open projects, and of held-out closed ones, by their first six months."""
    return early_totals(Star.load(spark, tables_dir))
