"""Project timelines: starts, relative months and gap-free monthly series.

A project (by default a project *name*, so keys sharing a name share a start)
starts at its first defect, and each defect is numbered by calendar months
from that start, month 1 being the start month.

Work on defect rows ends in :func:`name_month_counts`: one partially
aggregated row per (segment, name, calendar month).  Everything after it -
starts, relative months, the series - runs on that compact table, so a
project with millions of defects costs no more than its number of months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectscope.functions.dates import month_index


def name_month_counts(events: DataFrame, by: Sequence[str] = (), name: str = "project_name") -> DataFrame:
    """``(*by, name, abs_month, n, first_date)`` from weighted events.

    Null names are dropped here: grouping would otherwise keep them as a
    project of their own.
    """
    return (
        events.where(F.col(name).isNotNull())
        .groupBy(*by, name, month_index("defect_date").alias("abs_month"))
        .agg(F.sum("n").cast("long").alias("n"), F.min("defect_date").alias("first_date"))
    )


def with_starts(counts: DataFrame, by: Sequence[str] = (), name: str = "project_name") -> DataFrame:
    """Adds ``start_date``, ``start_month`` and the 1-based ``rel_month``.

    The window sees at most one row per project and calendar month, so its
    partitions are bounded by the calendar span, not by defect volume.
    """
    w = Window.partitionBy(*by, name)
    return (
        counts.withColumn("start_month", F.min("abs_month").over(w))
        .withColumn("start_date", F.min("first_date").over(w))
        .withColumn("rel_month", (F.col("abs_month") - F.col("start_month") + 1).cast("int"))
    )


def project_starts(counts: DataFrame, by: Sequence[str] = (), name: str = "project_name") -> DataFrame:
    """One row per project: ``start_date`` and ``n_events`` (repeats included)."""
    return counts.groupBy(*by, name).agg(
        F.min("first_date").alias("start_date"), F.sum("n").cast("long").alias("n_events")
    )


def monthly_histogram(timeline: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sparse counts ``(*by, rel_month, observed)``; only months with defects."""
    return timeline.groupBy(*by, "rel_month").agg(F.sum("n").cast("long").alias("observed"))


def pack_series(histogram: DataFrame, by: Sequence[str] = (), t: str = "rel_month",
                y: str = "observed") -> DataFrame:
    """One row per series: ``(*by, max_month, observed_total, ys)``.

    ``ys`` is the dense series: element ``j`` is the count of month ``j + 1``,
    with 0 in empty months, up to the series' last month.  The histogram has
    at most one row per month, so a packed row is bounded by the calendar
    span.  With no ``by`` columns there is always exactly one row, whose
    ``max_month`` is null when there is no data.
    """
    packed = histogram.groupBy(*by).agg(
        F.max(t).cast("int").alias("max_month"),
        F.sum(y).cast("long").alias("observed_total"),
        F.map_from_entries(F.collect_list(F.struct(F.col(t).cast("int"), F.col(y).cast("long")))).alias("_h"),
    )
    dense = F.transform(
        F.sequence(F.lit(1), F.col("max_month")),
        lambda m: F.coalesce(F.element_at(F.col("_h"), m), F.lit(0).cast("long")),
    )
    return packed.withColumn("ys", F.when(F.col("max_month") >= 1, dense)).drop("_h")


def dense_series(packed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, rel_month, observed)`` for every month 1..max_month of each series."""
    return packed.select(
        *by, F.posexplode("ys").alias("_pos", "observed")
    ).select(*by, (F.col("_pos") + 1).cast("int").alias("rel_month"), "observed")


def month_spine(max_months: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, rel_month)`` for 1..max_month; no rows when max_month is null."""
    return max_months.select(
        *by, F.explode(F.sequence(F.lit(1), F.col("max_month"))).alias("rel_month")
    ).select(*by, F.col("rel_month").cast("int"))


def attribute_histogram(events: DataFrame, attributes: Sequence[str], name: str = "project_name") -> DataFrame:
    """``(*attributes, rel_month, observed)`` for attributes of the defects themselves.

    Unlike a segment, such an attribute varies within a project, whose months
    count from its first defect whatever the attribute.
    """
    timeline = with_starts(name_month_counts(events, attributes, name), (), name)
    return monthly_histogram(timeline, attributes)


def timeline(events: DataFrame, by: Sequence[str] = (), name: str = "project_name") -> DataFrame:
    """Name-month counts with starts and relative months."""
    return with_starts(name_month_counts(events, by, name), by, name)
