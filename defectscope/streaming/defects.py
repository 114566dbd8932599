"""Forecast tables kept current while defect rows stream in.

The stream is joined to the static closed projects and calendar and reduced
to counts per (segment, project name, calendar month) by a stateful streaming
aggregation.  That state is small - bounded by names times months - and is
all a late, back-dated row needs: when it moves its project's start, the
next refresh renumbers every month of that project from the updated counts.

After each micro-batch the complete counts are turned into starts, dense
series and fits, and new versions of the tables ``starts``, ``series`` and ``fit``
replace the current ones (see :mod:`defectscope.sinks.tables`).  Empty ones are
there before the first row arrives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectscope.functions.dates import month_index
from defectscope.operators import forecast as fc
from defectscope.operators import star as star_ops
from defectscope.operators import timeline as tl
from defectscope.operators.fit import DEFAULT_BOUNDS, FIT_COLUMNS, FitBounds, fit_packed
from defectscope.sinks.tables import has_version, new_version, write_table


def streaming_counts(defect_stream: DataFrame, projects: DataFrame, calendar: DataFrame,
                     by: Sequence[str] = (), name: str = "project_name") -> DataFrame:
    """Streaming ``(*by, name, abs_month, n, first_date)`` from a stream of defect rows."""
    cols = list(dict.fromkeys(["project_key", *by, name]))
    proj = star_ops.closed_projects(projects).select(*cols)
    cal = calendar.select("date_key", F.col("day_date").alias("defect_date"))
    joined = (
        defect_stream.select("project_key", "date_key")
        .join(F.broadcast(cal), "date_key")
        .join(proj, "project_key")
        .where(F.col(name).isNotNull())
    )
    return joined.groupBy(*by, name, month_index("defect_date").alias("abs_month")).agg(
        F.count(F.lit(1)).alias("n"), F.min("defect_date").alias("first_date")
    )


def refresh_tables(counts: DataFrame, out_dir: str, by: Sequence[str] = (), name: str = "project_name",
                   bounds: FitBounds = DEFAULT_BOUNDS, tables: Sequence[str] = ("starts", "series", "fit")) -> None:
    """Write new versions of the chosen tables from complete month counts.

    ``starts`` holds each project's first defect date and event count;
    ``series`` the dense monthly series, with fitted values when ``fit`` is
    also chosen; ``fit`` one row per series.
    """
    with new_version(counts.sparkSession, out_dir) as folder:
        if "starts" in tables:
            write_table(tl.project_starts(counts, by, name), folder, "starts")
        if "series" not in tables and "fit" not in tables:
            return
        timeline = tl.with_starts(counts, [c for c in by if c != name], name)
        packed = tl.pack_series(tl.monthly_histogram(timeline, by), by)
        if "fit" not in tables:
            write_table(tl.dense_series(packed, by), folder, "series")
            return
        fitted = write_table(fit_packed(packed, by, bounds, keep=["ys"]), folder, "fitted_series")
        write_table(fitted.select(*by, *FIT_COLUMNS), folder, "fit")
        if "series" in tables:
            write_table(fc.forecast_rows(fitted, by), folder, "series")


def run_forecast_stream(defect_stream: DataFrame, projects: DataFrame, calendar: DataFrame, out_dir: str,
                        checkpoint_dir: str, by: Sequence[str] = (), bounds: FitBounds = DEFAULT_BOUNDS,
                        available_now: bool = True, tables: Sequence[str] = ("starts", "series", "fit")):
    """Start the stream; with ``available_now`` it consumes what is there and stops.

    Returns the streaming query (already finished when ``available_now``).
    """
    counts = streaming_counts(defect_stream, projects, calendar, by)
    spark = defect_stream.sparkSession
    if not has_version(spark, out_dir):
        refresh_tables(spark.createDataFrame([], counts.schema), out_dir, by, bounds=bounds, tables=tables)

    def refresh(batch: DataFrame, _batch_id: int) -> None:
        # A stream with state is planned without adaptive execution, in a session of its own.
        # The tables are ordinary jobs on its counts, so they follow the caller's setting.
        conf, adaptive = batch.sparkSession.conf, "spark.sql.adaptive.enabled"
        of_stream = conf.get(adaptive)
        conf.set(adaptive, spark.conf.get(adaptive))
        try:
            refresh_tables(batch, out_dir, by, bounds=bounds, tables=tables)
        finally:
            conf.set(adaptive, of_stream)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(refresh)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
