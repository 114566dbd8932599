"""The pooled forecast kept current as defect rows are loaded in batches.

Rows are taken in ``loaded_at`` order, ``batch_months`` calendar months of
load time per batch, straight from the defects table (the ``loaded_at``
range filter reaches the Parquet scan).  Each batch is reduced to counts per
(project name, calendar month) and written as its own partition of
``state``; then a row with the batch number and its range of load times is
written to ``progress``.  Only batches recorded in ``progress`` count, so a
stop between the two writes just repeats that batch, which overwrites its own
partition.

More rows may still arrive in the newest batch's load period, so every call
first reads that period again.  Every call ends by rewriting the series and fit
tables from the sum of all committed batches, also when nothing was loaded, so
a stop before that is made good by the next call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from defectscope.functions.dates import moment, month_index
from defectscope.operators import star as star_ops
from defectscope.operators.fit import DEFAULT_BOUNDS, FitBounds
from defectscope.streaming.defects import refresh_tables

COUNTS = "project_name string, abs_month int, n long, first_date date"


def _committed(spark: SparkSession, out_dir: str) -> tuple[int, dt.datetime | None, dt.datetime | None]:
    """The last committed batch: its number and the load times it covers, from (null: any) and until."""
    try:
        progress = spark.read.parquet(f"{out_dir}/progress")
    except AnalysisException:
        return 0, None, None
    row = progress.agg(F.max(F.struct("seq", "low", "high")).alias("m")).first()["m"]
    return (0, None, None) if row is None else (row["seq"], row["low"], row["high"])


def _batch_ends(defects: DataFrame, after: dt.datetime | None, batch_months: int) -> list[dt.datetime]:
    """Exclusive upper bounds of the remaining batches (one per ``batch_months`` of load time)."""
    rows = defects if after is None else defects.where(F.col("loaded_at") >= moment(after))
    # Month index m = year * 12 + month; a batch covers batch_months consecutive indexes.
    bucket = F.floor((month_index("loaded_at") - 1) / batch_months)
    end_index = (bucket * batch_months + batch_months + 1).cast("int")
    ends = rows.select(end_index.alias("end_index")).distinct().collect()
    out = []
    for x in sorted(r["end_index"] for r in ends):
        out.append(dt.datetime((x - 1) // 12, (x - 1) % 12 + 1, 1))
    return out


def load_batch_counts(defects: DataFrame, projects: DataFrame, calendar: DataFrame,
                      low: dt.datetime | None, high: dt.datetime) -> DataFrame:
    """Counts per (name, calendar month) of the defects loaded in ``[low, high)``."""
    rows = defects.where(F.col("loaded_at") < moment(high))
    if low is not None:
        rows = rows.where(F.col("loaded_at") >= moment(low))
    ev = star_ops.closed_events(rows, projects, calendar)
    return (
        ev.where(F.col("project_name").isNotNull())
        .groupBy("project_name", month_index("defect_date").alias("abs_month"))
        .agg(F.sum("n").cast("long").alias("n"), F.min("defect_date").alias("first_date"))
    )


def run_incremental(spark: SparkSession, defects: DataFrame, projects: DataFrame, calendar: DataFrame,
                    out_dir: str, batch_months: int = 12, max_batches: int | None = None,
                    bounds: FitBounds = DEFAULT_BOUNDS) -> int:
    """Load the remaining batches; returns how many new ones were loaded in this call.

    ``max_batches`` stops early (as a scheduler or a failure would); calling
    again resumes after the last committed batch, which is read again.
    """

    def load(seq: int, low: dt.datetime | None, high: dt.datetime) -> None:
        delta = load_batch_counts(defects, projects, calendar, low, high)
        delta.write.mode("overwrite").parquet(f"{out_dir}/state/seq={seq:06d}")
        spark.createDataFrame([(low, high)], "low timestamp_ntz, high timestamp_ntz").write.mode("overwrite").parquet(
            f"{out_dir}/progress/seq={seq:06d}"
        )

    seq, low, high = _committed(spark, out_dir)
    if high is not None:
        load(seq, low, high)
    ends = _batch_ends(defects, high, batch_months)[:max_batches]
    for end in ends:
        seq += 1
        load(seq, high, end)
        high = end
    if seq:
        state = spark.read.parquet(f"{out_dir}/state").where(F.col("seq") <= seq)
    else:
        state = spark.createDataFrame([], COUNTS)
    counts = state.groupBy("project_name", "abs_month").agg(F.sum("n").alias("n"), F.min("first_date").alias("first_date"))
    refresh_tables(counts, out_dir, bounds=bounds)
    return len(ends)
