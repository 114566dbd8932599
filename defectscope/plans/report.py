"""The forecast run as a batch job that writes its result tables.

Load the closed-project extract, guard against empty input, fit the pooled
series, and write these tables under fixed names, which all replace their
previous versions together:

* ``fit``: one row with the loaded count, the fit, its diagnostics and the
  printed summary (sigma to two decimals, truncated total);
* ``series``: the dense monthly series with the fitted counts;
* ``forecast``: the fitted curve on the 100-point grid;
* ``chart``: observed bars and predicted line together.

An empty extract ends with status ``no_data`` instead of an error; only an ok
fit gets forecast rows and predicted chart rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectscope.functions.dates import month_index
from defectscope.operators import forecast as fc
from defectscope.operators import star as star_ops
from defectscope.operators import timeline as tl
from defectscope.operators.fit import DEFAULT_BOUNDS, FitBounds, fit_packed
from defectscope.plans import sql
from defectscope.plans.portfolio import summary_columns
from defectscope.plans.star import Star, events, packed_from_events
from defectscope.sinks.tables import ensure_checkpoint_dir, job_folder, new_version, write_table

REPORT_COLUMNS = (
    "n_loaded",
    "sigma",
    "k",
    "sse",
    "max_month",
    "observed_total",
    "fit_status",
    "sigma_text",
    "total_defects",
)


def report_job(events_df: DataFrame, out_dir: str, bounds: FitBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Write ``fit``, ``series``, ``forecast`` and ``chart`` under ``out_dir``; return the fit row.

    ``events_df`` holds weighted closed-project events (null names allowed;
    they count as loaded and are left out of the series).  The fitted series
    is written first as ``fitted_series``, and every other table is derived
    from that one-row table instead of recomputing the job.  The loaded count
    and the series both come from one count per name and month, dated by its first day with a defect.
    """
    ensure_checkpoint_dir(events_df.sparkSession)
    months = events_df.groupBy("project_name", month_index("defect_date").alias("month")).agg(
        F.min("defect_date").alias("defect_date"), F.sum("n").alias("n")).checkpoint()
    n_loaded = star_ops.event_counts(months).first()["n_loaded"]
    fitted = fit_packed(packed_from_events(months), (), bounds, keep=["ys"])
    with new_version(events_df.sparkSession, out_dir) as folder:
        staged = write_table(fitted.withColumn("n_loaded", F.lit(n_loaded).cast("long")), folder, "fitted_series")
        summary = summary_columns(staged, ("n_loaded", "sigma", "k", "sse", "max_month", "observed_total"))
        result = write_table(summary.select(*REPORT_COLUMNS), folder, "fit")
        write_table(fc.forecast_rows(staged), folder, "series")
        curve = write_table(fc.forecast_curve(staged), folder, "forecast")
        write_table(fc.chart_rows(tl.dense_series(staged), curve), folder, "chart")
    return result


def defect_forecast_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           bounds: FitBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Run the report job on the star tables in ``tables_dir``."""
    out = out_dir or job_folder(spark, "defect_forecast_report")
    return report_job(events(Star.load(spark, tables_dir)), out, bounds)


# ---------------------------------------------------------------- results stated in SQL

_H = "((CAST(round(f.sigma * 10000) AS BIGINT) + 50) // 100)"
DEFECT_FORECAST_REPORT_SQL = sql.with_ctes(
    sql.events_cte(),
    sql.series_ctes(),
    sql.fit_ctes(),
    select=f"""SELECT (SELECT CAST(count(*) AS BIGINT) FROM ev) AS n_loaded, f.sigma, f.k, f.sse, f.max_month, f.observed_total,
       f.fit_status,
       CASE WHEN f.fit_status = 'ok' THEN printf('%d.%02d', {_H} // 100, {_H} % 100) END AS sigma_text,
       CASE WHEN f.fit_status = 'ok' THEN CAST(floor(f.k) AS BIGINT) END AS total_defects
FROM fit f""",
)
