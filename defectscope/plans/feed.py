"""Jobs over the tracker's raw export feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectscope.functions.dates import yyyymm
from defectscope.functions.text import common_spelling
from defectscope.operators import feed as feed_ops
from defectscope.operators import forecast as fc
from defectscope.operators.fit import fit_packed
from defectscope.operators.star import DEFAULT_BROADCAST_ROWS, sized_broadcast
from defectscope.plans import sql
from defectscope.plans.portfolio import _forecast_sql
from defectscope.plans.star import Star, packed_from_events
from defectscope.sinks.tables import job_folder, new_version, write_table
from defectscope.sources.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.parse_dates(read_table(spark, tables_dir, "defect_feed"))


def feed_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's report date read strictly as ISO, with invalid text flagged."""
    return _parsed(spark, tables_dir).select("feed_row", "reported_on", "defect_date", "is_valid")


def feed_defect_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the feed into clean events; write the events table and return it."""
    with new_version(spark, out_dir or job_folder(spark, "feed_defect_events")) as folder:
        return write_table(feed_ops.accepted(_parsed(spark, tables_dir)), folder, "feed_events")


def feed_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines rejected at load, with a reason; write the table and return it."""
    with new_version(spark, out_dir or job_folder(spark, "feed_quarantine")) as folder:
        return write_table(feed_ops.rejected(_parsed(spark, tables_dir)), folder, "feed_quarantine")


def feed_defect_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The pooled forecast straight from the feed, rejected lines written aside.

    No status filter and no join: accepted lines are the events, names are
    compared as stored, and a re-delivered line counts again.
    """
    parsed = _parsed(spark, tables_dir)
    with new_version(spark, out_dir or job_folder(spark, "feed_defect_forecast")) as folder:
        write_table(feed_ops.rejected(parsed), folder, "feed_quarantine")
    packed = packed_from_events(feed_ops.feed_events(feed_ops.accepted(parsed)))
    return fc.forecast_rows(fit_packed(packed, keep=["ys"]))


def reconciliation(parsed_feed: DataFrame, star: Star) -> DataFrame:
    """Defects per project name and report month in the feed and in the warehouse, and how many more the feed has.

    A line delivered again, a row loaded again and a repeated project row
    change nothing.  Names match by their common spelling, which is worked out
    for each different name and month of the feed and each project.  A
    warehouse row needs a named project and a day of the calendar.
    """
    line = ("source_file", "line_no", "project_name", "reported_on", "severity", "title")
    good = parsed_feed.where(F.col("is_valid") & F.col("project_name").isNotNull())
    exported = good.select(*line, yyyymm("defect_date").alias("report_month")).distinct().groupBy("project_name", "report_month").agg(
        F.count("*").alias("feed_defects")).withColumn("project_name", common_spelling("project_name"))

    named = star.projects.where(F.col("project_name").isNotNull()).select("project_key", "project_name").distinct()
    names, _ = sized_broadcast(named.withColumn("project_name", common_spelling("project_name")).distinct(), DEFAULT_BROADCAST_ROWS)
    days, _ = sized_broadcast(star.calendar.select("date_key", yyyymm("day_date").alias("report_month")), DEFAULT_BROADCAST_ROWS)
    rows = star.defects.select("defect_id", "project_key", "date_key").join(days, "date_key").select(
        "defect_id", "project_key", "report_month").distinct()
    loaded = rows.groupBy("project_key", "report_month").agg(F.count("*").alias("warehouse_defects")).join(names, "project_key")

    both = exported.unionByName(loaded.drop("project_key"), allowMissingColumns=True)
    sides = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("feed_defects", "warehouse_defects")]
    return both.groupBy("project_name", "report_month").agg(*sides).withColumn(
        "missing", F.col("feed_defects") - F.col("warehouse_defects"))


def feed_warehouse_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and month, defects that the tracker exported against those in the warehouse."""
    return reconciliation(_parsed(spark, tables_dir), Star.load(spark, tables_dir))


# ---------------------------------------------------------------- results stated in SQL

_SPELLING = r"trim(regexp_replace(lower(nfc_normalize(project_name)), '\s+', ' ', 'g'))"
FEED_WAREHOUSE_RECONCILIATION_SQL = sql.with_ctes(
    sql.PARSED_FEED_CTE,
    f"""exported AS (
  SELECT DISTINCT source_file, line_no, project_name AS raw, reported_on, severity, title, {_SPELLING} AS project_name,
         year(defect_date) * 100 + month(defect_date) AS report_month
  FROM parsed WHERE defect_date IS NOT NULL AND project_name IS NOT NULL
)""",
    f"""loaded AS (
  SELECT DISTINCT d.defect_id, {_SPELLING} AS project_name, c.year_num * 100 + c.month_num AS report_month
  FROM defects d JOIN projects p ON d.project_key = p.project_key JOIN calendar_days c ON d.date_key = c.date_key
  WHERE p.project_name IS NOT NULL
)""",
    "f AS (SELECT project_name, report_month, count(*) AS n FROM exported GROUP BY ALL)",
    "w AS (SELECT project_name, report_month, count(*) AS n FROM loaded GROUP BY ALL)",
    select="""SELECT project_name, CAST(report_month AS INTEGER) AS report_month, coalesce(f.n, 0) AS feed_defects,
       coalesce(w.n, 0) AS warehouse_defects, coalesce(f.n, 0) - coalesce(w.n, 0) AS missing
FROM f FULL JOIN w USING (project_name, report_month)""",
)

FEED_DATE_PARSE_SQL = sql.with_ctes(
    sql.PARSED_FEED_CTE,
    select="SELECT feed_row, reported_on, defect_date, defect_date IS NOT NULL AS is_valid FROM parsed",
)
FEED_DEFECT_EVENTS_SQL = sql.with_ctes(
    sql.PARSED_FEED_CTE,
    select="SELECT feed_row, project_name, defect_date, severity, source_file, received_at FROM parsed "
    "WHERE defect_date IS NOT NULL AND project_name IS NOT NULL",
)
FEED_QUARANTINE_SQL = sql.with_ctes(
    sql.PARSED_FEED_CTE,
    select="SELECT feed_row, source_file, line_no, project_name, reported_on, "
    "CASE WHEN defect_date IS NULL THEN 'bad_date' ELSE 'missing_name' END AS reason FROM parsed "
    "WHERE defect_date IS NULL OR project_name IS NULL",
)
FEED_DEFECT_FORECAST_SQL = _forecast_sql(
    sql.PARSED_FEED_CTE
    + ",\nev AS (SELECT project_name, defect_date FROM parsed WHERE defect_date IS NOT NULL AND project_name IS NOT NULL)"
)
