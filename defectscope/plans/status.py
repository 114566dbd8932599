"""Jobs over the project status change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectscope.operators import forecast as fc
from defectscope.operators.star import DEFAULT_BROADCAST_ROWS, closed_status, sized_broadcast
from defectscope.operators.status import apply_latest_status, closed_as_of, latest_changes, status_intervals, with_status_at
from defectscope.plans import sql
from defectscope.plans.portfolio import _forecast_sql
from defectscope.plans.star import Star, fitted_series
from defectscope.sinks.tables import job_folder, new_version, write_table
from defectscope.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2022, 1, 1)


def current_projects(projects: DataFrame, log: DataFrame) -> DataFrame:
    """The project dimension with each project's latest logged status.

    Log rows whose key is in no project row cannot match and are dropped by
    the join.
    """
    return apply_latest_status(projects, latest_changes(log))


def project_status_current(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the status log into the project dimension; write and return the table.

    The merged table is a pure function of the base dimension and the log,
    so rerunning with the same log writes the same table.
    """
    merged = current_projects(read_table(spark, tables_dir, "projects"), read_table(spark, tables_dir, "project_status_log"))
    with new_version(spark, out_dir or job_folder(spark, "project_status_current")) as folder:
        return write_table(merged, folder, "project_dimension")


def closed_projects_asof(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Projects closed at ``as_of`` according to the status change log."""
    return closed_as_of(read_table(spark, tables_dir, "project_status_log"), as_of)


def defect_forecast_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pooled forecast after the status log is applied to the projects."""
    star = Star.load(spark, tables_dir)
    log = read_table(spark, tables_dir, "project_status_log")
    current = current_projects(star.projects, log).drop("status_changed_at")
    return fc.forecast_rows(fitted_series(star.with_projects(current)))


def after_closure(defects: DataFrame, calendar: DataFrame, log: DataFrame) -> DataFrame:
    """``(project_key, defects, after_closure)``: all of a project's defects, and those reported while it was closed.

    A project is closed on a day if the log says so as the day begins.
    Defects are counted per project and day before they meet the log.
    """
    days, _ = sized_broadcast(calendar.select("date_key", "day_date"), DEFAULT_BROADCAST_ROWS)
    counts = defects.where(F.col("project_key").isNotNull()).select("project_key", "date_key").join(days, "date_key").groupBy(
        "project_key", F.col("day_date").cast("timestamp_ntz").alias("day_begins")).agg(F.count("*").alias("n"))
    closed = F.when(closed_status(), F.col("n")).otherwise(0)
    return with_status_at(counts, log, "day_begins").groupBy("project_key").agg(
        F.sum("n").alias("defects"), F.sum(closed).alias("after_closure"))


def defects_after_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each project's defects were reported while it was already closed."""
    return after_closure(*(read_table(spark, tables_dir, t) for t in ("defects", "calendar_days", "project_status_log")))


def project_status_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every project's statuses as dated intervals; writes and returns the table.

    The table depends on the log alone, so rerunning with the same log writes the same one.
    """
    history = status_intervals(read_table(spark, tables_dir, "project_status_log"))
    with new_version(spark, out_dir or job_folder(spark, "project_status_history")) as folder:
        return write_table(history, folder, "project_status_history")


# ---------------------------------------------------------------- results stated in SQL

PROJECT_STATUS_HISTORY_SQL = """WITH moments AS (
  SELECT project_key, changed_at, arg_max(struct_pack(s := to_status), change_id).s AS status
  FROM project_status_log WHERE project_key IS NOT NULL GROUP BY project_key, changed_at
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS begins
  FROM moments WINDOW w AS (PARTITION BY project_key ORDER BY changed_at)
)
SELECT project_key, status, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY project_key ORDER BY changed_at) AS valid_to
FROM marked WHERE begins"""

DEFECTS_AFTER_CLOSURE_SQL = """SELECT d.project_key, count(*) AS defects,
       count(*) FILTER (WHERE (
         SELECT arg_max(coalesce(l.to_status, ''), (l.changed_at, l.change_id)) FROM project_status_log l
         WHERE l.project_key = d.project_key AND l.changed_at <= c.day_date
       ) IN ('Completado', 'Terminado')) AS after_closure
FROM defects d JOIN calendar_days c ON d.date_key = c.date_key
WHERE d.project_key IS NOT NULL GROUP BY d.project_key"""
PROJECT_STATUS_CURRENT_SQL = sql.with_ctes(
    sql.latest_change_cte(), sql.CURRENT_PROJECTS_CTE, select="SELECT * FROM current_projects"
)
CLOSED_PROJECTS_ASOF_SQL = sql.with_ctes(
    sql.latest_change_cte("TIMESTAMP '2022-01-01 00:00:00'"),
    select="SELECT project_key, to_status AS status, changed_at FROM last WHERE to_status IN ('Completado', 'Terminado')",
)
DEFECT_FORECAST_CURRENT_STATUS_SQL = _forecast_sql(
    sql.latest_change_cte() + ",\n" + sql.CURRENT_PROJECTS_CTE + ",\n" + sql.events_cte(projects="current_projects")
)
