"""Data quality of the star schema: what the closed-project extract loses.

Both jobs look up each defect's project and day once, against one row per
project key and the calendar's keys, so a repeated dimension row can be
reported without multiplying the defect it matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectscope.operators.star import DEFAULT_BROADCAST_ROWS, closed_status, sized_broadcast
from defectscope.plans.star import Star
from defectscope.sinks.tables import job_folder, new_version, write_table

# Reasons a defect row yields no named closed event, in the order they are checked.
QUARANTINE_REASONS = (
    "null_project_key",
    "unknown_project_key",
    "null_date_key",
    "unknown_date_key",
    "not_closed",
    "null_project_name",
)

# Reasons counted by the integrity report, in report order.
INTEGRITY_REASONS = (
    "null_project_key",
    "unknown_project_key",
    "repeated_project_key",
    "null_date_key",
    "unknown_date_key",
    "not_closed",
    "null_project_name",
    "repeated_defect_row",
)


def _lookups(star: Star, broadcast_rows: int) -> tuple[DataFrame, DataFrame]:
    """One row per project key (with its number of rows) and the calendar keys."""
    keys = star.projects.where(F.col("project_key").isNotNull()).groupBy("project_key").agg(
        F.count(F.lit(1)).alias("_p_rows"),
        F.first("status").alias("_status"),
        F.first("project_name").alias("_name"),
    )
    days = star.calendar.select("date_key").distinct().withColumn("_day", F.lit(True))
    keys, _ = sized_broadcast(keys, broadcast_rows)
    days, _ = sized_broadcast(days, broadcast_rows)
    return keys, days


def flagged_defects(star: Star, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every defect row with its project and day lookups (left joins)."""
    keys, days = _lookups(star, broadcast_rows)
    return star.defects.join(keys, "project_key", "left").join(days, "date_key", "left")


def quarantine(star: Star, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Defect rows that yield no named closed event, with the first reason that applies."""
    d = flagged_defects(star, broadcast_rows)
    reason = (
        F.when(F.col("project_key").isNull(), "null_project_key")
        .when(F.col("_p_rows").isNull(), "unknown_project_key")
        .when(F.col("date_key").isNull(), "null_date_key")
        .when(F.col("_day").isNull(), "unknown_date_key")
        .when(~closed_status("_status"), "not_closed")
        .when(F.col("_name").isNull(), "null_project_name")
    )
    columns = [f.name for f in star.defects.schema.fields]
    return d.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*columns, "reason")


def integrity_counts(star: Star, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``(reason, defect_rows, total_rows)`` with every reason present.

    Rows equal in ``defect_id`` are copies of one another, so distinct rows
    are counted by distinct ``defect_id``.
    """
    d = flagged_defects(star, broadcast_rows)
    matched = F.col("_p_rows").isNotNull()

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    totals = d.agg(
        count_if(F.col("project_key").isNull()).alias("null_project_key"),
        count_if(F.col("project_key").isNotNull() & ~matched).alias("unknown_project_key"),
        count_if(F.col("_p_rows") >= 2).alias("repeated_project_key"),
        count_if(F.col("date_key").isNull()).alias("null_date_key"),
        count_if(F.col("date_key").isNotNull() & F.col("_day").isNull()).alias("unknown_date_key"),
        count_if(matched & ~closed_status("_status")).alias("not_closed"),
        count_if(matched & F.col("_name").isNull()).alias("null_project_name"),
        (F.count(F.lit(1)) - F.countDistinct("defect_id")).cast("long").alias("repeated_defect_row"),
        F.count(F.lit(1)).cast("long").alias("total_rows"),
    )
    pairs = ", ".join(f"'{r}', {r}" for r in INTEGRITY_REASONS)
    return totals.selectExpr(f"stack({len(INTEGRITY_REASONS)}, {pairs}) as (reason, defect_rows)", "total_rows")


def defect_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantined defect rows as ``defect_quarantine`` and return them."""
    with new_version(spark, out_dir or job_folder(spark, "defect_quarantine")) as folder:
        return write_table(quarantine(Star.load(spark, tables_dir)), folder, "defect_quarantine")


def star_integrity_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-reason integrity counts as ``star_integrity_report`` and return them."""
    with new_version(spark, out_dir or job_folder(spark, "star_integrity_report")) as folder:
        return write_table(integrity_counts(Star.load(spark, tables_dir)), folder, "star_integrity_report")


# ---------------------------------------------------------------- results stated in SQL

_LOOKUPS = """pk AS (
  SELECT project_key, count(*) AS p_rows, any_value(status) AS status, any_value(project_name) AS project_name
  FROM projects WHERE project_key IS NOT NULL GROUP BY project_key
),
dk AS (SELECT DISTINCT date_key FROM calendar_days),
flagged AS (
  SELECT d.*, pk.p_rows, pk.status AS p_status, pk.project_name AS p_name, dk.date_key AS c_key
  FROM defects d LEFT JOIN pk ON d.project_key = pk.project_key LEFT JOIN dk ON d.date_key = dk.date_key
)"""

DEFECT_QUARANTINE_SQL = f"""WITH {_LOOKUPS},
reasons AS (
  SELECT defect_id, project_key, date_key, severity, phase, component, summary, tags, fix_hours, loaded_at,
    CASE WHEN project_key IS NULL THEN 'null_project_key'
         WHEN p_rows IS NULL THEN 'unknown_project_key'
         WHEN date_key IS NULL THEN 'null_date_key'
         WHEN c_key IS NULL THEN 'unknown_date_key'
         WHEN p_status IS NULL OR p_status NOT IN ('Completado', 'Terminado') THEN 'not_closed'
         WHEN p_name IS NULL THEN 'null_project_name' END AS reason
  FROM flagged
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

STAR_INTEGRITY_REPORT_SQL = f"""WITH {_LOOKUPS},
totals AS (
  SELECT
    count(*) FILTER (WHERE project_key IS NULL) AS null_project_key,
    count(*) FILTER (WHERE project_key IS NOT NULL AND p_rows IS NULL) AS unknown_project_key,
    count(*) FILTER (WHERE p_rows >= 2) AS repeated_project_key,
    count(*) FILTER (WHERE date_key IS NULL) AS null_date_key,
    count(*) FILTER (WHERE date_key IS NOT NULL AND c_key IS NULL) AS unknown_date_key,
    count(*) FILTER (WHERE p_rows IS NOT NULL AND (p_status IS NULL OR p_status NOT IN ('Completado', 'Terminado'))) AS not_closed,
    count(*) FILTER (WHERE p_rows IS NOT NULL AND p_name IS NULL) AS null_project_name,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM defects)) AS repeated_defect_row,
    count(*) AS total_rows
  FROM flagged
)
SELECT reason, CAST(defect_rows AS BIGINT) AS defect_rows, CAST(total_rows AS BIGINT) AS total_rows
FROM totals UNPIVOT (defect_rows FOR reason IN (
  null_project_key, unknown_project_key, repeated_project_key, null_date_key,
  unknown_date_key, not_closed, null_project_name, repeated_defect_row))"""
