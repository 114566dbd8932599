"""The forecast jobs with the star schema read from a JDBC warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectscope.functions.dates import coerce_event_dates
from defectscope.operators import forecast as fc
from defectscope.plans.report import report_job
from defectscope.plans.star import Star, fitted_series
from defectscope.sinks.tables import job_folder, new_version, write_table
from defectscope.sources.warehouse import Warehouse, warehouse_extract, warehouse_star


def warehouse_defect_extract(spark: SparkSession, w: Warehouse) -> DataFrame:
    """``(project_name, defect_date)`` per closed-project defect, computed in the warehouse."""
    return warehouse_extract(spark, w).select("project_name", "defect_date")


def warehouse_defect_forecast(spark: SparkSession, w: Warehouse, out_dir: str | None = None) -> DataFrame:
    """The report job on the warehouse extract; writes fit, series, forecast and chart."""
    # The database may return the day as a timestamp or text: coerce it, failing on unusable dates.
    extract = coerce_event_dates(warehouse_extract(spark, w), "defect_date")
    events = extract.withColumn("n", F.lit(1).cast("long"))
    return report_job(events, out_dir or job_folder(spark, "warehouse_defect_forecast"))


def warehouse_defect_forecast_by_segment(spark: SparkSession, w: Warehouse, out_dir: str | None = None) -> DataFrame:
    """Per business unit forecasts from the warehouse tables; writes the fit and series tables."""
    star = Star(*warehouse_star(spark, w))
    by = ["business_unit"]
    fitted = fitted_series(star, by)
    with new_version(spark, out_dir or job_folder(spark, "warehouse_defect_forecast_by_segment")) as folder:
        staged = write_table(fitted, folder, "fitted_series")
        write_table(staged.drop("ys"), folder, "fit")
        return write_table(fc.forecast_rows(staged, by), folder, "series")
