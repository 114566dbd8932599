"""Source and schema errors fail the job at the read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from defectscope.plans import portfolio as P
from defectscope.sources.tables import SchemaMismatchError
from tests.conftest import HAND_DAYS, HAND_DEFECTS, HAND_PROJECTS, write_star


def test_wrong_column_type_fails(spark, scratch):
    tables = write_star(spark, f"{scratch}/ok", HAND_DEFECTS, HAND_PROJECTS, HAND_DAYS)
    bad = f"{scratch}/bad"
    spark.read.parquet(f"{tables}/defects.parquet").write.parquet(f"{bad}/defects.parquet")
    spark.read.parquet(f"{tables}/calendar_days.parquet").write.parquet(f"{bad}/calendar_days.parquet")
    projects = spark.read.parquet(f"{tables}/projects.parquet")
    projects.withColumn("project_key", F.col("project_key").cast("string")).write.parquet(f"{bad}/projects.parquet")
    with pytest.raises(SchemaMismatchError, match="project_key is string"):
        P.defect_forecast(spark, bad)


def test_missing_column_fails(spark, scratch):
    tables = write_star(spark, f"{scratch}/ok", HAND_DEFECTS, HAND_PROJECTS, HAND_DAYS)
    bad = f"{scratch}/bad"
    spark.read.parquet(f"{tables}/defects.parquet").drop("date_key").write.parquet(f"{bad}/defects.parquet")
    with pytest.raises(SchemaMismatchError, match="missing column date_key"):
        P.defect_forecast(spark, bad)


def test_missing_table_fails(spark, scratch):
    with pytest.raises(Exception):
        P.defect_forecast(spark, f"{scratch}/nothing-here")
