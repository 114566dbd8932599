"""Shared fixtures: a local Spark session and small hand-built star schemas."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from defectscope import schemas


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("defectscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="defectscope-warehouse-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="defectscope-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="defectscope-test-")


def _project(key, name, status, unit="Unidad A", methodology="Scrum"):
    return (key, name, status, unit, "Cliente", methodology, dt.date(2022, 1, 1), None, 5)


def _calendar_row(day: dt.date):
    return (
        day.year * 10000 + day.month * 100 + day.day,
        day,
        day.year,
        day.month,
        (day.month - 1) // 3 + 1,
        "mes",
        day.isoweekday(),
        day.isoweekday() <= 5,
    )


def _defect(i, project_key, date_key, loaded=dt.datetime(2023, 6, 1)):
    return (i, project_key, date_key, "Media", "Pruebas", "api", "resumen", [], 1.0, loaded)


# A small star schema made up for the tests: expected series 2, 4, 2, 0, 1 (sum 9) from 10 loaded rows.
HAND_PROJECTS = [
    _project(1, "Alfa", "Completado"),
    _project(2, "Beta", "Terminado"),
    _project(3, "Gamma", "Abierto"),
    _project(4, "Alfa", "Terminado"),
    _project(5, None, "Completado"),
    _project(6, "Delta", "Completado"),
]
HAND_DAYS = [
    dt.date(2022, 11, 30),
    dt.date(2022, 12, 1),
    dt.date(2023, 1, 15),
    dt.date(2023, 1, 31),
    dt.date(2023, 2, 1),
    dt.date(2023, 2, 28),
    dt.date(2023, 3, 10),
]
HAND_DEFECTS = [
    _defect(1, 1, 20221130),
    _defect(2, 1, 20221201),
    _defect(2, 1, 20221201),
    _defect(3, 1, 20230115),
    _defect(4, 4, 20230310),
    _defect(5, 2, 20230131),
    _defect(6, 2, 20230201),
    _defect(7, 2, 20230228),
    _defect(8, 2, 20230310),
    _defect(9, 3, 20230115),
    _defect(10, 5, 20230115),
    _defect(11, 99, 20230115),
    _defect(12, 2, 20991231),
]


def write_star(spark, folder: str, defects, projects, days, status_log=None, feed=None) -> str:
    """Write small tables as ``{folder}/{name}.parquet`` with the declared schemas."""
    spark.createDataFrame(defects, schemas.DEFECTS).write.parquet(f"{folder}/defects.parquet")
    spark.createDataFrame(projects, schemas.PROJECTS).write.parquet(f"{folder}/projects.parquet")
    spark.createDataFrame([_calendar_row(d) for d in days], schemas.CALENDAR_DAYS).write.parquet(
        f"{folder}/calendar_days.parquet"
    )
    if status_log is not None:
        spark.createDataFrame(status_log, schemas.PROJECT_STATUS_LOG).write.parquet(
            f"{folder}/project_status_log.parquet"
        )
    if feed is not None:
        spark.createDataFrame(feed, schemas.DEFECT_FEED).write.parquet(f"{folder}/defect_feed.parquet")
    return folder


@pytest.fixture(scope="session")
def hand_star(spark) -> str:
    return write_star(spark, tempfile.mkdtemp(prefix="defectscope-star-"), HAND_DEFECTS, HAND_PROJECTS, HAND_DAYS)
