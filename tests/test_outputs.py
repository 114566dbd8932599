"""Time cutoffs don't depend on time zones, and jobs replace their outputs."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from defectscope import schemas
from defectscope.operators.status import closed_as_of
from defectscope.plans import feed, portfolio, report
from defectscope.sinks.tables import job_folder, new_version, read_current, write_table
from tests.conftest import write_star


def _line(row):
    return (row, "a.csv", row, "Alfa", "pendiente", "Alta", "título", dt.datetime(2023, 6, 1))


def test_cutoff_is_the_same_in_every_time_zone(spark, monkeypatch):
    names = schemas.PROJECT_STATUS_LOG.fieldNames()
    blank = dict.fromkeys(names)
    changes = [(1, 7, dt.datetime(2024, 1, 1, 11)), (2, 8, dt.datetime(2024, 1, 1, 13))]
    rows = [tuple((blank | {"change_id": i, "project_key": k, "changed_at": at, "to_status": "Terminado"})[n] for n in names) for i, k, at in changes]
    log = spark.createDataFrame(rows, schemas.PROJECT_STATUS_LOG)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for python_zone in ("UTC", "Asia/Tokyo"):
            monkeypatch.setenv("TZ", python_zone)
            time.tzset()
            for zone in ("UTC", "America/Lima", "Asia/Tokyo"):
                spark.conf.set("spark.sql.session.timeZone", zone)
                assert [r.project_key for r in closed_as_of(log, dt.datetime(2024, 1, 1, 12)).collect()] == [7]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
        monkeypatch.undo()
        time.tzset()


def test_rerun_replaces_outputs(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    for job, name, run in (("chart_series", "chart", portfolio.chart_series), ("defect_forecast_report", "fit", report.defect_forecast_report)):
        first = run(spark, tables).count()
        assert run(spark, tables).count() == first == read_current(spark, job_folder(spark, job), name).count()
        folder = job_folder(spark, job).removeprefix("file:")
        assert os.listdir(os.path.dirname(folder)).count(job) == 1


def test_earlier_result_stays_readable_after_a_rerun(spark, scratch):
    first = feed.feed_quarantine(spark, write_star(spark, f"{scratch}/one", [], [], [], feed=[_line(1), _line(2)]))
    second = feed.feed_quarantine(spark, write_star(spark, f"{scratch}/two", [], [], [], feed=[_line(3)]))
    assert sorted(r.feed_row for r in first.collect()) == [1, 2]
    assert [r.feed_row for r in second.collect()] == [3]
    assert [r.feed_row for r in read_current(spark, job_folder(spark, "feed_quarantine"), "feed_quarantine").collect()] == [3]


def test_failed_run_changes_nothing(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_current(spark, scratch, "numbers")
    with new_version(spark, scratch) as folder:
        write_table(spark.range(3), folder, "numbers")
    with pytest.raises(RuntimeError), new_version(spark, scratch) as folder:
        write_table(spark.range(5), folder, "numbers")
        raise RuntimeError("stopped")
    assert read_current(spark, scratch, "numbers").count() == 3
    with new_version(spark, scratch) as folder:
        write_table(spark.range(7), folder, "numbers")
    assert read_current(spark, scratch, "numbers").count() == 7
