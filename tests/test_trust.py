"""Forecast errors and status intervals with values worked out by hand, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from defectscope import schemas
from defectscope.operators.fit import WIDE_BOUNDS, fit_series
from defectscope.operators.status import status_intervals
from defectscope.plans import status, trust
from defectscope.sinks.tables import read_current
from tests.conftest import HAND_DAYS, _defect, _project, write_star


def change(i, key, to_status, day):
    return (i, key, "unused", to_status, dt.datetime(2023, 1, day), "user", None)


LOG = [
    change(5, 1, "Abierto", 20),
    change(1, 1, None, 1),
    change(2, 1, None, 2),  # no other status than before
    change(3, 1, "Terminado", 10),
    change(4, 1, "terminado", 10),  # at the same time, but a later change
    change(4, 1, "terminado", 10),
    change(6, 2, "Abierto", 5),
    change(7, None, "Abierto", 5),
]


def day(n):
    return dt.datetime(2023, 1, n)


def test_intervals_begin_with_another_status(spark):
    log = spark.createDataFrame(LOG, schemas.PROJECT_STATUS_LOG)
    expected = [(1, None, day(1), day(10)), (1, "terminado", day(10), day(20)), (1, "Abierto", day(20), None), (2, "Abierto", day(5), None)]
    assert [tuple(r) for r in status_intervals(log).orderBy("project_key", "valid_from").collect()] == expected
    assert status_intervals(log.limit(0)).collect() == []


def test_status_history_is_written_and_the_same_again(spark, scratch):
    tables = write_star(spark, f"{scratch}/tables", [], [], HAND_DAYS, status_log=LOG)
    first = status.project_status_history(spark, tables, f"{scratch}/out")
    status.project_status_history(spark, tables, f"{scratch}/out")
    again = read_current(spark, f"{scratch}/out", "project_status_history")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, first.collect())) and first.count() == 4


def test_forecast_from_first_months_against_the_total(spark, hand_star):
    # Only Alfa goes on after month 3: its counts are 1, 2, 1, 0, 1.
    k = fit_series(spark.createDataFrame([(1, 1), (2, 2), (3, 1)], "t int, y int"), bounds=WIDE_BOUNDS).first()["k"]
    found = {r["history_months"]: tuple(r)[1:] for r in trust.forecast_accuracy_by_history(spark, hand_star).collect()}
    assert found == {3: (1, pytest.approx(k / 5), pytest.approx(abs(k / 5 - 1))), 6: (0, None, None), 12: (0, None, None), 24: (0, None, None)}


def test_half_samples_of_one_project_hold_all_its_defects_twice(spark, scratch):
    defects = [_defect(i, 1, d) for i, d in enumerate([20221130, 20221201, 20221201, 20230115])]
    tables = write_star(spark, scratch, defects, [_project(1, "Alfa", "Completado")], HAND_DAYS)
    rows = trust.forecast_uncertainty(spark, tables).orderBy("rel_month").collect()
    assert [r["rel_month"] for r in rows] == [1, 2, 3, 4, 5]
    for r in rows:
        assert r["sigma_error"] == pytest.approx(0) and r["k_error"] == pytest.approx(r["k"]) and r["predicted_error"] == pytest.approx(r["predicted"])


def test_no_errors_without_a_fit(spark, scratch):
    one_month = write_star(spark, f"{scratch}/a", [_defect(1, 1, 20221130)], [_project(1, "Alfa", "Completado")], HAND_DAYS)
    assert sorted(tuple(r) for r in trust.forecast_uncertainty(spark, one_month).collect()) == [(m, *[None] * 6) for m in (1, 2, 3)]
    empty = write_star(spark, f"{scratch}/b", [], [], HAND_DAYS)
    assert trust.forecast_uncertainty(spark, empty).collect() == []
