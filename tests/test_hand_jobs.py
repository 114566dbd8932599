"""Late, closed, open and unmatched defects with values worked out by hand, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from defectscope import schemas
from defectscope.functions.text import common_spelling
from defectscope.operators.nowcast import nowcast
from defectscope.plans import attributes, feed, history, portfolio, status
from tests.conftest import HAND_DAYS, _defect, _project, write_star


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


# ---------------------------------------------------------------- late defects

CELLS = [(10, 10, 4), (10, 11, 2), (10, 12, 2), (11, 9, 1), (11, 11, 5), (11, 12, 3), (11, 13, 1), (12, 12, 5), (12, 14, 5)]


def test_nowcast_of_a_triangle(spark):
    cells = spark.createDataFrame(CELLS, "month int, load_month int, n long")
    # Growth from the first month of loading to the second: (6 + 9) / (4 + 6); to the third: 8 / 6.
    assert rows(nowcast(cells)) == [(10, 8, 8.0, 8), (11, 9, pytest.approx(12.0), 10), (12, 5, pytest.approx(10.0), 10)]
    # A month earlier, only month 10 shows a growth, 6 / 4, and month 12 is still to come.
    assert rows(nowcast(cells, as_of=12)) == [(10, 6, 6.0, 8), (11, 6, 9.0, 10)]
    assert rows(nowcast(cells.where("month = 12"))) == [(12, 5, 5.0, 10)]
    assert rows(nowcast(cells.limit(0))) == []


def test_nowcast_counts_months_of_the_calendar(spark, scratch):
    defects = [_defect(1, 1, 20221130, dt.datetime(2022, 11, 30, 23)), _defect(1, 1, 20221130, dt.datetime(2022, 11, 30, 23)),
               _defect(2, None, 20221130, dt.datetime(2022, 12, 1)), _defect(3, 99, 20221201, dt.datetime(2023, 1, 1)),
               _defect(4, 1, 20221201, dt.datetime(2022, 12, 31, 23, 59)), _defect(5, 1, 20991231)]
    tables = write_star(spark, scratch, defects, [], HAND_DAYS)
    # The last month with defects is December 2022, so what was loaded in January is still missing.
    assert rows(history.late_defect_nowcast(spark, tables)) == [(202211, 3, 3.0, 3), (202212, 1, 1.5, 2)]


# ---------------------------------------------------------------- defects of closed projects


def change(i, key, to_status, at):
    return (i, key, None, to_status, at, "user", None)


LOG = [
    change(7, 1, "Terminado", dt.datetime(2023, 2, 28)),
    change(6, 1, "Abierto", dt.datetime(2023, 2, 28)),  # at the same time, but an earlier change
    change(1, 1, "Completado", dt.datetime(2023, 1, 15)),
    change(3, 1, "Abierto", dt.datetime(2023, 1, 31, 10)),
    change(2, 2, "completado ", dt.datetime(2020, 1, 1)),
    change(4, 3, "Terminado", dt.datetime(2020, 1, 1)),
    change(5, 3, None, dt.datetime(2023, 1, 31)),
    change(8, None, "Terminado", dt.datetime(2020, 1, 1)),
]


def test_defects_after_closure(spark, scratch):
    days = [20221201, 20230115, 20230131, 20230201, 20230228, 20230310]
    defects = [_defect(i, 1, day) for i, day in enumerate([*days, 20230310])]  # the last one twice
    defects += [_defect(20, 2, 20230310), _defect(21, 3, 20230115), _defect(22, 3, 20230131), _defect(23, 4, 20230115)]
    defects += [_defect(24, None, 20230115), _defect(25, 1, 20991231), _defect(26, 1, None)]
    tables = write_star(spark, scratch, defects, [], HAND_DAYS, LOG)
    # Project 1 is closed as 15 and 31 January begin, open on 1 February, and closed again from 28 February.
    expected = [(1, 7, 5), (2, 1, 0), (3, 2, 1), (4, 1, 0)]
    assert rows(status.defects_after_closure(spark, tables)) == expected
    star = [spark.read.parquet(f"{tables}/{t}.parquet") for t in ("defects", "calendar_days")]
    again = spark.createDataFrame([*LOG[3:], *LOG, *LOG[:2]], schemas.PROJECT_STATUS_LOG)
    assert rows(status.after_closure(*star, again)) == expected


# ---------------------------------------------------------------- feed against warehouse


def line(row, name, day, line_no=None, title="título"):
    return (row, "a.csv", line_no or row, name, day, "Alta", title, dt.datetime(2023, 6, 1))


def test_reconciliation_matches_spellings_and_ignores_repeats(spark, scratch):
    decomposed = unicodedata.normalize("NFD", "Gestión  ÁGIL ")
    projects = [_project(1, "Gestión Ágil", "Abierto"), _project(1, "Gestión Ágil", "Abierto"), _project(2, decomposed, None),
                _project(3, "Gestion Agil", "Completado"), _project(4, None, "Completado")]
    defects = [_defect(1, 1, 20230115), _defect(1, 1, 20230115), _defect(2, 2, 20230131), _defect(3, 3, 20230131),
               _defect(4, 4, 20230131), _defect(5, 1, 20230228), _defect(6, 1, 20991231)]
    lines = [line(1, decomposed, "2023-01-15"), line(2, "\tgestión ágil", "2023-01-20T10:00:00"), line(3, "gestión ágil", "2023-03-01"),
             line(4, "Gestión Ágil", "15/01/2023"), line(5, None, "2023-01-15"), line(6, "gestión ágil", "2023-03-01", 3),
             line(7, "x", "2023-03-01", 9, None), line(8, "x", "2023-03-01", 9, None)]
    tables = write_star(spark, scratch, defects, projects, HAND_DAYS, feed=lines)
    expected = [("gestion agil", 202301, 0, 1, -1), ("gestión ágil", 202301, 2, 2, 0), ("gestión ágil", 202302, 0, 1, -1),
                ("gestión ágil", 202303, 1, 0, 1), ("x", 202303, 1, 0, 1)]
    assert rows(feed.feed_warehouse_reconciliation(spark, tables)) == expected


def test_common_spelling_keeps_nulls(spark):
    names = spark.createDataFrame([(" A  B\n",), (None,), ("",), ("É",)], "name string")
    assert [r[0] for r in names.select(common_spelling("name")).collect()] == ["a b", None, "", "é"]


# ---------------------------------------------------------------- the open portfolio


def test_open_portfolio_adds_curves_by_calendar_month(spark, scratch):
    projects = [_project(1, "Alfa", "Abierto"), _project(2, "Beta", "En pausa"), _project(3, "Uno", "En curso"), _project(4, "Fin", "Terminado"),
                _project(5, None, "Abierto"), _project(6, "Sin", None)]
    alfa = [20221130, 20221201, 20221201, 20230115, 20230115, 20230131]
    beta = [20230115, 20230201, 20230228, 20230310]
    defects = [_defect(i, 1, d) for i, d in enumerate(alfa)] + [_defect(50 + i, 2, d) for i, d in enumerate(beta)]
    defects += [_defect(90, 3, 20230201), _defect(91, 4, 20230201), _defect(92, 5, 20230201), _defect(93, 6, 20230201)]
    tables = write_star(spark, scratch, defects, projects, HAND_DAYS)
    fits = {r.project_name: r for r in history.open_project_defect_outlook(spark, tables).collect()}
    assert fits["Uno"].fit_status == "underdetermined"

    def curve(name, t):
        s, k = fits[name].sigma, fits[name].k
        return k * t / s**2 * math.exp(-t * t / (2 * s * s)) if t > 0 else 0.0

    months = [202211, 202212, 202301, 202302, 202303, 202304, 202305]
    observed = [1, 2, 4, 3, 1, None, None]
    expected = [(m, n, pytest.approx(curve("Alfa", i + 1) + curve("Beta", i - 1))) for i, (m, n) in enumerate(zip(months, observed, strict=True))]
    assert rows(history.open_portfolio_forecast(spark, tables)) == expected


def test_open_portfolio_without_defects_is_empty(spark, scratch):
    tables = write_star(spark, scratch, [], [_project(1, "Alfa", "Abierto")], HAND_DAYS)
    assert rows(history.open_portfolio_forecast(spark, tables)) == []


# ---------------------------------------------------------------- severity, phase and component


def test_severity_weights_ignore_spelling(spark):
    cases = [(" baja", 1), ("CRITICA", 4), ("Crítica", 4), ("crítica", 4), ("ALTA ", 3), ("m e d i a", 2), ("MÉDIA", 2), (None, 1), ("grave", 1), ("", 1)]
    found = spark.createDataFrame(cases, "severity string, weight long").select(attributes.severity_weight(F.col("severity")), "weight").collect()
    assert [r[0] for r in found] == [r[1] for r in found]


def test_attributes_of_the_hand_star(spark, hand_star):
    series = rows(portfolio.monthly_defect_series(spark, hand_star))
    weighted = attributes.severity_weighted_forecast(spark, hand_star)
    assert rows(weighted.select("rel_month", "observed")) == series
    assert rows(weighted.select("rel_month", "weighted")) == [(m, 2 * n) for m, n in series]  # all are of severity Media
    assert rows(attributes.component_defect_share(spark, hand_star)) == [(m, "api", n, n, 1.0) for m, n in series if n]


def test_phase_months_count_from_the_first_defect_of_any_phase(spark, scratch):
    def found(i, day, phase):
        row = list(_defect(i, 1, day))
        row[schemas.DEFECTS.fieldNames().index("phase")] = phase
        return tuple(row)

    defects = [found(1, 20221130, "Diseño"), found(2, 20230115, None), found(3, 20230201, "Diseño"), found(4, 20230228, "Diseño"), found(5, 20230201, None)]
    tables = write_star(spark, scratch, defects, [_project(1, "Alfa", "Completado")], HAND_DAYS)
    result = attributes.defect_forecast_by_phase(spark, tables).select("phase", "rel_month", "observed", "peak_month")
    expected = [("Diseño", 1, 1, 4), ("Diseño", 2, 0, 4), ("Diseño", 3, 0, 4), ("Diseño", 4, 2, 4), (None, 1, 0, 3), (None, 2, 0, 3), (None, 3, 1, 3), (None, 4, 1, 3)]
    assert rows(result) == sorted(expected, key=repr)
