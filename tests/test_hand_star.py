"""The whole job on a star schema small enough to check by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from defectscope.plans import portfolio as P


def test_extract_keeps_every_joined_row(spark, hand_star):
    rows = P.closed_defect_events(spark, hand_star).collect()
    assert len(rows) == 10
    assert sum(r.project_name is None for r in rows) == 1
    counts = P.defect_count(spark, hand_star).collect()
    assert [(r.n_loaded, r.n_named, r.has_data) for r in counts] == [(10, 9, True)]


def test_relative_months_are_calendar_months(spark, hand_star):
    rows = P.defect_relative_month(spark, hand_star).collect()
    got = sorted((r.project_name, r.defect_date, r.rel_month) for r in rows)
    expected = sorted(
        [
            ("Alfa", dt.date(2022, 11, 30), 1),
            ("Alfa", dt.date(2022, 12, 1), 2),
            ("Alfa", dt.date(2022, 12, 1), 2),
            ("Alfa", dt.date(2023, 1, 15), 3),
            ("Alfa", dt.date(2023, 3, 10), 5),
            ("Beta", dt.date(2023, 1, 31), 1),
            ("Beta", dt.date(2023, 2, 1), 2),
            ("Beta", dt.date(2023, 2, 28), 2),
            ("Beta", dt.date(2023, 3, 10), 3),
        ]
    )
    assert got == expected
    starts = {r.project_name: (r.start_date, r.n_events) for r in P.project_start(spark, hand_star).collect()}
    assert starts == {"Alfa": (dt.date(2022, 11, 30), 5), "Beta": (dt.date(2023, 1, 31), 4)}


def test_dense_series_and_summary(spark, hand_star):
    series = sorted((r.rel_month, r.observed) for r in P.monthly_defect_series(spark, hand_star).collect())
    assert series == [(1, 2), (2, 4), (3, 2), (4, 0), (5, 1)]
    hist = sorted((r.rel_month, r.observed) for r in P.monthly_histogram(spark, hand_star).collect())
    assert hist == [(1, 2), (2, 4), (3, 2), (5, 1)]
    assert P.max_month(spark, hand_star).collect()[0].max_month == 5
    assert sorted(r.rel_month for r in P.month_spine(spark, hand_star).collect()) == [1, 2, 3, 4, 5]
    summary = P.fit_summary(spark, hand_star).collect()
    assert [(r.sigma_text, r.total_defects, r.fit_status) for r in summary] == [("1.72", 9, "ok")]


def test_fit_forecast_and_chart(spark, hand_star):
    fit = P.rayleigh_fit(spark, hand_star).collect()[0]
    assert fit.fit_status == "ok"
    assert fit.sigma == pytest.approx(1.7160, abs=1e-9)
    assert fit.k == pytest.approx(9.3607, abs=1e-3)
    assert fit.sse == pytest.approx(2.3757, abs=1e-3)
    assert (fit.max_month, fit.observed_total, fit.sigma_at_bound, fit.k_at_bound) == (5, 9, False, False)
    curve = sorted(P.forecast_curve(spark, hand_star).collect(), key=lambda r: r.point)
    assert len(curve) == 100
    assert curve[0].t == 0 and curve[0].predicted == 0
    assert curve[-1].t == pytest.approx(7.0)
    chart = P.chart_series(spark, hand_star).collect()
    assert len(chart) == 105
    assert sum(r.kind == "observed" for r in chart) == 5
    forecast = sorted(P.defect_forecast(spark, hand_star).collect(), key=lambda r: r.rel_month)
    assert [r.observed for r in forecast] == [2, 4, 2, 0, 1]
    assert all(r.sigma == fit.sigma and r.k == fit.k for r in forecast)


def test_relaxed_and_key_starts(spark, hand_star):
    relaxed = P.closed_project_filter_relaxed(spark, hand_star).collect()
    exact = P.closed_project_filter(spark, hand_star).collect()
    assert sorted(r.project_key for r in exact) == [1, 2, 4, 5, 6]
    assert sorted(r.project_key for r in relaxed) == [1, 2, 4, 5, 6]
    # Key 4 starts on its own in 2023-03, and the nameless key 5 now counts.
    by_key = sorted((r.rel_month, r.observed) for r in P.defect_forecast_key_starts(spark, hand_star).collect())
    assert by_key == [(1, 4), (2, 4), (3, 2)]


def test_error_profile_never_beats_the_fit(spark, hand_star):
    profile = P.fit_error_profile(spark, hand_star).collect()
    fit = P.rayleigh_fit(spark, hand_star).collect()[0]
    assert len(profile) == 999
    assert min(r.sse for r in profile) >= fit.sse - 1e-9
    assert all(0.1 <= r.k <= 1000 for r in profile)
