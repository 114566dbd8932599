"""Jobs on a star schema with no defects end with no_data rather than failing."""

from __future__ import annotations

import tempfile

import pytest

from defectscope.plans import portfolio as P
from defectscope.plans import report
from defectscope.sinks.tables import read_current
from tests.conftest import HAND_DAYS, HAND_PROJECTS, write_star


@pytest.fixture(scope="module")
def empty_star(spark):
    return write_star(spark, tempfile.mkdtemp(prefix="defectscope-empty-"), [], HAND_PROJECTS, HAND_DAYS)


def test_counts_and_fit_report_no_data(spark, empty_star):
    assert [tuple(r) for r in P.defect_count(spark, empty_star).collect()] == [(0, 0, False)]
    fit = P.rayleigh_fit(spark, empty_star).collect()
    assert len(fit) == 1 and fit[0].fit_status == "no_data" and fit[0].sigma is None
    summary = P.fit_summary(spark, empty_star).collect()
    assert [tuple(r) for r in summary] == [(None, None, "no_data")]
    assert P.max_month(spark, empty_star).collect()[0].max_month is None


@pytest.mark.parametrize(
    "job",
    ["monthly_defect_series", "month_spine", "forecast_grid", "forecast_curve", "chart_series",
     "defect_forecast", "fit_error_profile", "rayleigh_fit_by_segment", "defect_forecast_by_project"],
)
def test_row_jobs_are_empty(spark, empty_star, job):
    assert getattr(P, job)(spark, empty_star).count() == 0


def test_report_ends_normally(spark, empty_star, scratch):
    row = report.defect_forecast_report(spark, empty_star, out_dir=scratch).collect()
    assert [(r.n_loaded, r.fit_status, r.sigma_text) for r in row] == [(0, "no_data", None)]
    assert read_current(spark, scratch, "chart").count() == 0
