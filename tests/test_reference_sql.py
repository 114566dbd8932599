"""Every job against its plain-SQL statement, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import check, duck

JOBS = {
    "portfolio": [
        "closed_project_filter",
        "closed_project_filter_relaxed",
        "closed_defect_events",
        "defect_count",
        "defect_count_by_segment",
        "project_start",
        "defect_relative_month",
        "monthly_histogram",
        "max_month",
        "month_spine",
        "monthly_defect_series",
        "monthly_defect_series_by_segment",
        "monthly_defect_series_by_project",
        "fit_input",
        "rayleigh_fit",
        "rayleigh_fit_wide_bounds",
        "rayleigh_fit_broad_curve",
        "rayleigh_fit_by_segment",
        "rayleigh_fit_by_segment_wide_bounds",
        "rayleigh_fit_by_project",
        "rayleigh_fit_by_project_wide_bounds",
        "rayleigh_fit_by_unit_and_methodology",
        "fit_status",
        "fit_error_profile",
        "fit_summary",
        "fit_summary_by_segment",
        "forecast_grid",
        "forecast_curve",
        "forecast_curve_by_segment",
        "chart_series",
        "chart_series_by_segment",
        "defect_forecast",
        "defect_forecast_wide_bounds",
        "defect_forecast_relaxed_status",
        "defect_forecast_key_starts",
        "defect_forecast_by_segment",
        "defect_forecast_by_project",
    ],
    "quality": ["defect_quarantine", "star_integrity_report"],
    "status": ["project_status_current", "closed_projects_asof", "defect_forecast_current_status", "defects_after_closure", "project_status_history"],
    "feed": ["feed_date_parse", "feed_defect_events", "feed_quarantine", "feed_defect_forecast", "feed_warehouse_reconciliation"],
    "history": [
        "forecast_backtest",
        "late_defect_restatements",
        "start_cohort_series",
        "open_project_defect_outlook",
        "open_portfolio_forecast",
        "late_defect_nowcast",
    ],
    "attributes": ["severity_weighted_forecast", "defect_forecast_by_phase", "component_defect_share"],
    "trust": ["forecast_accuracy_by_history", "forecast_uncertainty"],
    "report": ["defect_forecast_report"],
}

CASES = [(m, j) for m, jobs in JOBS.items() for j in jobs]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir.rstrip('/')}/{request.param}"


@pytest.mark.parametrize("module,job", CASES, ids=[j for _, j in CASES])
def test_job_matches_sql(spark, tables, module, job):
    mod = importlib.import_module(f"defectscope.plans.{module}")
    result = getattr(mod, job)(spark, tables)
    check(result, duck(tables), getattr(mod, f"{job.upper()}_SQL"))
