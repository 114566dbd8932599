"""Laws of the series and fits on random small star schemas."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from defectscope import schemas
from defectscope.operators import star as star_ops
from defectscope.operators import timeline as tl
from defectscope.plans.portfolio import SEGMENT, fit_table
from defectscope.plans.star import Star, events, packed_series
from tests.conftest import _calendar_row

DAYS = [dt.date(2020, 1, 1) + dt.timedelta(days=7 * i) for i in range(160)]
NAMES = ["Alfa", "Beta", "Gamma", None]
STATUSES = ["Completado", "Terminado", "Abierto", "completado ", None]
UNITS = ["Banca", "Retail", None]

projects_st = st.lists(
    st.tuples(st.sampled_from(NAMES), st.sampled_from(STATUSES), st.sampled_from(UNITS)), min_size=1, max_size=6
)
defects_st = st.lists(
    st.tuples(st.integers(0, 7), st.integers(0, len(DAYS) - 1)), min_size=0, max_size=60
)


def _key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def _star(spark, projects, defects, shift=None):
    prow = [
        (i, name, status, unit, "Cliente", "Scrum", None, None, 3)
        for i, (name, status, unit) in enumerate(projects)
    ]
    names = {i: p[0] for i, p in enumerate(projects)}
    days = list(DAYS)
    drow = []
    for j, (key, day) in enumerate(defects):
        d = DAYS[day]
        if shift and names.get(key) == shift[0]:
            month = d.month - 1 + shift[1]
            d = dt.date(d.year + month // 12, month % 12 + 1, min(d.day, 28))
            days.append(d)
        drow.append((j, key, _key(d), "Media", "Pruebas", "api", "x", [], 1.0, dt.datetime(2024, 1, 1)))
    calendar = [_calendar_row(d) for d in sorted(set(days))]
    return Star(
        spark.createDataFrame(drow, schemas.DEFECTS),
        spark.createDataFrame(prow, schemas.PROJECTS),
        spark.createDataFrame(calendar, schemas.CALENDAR_DAYS),
    )


def _series(star, by=()):
    return sorted(tuple(r) for r in tl.dense_series(packed_series(star, by), by).collect())


SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(projects=projects_st, defects=defects_st)
def test_counts_add_up(spark, projects, defects):
    star = _star(spark, projects, defects)
    counts = star_ops.event_counts(events(star)).collect()[0]
    series = _series(star)
    assert sum(obs for _, obs in series) == counts.n_named
    assert [m for m, _ in series] == list(range(1, len(series) + 1))
    names = {r.project_name for r in tl.project_starts(tl.name_month_counts(events(star))).collect()}
    assert (series[0][1] if series else 0) >= len(names)


@SETTINGS
@given(projects=projects_st, defects=defects_st, months=st.integers(1, 20))
def test_shifting_a_project_by_whole_months_changes_nothing(spark, projects, defects, months):
    base = _series(_star(spark, projects, defects))
    shifted = _series(_star(spark, projects, defects, shift=("Alfa", months)))
    assert base == shifted


@SETTINGS
@given(projects=projects_st, defects=defects_st)
def test_row_order_and_partitioning_do_not_matter(spark, projects, defects):
    star = _star(spark, projects, defects)
    shuffled = Star(star.defects.orderBy("defect_id", ascending=False).repartition(5), star.projects, star.calendar)
    assert _series(star) == _series(shuffled)


@SETTINGS
@given(projects=projects_st, defects=defects_st)
def test_a_segment_fits_as_if_alone(spark, projects, defects):
    star = _star(spark, projects, defects)
    by_segment = {r.business_unit: r for r in fit_table(star, SEGMENT).collect()}
    for unit, row in by_segment.items():
        cond = star.projects.business_unit.isNull() if unit is None else star.projects.business_unit == unit
        alone = fit_table(star.with_projects(star.projects.where(cond))).collect()[0]
        assert (alone.sigma, alone.k, alone.max_month, alone.fit_status) == (
            row.sigma, row.k, row.max_month, row.fit_status
        )
