"""Portfolio forecasts: the closed-project extract, monthly series, Rayleigh
fits, forecast curves and chart data, pooled or per segment.

The pooled series sums every closed project's defects by project month, so
its ``k`` estimates the defects of a whole portfolio over a project's life.
Segmented variants run the same plan keyed by a project attribute (business
unit, methodology, the project itself) and fit every segment in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from defectscope.functions.dates import relative_month
from defectscope.functions.rayleigh import rayleigh_g, sigma_text, total_defects
from defectscope.operators import forecast as fc
from defectscope.operators import star as star_ops
from defectscope.operators import timeline as tl
from defectscope.operators.global_fit import fit_global
from defectscope.operators.fit import (
    BROAD_CURVE_BOUNDS,
    DEFAULT_BOUNDS,
    FIT_COLUMNS,
    STATUS_OK,
    STATUS_UNDERDETERMINED,
    WIDE_BOUNDS,
    FitBounds,
    best_k,
    curve_sums,
)
from defectscope.plans import sql
from defectscope.plans.star import Star, events, fitted_series, packed_series
from defectscope.sinks.tables import job_folder, new_version, write_table
from defectscope.sources.tables import read_table

SEGMENT = ("business_unit",)
UNIT_AND_METHODOLOGY = ("business_unit", "methodology")
PROJECT = ("project_name",)


# ---------------------------------------------------------------- builders


def fit_table(star: Star, by: Sequence[str] = (), bounds: FitBounds = DEFAULT_BOUNDS,
              relaxed: bool = False, name: str = "project_name") -> DataFrame:
    """``(*by, sigma, k, sse, max_month, observed_total, sigma_at_bound, k_at_bound, fit_status)``."""
    return fitted_series(star, by, bounds, relaxed, name).select(*by, *FIT_COLUMNS)


def forecast_table(star: Star, by: Sequence[str] = (), bounds: FitBounds = DEFAULT_BOUNDS,
                   relaxed: bool = False, name: str = "project_name") -> DataFrame:
    """``(*by, rel_month, observed, predicted, sigma, k)`` for every month of every series."""
    return fc.forecast_rows(fitted_series(star, by, bounds, relaxed, name), by)


def summary_columns(fits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The printed result: sigma to two decimals and the truncated total."""
    ok = F.col("fit_status") == STATUS_OK
    return fits.select(
        *by,
        F.when(ok, sigma_text("sigma")).alias("sigma_text"),
        F.when(ok, total_defects("k")).alias("total_defects"),
        "fit_status",
    )


# ---------------------------------------------------------------- extract


def closed_project_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects whose status is exactly Completado or Terminado, all columns kept."""
    return star_ops.closed_projects(read_table(spark, tables_dir, "projects"))


def closed_project_filter_relaxed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed projects, ignoring letter case and trailing spaces in the status."""
    return star_ops.closed_projects(read_table(spark, tables_dir, "projects"), relaxed=True)


def closed_defect_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract: ``(project_name, defect_date)`` per closed-project defect, as a bag."""
    s = Star.load(spark, tables_dir)
    return star_ops.closed_defect_events(s.defects, s.projects, s.calendar)


def defect_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n_loaded``, ``n_named`` and ``has_data`` of the extract, always one row."""
    return star_ops.event_counts(events(Star.load(spark, tables_dir)))


def defect_count_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract counts per business unit; a null unit is its own segment."""
    return star_ops.event_counts(events(Star.load(spark, tables_dir), SEGMENT), SEGMENT)


# ---------------------------------------------------------------- timeline


def project_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each closed project name's first defect date and its number of events."""
    counts = tl.name_month_counts(events(Star.load(spark, tables_dir)))
    return tl.project_starts(counts)


def defect_relative_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every named closed defect with its project's start and its project month.

    Defects are counted per name and day, which gives the starts too, and
    each count becomes that many rows again: the facts are read once, and no
    join has to bring a long project's defects and its start together.
    """
    named = events(Star.load(spark, tables_dir)).where(F.col("project_name").isNotNull())
    days = named.groupBy("project_name", "defect_date").agg(F.sum("n").alias("n"))
    start = F.min("defect_date").over(Window.partitionBy("project_name"))
    return days.withColumn("start_date", start).withColumn("_", F.explode(F.sequence(F.lit(1), F.col("n")))).select(
        "project_name", "defect_date", "start_date", relative_month("defect_date", "start_date").alias("rel_month")
    )


def monthly_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse pooled counts per project month, only months with defects."""
    return tl.monthly_histogram(tl.timeline(events(Star.load(spark, tables_dir))))


def max_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last project month with a named closed defect (null without any)."""
    return packed_series(Star.load(spark, tables_dir)).select("max_month")


def month_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every project month from 1 to the last, without gaps."""
    return tl.month_spine(packed_series(Star.load(spark, tables_dir)))


def monthly_defect_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free pooled ``(rel_month, observed)``: the input of the fit."""
    return tl.dense_series(packed_series(Star.load(spark, tables_dir)))


def monthly_defect_series_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free series per business unit, starts per (unit, name)."""
    return tl.dense_series(packed_series(Star.load(spark, tables_dir), SEGMENT), SEGMENT)


def monthly_defect_series_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free series of each closed project name."""
    return tl.dense_series(packed_series(Star.load(spark, tables_dir), PROJECT), PROJECT)


def fit_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each business unit's dense series as one ordered list of (t, y) points."""
    packed = packed_series(Star.load(spark, tables_dir), SEGMENT)
    points = F.transform(
        F.col("ys"),
        lambda y, j: F.struct((j + 1).cast("double").alias("t"), y.cast("double").alias("y")),
    )
    return packed.select(*SEGMENT, points.alias("points"))


# ---------------------------------------------------------------- fits


def rayleigh_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded Rayleigh fit of the pooled series (sigma in [0.1, 50], k in [0.1, 1000])."""
    return fit_table(Star.load(spark, tables_dir))


def rayleigh_fit_wide_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pooled fit with the k cap raised to 1e9."""
    return fit_table(Star.load(spark, tables_dir), bounds=WIDE_BOUNDS)


def rayleigh_fit_broad_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pooled fit restricted to sigma in [5, 50], k up to 1e9."""
    return fit_table(Star.load(spark, tables_dir), bounds=BROAD_CURVE_BOUNDS)


def rayleigh_fit_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fit per business unit, all in one job."""
    return fit_table(Star.load(spark, tables_dir), SEGMENT)


def rayleigh_fit_by_segment_wide_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fit per business unit with the k cap raised to 1e9."""
    return fit_table(Star.load(spark, tables_dir), SEGMENT, WIDE_BOUNDS)


def rayleigh_fit_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fit per closed project name: thousands of small fits in one job."""
    return fit_table(Star.load(spark, tables_dir), PROJECT)


def rayleigh_fit_by_project_wide_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fit per closed project name with the k cap raised to 1e9."""
    return fit_table(Star.load(spark, tables_dir), PROJECT, WIDE_BOUNDS)


def rayleigh_fit_by_unit_and_methodology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fit per (business unit, methodology) pair."""
    return fit_table(Star.load(spark, tables_dir), UNIT_AND_METHODOLOGY)


def fit_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business unit: can its series be fitted?  A status column, not an error."""
    packed = packed_series(Star.load(spark, tables_dir), SEGMENT)
    return packed.select(
        *SEGMENT,
        "max_month",
        "observed_total",
        F.when(F.col("max_month") <= 1, F.lit(STATUS_UNDERDETERMINED)).otherwise(F.lit(STATUS_OK)).alias("fit_status"),
    )


def fit_error_profile(spark: SparkSession, tables_dir: str, bounds: FitBounds = DEFAULT_BOUNDS) -> DataFrame:
    """The error of the pooled fit at every stage-1 sigma candidate.

    Shows where the error surface has a second basin or is flat.
    """
    packed = packed_series(Star.load(spark, tables_dir)).where(F.col("max_month").isNotNull())
    cands = packed.select(
        "ys", F.explode(bounds.coarse_column()).alias("i")
    ).withColumn("sigma", F.col("i").cast("double") / float(bounds.lattice))
    yg, gg = curve_sums(F.col("ys"), F.col("sigma"))
    with_k = cands.withColumn("k", best_k(yg, gg, bounds))
    sse = F.aggregate(
        F.transform(
            F.col("ys"),
            lambda y, j: F.pow(y.cast("double") - F.col("k") * rayleigh_g((j + 1).cast("double"), F.col("sigma")), 2),
        ),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return with_k.select("sigma", "k", sse.alias("sse"))


def fit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The printed result as a row: sigma to two decimals, truncated total, status."""
    return summary_columns(fit_table(Star.load(spark, tables_dir)))


def fit_summary_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The printed result per business unit."""
    return summary_columns(fit_table(Star.load(spark, tables_dir), SEGMENT), SEGMENT)


# ---------------------------------------------------------------- forecasts


def forecast_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 times, 0 to max_month + 2, at which the curve is reported."""
    return fc.forecast_grid(packed_series(Star.load(spark, tables_dir)))


def forecast_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted pooled curve on the 100-point grid (only for an ok fit)."""
    return fc.forecast_curve(fit_table(Star.load(spark, tables_dir)))


def forecast_curve_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each business unit's fitted curve on its own 100-point grid."""
    return fc.forecast_curve(fit_table(Star.load(spark, tables_dir), SEGMENT), SEGMENT)


def chart_table(fitted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Chart rows from fitted packed series (``fit_packed(..., keep=["ys"])``)."""
    series = tl.dense_series(fitted, by)
    return fc.chart_rows(series, fc.forecast_curve(fitted, by), by)


def chart_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The chart as data, written as the table ``chart``: observed monthly bars and the predicted curve."""
    chart = chart_table(fitted_series(Star.load(spark, tables_dir)))
    with new_version(spark, out_dir or job_folder(spark, "chart_series")) as folder:
        return write_table(chart, folder, "chart")


def chart_series_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data per business unit."""
    return chart_table(fitted_series(Star.load(spark, tables_dir), SEGMENT), SEGMENT)


def defect_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole pooled job: observed and fitted defects per project month."""
    return forecast_table(Star.load(spark, tables_dir))


def defect_forecast_wide_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pooled forecast with the k cap raised to 1e9."""
    return forecast_table(Star.load(spark, tables_dir), bounds=WIDE_BOUNDS)


def defect_forecast_relaxed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pooled forecast with closed status matched ignoring case and trailing spaces."""
    return forecast_table(Star.load(spark, tables_dir), relaxed=True)


def defect_forecast_key_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pooled forecast with a start per project key instead of per name."""
    return forecast_table(Star.load(spark, tables_dir), name="project_key")


def defect_forecast_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dense series and one fit per business unit, in one job."""
    return forecast_table(Star.load(spark, tables_dir), SEGMENT)


def defect_forecast_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed and fitted defects per month of every closed project name."""
    return forecast_table(Star.load(spark, tables_dir), PROJECT)


# ---------------------------------------------------------------- results stated in SQL
# What each job returns, stated in plain SQL over the source tables.

_EV = sql.events_cte()
_EV_RELAXED = sql.events_cte(sql.RELAXED_SQL)
_POOLED = sql.series_ctes()


def _forecast_sql(events_cte: str, keys: tuple[str, ...] = (), bounds: FitBounds = DEFAULT_BOUNDS,
                  name: str = "project_name") -> str:
    k = "".join(f"s.{c}, " for c in keys)
    match = "".join(f" AND f.{c} IS NOT DISTINCT FROM s.{c}" for c in keys)
    return sql.with_ctes(
        events_cte,
        sql.series_ctes(keys, name),
        sql.fit_ctes(keys, bounds),
        select=f"""SELECT {k}s.rel_month, s.observed,
       CASE WHEN f.fit_status = 'ok' THEN {sql.rate('CAST(s.rel_month AS DOUBLE)', 'f.sigma', 'f.k')} END AS predicted,
       f.sigma, f.k
FROM series s JOIN fit f ON TRUE{match}""",
    )


def _fit_sql(keys: tuple[str, ...] = (), bounds: FitBounds = DEFAULT_BOUNDS) -> str:
    cols = "".join(f"{c}, " for c in keys)
    return sql.with_ctes(
        _EV, sql.series_ctes(keys), sql.fit_ctes(keys, bounds),
        select=f"SELECT {cols}sigma, k, sse, max_month, observed_total, sigma_at_bound, k_at_bound, fit_status FROM fit",
    )


def _summary_select(keys: tuple[str, ...] = ()) -> str:
    cols = "".join(f"{c}, " for c in keys)
    h = "((CAST(round(sigma * 10000) AS BIGINT) + 50) // 100)"
    return f"""SELECT {cols}CASE WHEN fit_status = 'ok' THEN printf('%d.%02d', {h} // 100, {h} % 100) END AS sigma_text,
       CASE WHEN fit_status = 'ok' THEN CAST(floor(k) AS BIGINT) END AS total_defects, fit_status
FROM fit"""


def _curve_select(keys: tuple[str, ...] = ()) -> str:
    cols = "".join(f"{c}, " for c in keys)
    t = "(CAST(point AS DOUBLE) * (max_month + 2) / 99.0)"
    return f"""SELECT {cols}CAST(point AS INTEGER) AS point, {t} AS t, {sql.rate(t, 'sigma', 'k')} AS predicted
FROM (SELECT *, unnest(generate_series(0, 99)) AS point FROM fit WHERE fit_status = 'ok')"""


def _chart_sql(keys: tuple[str, ...] = ()) -> str:
    cols = "".join(f"{c}, " for c in keys)
    return sql.with_ctes(
        _EV, sql.series_ctes(keys), sql.fit_ctes(keys), f"curve AS ({_curve_select(keys)})",
        select=f"""SELECT {cols}'observed' AS kind, CAST(rel_month AS DOUBLE) AS t, CAST(observed AS DOUBLE) AS value FROM series
UNION ALL
SELECT {cols}'predicted' AS kind, t, predicted AS value FROM curve""",
    )


CLOSED_PROJECT_FILTER_SQL = f"SELECT * FROM projects p WHERE {sql.CLOSED_SQL}"
CLOSED_PROJECT_FILTER_RELAXED_SQL = f"SELECT * FROM projects p WHERE {sql.RELAXED_SQL}"
CLOSED_DEFECT_EVENTS_SQL = sql.with_ctes(_EV, select="SELECT project_name, defect_date FROM ev")
DEFECT_COUNT_SQL = sql.with_ctes(
    _EV,
    select="SELECT CAST(count(*) AS BIGINT) AS n_loaded, CAST(count(project_name) AS BIGINT) AS n_named, "
    "count(*) > 0 AS has_data FROM ev",
)
DEFECT_COUNT_BY_SEGMENT_SQL = sql.with_ctes(
    _EV,
    select="SELECT business_unit, CAST(count(*) AS BIGINT) AS n_loaded, CAST(count(project_name) AS BIGINT) AS n_named "
    "FROM ev GROUP BY business_unit",
)
PROJECT_START_SQL = sql.with_ctes(
    _EV,
    select="SELECT project_name, min(defect_date) AS start_date, CAST(count(*) AS BIGINT) AS n_events "
    "FROM ev WHERE project_name IS NOT NULL GROUP BY project_name",
)
DEFECT_RELATIVE_MONTH_SQL = sql.with_ctes(
    _EV,
    _POOLED,
    select="""SELECT e.project_name, e.defect_date, s.start_date,
       CAST((year(e.defect_date) - year(s.start_date)) * 12 + month(e.defect_date) - month(s.start_date) + 1 AS INTEGER) AS rel_month
FROM named e JOIN st s ON e.project_name = s.project_name""",
)
MONTHLY_HISTOGRAM_SQL = sql.with_ctes(
    _EV, _POOLED, select="SELECT CAST(rel_month AS INTEGER) AS rel_month, CAST(observed AS BIGINT) AS observed FROM hist"
)
MAX_MONTH_SQL = sql.with_ctes(_EV, _POOLED, select="SELECT CAST(max_month AS INTEGER) AS max_month FROM mx")
MONTH_SPINE_SQL = sql.with_ctes(_EV, _POOLED, select="SELECT CAST(rel_month AS INTEGER) AS rel_month FROM spine")
MONTHLY_DEFECT_SERIES_SQL = sql.with_ctes(_EV, _POOLED, select="SELECT rel_month, observed FROM series")
MONTHLY_DEFECT_SERIES_BY_SEGMENT_SQL = sql.with_ctes(
    _EV, sql.series_ctes(SEGMENT), select="SELECT business_unit, rel_month, observed FROM series"
)
MONTHLY_DEFECT_SERIES_BY_PROJECT_SQL = sql.with_ctes(
    _EV, sql.series_ctes(PROJECT), select="SELECT project_name, rel_month, observed FROM series"
)
FIT_INPUT_SQL = sql.with_ctes(
    _EV,
    sql.series_ctes(SEGMENT),
    select="SELECT business_unit, list({'t': CAST(rel_month AS DOUBLE), 'y': CAST(observed AS DOUBLE)} "
    "ORDER BY rel_month) AS points FROM series GROUP BY business_unit",
)
RAYLEIGH_FIT_SQL = _fit_sql()
RAYLEIGH_FIT_WIDE_BOUNDS_SQL = _fit_sql(bounds=WIDE_BOUNDS)
RAYLEIGH_FIT_BROAD_CURVE_SQL = _fit_sql(bounds=BROAD_CURVE_BOUNDS)
RAYLEIGH_FIT_BY_SEGMENT_SQL = _fit_sql(SEGMENT)
RAYLEIGH_FIT_BY_SEGMENT_WIDE_BOUNDS_SQL = _fit_sql(SEGMENT, WIDE_BOUNDS)
RAYLEIGH_FIT_BY_PROJECT_SQL = _fit_sql(PROJECT)
RAYLEIGH_FIT_BY_PROJECT_WIDE_BOUNDS_SQL = _fit_sql(PROJECT, WIDE_BOUNDS)
RAYLEIGH_FIT_BY_UNIT_AND_METHODOLOGY_SQL = _fit_sql(UNIT_AND_METHODOLOGY)
FIT_STATUS_SQL = sql.with_ctes(
    _EV, sql.series_ctes(SEGMENT), sql.fit_ctes(SEGMENT),
    select="SELECT business_unit, max_month, observed_total, fit_status FROM info",
)
FIT_ERROR_PROFILE_SQL = sql.with_ctes(
    _EV,
    _POOLED,
    "pts AS (SELECT CAST(rel_month AS DOUBLE) AS t, CAST(observed AS DOUBLE) AS y FROM series)",
    "cand AS (SELECT unnest(list_distinct(list_concat(generate_series(1000, 500000, 500), [500000]))) AS i "
    "FROM (SELECT count(*) AS n FROM pts) WHERE n > 0)",
    f"""sums AS (
  SELECT c.i, sum(p.y * {sql._g('p.t', 'c.i', DEFAULT_BOUNDS)}) AS yg,
         sum({sql._g('p.t', 'c.i', DEFAULT_BOUNDS)} * {sql._g('p.t', 'c.i', DEFAULT_BOUNDS)}) AS gg
  FROM cand c JOIN pts p ON TRUE GROUP BY c.i
)""",
    f"withk AS (SELECT i, {sql._k('yg', 'gg', DEFAULT_BOUNDS)} AS k FROM sums)",
    select=f"""SELECT CAST(w.i AS DOUBLE) / 10000.0 AS sigma, w.k,
       sum((p.y - w.k * {sql._g('p.t', 'w.i', DEFAULT_BOUNDS)}) * (p.y - w.k * {sql._g('p.t', 'w.i', DEFAULT_BOUNDS)})) AS sse
FROM withk w JOIN pts p ON TRUE GROUP BY w.i, w.k""",
)
FIT_SUMMARY_SQL = sql.with_ctes(_EV, _POOLED, sql.fit_ctes(), select=_summary_select())
FIT_SUMMARY_BY_SEGMENT_SQL = sql.with_ctes(
    _EV, sql.series_ctes(SEGMENT), sql.fit_ctes(SEGMENT), select=_summary_select(SEGMENT)
)
FORECAST_GRID_SQL = sql.with_ctes(
    _EV,
    _POOLED,
    select="SELECT CAST(point AS INTEGER) AS point, CAST(point AS DOUBLE) * (max_month + 2) / 99.0 AS t "
    "FROM (SELECT max_month, unnest(generate_series(0, 99)) AS point FROM mx WHERE max_month IS NOT NULL)",
)
FORECAST_CURVE_SQL = sql.with_ctes(_EV, _POOLED, sql.fit_ctes(), select=_curve_select())
FORECAST_CURVE_BY_SEGMENT_SQL = sql.with_ctes(
    _EV, sql.series_ctes(SEGMENT), sql.fit_ctes(SEGMENT), select=_curve_select(SEGMENT)
)
CHART_SERIES_SQL = _chart_sql()
CHART_SERIES_BY_SEGMENT_SQL = _chart_sql(SEGMENT)
DEFECT_FORECAST_SQL = _forecast_sql(_EV)
DEFECT_FORECAST_WIDE_BOUNDS_SQL = _forecast_sql(_EV, bounds=WIDE_BOUNDS)
DEFECT_FORECAST_RELAXED_STATUS_SQL = _forecast_sql(_EV_RELAXED)
DEFECT_FORECAST_KEY_STARTS_SQL = _forecast_sql(_EV, name="project_key")
DEFECT_FORECAST_BY_SEGMENT_SQL = _forecast_sql(_EV, SEGMENT)
DEFECT_FORECAST_BY_PROJECT_SQL = _forecast_sql(_EV, PROJECT)


def rayleigh_fit_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pooled fit as a continuous bounded least-squares minimum."""
    return fit_global(packed_series(Star.load(spark, tables_dir)))
