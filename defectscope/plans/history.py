"""How the portfolio looked over time: backtests, restatements, cohorts, and
outlooks for projects that are still open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from defectscope.functions.dates import moment, month_index, yyyymm, yyyymm_of_index
from defectscope.functions.rayleigh import rayleigh_rate
from defectscope.operators import star as star_ops
from defectscope.operators import timeline as tl
from defectscope.operators.fit import DEFAULT_BOUNDS, STATUS_NO_DATA, STATUS_OK, FitBounds, fit_packed
from defectscope.operators.forecast import DEFAULT_HORIZON
from defectscope.operators.nowcast import nowcast
from defectscope.plans import sql
from defectscope.plans.star import Star, events
from defectscope.sinks.tables import ensure_checkpoint_dir
from defectscope.sources.tables import read_table

DEFAULT_FIRST_CUTOFF = dt.date(2015, 1, 1)
DEFAULT_LAST_CUTOFF = dt.date(2026, 7, 1)
DEFAULT_RESTATEMENT_CUTOFF = dt.datetime(2024, 1, 1)


def _month_number(d: dt.date) -> int:
    return d.year * 12 + d.month


def backtest(star: Star, first_cutoff: dt.date = DEFAULT_FIRST_CUTOFF, last_cutoff: dt.date = DEFAULT_LAST_CUTOFF,
             bounds: FitBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Refit the pooled series as of the first day of every month in a range.

    For a cutoff on the first of a month, keeping defects dated before it
    keeps whole calendar months, and a project kept at all keeps the start
    it has over the full history.  So one table of counts per (calendar
    month, project month), which is bounded by the calendar span squared, is
    fanned out to the cutoffs that include each calendar month, and all
    cutoffs are fitted in one job.
    """
    first, last = _month_number(first_cutoff), _month_number(last_cutoff)
    timeline = tl.timeline(events(star))
    cells = timeline.groupBy("abs_month", "rel_month").agg(F.sum("n").alias("n"))
    fanned = cells.select(
        "rel_month",
        "n",
        # sequence() counts down when start > stop, so months after the last cutoff get none.
        F.explode(
            F.when(
                F.col("abs_month") < last,
                F.sequence(F.greatest(F.col("abs_month") + 1, F.lit(first)), F.lit(last)),
            )
        ).alias("cutoff_month"),
    )
    hist = fanned.groupBy("cutoff_month", "rel_month").agg(F.sum("n").cast("long").alias("observed"))
    fits = fit_packed(tl.pack_series(hist, ["cutoff_month"]), ["cutoff_month"], bounds)
    cutoffs = star.defects.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("cutoff_month"))
    cutoffs, _ = star_ops.sized_broadcast(cutoffs, star_ops.DEFAULT_BROADCAST_ROWS)
    joined = fits.join(cutoffs, "cutoff_month", "right")
    cutoff = F.make_date(
        F.floor((F.col("cutoff_month") - 1) / 12).cast("int"), (F.pmod(F.col("cutoff_month") - 1, F.lit(12)) + 1).cast("int"), F.lit(1)
    )
    return joined.select(
        cutoff.alias("cutoff"),
        "max_month",
        "observed_total",
        "sigma",
        "k",
        "sse",
        F.coalesce(F.col("fit_status"), F.lit(STATUS_NO_DATA)).alias("fit_status"),
    )


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pooled fit refitted with only the defects reported before each monthly cutoff."""
    return backtest(Star.load(spark, tables_dir))


def restatements(star: Star, cutoff: dt.datetime = DEFAULT_RESTATEMENT_CUTOFF,
                 broadcast_rows: int = star_ops.DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Names whose first defect date moved because of rows loaded after ``cutoff``."""
    proj, _ = star_ops.sized_broadcast(
        star_ops.closed_projects(star.projects).select("project_key", "project_name"), broadcast_rows
    )
    cal, _ = star_ops.sized_broadcast(
        star.calendar.select("date_key", F.col("day_date").alias("defect_date")), broadcast_rows
    )
    early = F.col("loaded_at") <= moment(cutoff)
    facts = star.defects.select("project_key", "date_key", early.alias("_early"))
    joined = facts.join(cal, "date_key").join(proj, "project_key").where(F.col("project_name").isNotNull())
    starts = joined.groupBy("project_name").agg(
        F.min(F.when(F.col("_early"), F.col("defect_date"))).alias("start_before"),
        F.min("defect_date").alias("start_after"),
    )
    moved = starts.where(F.col("start_before").isNotNull() & (F.col("start_before") != F.col("start_after")))
    return moved.select(
        "project_name",
        "start_before",
        "start_after",
        (month_index("start_before") - month_index("start_after")).cast("int").alias("months_shift"),
    )


def late_defect_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed names whose start moved because of back-dated rows loaded after the cutoff."""
    return restatements(Star.load(spark, tables_dir))


def cohort_series(star: Star) -> DataFrame:
    """Defects per project month for names grouped by the calendar month they started."""
    timeline = tl.timeline(events(star)).withColumn("start_month", yyyymm("start_date"))
    months = timeline.groupBy("start_month", "rel_month").agg(F.sum("n").alias("observed"), F.count("*").alias("names"))
    # Every name has defects in its first month, so that month's names are all of the cohort.
    cohort = ["start_month", "n_projects"]
    first = F.max(F.when(F.col("rel_month") == 1, F.col("names"))).over(Window.partitionBy("start_month"))
    packed = tl.pack_series(months.withColumn("n_projects", first), cohort)
    return tl.dense_series(packed, cohort).select("start_month", "rel_month", "observed", "n_projects")


def start_cohort_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly defect series of cohorts of closed names that started in the same month."""
    return cohort_series(Star.load(spark, tables_dir))


def open_events(star: Star) -> DataFrame:
    """Weighted events of projects that have a status and aren't closed."""
    open_projects = star.projects.where(
        F.col("status").isNotNull() & ~F.col("status").isin(*star_ops.CLOSED_STATUSES)
    )
    return star_ops.star_events(star.defects, open_projects, star.calendar, ["project_name"])


def open_outlook(star: Star, bounds: FitBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Expected remaining defects of each open project name from its own fit."""
    packed = tl.pack_series(tl.monthly_histogram(tl.timeline(open_events(star)), ["project_name"]), ["project_name"])
    fits = fit_packed(packed, ["project_name"], bounds)
    ok = F.col("fit_status") == STATUS_OK
    return fits.select(
        "project_name",
        "max_month",
        "observed_total",
        "sigma",
        "k",
        F.when(ok, F.col("k") - F.col("observed_total")).alias("remaining"),
        "fit_status",
    )


def open_project_defect_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remaining defects expected for each open project name."""
    return open_outlook(Star.load(spark, tables_dir))


def open_portfolio(star: Star, bounds: FitBounds = DEFAULT_BOUNDS, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """``(calendar_month, observed, predicted)`` of all open projects together, to ``horizon`` months after the last event.

    Every name's curve starts in its own month and runs on past its last
    defect; the curves are added up by calendar month.  A name without a good
    fit adds its defects but no prediction.  ``observed`` is null in the months
    still to come.
    """
    ensure_checkpoint_dir(star.defects.sparkSession)
    name = ["project_name", "start_month"]
    packed = tl.pack_series(tl.monthly_histogram(tl.timeline(open_events(star)), name), name).checkpoint()
    last = packed.agg(F.max(F.col("start_month") + F.col("max_month") - 1)).first()[0]
    t = F.col("month") - F.col("start_month") + 1
    months = fit_packed(packed, name, bounds, keep=["ys"]).withColumn(
        "month", F.explode(F.sequence("start_month", F.lit(last).cast("int") + horizon)))
    curve = F.when(F.col("fit_status") == STATUS_OK, rayleigh_rate(t.cast("double"), F.col("sigma"), F.col("k")))
    total = months.groupBy("month").agg(
        F.sum(F.coalesce(F.get("ys", t - 1), F.lit(0))).alias("observed"), F.coalesce(F.sum(curve), F.lit(0.0)).alias("predicted"))
    return total.select(
        yyyymm_of_index("month").alias("calendar_month"), F.when(F.col("month") <= F.lit(last), F.col("observed")).alias("observed"), "predicted")


def open_portfolio_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defects of the whole open portfolio per calendar month, observed and expected, two months ahead."""
    return open_portfolio(Star.load(spark, tables_dir))


def late_defects(defects: DataFrame, calendar: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """``(report_month, loaded, expected, final_count)``: see :func:`defectscope.operators.nowcast.nowcast`.

    Counts every defect row with a day in the calendar, repeats included.
    ``as_of`` is the first day of a month.
    """
    days, _ = star_ops.sized_broadcast(calendar.select("date_key", month_index("day_date").alias("month")), star_ops.DEFAULT_BROADCAST_ROWS)
    cells = defects.select("date_key", month_index("loaded_at").alias("load_month")).join(days, "date_key").groupBy(
        "month", "load_month").agg(F.count("*").alias("n"))
    found = nowcast(cells, None if as_of is None else _month_number(as_of))
    return found.select(yyyymm_of_index("month").alias("report_month"), "loaded", "expected", "final_count")


def late_defect_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many defects of each report month to expect once late ones are loaded, and how many have been since."""
    return late_defects(read_table(spark, tables_dir, "defects"), read_table(spark, tables_dir, "calendar_days"))


# ---------------------------------------------------------------- results stated in SQL

LATE_DEFECT_NOWCAST_SQL = """WITH r AS (
  SELECT year(c.day_date) * 12 + month(c.day_date) AS m, year(d.loaded_at) * 12 + month(d.loaded_at) AS lm, c.day_date
  FROM defects d JOIN calendar_days c ON d.date_key = c.date_key
),
cells AS (SELECT m, greatest(lm - m, 0) AS delay, lm < (SELECT max(m) + 1 FROM r) AS before,
                 (SELECT max(m) FROM r) - m AS age FROM r),
c AS (SELECT m, age, d, count(*) FILTER (WHERE before AND delay <= d) AS n
      FROM cells, (SELECT unnest(generate_series(0, 400)) AS d) WHERE d <= age GROUP BY ALL),
f AS (SELECT a.d, CASE WHEN sum(a.n) = 0 THEN 1 ELSE sum(b.n) / sum(a.n) END AS f
      FROM c a JOIN c b ON a.m = b.m AND b.d = a.d + 1 WHERE a.age > a.d GROUP BY a.d),
total AS (SELECT m, count(*) AS final_count FROM r GROUP BY m)
SELECT CAST((c.m - 1) // 12 * 100 + (c.m - 1) % 12 + 1 AS INTEGER) AS report_month, c.n AS loaded,
       c.n * coalesce((SELECT product(f) FROM f WHERE f.d >= c.age), 1) AS expected, t.final_count
FROM c JOIN total t ON c.m = t.m WHERE c.d = c.age"""

FORECAST_BACKTEST_SQL = sql.with_ctes(
    sql.events_cte(),
    "cutoffs AS (SELECT CAST(unnest(generate_series(DATE '2015-01-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS DATE) AS cutoff)",
    "evc AS (SELECT c.cutoff, e.* FROM ev e JOIN cutoffs c ON e.defect_date < c.cutoff)",
    sql.series_ctes(["cutoff"], source="evc"),
    sql.fit_ctes(["cutoff"]),
    select="""SELECT c.cutoff, f.max_month, f.observed_total, f.sigma, f.k, f.sse, coalesce(f.fit_status, 'no_data') AS fit_status
FROM cutoffs c LEFT JOIN fit f ON f.cutoff = c.cutoff""",
)

LATE_DEFECT_RESTATEMENTS_SQL = """WITH ev AS (
  SELECT p.project_name, c.day_date AS defect_date, d.loaded_at
  FROM defects d
  JOIN projects p ON d.project_key = p.project_key
  JOIN calendar_days c ON d.date_key = c.date_key
  WHERE p.status IN ('Completado', 'Terminado') AND p.project_name IS NOT NULL
),
starts AS (
  SELECT project_name,
         min(defect_date) FILTER (WHERE loaded_at <= TIMESTAMP '2024-01-01 00:00:00') AS start_before,
         min(defect_date) AS start_after
  FROM ev GROUP BY project_name
)
SELECT project_name, start_before, start_after,
       CAST((year(start_before) - year(start_after)) * 12 + month(start_before) - month(start_after) AS INTEGER) AS months_shift
FROM starts WHERE start_before IS NOT NULL AND start_before <> start_after"""

START_COHORT_SERIES_SQL = sql.with_ctes(
    sql.events_cte(),
    "c_st AS (SELECT project_name, min(defect_date) AS start_date FROM ev WHERE project_name IS NOT NULL GROUP BY project_name)",
    "evc AS (SELECT e.*, year(s.start_date) * 100 + month(s.start_date) AS start_month "
    "FROM ev e JOIN c_st s ON e.project_name = s.project_name)",
    "sizes AS (SELECT year(start_date) * 100 + month(start_date) AS start_month, count(*) AS n_projects FROM c_st GROUP BY 1)",
    sql.series_ctes(["start_month"], source="evc"),
    select="""SELECT CAST(s.start_month AS INTEGER) AS start_month, s.rel_month, s.observed, CAST(z.n_projects AS BIGINT) AS n_projects
FROM series s JOIN sizes z ON s.start_month = z.start_month""",
)

OPEN_PROJECT_DEFECT_OUTLOOK_SQL = sql.with_ctes(
    sql.events_cte(project_filter="p.status IS NOT NULL AND p.status NOT IN ('Completado', 'Terminado')"),
    sql.series_ctes(["project_name"]),
    sql.fit_ctes(["project_name"]),
    select="""SELECT project_name, max_month, observed_total, sigma, k,
       CASE WHEN fit_status = 'ok' THEN k - observed_total END AS remaining, fit_status FROM fit""",
)

OPEN_PORTFOLIO_FORECAST_SQL = sql.with_ctes(
    sql.events_cte(project_filter="p.status IS NOT NULL AND p.status NOT IN ('Completado', 'Terminado')"),
    sql.series_ctes(["project_name"]),
    sql.fit_ctes(["project_name"]),
    "seen AS (SELECT year(defect_date) * 12 + month(defect_date) AS m, count(*) AS n FROM named GROUP BY 1)",
    "months AS (SELECT unnest(generate_series(min(m), max(m) + 2)) AS m, max(m) AS latest FROM seen)",
    "own AS (SELECT f.sigma, f.k, year(s.start_date) * 12 + month(s.start_date) AS first "
    "FROM fit f JOIN st s ON f.project_name = s.project_name WHERE f.fit_status = 'ok')",
    f"curves AS (SELECT m.m, sum({sql.rate('(m.m - o.first + 1)::DOUBLE', 'o.sigma', 'o.k')}) AS predicted "
    "FROM months m JOIN own o ON o.first <= m.m GROUP BY m.m)",
    select="""SELECT CAST((m.m - 1) // 12 * 100 + (m.m - 1) % 12 + 1 AS INTEGER) AS calendar_month,
       CASE WHEN m.m <= latest THEN coalesce(s.n, 0) END AS observed, coalesce(c.predicted, 0) AS predicted
FROM months m LEFT JOIN seen s ON s.m = m.m LEFT JOIN curves c ON c.m = m.m""",
)


__all__ = [
    "backtest",
    "cohort_series",
    "forecast_backtest",
    "late_defect_nowcast",
    "late_defects",
    "late_defect_restatements",
    "open_events",
    "open_outlook",
    "open_portfolio",
    "open_portfolio_forecast",
    "open_project_defect_outlook",
    "restatements",
    "start_cohort_series",
]
