"""Forecasts by what the defects themselves say: their severity, phase and component.

Such attributes vary within a project, so all of its defects set its start and
each defect then counts in its own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from defectscope.functions.rayleigh import rayleigh_rate
from defectscope.functions.text import plain_label
from defectscope.operators import forecast as fc
from defectscope.operators import star as star_ops
from defectscope.operators import timeline as tl
from defectscope.operators.fit import DEFAULT_BOUNDS, STATUS_OK, WIDE_BOUNDS, FitBounds, fit_packed
from defectscope.plans import sql
from defectscope.plans.star import Star
from defectscope.sinks.tables import ensure_checkpoint_dir

SEVERITY_WEIGHTS = {"Baja": 1, "Media": 2, "Alta": 3, "Crítica": 4}


def severity_weight(severity: Column, weights: dict[str, int] = SEVERITY_WEIGHTS) -> Column:
    """The weight of a severity, whatever its case, accents and white space; 1 for null and unknown ones."""
    label, weight = plain_label(severity), F.lit(1)
    for name, value in weights.items():
        weight = F.when(label == plain_label(F.lit(name)), F.lit(value)).otherwise(weight)
    return weight.cast("long")


def attribute_counts(star: Star, attribute: str) -> DataFrame:
    """``(attribute, rel_month, observed)`` of the named closed-project defects; only months with some."""
    ev = star_ops.closed_events(star.defects, star.projects, star.calendar, defect_columns=[attribute])
    return tl.attribute_histogram(ev, [attribute])


def weighted_forecast(star: Star, bounds: FitBounds = WIDE_BOUNDS) -> DataFrame:
    """``(rel_month, observed, weighted, predicted, sigma, k)``: the curve is fitted to the weights, not the counts."""
    ensure_checkpoint_dir(star.defects.sparkSession)
    graded = Star(star.defects.withColumn("weight", severity_weight(F.col("severity"))), star.projects, star.calendar)
    months = attribute_counts(graded, "weight").groupBy("rel_month").agg(
        F.sum("observed").alias("observed"), F.sum(F.col("observed") * F.col("weight")).alias("weighted")).checkpoint()
    curve = fc.forecast_rows(fit_packed(tl.pack_series(months, y="weighted"), bounds=bounds, keep=["ys"]))
    return curve.withColumnRenamed("observed", "weighted").join(months.select("rel_month", "observed"), "rel_month", "left").select(
        "rel_month", F.coalesce("observed", F.lit(0)).alias("observed"), "weighted", "predicted", "sigma", "k")


def severity_weighted_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pooled forecast with grave defects counting for more."""
    return weighted_forecast(Star.load(spark, tables_dir))


def phase_forecast(star: Star, bounds: FitBounds = DEFAULT_BOUNDS) -> DataFrame:
    """Each phase's series with its own fit and its peak, the earliest of its largest months."""
    fits = fit_packed(tl.pack_series(attribute_counts(star, "phase"), ["phase"]), ["phase"], bounds, keep=["ys"])
    peak = F.array_position("ys", F.array_max("ys")).cast("int")
    rows = fits.select("phase", "sigma", "k", "k_at_bound", "fit_status", peak.alias("peak_month"), F.posexplode("ys").alias("before", "observed"))
    month = (F.col("before") + 1).cast("int")
    predicted = F.when(F.col("fit_status") == STATUS_OK, rayleigh_rate(month.cast("double"), F.col("sigma"), F.col("k")))
    return rows.select("phase", month.alias("rel_month"), "observed", "peak_month", predicted.alias("predicted"), "sigma", "k", "k_at_bound")


def defect_forecast_by_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed and fitted defects per project month for each phase in which they were found."""
    return phase_forecast(Star.load(spark, tables_dir))


def component_defect_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each component's share of the defects of each project month."""
    counts = attribute_counts(Star.load(spark, tables_dir), "component")
    month = F.sum("observed").over(Window.partitionBy("rel_month"))
    return counts.select(
        "rel_month", "component", F.col("observed").alias("defects"), month.alias("month_defects"), (F.col("observed") / month).alias("share"))


# ---------------------------------------------------------------- results stated in SQL

_LABEL = r"regexp_replace(lower(strip_accents(nfc_normalize(d.severity))), '\s+', '', 'g')"
_EVENTS = f"""ev AS (
  SELECT p.project_name, c.day_date AS defect_date, d.phase, d.component,
         CASE {_LABEL} WHEN 'media' THEN 2 WHEN 'alta' THEN 3 WHEN 'critica' THEN 4 ELSE 1 END AS weight
  FROM defects d JOIN projects p ON d.project_key = p.project_key JOIN calendar_days c ON d.date_key = c.date_key
  WHERE {sql.CLOSED_SQL} AND p.project_name IS NOT NULL
),
st AS (SELECT project_name, min(defect_date) AS start_date FROM ev GROUP BY project_name),
placed AS (
  SELECT e.*, CAST((year(e.defect_date) - year(s.start_date)) * 12 + month(e.defect_date) - month(s.start_date) + 1 AS INTEGER) AS rel_month
  FROM ev e JOIN st s ON e.project_name = s.project_name
)"""
_RATE = sql.rate("CAST(s.rel_month AS DOUBLE)", "f.sigma", "f.k")

SEVERITY_WEIGHTED_FORECAST_SQL = sql.with_ctes(
    _EVENTS,
    "months AS (SELECT unnest(generate_series(1, max(rel_month))) AS rel_month FROM placed)",
    """series AS (
  SELECT CAST(m.rel_month AS INTEGER) AS rel_month, count(p.weight) AS n, CAST(coalesce(sum(p.weight), 0) AS BIGINT) AS observed
  FROM months m LEFT JOIN placed p ON p.rel_month = m.rel_month GROUP BY m.rel_month
)""",
    sql.fit_ctes(bounds=WIDE_BOUNDS),
    select=f"""SELECT s.rel_month, s.n AS observed, s.observed AS weighted, CASE WHEN f.fit_status = 'ok' THEN {_RATE} END AS predicted, f.sigma, f.k
FROM series s, fit f""",
)

DEFECT_FORECAST_BY_PHASE_SQL = sql.with_ctes(
    _EVENTS,
    "months AS (SELECT phase, unnest(generate_series(1, max(rel_month))) AS rel_month FROM placed GROUP BY phase)",
    """series AS (
  SELECT m.phase, CAST(m.rel_month AS INTEGER) AS rel_month, count(p.weight) AS observed
  FROM months m LEFT JOIN placed p ON p.rel_month = m.rel_month AND p.phase IS NOT DISTINCT FROM m.phase GROUP BY m.phase, m.rel_month
)""",
    sql.fit_ctes(["phase"]),
    select=f"""SELECT s.phase, s.rel_month, s.observed,
       first_value(s.rel_month) OVER (PARTITION BY s.phase ORDER BY s.observed DESC, s.rel_month) AS peak_month,
       CASE WHEN f.fit_status = 'ok' THEN {_RATE} END AS predicted, f.sigma, f.k, f.k_at_bound
FROM series s JOIN fit f ON f.phase IS NOT DISTINCT FROM s.phase""",
)

COMPONENT_DEFECT_SHARE_SQL = sql.with_ctes(
    _EVENTS,
    select="""SELECT rel_month, component, count(*) AS defects, CAST(sum(count(*)) OVER (PARTITION BY rel_month) AS BIGINT) AS month_defects,
       count(*) / sum(count(*)) OVER (PARTITION BY rel_month) AS share
FROM placed GROUP BY rel_month, component""",
)
