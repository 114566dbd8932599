"""How far the forecasts can be trusted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from defectscope.functions.rayleigh import rayleigh_rate
from defectscope.operators import timeline as tl
from defectscope.operators.fit import WIDE_BOUNDS, FitBounds, fit_packed
from defectscope.operators.forecast import DEFAULT_HORIZON
from defectscope.operators.star import DEFAULT_BROADCAST_ROWS, sized_broadcast
from defectscope.plans import sql
from defectscope.plans.star import Star, packed_series

HISTORY_MONTHS = (3, 6, 12, 24)
HALF_SAMPLES = 200


def accuracy_by_history(star: Star, lengths: Sequence[int] = HISTORY_MONTHS, bounds: FitBounds = WIDE_BOUNDS) -> DataFrame:
    """``(history_months, n_projects, median_ratio, median_error)``: forecasts from a project's first months against its total.

    Every closed name with defects after the first ``history_months`` months
    is fitted on those months alone, up to the last of them with a defect.
    Its ratio is the predicted lifetime total over the actual one.  Names whose
    early defects all fall in month 1 have no fit and don't count.  A length
    without names has a row with null medians.
    """
    name = ["history_months", "project_name"]
    early = packed_series(star, ["project_name"]).select(
        "project_name", F.col("observed_total").alias("total"), "ys",
        F.explode(F.filter(F.array(*map(F.lit, lengths)), lambda a: a < F.col("max_month"))).alias("history_months"))
    last = F.array_max(F.transform(F.slice("ys", 1, F.col("history_months")), lambda y, i: F.when(y > 0, i + 1)))
    early = early.withColumn("max_month", last).withColumn("ys", F.slice("ys", 1, F.col("max_month"))).withColumn(
        "observed_total", F.aggregate("ys", F.lit(0).cast("long"), lambda a, y: a + y))
    ratio = F.col("k") / F.col("total")
    found = fit_packed(early, name, bounds, keep=["total"]).groupBy("history_months").agg(
        F.count("k").alias("n_projects"), F.median(ratio).alias("median_ratio"), F.median(F.abs(ratio - 1)).alias("median_error"))
    asked = star.defects.sparkSession.createDataFrame([(a,) for a in lengths], "history_months int")
    asked, _ = sized_broadcast(asked, DEFAULT_BROADCAST_ROWS)
    return found.join(asked, "history_months", "right").fillna(0, ["n_projects"])


def forecast_accuracy_by_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close forecasts from the first 3, 6, 12 and 24 months come to the defects a project ends up with."""
    return accuracy_by_history(Star.load(spark, tables_dir))


def half_sample_errors(star: Star, samples: int = HALF_SAMPLES, bounds: FitBounds = WIDE_BOUNDS,
                       horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """``(rel_month, predicted, predicted_error, sigma, sigma_error, k, k_error)`` of the pooled forecast.

    Errors are estimated by refits on half samples of the project names, each
    counted twice.  Half sample ``b`` holds the names for which the MD5 of
    ``b:name`` begins with a digit from 0 to 7, so reruns agree.  A value's
    error is the root mean square of how far the refits are from the fit of all
    names.  All are null if every project's defects fall in its first month.

    A name's months are packed before it is dealt to its samples, and counts
    are summed by sample and month where they are made, so what is shuffled
    doesn't grow with the number of projects.
    """
    drawn = F.filter(F.sequence(F.lit(1), F.lit(samples)),
                     lambda b: F.md5(F.concat_ws(":", b.cast("string"), F.col("project_name")).cast("binary")) < "8")
    dealt = packed_series(star, ["project_name"]).select("ys", F.explode(F.concat(F.array(F.lit(0)), drawn)).alias("sample"))
    months = dealt.select("sample", F.posexplode("ys").alias("at", "n")).where("n > 0").groupBy("sample", (F.col("at") + 1).alias("rel_month")).agg(
        F.sum(F.when(F.col("sample") == 0, F.col("n")).otherwise(2 * F.col("n"))).alias("observed"))
    # One row for each sample from here on.
    last = F.max("max_month").over(Window.partitionBy())
    packed = tl.pack_series(months, ["sample"]).withColumn("last", last).withColumn(
        "ys", F.concat("ys", F.array_repeat(F.lit(0).cast("long"), F.col("last") - F.col("max_month")))).withColumn("max_month", F.col("last"))
    fits = fit_packed(packed, ["sample"], bounds).withColumn("rel_month", F.explode(F.sequence(F.lit(1), F.col("max_month") + horizon)))
    curves = fits.withColumn("predicted", rayleigh_rate(F.col("rel_month").cast("double"), F.col("sigma"), F.col("k")))
    values = ["predicted", "sigma", "k"]
    of_all = [F.max(F.when(F.col("sample") == 0, F.col(v))).over(Window.partitionBy("rel_month")).alias(f"{v}_all") for v in values]
    errors = [c for v in values for c in (
        F.max(f"{v}_all").alias(v),
        F.sqrt(F.avg(F.when(F.col("sample") > 0, F.pow(F.col(v) - F.col(f"{v}_all"), 2)))).alias(f"{v}_error"))]
    return curves.select("sample", "rel_month", *values, *of_all).groupBy("rel_month").agg(*errors)


def forecast_uncertainty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pooled forecast with standard errors of its parameters and of each month."""
    return half_sample_errors(Star.load(spark, tables_dir))


# ---------------------------------------------------------------- results stated in SQL

FORECAST_ACCURACY_BY_HISTORY_SQL = sql.with_ctes(
    sql.events_cte(),
    sql.series_ctes(["project_name"]),
    "lengths AS (SELECT unnest([3, 6, 12, 24]) AS history_months)",
    """early AS (
  SELECT a.history_months, s.*, max(CASE WHEN s.observed > 0 THEN s.rel_month END) OVER (PARTITION BY a.history_months, s.project_name) AS latest
  FROM series s JOIN mx ON mx.project_name = s.project_name JOIN lengths a ON mx.max_month > a.history_months AND s.rel_month <= a.history_months
),
used AS (SELECT * FROM early WHERE rel_month <= latest)""",
    sql.fit_ctes(["history_months", "project_name"], WIDE_BOUNDS, source="used"),
    "totals AS (SELECT project_name, sum(observed) AS total FROM series GROUP BY project_name)",
    "ratios AS (SELECT f.history_months, f.k / t.total AS ratio FROM fit f JOIN totals t ON f.project_name = t.project_name WHERE f.k IS NOT NULL)",
    select="""SELECT CAST(a.history_months AS INTEGER) AS history_months, count(r.ratio) AS n_projects,
       median(r.ratio) AS median_ratio, median(abs(r.ratio - 1)) AS median_error
FROM lengths a LEFT JOIN ratios r ON r.history_months = a.history_months GROUP BY a.history_months""",
)

FORECAST_UNCERTAINTY_SQL = sql.with_ctes(
    sql.events_cte(),
    sql.series_ctes(["project_name"]),
    """sampled AS (
  SELECT b.sample, s.rel_month, sum(s.observed) * CASE WHEN b.sample = 0 THEN 1 ELSE 2 END AS n
  FROM series s JOIN (SELECT unnest(generate_series(0, 200)) AS sample) b
    ON b.sample = 0 OR md5(b.sample || ':' || s.project_name) < '8'
  GROUP BY b.sample, s.rel_month
),
every AS (SELECT DISTINCT a.sample, m.rel_month FROM sampled a, sampled m),
half AS (SELECT e.sample, e.rel_month, coalesce(s.n, 0) AS observed
         FROM every e LEFT JOIN sampled s ON s.sample = e.sample AND s.rel_month = e.rel_month)""",
    sql.fit_ctes(["sample"], WIDE_BOUNDS, source="half"),
    f"""curves AS (
  SELECT f.sample, m.rel_month, f.sigma, f.k, {sql.rate('m.rel_month::DOUBLE', 'f.sigma', 'f.k')} AS predicted
  FROM fit f, (SELECT unnest(generate_series(1, max(rel_month) + 2)) AS rel_month FROM half) m
)""",
    select="""SELECT CAST(c.rel_month AS INTEGER) AS rel_month,
       max(a.predicted) AS predicted, sqrt(avg((c.predicted - a.predicted) ** 2) FILTER (WHERE c.sample > 0)) AS predicted_error,
       max(a.sigma) AS sigma, sqrt(avg((c.sigma - a.sigma) ** 2) FILTER (WHERE c.sample > 0)) AS sigma_error,
       max(a.k) AS k, sqrt(avg((c.k - a.k) ** 2) FILTER (WHERE c.sample > 0)) AS k_error
FROM curves c JOIN curves a ON a.sample = 0 AND a.rel_month = c.rel_month GROUP BY c.rel_month""",
)
