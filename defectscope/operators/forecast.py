"""Forecasts from fitted series: evaluation grid, curve and chart data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectscope.functions.rayleigh import rayleigh_rate
from defectscope.operators.fit import STATUS_OK

DEFAULT_POINTS = 100
DEFAULT_HORIZON = 2


def forecast_grid(fits: DataFrame, by: Sequence[str] = (), points: int = DEFAULT_POINTS,
                  horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """``(*by, point, t)``: ``points`` evenly spaced times from 0 to max_month + horizon.

    Rows with a null ``max_month`` give no points.
    """
    return (
        fits.where(F.col("max_month").isNotNull())
        .select(*by, "max_month", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .select(
            *by,
            F.col("point").cast("int"),
            ((F.col("point") * (F.col("max_month") + horizon)) / float(points - 1)).alias("t"),
        )
    )


def forecast_curve(fits: DataFrame, by: Sequence[str] = (), points: int = DEFAULT_POINTS,
                   horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """``(*by, point, t, predicted)`` for every series whose fit is ok."""
    ok = fits.where(F.col("fit_status") == STATUS_OK)
    grid = (
        ok.select(*by, "max_month", "sigma", "k", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .withColumn("t", (F.col("point") * (F.col("max_month") + horizon)) / float(points - 1))
    )
    return grid.select(
        *by, F.col("point").cast("int"), "t", rayleigh_rate("t", "sigma", "k").alias("predicted")
    )


def forecast_rows(fitted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Observed and fitted counts per month of each fitted packed series.

    ``fitted`` is the output of ``fit_packed(..., keep=["ys"])``.  Returns
    ``(*by, rel_month, observed, predicted, sigma, k)``; the last three are
    null unless the series' fit is ok.
    """
    ok = F.col("fit_status") == STATUS_OK
    rows = fitted.select(*by, "sigma", "k", "fit_status", F.posexplode("ys").alias("_pos", "observed"))
    rel = (F.col("_pos") + 1).cast("int")
    return rows.select(
        *by,
        rel.alias("rel_month"),
        F.col("observed").cast("long"),
        F.when(ok, rayleigh_rate(rel.cast("double"), F.col("sigma"), F.col("k"))).alias("predicted"),
        F.when(ok, F.col("sigma")).alias("sigma"),
        F.when(ok, F.col("k")).alias("k"),
    )


def chart_rows(series: DataFrame, curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Observed bars and the predicted line in one table: ``(*by, kind, t, value)``."""
    observed = series.select(
        *by,
        F.lit("observed").alias("kind"),
        F.col("rel_month").cast("double").alias("t"),
        F.col("observed").cast("double").alias("value"),
    )
    predicted = curve.select(
        *by, F.lit("predicted").alias("kind"), F.col("t").cast("double"), F.col("predicted").cast("double").alias("value")
    )
    return observed.unionByName(predicted)
