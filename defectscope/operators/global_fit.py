"""The Rayleigh fit as a continuous bounded least-squares minimum.

For a fixed sigma the best k is exact (clipped closed form), so the error is
a function of sigma alone.  Sigma is scanned on a geometric grid (ratio
``1 + scan_ratio``) across the whole box, which brackets every basin wider
than one grid step; each local minimum of the scan is then refined by zooming:
a fine grid across its bracket, then a finer grid around the best point of
that, for a fixed number of rounds.  The best refined point wins.  Scan and
zoom rounds are code-generated row aggregations partitioned by series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectscope.functions.rayleigh import rayleigh_g
from defectscope.operators.fit import DEFAULT_BOUNDS, STATUS_OK, FitBounds, best_k, curve_sums
from defectscope.sinks.tables import ensure_checkpoint_dir

def _profile_min(rows: DataFrame, keys: Sequence[str], b: FitBounds) -> DataFrame:
    """Per ``keys``, the sigma ``_s`` with the lowest score over rows ``(*keys, _t, _y, _s)``."""
    g = rayleigh_g(F.col("_t"), F.col("_s"))
    sums = rows.groupBy(*keys, "_s").agg(F.sum(F.col("_y") * g).alias("yg"), F.sum(g * g).alias("gg"))
    k = best_k(F.col("yg"), F.col("gg"), b)
    scored = sums.select(*keys, F.struct((k * k * F.col("gg") - k * F.col("yg") * 2.0).alias("f"), "_s").alias("_m"))
    return scored.groupBy(*keys).agg(F.min("_m").alias("_m")).select(*keys, "_m.f", "_m._s")


def fit_global(packed: DataFrame, by: Sequence[str] = (), bounds: FitBounds = DEFAULT_BOUNDS,
               scan_ratio: float = 1e-3, zoom_steps: int = 100, zoom_rounds: int = 4) -> DataFrame:
    """``(*by, sigma, k, sse, observed_total, fit_status)`` per packed series."""
    b = bounds
    ys = F.col("ys")
    status = (
        F.when(F.col("max_month").isNull(), F.lit("no_data"))
        .when(F.col("max_month") <= 1, F.lit("underdetermined"))
        .otherwise(F.lit(STATUS_OK))
    )
    ensure_checkpoint_dir(packed.sparkSession)
    base = (
        packed.withColumn("fit_status", status)
        .withColumn("_sid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    n_grid = int(math.ceil(math.log(b.sigma_max / b.sigma_min) / math.log1p(scan_ratio)))
    grid = F.transform(
        F.sequence(F.lit(0), F.lit(n_grid)),
        lambda j: F.least(F.lit(b.sigma_min) * F.pow(F.lit(1.0 + scan_ratio), j), F.lit(b.sigma_max)),
    )
    parallelism = packed.sparkSession.sparkContext.defaultParallelism
    points = (
        base.where(F.col("fit_status") == STATUS_OK)
        .select("_sid", F.posexplode("ys").alias("_j", "_y"))
        .select("_sid", (F.col("_j") + 1).cast("double").alias("_t"), F.col("_y").cast("double").alias("_y"))
        .repartition(parallelism, "_sid")
    )
    scan = points.select("_sid", "_t", "_y", F.posexplode(grid).alias("_pos", "_s"))
    g = rayleigh_g(F.col("_t"), F.col("_s"))
    sums = scan.groupBy("_sid", "_pos", "_s").agg(F.sum(F.col("_y") * g).alias("yg"), F.sum(g * g).alias("gg"))
    k = best_k(F.col("yg"), F.col("gg"), b)
    profile = sums.select("_sid", F.struct("_pos", "_s", (k * k * F.col("gg") - k * F.col("yg") * 2.0).alias("f")).alias("p"))
    curves = profile.groupBy("_sid").agg(F.array_sort(F.collect_list("p")).alias("_prof"))
    # Local minima of the scan: compare each point with shifted copies of the
    # profile (no element lookups inside the per-point lambda).
    prof = F.col("_prof")
    n = F.size(prof)
    prevs = F.concat(F.slice(prof, 1, 1), F.slice(prof, 1, n - 1))
    nexts = F.concat(F.slice(prof, 2, n - 1), F.slice(prof, n, 1))
    zipped = F.arrays_zip(prof.alias("p"), prevs.alias("prev"), nexts.alias("next"))
    # A flat stretch (k clipped, or a curve too narrow to matter) counts once,
    # at its right end; the last grid point is a candidate like the first.
    minima = F.filter(
        zipped,
        lambda z, i: (z["p"]["f"] <= z["prev"]["f"]) & ((z["p"]["f"] < z["next"]["f"]) | (i == n - 1)),
    )
    brackets = curves.select(
        "_sid",
        F.transform(minima, lambda z: F.struct(z["prev"]["_s"].alias("lo"), z["next"]["_s"].alias("hi"))).alias("_br"),
    )
    # Zoom into every bracket: a grid of zoom_steps across it, then the same
    # around the best point found, each round narrowing by zoom_steps / 2.
    boxes = brackets.select("_sid", F.posexplode("_br").alias("_bid", "_box")).select(
        "_sid", "_bid", F.col("_box.lo").alias("_lo"), F.col("_box.hi").alias("_hi")
    )
    for _ in range(zoom_rounds):
        width = F.col("_hi") - F.col("_lo")
        grid_s = F.transform(F.sequence(F.lit(0), F.lit(zoom_steps)), lambda j: F.col("_lo") + width * j / float(zoom_steps))
        rows = points.join(boxes, "_sid").select("_sid", "_bid", "_t", "_y", F.explode(grid_s).alias("_s"), "_lo", "_hi")
        found = _profile_min(rows, ["_sid", "_bid", "_lo", "_hi"], b)
        step = (F.col("_hi") - F.col("_lo")) / float(zoom_steps)
        boxes = found.select(
            "_sid",
            "_bid",
            F.greatest(F.col("_s") - step, F.col("_lo")).alias("_lo"),
            F.least(F.col("_s") + step, F.col("_hi")).alias("_hi"),
            "f",
            "_s",
        )
    best_per_series = boxes.groupBy("_sid").agg(F.min(F.struct("f", "_s")).alias("_best"))
    refined = base.join(best_per_series, "_sid", "left")
    # Materialize the chosen sigma (one row per series) so the search is not
    # inlined into the per-month expressions that use sigma below.
    chosen = (
        refined.select(*by, "ys", "observed_total", "fit_status", F.col("_best._s").alias("sigma"))
        .checkpoint(eager=True)
    )
    yg, gg = curve_sums(ys, F.col("sigma"))
    with_k = chosen.withColumn("k", best_k(yg, gg, b))
    gs = F.transform(ys, lambda y, j: rayleigh_g((j + 1).cast("double"), F.col("sigma")))
    with_g = with_k.withColumn("_g", gs)
    sse = F.aggregate(
        F.zip_with(ys, F.col("_g"), lambda y, g2: F.pow(y.cast("double") - F.col("k") * g2, 2)),
        F.lit(0.0),
        lambda a, x: a + x,
    )
    ok = F.col("fit_status") == STATUS_OK
    return with_g.select(
        *by,
        F.when(ok, F.col("sigma")).alias("sigma"),
        F.when(ok, F.col("k")).alias("k"),
        F.when(ok, sse).alias("sse"),
        F.col("observed_total").cast("long").alias("observed_total"),
        "fit_status",
    )
