"""Bounded least-squares Rayleigh fit as a Spark column expression.

The model ``k * g(t, sigma)`` with ``g = t / sigma^2 * exp(-t^2 / (2 sigma^2))``
is linear in ``k``.  For a fixed sigma the best ``k`` is therefore exact:
``K(sigma) = clip(sum(y g) / sum(g^2), k_min, k_max)`` (the error is a convex
quadratic in k), and only sigma needs a search (variable projection, Golub
and Pereyra 1973).  Sigma is searched on the lattice ``sigma = i / 10000``
in three stages:

1. every ``i`` from the lower bound in steps of 500, plus the upper bound;
2. the stage-1 best +- 500 in steps of 25;
3. the stage-2 best +- 25 in steps of 1.

Each candidate is scored by ``K^2 sum(g^2) - 2 K sum(y g)``, the squared error
less the constant ``sum(y^2)``.  Among candidates whose score is within
``1e-10 * |best|`` of the best, the largest sigma wins: where the error is flat
(an empty month 2 makes it so for small sigma) rounding noise would otherwise
decide.

The search runs on rows.  The packed series (one row per series, bounded by
the calendar span) are checkpointed with a numeric series id and exploded to
one row per month, hash-partitioned by that id over all cores.  Each stage
expands the months of every series by its candidates and sums per (series,
candidate) in code-generated aggregations; because everything is partitioned
by the series id, no stage shuffles the months or the candidates.  Tasks get a
bounded number of series, so that their candidates fit in memory however many
series there are.  The first and largest stage expands only months with
defects: ``sum(g^2)`` over t = 1..n depends on the candidate and the series
length alone and comes from one shared prefix-sum table.  The cost per series
is about 1,100 candidates times its number of months, whatever its defect
volume, so one hot project costs no more than any other project of the same
length.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from defectscope.functions.rayleigh import rayleigh_g
from defectscope.operators.star import DEFAULT_BROADCAST_ROWS
from defectscope.sinks.tables import ensure_checkpoint_dir

STATUS_OK = "ok"
STATUS_NO_DATA = "no_data"
STATUS_UNDERDETERMINED = "underdetermined"
STATUS_INVALID = "invalid_input"

FIT_COLUMNS = (
    "sigma",
    "k",
    "sse",
    "max_month",
    "observed_total",
    "sigma_at_bound",
    "k_at_bound",
    "fit_status",
)

# Most series, on average, that one task searches: each has about a thousand candidates at a time.
SERIES_PER_TASK = 500


@dataclass(frozen=True)
class FitBounds:
    """Search box and lattice of the fit.

    The defaults are the classic bounds: sigma in [0.1, 50] and k in
    [0.1, 1000].  Large portfolios exceed a total of 1000 defects; raise
    ``k_max`` (for example to 1e9) so that k is not clipped.
    """

    sigma_min: float = 0.1
    sigma_max: float = 50.0
    k_min: float = 0.1
    k_max: float = 1000.0
    lattice: int = 10000
    coarse_step: int = 500
    mid_span: int = 500
    mid_step: int = 25
    fine_span: int = 25
    tie_tolerance: float = 1e-10

    def __post_init__(self) -> None:
        # Below sigma ~ 0.04 sum(g^2) underflows to 0 and K(sigma) is undefined.
        if not (0.05 <= self.sigma_min <= self.sigma_max):
            raise ValueError("sigma bounds must satisfy 0.05 <= sigma_min <= sigma_max")
        if not (0 < self.k_min <= self.k_max):
            raise ValueError("k bounds must satisfy 0 < k_min <= k_max")

    @property
    def i_min(self) -> int:
        return int(round(self.sigma_min * self.lattice))

    @property
    def i_max(self) -> int:
        return int(round(self.sigma_max * self.lattice))

    def coarse_column(self) -> Column:
        """Stage-1 lattice indices as an array column."""
        grid = F.sequence(F.lit(self.i_min), F.lit(self.i_max), F.lit(self.coarse_step))
        if (self.i_max - self.i_min) % self.coarse_step == 0:
            return grid
        return F.concat(grid, F.array(F.lit(self.i_max)))

    def coarse_candidates(self) -> list[int]:
        """Stage-1 lattice indices."""
        out = list(range(self.i_min, self.i_max + 1, self.coarse_step))
        if out[-1] != self.i_max:
            out.append(self.i_max)
        return out


DEFAULT_BOUNDS = FitBounds()
WIDE_BOUNDS = FitBounds(k_max=1e9)
BROAD_CURVE_BOUNDS = FitBounds(sigma_min=5.0, k_max=1e9)


def _g_values(ys: Column, sigma: Column) -> Column:
    """``g(t, sigma)`` at t = 1 .. size(ys), as an array aligned with ``ys``."""
    return F.transform(ys, lambda y, j: rayleigh_g((j + 1).cast("double"), sigma))


def curve_sums_of(ys: Column, gs: Column) -> tuple[Column, Column]:
    """``sum(y g)`` and ``sum(g^2)`` from aligned arrays."""
    yg = F.aggregate(F.zip_with(ys, gs, lambda y, g: y.cast("double") * g), F.lit(0.0), lambda a, x: a + x)
    gg = F.aggregate(gs, F.lit(0.0), lambda a, g: a + g * g)
    return yg, gg


def curve_sums(ys: Column, sigma: Column) -> tuple[Column, Column]:
    """``sum(y g)`` and ``sum(g^2)`` over the dense series at t = 1, 2, ..."""
    return curve_sums_of(ys, _g_values(ys, sigma))


def best_k(yg: Column, gg: Column, b: FitBounds) -> Column:
    return F.least(F.greatest(yg / gg, F.lit(float(b.k_min))), F.lit(float(b.k_max)))


def _pick(scored: Column, b: FitBounds) -> Column:
    """The tie rule: the largest index whose score is within tolerance of the best.

    The best score enters through the zero value of the fold, so it is
    computed once per series and not once per candidate.
    """
    zero = F.struct(
        F.array_min(F.transform(scored, lambda c: c["s"])).alias("m"),
        F.lit(None).cast("int").alias("i"),
    )

    def step(acc: Column, c: Column) -> Column:
        within = c["s"] <= acc["m"] + F.abs(acc["m"]) * b.tie_tolerance
        return F.struct(
            acc["m"].alias("m"),
            F.when(within, F.greatest(acc["i"], c["i"])).otherwise(acc["i"]).alias("i"),
        )

    return F.aggregate(scored, zero, step, lambda acc: acc["i"])


def _around(center: Column, span: int, step: int, b: FitBounds) -> Column:
    offsets = F.sequence(F.lit(-span), F.lit(span), F.lit(step))
    return F.filter(
        F.transform(offsets, lambda o: center + o),
        lambda i: (i >= b.i_min) & (i <= b.i_max),
    )


def _stage_sums(candidates: DataFrame, keys: Sequence[str], b: FitBounds) -> DataFrame:
    """``(*keys, _i, yg, gg)`` from rows ``(*keys, _t, _y, _i)``."""
    g = rayleigh_g(F.col("_t"), F.col("_i").cast("double") / float(b.lattice))
    return (
        candidates.withColumn("_g", g)
        .groupBy(*keys, "_i")
        .agg(F.sum(F.col("_y") * F.col("_g")).alias("yg"), F.sum(F.col("_g") * F.col("_g")).alias("gg"))
    )


def _stage_pick(sums: DataFrame, keys: Sequence[str], b: FitBounds) -> DataFrame:
    """``(*keys, _best)``: each series' chosen index under the tie rule.

    A series has one row per candidate, so the collected list is bounded by
    the number of candidates of a stage.
    """
    k = best_k(F.col("yg"), F.col("gg"), b)
    score = k * k * F.col("gg") - k * F.col("yg") * 2.0
    scored = sums.select(*keys, F.struct(F.col("_i").alias("i"), score.alias("s")).alias("_c"))
    return scored.groupBy(*keys).agg(F.collect_list("_c").alias("_c")).select(
        *keys, _pick(F.col("_c"), b).alias("_best")
    )


def _squares_table(spark: SparkSession, longest: int, b: FitBounds) -> DataFrame:
    """``(_i, _n, gg)``: ``sum(g^2)`` over t = 1..n for every stage-1 candidate and series length."""
    g = rayleigh_g(F.col("_n").cast("double"), F.col("_i").cast("double") / float(b.lattice))
    so_far = Window.partitionBy("_i").orderBy("_n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lengths = spark.range(1, longest + 1).select(F.col("id").cast("int").alias("_n"), F.explode(b.coarse_column()).alias("_i"))
    return lengths.select("_i", "_n", F.sum(g * g).over(so_far).alias("gg"))


def _coarse_sums(points: DataFrame, longest: int, b: FitBounds) -> DataFrame:
    """Stage-1 ``(_sid, _i, yg, gg)``, summed where the months are.

    ``sum(y g)`` only needs months with defects (and the first, so that a
    series of zeros isn't lost).  ``sum(g^2)`` depends on the candidate and the
    series length alone, so it is looked up in one table that every task gets:
    candidates times the longest series, some hundred thousand rows.  If series
    are so long that it would exceed the broadcast limit, it is summed over all
    months instead.
    """
    if longest * len(b.coarse_candidates()) > DEFAULT_BROADCAST_ROWS:
        return _stage_sums(points.select("_sid", "_t", "_y", F.explode(b.coarse_column()).alias("_i")), ["_sid"], b)
    filled = points.where((F.col("_y") != 0) | (F.col("_t") == 1))
    yg = _stage_sums(filled.select("_sid", "_n", "_t", "_y", F.explode(b.coarse_column()).alias("_i")), ["_sid", "_n"], b).drop("gg")
    return yg.join(F.broadcast(_squares_table(points.sparkSession, longest, b)), ["_i", "_n"]).select("_sid", "_i", "yg", "gg")


def _search(points: DataFrame, longest: int, b: FitBounds) -> DataFrame:
    """The three-stage lattice search over rows ``(_sid, _n, _t, _y)``; returns ``(_sid, _best)``.

    Each stage expands the months of every series by its candidates and
    sums per (series, candidate) in code-generated aggregations.
    """
    keys = ["_sid"]
    best = _stage_pick(_coarse_sums(points, longest, b), keys, b)
    for span, step in ((b.mid_span, b.mid_step), (b.fine_span, 1)):
        around = points.join(best, keys).select(
            *keys, "_t", "_y", F.explode(_around(F.col("_best"), span, step, b)).alias("_i")
        )
        best = _stage_pick(_stage_sums(around, keys, b), keys, b)
    return best


def fit_packed(packed: DataFrame, by: Sequence[str] = (), bounds: FitBounds = DEFAULT_BOUNDS,
               keep: Sequence[str] = ()) -> DataFrame:
    """Fit every packed series: ``(*by, sigma, k, sse, max_month, observed_total,
    sigma_at_bound, k_at_bound, fit_status)``.

    ``packed`` has ``max_month``, ``observed_total`` and the dense ``ys``.  The
    status is ``no_data`` without data, ``underdetermined`` for a single month,
    ``invalid_input`` for a null or negative count, else ``ok``; fitted values
    are null unless it is ``ok``.  Columns named in ``keep`` are passed through.
    """
    b = bounds
    ys = F.col("ys")
    status = (
        F.when(F.col("max_month").isNull() | (F.size(ys) < 1), F.lit(STATUS_NO_DATA))
        .when(F.exists(ys, lambda y: y.isNull() | (y < 0)), F.lit(STATUS_INVALID))
        .when(F.col("max_month") <= 1, F.lit(STATUS_UNDERDETERMINED))
        .otherwise(F.lit(STATUS_OK))
    )
    # Each series gets a numeric id, and the packed rows are checkpointed with
    # it: the search reads them four times, and a materialized id keys every
    # join and aggregation below with one long instead of (nullable) segment
    # columns.  The checkpoint goes to the session's checkpoint directory.
    ensure_checkpoint_dir(packed.sparkSession)
    base = (
        packed.withColumn("fit_status", status)
        .withColumn("_sid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    n_series, longest = base.where(F.col("fit_status") == STATUS_OK).agg(F.count("*"), F.coalesce(F.max("max_month"), F.lit(0))).first()
    tasks = max(packed.sparkSession.sparkContext.defaultParallelism, math.ceil(n_series / SERIES_PER_TASK))
    points = (
        base.where(F.col("fit_status") == STATUS_OK)
        .select("_sid", F.col("max_month").alias("_n"), F.posexplode("ys").alias("_j", "_y"))
        .select("_sid", "_n", (F.col("_j") + 1).cast("double").alias("_t"), F.col("_y").cast("double").alias("_y"))
        # Fitting is CPU work on little data: spread the series over all cores
        # rather than letting adaptive execution pack them into one task, and
        # over more tasks than cores once their candidates would fill memory.
        .repartition(tasks, "_sid")
    )
    fys = F.col("_fit_ys")
    staged = (
        base.join(_search(points, longest, b), "_sid", "left")
        .withColumn("_fit_ys", F.when(F.col("fit_status") == STATUS_OK, ys))
        .withColumn("sigma", F.col("_best").cast("double") / float(b.lattice))
        .withColumn("_g", _g_values(fys, F.col("sigma")))
    )
    yg, gg = curve_sums_of(fys, F.col("_g"))
    fitted = staged.withColumn("k", best_k(yg, gg, b))
    sse = F.aggregate(
        F.zip_with(fys, F.col("_g"), lambda y, g: F.pow(y.cast("double") - F.col("k") * g, 2)),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    ok = F.col("fit_status") == STATUS_OK
    return fitted.select(
        *by,
        F.when(ok, F.col("sigma")).alias("sigma"),
        F.when(ok, F.col("k")).alias("k"),
        F.when(ok, sse).alias("sse"),
        F.col("max_month").cast("int").alias("max_month"),
        F.col("observed_total").cast("long").alias("observed_total"),
        F.when(ok, F.col("_best").isin(b.i_min, b.i_max)).alias("sigma_at_bound"),
        F.when(ok, F.col("k").isin(float(b.k_min), float(b.k_max))).alias("k_at_bound"),
        "fit_status",
        *keep,
    )


def fit_series(series: DataFrame, by: Sequence[str] = (), bounds: FitBounds = DEFAULT_BOUNDS,
               t: str = "t", y: str = "y") -> DataFrame:
    """Fit caller-supplied series ``(*by, t, y)`` with t = 1, 2, ... per series.

    Missing months count as 0.  A null or non-finite ``y`` marks the series
    ``invalid_input`` without failing the other series.
    """
    bad = F.col(y).isNull() | F.isnan(F.col(y).cast("double")) | F.col(y).cast("double").isin(float("inf"), float("-inf"))
    grouped = series.groupBy(*by).agg(
        F.max(F.col(t).cast("int")).alias("max_month"),
        F.sum(F.when(~bad, F.col(y))).alias("_total"),
        F.max(bad.cast("int")).alias("_bad"),
        F.map_from_entries(F.collect_list(F.struct(F.col(t).cast("int"), F.col(y).cast("double")))).alias("_h"),
    )
    dense = F.transform(
        F.sequence(F.lit(1), F.col("max_month")),
        lambda m: F.coalesce(F.element_at(F.col("_h"), m), F.lit(0.0)),
    )
    packed = grouped.withColumn(
        "ys", F.when(F.col("_bad") == 1, F.array(F.lit(None).cast("double"))).otherwise(dense)
    ).withColumn("observed_total", F.round(F.col("_total")).cast("long"))
    return fit_packed(packed, by, bounds)
