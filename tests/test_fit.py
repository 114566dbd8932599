"""The lattice fit against known curves and a brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from defectscope.operators.fit import DEFAULT_BOUNDS, WIDE_BOUNDS, FitBounds, fit_series


def curve(sigma, k, n):
    return [k * t / sigma**2 * math.exp(-(t**2) / (2 * sigma**2)) for t in range(1, n + 1)]


CASES = [
    # name, y, bounds, sigma, k, sse
    ("star", [2, 4, 2, 0, 1], DEFAULT_BOUNDS, 1.7160, 9.3607, 2.3757),
    ("exact", curve(4, 200, 12), DEFAULT_BOUNDS, 4.0000, 200.0000, 0.0),
    ("rounded", [12, 22, 28, 30, 29, 24, 19, 14, 9, 5, 3, 2], DEFAULT_BOUNDS, 4.0119, 199.7039, 0.9886),
    ("cap", curve(4, 5000, 12), DEFAULT_BOUNDS, 3.0864, 1000.0, 1712719.3098),
    ("cap_wide", curve(4, 5000, 12), WIDE_BOUNDS, 4.0000, 5000.0, 0.0),
    ("sigma_cap", curve(80, 500, 24), DEFAULT_BOUNDS, 50.0000, 203.8587, 0.0105),
    ("rising", [1, 2, 3, 4, 5, 6], DEFAULT_BOUNDS, 31.4245, 1000.0, 0.0026),
    ("plateau", [5, 0, 0, 1], DEFAULT_BOUNDS, 0.3525, 34.7428, 1.0),
    (
        "two_basins",
        [20, 3, 2, 3, 4, 5, 6, 7, 7, 7, 7, 6, 6, 5, 4, 4, 3, 2, 2, 1],
        DEFAULT_BOUNDS,
        8.4780,
        96.2703,
        361.6767,
    ),
]


def _fit(spark, ys, bounds, by_value="s"):
    rows = [(by_value, float(t), float(y)) for t, y in enumerate(ys, start=1)]
    df = spark.createDataFrame(rows, "name string, t double, y double")
    return fit_series(df, ["name"], bounds).collect()[0]


@pytest.mark.parametrize("name,ys,bounds,sigma,k,sse", CASES, ids=[c[0] for c in CASES])
def test_known_fits(spark, name, ys, bounds, sigma, k, sse):
    got = _fit(spark, ys, bounds)
    assert got.fit_status == "ok"
    assert got.sigma == pytest.approx(sigma, abs=1e-9)
    assert got.k == pytest.approx(k, abs=1e-3)
    assert got.sse == pytest.approx(sse, abs=1e-3)


def test_many_series_in_one_job_match_single_fits(spark):
    rows = []
    for name, ys, bounds, *_ in CASES:
        if bounds is DEFAULT_BOUNDS:
            rows += [(name, float(t), float(y)) for t, y in enumerate(ys, start=1)]
    df = spark.createDataFrame(rows, "name string, t double, y double").repartition(3)
    got = {r.name: r for r in fit_series(df, ["name"]).collect()}
    for name, ys, bounds, sigma, *_ in CASES:
        if bounds is DEFAULT_BOUNDS:
            assert got[name].sigma == pytest.approx(sigma, abs=1e-9)


def _dense_sse(ys, bounds: FitBounds):
    """Brute force: every lattice sigma, closed-form clipped k."""
    y = np.asarray(ys, dtype=float)
    t = np.arange(1, len(y) + 1, dtype=float)
    s = np.arange(bounds.i_min, bounds.i_max + 1, dtype=float)[:, None] / bounds.lattice
    g = t / s**2 * np.exp(-(t**2) / (2 * s**2))
    k = np.clip((g @ y) / (g * g).sum(axis=1), bounds.k_min, bounds.k_max)
    return float((((y - k[:, None] * g) ** 2).sum(axis=1)).min())


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_error_is_close_to_dense_search(spark, seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(3, 40))
    ys = rng.poisson(curve(rng.uniform(1, 20), rng.uniform(20, 900), n)).tolist()
    ys[0] = max(ys[0], 1)
    got = _fit(spark, ys, DEFAULT_BOUNDS)
    best = _dense_sse(ys, DEFAULT_BOUNDS)
    total = float(np.sum(np.square(ys)))
    assert got.sse <= best + 1e-6 * total + 1e-9


def test_statuses(spark):
    df = spark.createDataFrame(
        [("one", 1.0, 7.0), ("nan", 1.0, 1.0), ("nan", 2.0, float("nan")), ("gap", 1.0, 3.0), ("gap", 4.0, 1.0)],
        "name string, t double, y double",
    )
    got = {r.name: r for r in fit_series(df, ["name"]).collect()}
    assert got["one"].fit_status == "underdetermined" and got["one"].sigma is None
    assert got["nan"].fit_status == "invalid_input" and got["nan"].k is None
    assert got["gap"].fit_status == "ok" and got["gap"].max_month == 4
    empty = spark.createDataFrame([], "t double, y double")
    assert [r.fit_status for r in fit_series(empty).collect()] == ["no_data"]


def test_bounds_are_validated():
    with pytest.raises(ValueError):
        FitBounds(sigma_min=0.01)
    with pytest.raises(ValueError):
        FitBounds(k_min=0.0)


def _dense_continuous_sse(ys, bounds: FitBounds, step=1e-5):
    """Brute force over a fine sigma grid: an upper bound of the true minimum."""
    y = np.asarray(ys, dtype=float)
    t = np.arange(1, len(y) + 1, dtype=float)
    best = math.inf
    for start in np.arange(bounds.sigma_min, bounds.sigma_max, 1.0):
        s = np.arange(start, min(start + 1.0, bounds.sigma_max) + step / 2, step)[:, None]
        g = t / s**2 * np.exp(-(t**2) / (2 * s**2))
        k = np.clip((g @ y) / (g * g).sum(axis=1), bounds.k_min, bounds.k_max)
        best = min(best, float((((y - k[:, None] * g) ** 2).sum(axis=1)).min()))
    return best


@pytest.mark.parametrize("name", ["star", "two_basins", "plateau", "cap"])
def test_global_fit_reaches_the_continuous_minimum(spark, name):
    from defectscope.operators.global_fit import fit_global
    from defectscope.operators.timeline import pack_series

    ys = next(c[1] for c in CASES if c[0] == name)
    rows = [(float(t), int(round(y * 1000))) for t, y in enumerate(ys, start=1)]
    df = spark.createDataFrame([(int(t), y) for t, y in rows], "rel_month int, observed long")
    got = fit_global(pack_series(df)).collect()[0]
    scaled = [y for _, y in rows]
    bounds = DEFAULT_BOUNDS
    m = _dense_continuous_sse(scaled, bounds)
    total = float(np.sum(np.square(scaled)))
    assert got.fit_status == "ok"
    assert bounds.sigma_min <= got.sigma <= bounds.sigma_max and bounds.k_min <= got.k <= bounds.k_max
    assert got.sse <= m * (1 + 1e-6) + 1e-9 * total
