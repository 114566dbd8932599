"""The Rayleigh defect-arrival curve and its printed summary.

``rate(t) = k * t / sigma^2 * exp(-t^2 / (2 sigma^2))``: a Rayleigh density
scaled by the lifetime defect total ``k``; it peaks at ``t = sigma``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def rayleigh_g(t: Column | str | float, sigma: Column | str | float) -> Column:
    """The unit-scale curve ``t / sigma^2 * exp(-t^2 / (2 sigma^2))``."""
    t, s = _col(t), _col(sigma)
    s2 = s * s
    return t / s2 * F.exp(-(t * t) / (s2 * 2.0))


def rayleigh_rate(t: Column | str | float, sigma: Column | str | float, k: Column | str | float) -> Column:
    """Expected defects at time ``t`` for peak month ``sigma`` and total ``k``."""
    return _col(k) * rayleigh_g(t, sigma)


def sigma_text(sigma: Column | str) -> Column:
    """Sigma rounded half up to two decimals, written with exactly two ('1.72').

    Fitted sigmas lie on a 1/10000 lattice, so the lattice integer is
    recovered first and rounded in integer arithmetic; no binary rounding of
    the double can turn 2.675 into 2.67.
    """
    lattice = F.round(_col(sigma) * 10000).cast("long")
    hundredths = F.floor((lattice + 50) / 100).cast("long")
    return F.format_string("%d.%02d", F.floor(hundredths / 100).cast("long"), F.pmod(hundredths, F.lit(100)))


def total_defects(k: Column | str) -> Column:
    """The lifetime total truncated to a whole number of defects."""
    return F.floor(_col(k)).cast("long")
