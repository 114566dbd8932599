"""Loading the star schema and turning it into packed monthly series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from defectscope.operators import star as star_ops
from defectscope.operators import timeline as tl
from defectscope.operators.fit import DEFAULT_BOUNDS, FitBounds, fit_packed
from defectscope.sources.tables import read_star


@dataclass(frozen=True)
class Star:
    """The defect star schema: fact table and its two dimensions."""

    defects: DataFrame
    projects: DataFrame
    calendar: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> Star:
        return cls(*read_star(spark, tables_dir))

    def with_projects(self, projects: DataFrame) -> Star:
        return Star(self.defects, projects, self.calendar)


def events(star: Star, by: Sequence[str] = (), relaxed: bool = False,
           name: str = "project_name") -> DataFrame:
    """Weighted closed-project events carrying ``by`` and ``name``."""
    cols = list(dict.fromkeys([*by, name]))
    return star_ops.closed_events(star.defects, star.projects, star.calendar, relaxed, cols)


def packed_from_events(ev: DataFrame, by: Sequence[str] = (), name: str = "project_name") -> DataFrame:
    """Packed dense series per ``by``; starts are taken per ``(*by, name)``."""
    start_keys = [c for c in by if c != name]
    timeline = tl.timeline(ev, start_keys, name)
    return tl.pack_series(tl.monthly_histogram(timeline, by), by)


def packed_series(star: Star, by: Sequence[str] = (), relaxed: bool = False,
                  name: str = "project_name") -> DataFrame:
    return packed_from_events(events(star, by, relaxed, name), by, name)


def fitted_series(star: Star, by: Sequence[str] = (), bounds: FitBounds = DEFAULT_BOUNDS,
                  relaxed: bool = False, name: str = "project_name") -> DataFrame:
    """Fit columns per series plus the dense ``ys`` they were fitted on."""
    return fit_packed(packed_series(star, by, relaxed, name), by, bounds, keep=["ys"])
