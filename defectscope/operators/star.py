"""The closed-project extract from the defect star schema.

Each joined row is one defect: repeated defect rows count each time, a
project key that appears on k project rows yields k rows per defect, and
defects whose keys are null or match nothing drop out.

Both dimensions are joined by broadcast only after their size has been
checked.  The calendar is one row per day and always qualifies; when the
qualifying projects exceed the limit, defects are first reduced to counts per
``(project_key, date_key)`` so that a hot project (one long programme can hold
a large share of all defects) is collapsed map-side before the sort-merge
join, and the join output stays weighted by those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The two current-status values that mark a project as closed.
CLOSED_STATUSES = ("Completado", "Terminado")

# Largest dimension, in rows, that is shipped to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def closed_status(status: Column | str = "status", relaxed: bool = False,
                  statuses: Sequence[str] = CLOSED_STATUSES, null_as_false: bool = True) -> Column:
    """True when a status is closed; null and unknown statuses are false.

    As a row filter, pass ``null_as_false=False``: the bare ``IN`` keeps the
    same rows and can be pushed into the Parquet scan.

    The exact match is case-, accent- and space-sensitive.  The relaxed match
    ignores letter case and trailing spaces only, so ' Completado' and
    'Completada' still do not qualify.
    """
    s = F.col(status) if isinstance(status, str) else status
    if relaxed:
        cond = F.lower(F.rtrim(s)).isin([v.lower() for v in statuses])
    else:
        cond = s.isin(list(statuses))
    return F.coalesce(cond, F.lit(False)) if null_as_false else cond


def closed_projects(projects: DataFrame, relaxed: bool = False,
                    statuses: Sequence[str] = CLOSED_STATUSES) -> DataFrame:
    """Project rows, all columns and repeats kept, whose status is closed."""
    return projects.where(closed_status("status", relaxed, statuses, null_as_false=False))


def sized_broadcast(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows."""
    small = df.count() <= max_rows
    return (F.broadcast(df), True) if small else (df, False)


def star_events(
    defects: DataFrame,
    projects: DataFrame,
    calendar: DataFrame,
    project_columns: Sequence[str] = ("project_name",),
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    defect_columns: Sequence[str] = (),
) -> DataFrame:
    """Weighted defect events: ``(*project_columns, project_key, *defect_columns, defect_date, n)``.

    ``projects`` holds the qualifying project rows (already filtered).  The
    sum of ``n`` over any grouping equals the number of joined defect rows in
    it; ``n`` is 1 per defect when the projects side is broadcast.
    """
    cols = list(dict.fromkeys(["project_key", *project_columns]))
    proj = projects.select(*cols)
    cal = calendar.select("date_key", F.col("day_date").alias("defect_date"))
    cal, _ = sized_broadcast(cal, broadcast_rows)
    proj, proj_small = sized_broadcast(proj, broadcast_rows)
    keys = defects.select("project_key", "date_key", *defect_columns)
    if proj_small:
        facts = keys.withColumn("n", F.lit(1).cast("long"))
    else:
        facts = keys.groupBy("project_key", "date_key", *defect_columns).agg(F.count(F.lit(1)).alias("n"))
    return facts.join(cal, "date_key").join(proj, "project_key").drop("date_key")


def closed_defect_events(
    defects: DataFrame,
    projects: DataFrame,
    calendar: DataFrame,
    relaxed: bool = False,
    project_columns: Sequence[str] = ("project_name",),
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """One row per closed-project defect: ``(*project_columns, defect_date)``.

    This is the extract at defect grain (a bag, duplicates kept).  Use
    :func:`closed_events` for anything that is counted afterwards.
    """
    cols = list(dict.fromkeys(["project_key", *project_columns]))
    proj, _ = sized_broadcast(closed_projects(projects, relaxed).select(*cols), broadcast_rows)
    cal, _ = sized_broadcast(
        calendar.select("date_key", F.col("day_date").alias("defect_date")), broadcast_rows
    )
    joined = defects.select("project_key", "date_key").join(cal, "date_key").join(proj, "project_key")
    return joined.select(*project_columns, "defect_date")


def closed_events(
    defects: DataFrame,
    projects: DataFrame,
    calendar: DataFrame,
    relaxed: bool = False,
    project_columns: Sequence[str] = ("project_name",),
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    defect_columns: Sequence[str] = (),
) -> DataFrame:
    """Weighted closed-project events, ready for counting (see :func:`star_events`)."""
    return star_events(defects, closed_projects(projects, relaxed), calendar,
                       project_columns, broadcast_rows, defect_columns)


def event_counts(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``n_loaded`` (all events) and ``n_named`` (non-null names) per segment.

    With no segment columns this is one row, also for an empty input, with a
    ``has_data`` flag.
    """
    named = F.when(F.col("project_name").isNotNull(), F.col("n")).otherwise(F.lit(0))
    out = events.groupBy(*by).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_loaded"),
        F.coalesce(F.sum(named), F.lit(0)).cast("long").alias("n_named"),
    )
    if not by:
        out = out.withColumn("has_data", F.col("n_loaded") > 0)
    return out
