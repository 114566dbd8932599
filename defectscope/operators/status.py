"""The project status change log applied to the project dimension.

A project's latest change is the log row with the greatest ``changed_at``,
ties going to the greatest ``change_id``.  Taking the maximum of the struct
``(changed_at, change_id, to_status)`` finds it in one partially aggregated
pass, whatever order the messages arrived in, and repeated messages cannot
change the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectscope.functions.dates import moment
from defectscope.operators.star import DEFAULT_BROADCAST_ROWS, closed_status, sized_broadcast


def latest_changes(log: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """``(project_key, to_status, changed_at, change_id)``: each project's last change.

    Rows with a null key are ignored; with ``as_of``, only changes at or
    before that instant count.
    """
    rows = log.where(F.col("project_key").isNotNull())
    if as_of is not None:
        rows = rows.where(F.col("changed_at") <= moment(as_of))
    last = rows.groupBy("project_key").agg(
        F.max(F.struct("changed_at", "change_id", "to_status")).alias("_last")
    )
    return last.select(
        "project_key",
        F.col("_last.to_status").alias("to_status"),
        F.col("_last.changed_at").alias("changed_at"),
        F.col("_last.change_id").alias("change_id"),
    )


def apply_latest_status(projects: DataFrame, latest: DataFrame,
                        broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Project rows (repeats kept) with the status of their latest logged change.

    Projects without log rows keep their status, with a null
    ``status_changed_at``.  Applying the same changes again changes nothing.
    """
    changes = latest.select(
        "project_key", F.col("to_status").alias("_to"), F.col("changed_at").alias("_at"), F.lit(True).alias("_hit")
    )
    changes, _ = sized_broadcast(changes, broadcast_rows)
    columns = [f.name for f in projects.schema.fields if f.name != "status_changed_at"]
    merged = projects.join(changes, "project_key", "left")
    return merged.select(
        *[
            F.when(F.col("_hit"), F.col("_to")).otherwise(F.col("status")).alias("status") if c == "status" else F.col(c)
            for c in columns
        ],
        F.col("_at").alias("status_changed_at"),
    )


def closed_as_of(log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``(project_key, status, changed_at)`` of projects whose last change by ``as_of`` closed them."""
    last = latest_changes(log, as_of)
    return last.where(closed_status("to_status")).select(
        "project_key", F.col("to_status").alias("status"), "changed_at"
    )


def with_status_at(rows: DataFrame, log: DataFrame, at: str) -> DataFrame:
    """``rows`` with ``status``, their project's last logged one at the time ``at`` (a timestamp without zone).

    A change at exactly that time counts, and of several the one with the
    greatest change_id.  Rows are put between their project's changes in order
    of time and take the status before them, so no row meets more than one
    change.  A project's rows and changes are sorted by one task: pass one row
    for each time of interest rather than one for each defect.  ``status`` is
    null before the first change, and for rows without a project_key or time.
    """
    changes = log.where(F.col("project_key").isNotNull()).groupBy("project_key", F.col("changed_at").alias(at)).agg(
        F.max(F.struct("change_id", "to_status")).alias("_change"))
    both = rows.withColumn("_asked", F.lit(True)).unionByName(changes, allowMissingColumns=True)
    so_far = Window.partitionBy("project_key").orderBy(F.col(at).asc_nulls_first(), F.col("_asked").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = both.withColumn("status", F.last("_change", ignorenulls=True).over(so_far)["to_status"])
    return placed.where("_asked").select(*rows.columns, "status")


def status_intervals(log: DataFrame) -> DataFrame:
    """``(project_key, status, valid_from, valid_to)``: how long each project had each status.

    An interval begins with a change to another status than before and ends
    where the project's next one begins; the latest has a null ``valid_to``.
    Of changes at the same time only the one with the greatest change_id
    counts.  Rows without a key are ignored, and neither repeated messages nor
    the order in which they arrived matter.
    """
    changes = log.where(F.col("project_key").isNotNull()).groupBy("project_key", F.col("changed_at").alias("valid_from")).agg(
        F.max(F.struct("change_id", "to_status")).alias("_change"))
    in_time = Window.partitionBy("project_key").orderBy("valid_from")
    # The status before is wrapped, so that a null one differs from none at all.
    before = F.lag(F.struct(F.col("_change.to_status").alias("status"))).over(in_time)
    changed = changes.select("project_key", F.col("_change.to_status").alias("status"), "valid_from", before.alias("_before")).where(
        F.col("_before").isNull() | ~F.col("_before.status").eqNullSafe(F.col("status")))
    return changed.select("project_key", "status", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))
