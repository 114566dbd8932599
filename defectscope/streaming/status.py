"""Apply status-change messages to the project dimension as they arrive.

The latest change per project is kept in streaming aggregation state as the
maximum of ``(changed_at, change_id, to_status)``, so arrival order, late
messages and repeats cannot change it.  After each micro-batch a new version of
the table ``project_dimension`` is written from the static base dimension and
the complete latest changes; the first one has no changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectscope.operators.status import apply_latest_status
from defectscope.sinks.tables import has_version, new_version, write_table


def latest_changes_stream(log_stream: DataFrame) -> DataFrame:
    last = (
        log_stream.where(F.col("project_key").isNotNull())
        .groupBy("project_key")
        .agg(F.max(F.struct("changed_at", "change_id", "to_status")).alias("_last"))
    )
    return last.select(
        "project_key",
        F.col("_last.to_status").alias("to_status"),
        F.col("_last.changed_at").alias("changed_at"),
        F.col("_last.change_id").alias("change_id"),
    )


def run_status_stream(log_stream: DataFrame, projects: DataFrame, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True):
    """Start the upsert stream; with ``available_now`` it stops once caught up."""

    def merge(latest: DataFrame, _batch_id: int) -> None:
        with new_version(latest.sparkSession, out_dir) as folder:
            write_table(apply_latest_status(projects, latest), folder, "project_dimension")

    latest = latest_changes_stream(log_stream)
    if not has_version(log_stream.sparkSession, out_dir):
        merge(log_stream.sparkSession.createDataFrame([], latest.schema), -1)
    writer = (
        latest.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
