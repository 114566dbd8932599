"""Loading the tracker's raw export feed.

Report dates are accepted only as strict ISO dates; anything else is set
aside with a reason rather than guessed.  Every feed row lands in exactly one
of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectscope.functions.dates import strict_iso_date

EVENT_COLUMNS = ("feed_row", "project_name", "defect_date", "severity", "source_file", "received_at")
QUARANTINE_COLUMNS = ("feed_row", "source_file", "line_no", "project_name", "reported_on", "reason")


def parse_dates(feed: DataFrame) -> DataFrame:
    """The feed with ``defect_date`` (null when invalid) and ``is_valid``."""
    return feed.withColumn("defect_date", strict_iso_date("reported_on")).withColumn(
        "is_valid", F.col("defect_date").isNotNull()
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Lines with a project name and a valid date, columns copied as stored."""
    return parsed.where(F.col("is_valid") & F.col("project_name").isNotNull()).select(*EVENT_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    """Lines set aside: ``bad_date`` first, then ``missing_name``."""
    reason = F.when(~F.col("is_valid"), "bad_date").when(F.col("project_name").isNull(), "missing_name")
    return parsed.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def feed_events(accepted_lines: DataFrame) -> DataFrame:
    """Accepted lines as weighted events for the timeline operators."""
    return accepted_lines.select("project_name", "defect_date", F.lit(1).cast("long").alias("n"))
