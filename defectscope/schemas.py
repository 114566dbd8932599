"""Declared schemas of the warehouse tables.

Reading with a declared schema keeps a job independent of whatever a file
happens to contain: a column of the wrong type fails the read instead of
silently changing results downstream.
"""

from pyspark.sql import types as T

DEFECTS = T.StructType(
    [
        T.StructField("defect_id", T.LongType()),
        T.StructField("project_key", T.LongType()),
        T.StructField("date_key", T.LongType()),
        T.StructField("severity", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("component", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("fix_hours", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PROJECTS = T.StructType(
    [
        T.StructField("project_key", T.LongType()),
        T.StructField("project_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("business_unit", T.StringType()),
        T.StructField("client_name", T.StringType()),
        T.StructField("methodology", T.StringType()),
        T.StructField("planned_start", T.DateType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("team_size", T.IntegerType()),
    ]
)

CALENDAR_DAYS = T.StructType(
    [
        T.StructField("date_key", T.LongType()),
        T.StructField("day_date", T.DateType()),
        T.StructField("year_num", T.IntegerType()),
        T.StructField("month_num", T.IntegerType()),
        T.StructField("quarter_num", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("is_business_day", T.BooleanType()),
    ]
)

PROJECT_STATUS_LOG = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("project_key", T.LongType()),
        T.StructField("from_status", T.StringType()),
        T.StructField("to_status", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("changed_by", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

DEFECT_FEED = T.StructType(
    [
        T.StructField("feed_row", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("project_name", T.StringType()),
        T.StructField("reported_on", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

TABLES = {
    "defects": DEFECTS,
    "projects": PROJECTS,
    "calendar_days": CALENDAR_DAYS,
    "project_status_log": PROJECT_STATUS_LOG,
    "defect_feed": DEFECT_FEED,
}
