"""Calendar-month arithmetic and strict ISO date parsing."""

from __future__ import annotations

import datetime as dt

import pytest

from defectscope.functions.dates import month_index, relative_month, strict_iso_date
from defectscope.functions.rayleigh import sigma_text, total_defects

# Report dates made up for the test, typed as a tracker export might, valid and not.
TEXTS = [
    ("2023-01-05", dt.date(2023, 1, 5)),
    ("2023-01-05T23:59:59", dt.date(2023, 1, 5)),
    ("2024-02-29", dt.date(2024, 2, 29)),
    ("2023-02-29", None),
    ("2023-02-30", None),
    ("0000-00-00", None),
    ("2023-1-5", None),
    (" 2023-01-05", None),
    ("2023-01-05 ", None),
    ("2023-01-05\n", None),
    ("2023-01-05T24:00:00", None),
    ("2023-01-05T10:60:00", None),
    ("2023-01-05 10:00:00", None),
    ("05/01/2023", None),
    ("pendiente", None),
    ("n/a", None),
    ("", None),
    (None, None),
]


def test_strict_iso_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in TEXTS], "s string")
    got = [r.d for r in df.select(strict_iso_date("s").alias("d")).collect()]
    assert got == [d for _, d in TEXTS]


@pytest.mark.parametrize(
    "day,start,expected",
    [
        (dt.date(2022, 12, 1), dt.date(2022, 11, 30), 2),
        (dt.date(2023, 2, 28), dt.date(2023, 1, 31), 2),
        (dt.date(2023, 1, 15), dt.date(2022, 11, 30), 3),
        (dt.date(2023, 3, 31), dt.date(2023, 3, 1), 1),
    ],
)
def test_relative_month_counts_calendar_months(spark, day, start, expected):
    df = spark.createDataFrame([(day, start)], "d date, s date")
    row = df.select(relative_month("d", "s").alias("m"), month_index("d").alias("i")).collect()[0]
    assert row.m == expected and row.i == day.year * 12 + day.month


def test_summary_formatting(spark):
    df = spark.createDataFrame([(1.716, 9.3607), (0.6974, 999.99), (50.0, 1000.0), (2.675, 0.1)], "s double, k double")
    got = [(r.t, r.n) for r in df.select(sigma_text("s").alias("t"), total_defects("k").alias("n")).collect()]
    assert got == [("1.72", 9), ("0.70", 999), ("50.00", 1000), ("2.68", 0)]


def test_event_dates_raise_or_drop(spark):
    from pyspark.errors import PySparkException
    from pyspark.sql.utils import AnalysisException

    from defectscope.functions.dates import coerce_event_dates

    df = spark.createDataFrame([("Alfa", "2023-01-05"), ("Beta", "2023-02-30"), ("Gamma", None)], "n string, d string")
    kept = coerce_event_dates(df, "d", invalid="drop").collect()
    assert [(r.n, r.d) for r in kept] == [("Alfa", dt.date(2023, 1, 5))]
    with pytest.raises((PySparkException, AnalysisException, Exception)) as info:
        coerce_event_dates(df, "d").collect()
    assert "unusable d" in str(info.value)
    good = spark.createDataFrame([("Alfa", dt.date(2023, 1, 5))], "n string, d date")
    assert coerce_event_dates(good, "d").collect()[0].d == dt.date(2023, 1, 5)
