"""Calendar-month arithmetic and strict ISO date parsing.

Project months are calendar months: 31 January to 1 February is one month
later.  Spark's ``months_between`` (fractional) and ``timestampdiff(MONTH)``
(whole elapsed months) both disagree with that, so months are counted from a
``year * 12 + month`` index instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# yyyy-mm-dd, optionally followed by T and a 24-hour hh:mm:ss time; \z (not $)
# so that a trailing line break does not pass.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_index(date: Column | str) -> Column:
    """Months since year 0: ``year * 12 + month``; differences are calendar months."""
    d = _col(date)
    return (F.year(d) * 12 + F.month(d)).cast("int")


def relative_month(date: Column | str, start: Column | str) -> Column:
    """1-based calendar month of ``date`` counted from the month of ``start``."""
    return (month_index(date) - month_index(start) + 1).cast("int")


def yyyymm(date: Column | str) -> Column:
    """Calendar month as an integer such as 202303."""
    d = _col(date)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def yyyymm_of_index(months: Column | str) -> Column:
    """The calendar month of a :func:`month_index`, as an integer such as 202303."""
    before = _col(months) - 1
    return (F.floor(before / 12) * 100 + F.pmod(before, F.lit(12)) + 1).cast("int")


def strict_iso_date(text: Column | str) -> Column:
    """The date of an ISO ``yyyy-mm-dd[Thh:mm:ss]`` text, else null.

    The whole text must match, without trimming, and must name a real day:
    ``2023-02-30`` and ``0000-00-00`` are null, and so are padded values and
    ``dd/mm/yyyy``.  Nothing is guessed.
    """
    t = _col(text)
    day = F.substring(t, 1, 10)
    parsed = F.try_to_date(day, "yyyy-MM-dd")
    ok = t.rlike(ISO_DATE_PATTERN) & (F.date_format(parsed, "yyyy-MM-dd") == day)
    return F.when(ok, parsed)


def coerce_event_dates(df, column: str = "defect_date", invalid: str = "raise"):
    """Coerce ``column`` (date, timestamp or ISO text) to a date.

    A value that is null or cannot be read makes the job fail with
    ``invalid="raise"`` (the default: a defect without a usable date cannot
    be placed in a project month), or drops the row with ``invalid="drop"``.
    The check runs inside the job, so no extra pass over the data is made.
    """
    if invalid not in ("raise", "drop"):
        raise ValueError("invalid must be 'raise' or 'drop'")
    source = F.col(column)
    parsed = source.try_cast("date") if isinstance(df.schema[column].dataType, T.StringType) else source.cast("date")
    if invalid == "drop":
        return df.withColumn(column, parsed).where(F.col(column).isNotNull())
    checked = F.when(
        parsed.isNull(), F.raise_error(F.concat(F.lit(f"unusable {column}: "), F.coalesce(source.cast("string"), F.lit("null"))))
    ).otherwise(parsed)
    return df.withColumn(column, checked.cast("date"))


def moment(at: dt.datetime) -> Column:
    """A timestamp without time zone, the same whatever zone the session or Python is in."""
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
