"""Cleaning rules and calendar helpers for dates."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_to_date(name: str) -> Column:
    """Convert a yyyyMMdd integer column to a date, or null if not a valid eight-digit date.

    Arithmetic is several times faster than string parsing. The conditions are nested so that
    ``make_date`` never receives an invalid date, which would raise in ANSI mode.
    """
    year = f"`{name}` div 10000"
    month = f"`{name}` div 100 % 100"
    day = f"`{name}` % 100"
    return F.expr(f"""
        CASE WHEN {year} >= 1000 AND {year} <= 9999 AND {month} >= 1 AND {month} <= 12 THEN
            CASE WHEN {day} >= 1
                  AND ({day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1))))
                 THEN make_date({year}, {month}, {day}) END
        END""")


def null_if_future(day: Column, as_of: date) -> Column:
    """Replace dates strictly after ``as_of`` with null. No lower bound is applied."""
    return F.when(day <= date_literal(as_of), day)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def date_literal(day: date) -> Column:
    """Return a date literal that is independent of time zone."""
    return F.lit(day.isoformat()).cast("date")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")
