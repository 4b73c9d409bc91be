"""Time buckets on wall-clock TIMESTAMP_NTZ columns.

Spark's ``date_trunc`` returns a zoned timestamp and shifts hours that fall in
a daylight-saving gap, so periods are rebuilt from date parts instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = ("hour", "day", "month", "year")


def period_start(hour: Column, step: str) -> Column:
    """``hour`` truncated to ``step`` (hour, day, month or year), as TIMESTAMP_NTZ."""
    if step not in STEPS:
        raise ValueError(f"step must be one of {STEPS}, not {step!r}")
    if step == "hour":
        return F.make_timestamp_ntz(F.year(hour), F.month(hour), F.dayofmonth(hour),
                                    F.hour(hour), F.lit(0), F.lit(0))
    day = F.to_date(hour)
    if step == "day":
        return day.cast("timestamp_ntz")
    return F.trunc(day, "month" if step == "month" else "year").cast("timestamp_ntz")


def whole_hour(hour: Column) -> Column:
    """``hour`` with minutes and seconds dropped."""
    return period_start(hour, "hour")


def is_whole_hour(hour: Column) -> Column:
    return (F.minute(hour) == 0) & (F.second(hour) == 0)


def epoch_hours(hour: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 (wall clock), as a bigint."""
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), hour)
    return F.floor(seconds / 3600).cast("bigint")


def from_epoch_hours(hours: Column) -> Column:
    """Inverse of :func:`epoch_hours`: the TIMESTAMP_NTZ at that whole hour."""
    return F.timestamp_add("HOUR", hours, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def month_start(hour: Column) -> Column:
    """First day of the month of ``hour``, as a DATE."""
    return F.trunc(F.to_date(hour), "month")


def hydro_year(hour: Column) -> Column:
    """Hydrological year: October to September, named by the year it ends in."""
    return (F.year(hour) + F.when(F.month(hour) >= 10, 1).otherwise(0)).cast("int")


def is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def hours_in_year(year: Column) -> Column:
    """8784 in leap years, else 8760."""
    return F.when(is_leap(year), 8784).otherwise(8760).cast("int")


def ntz_literal(value) -> Column:
    """A wall-clock datetime as a TIMESTAMP_NTZ literal, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
