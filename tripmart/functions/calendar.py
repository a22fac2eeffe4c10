"""Calendar and clock attributes of a wall-clock timestamp.

All functions take and return Columns and use only Spark built-ins, so they stay
inside whole-stage code generation. Timestamps are TIMESTAMP_NTZ (wall clock, no
zone), which makes every attribute independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour bands of the day, inclusive on both ends; any other hour is 'Late Night'.
TIME_PERIODS: list[tuple[int, int, str]] = [
    (6, 9, "Morning Rush"),
    (10, 15, "Midday"),
    (16, 19, "Evening Rush"),
    (20, 23, "Night"),
]
OTHER_PERIOD = "Late Night"

# Fixed-date holidays as (month, day): New Year's Day, Independence Day, Christmas Day.
FIXED_HOLIDAYS: list[tuple[int, int]] = [(1, 1), (7, 4), (12, 25)]
# Floating holidays as (month, weekday with 1 = Sunday, first day, last day):
# Thanksgiving is the Thursday of 22-28 November, Memorial Day the Monday of 25-31 May.
FLOATING_HOLIDAYS: list[tuple[int, int, int, int]] = [(11, 5, 22, 28), (5, 2, 25, 31)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_name(ts: Column | str) -> Column:
    """Full English day name, e.g. 'Sunday'."""
    return F.date_format(_col(ts), "EEEE")


def month_name(ts: Column | str) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(_col(ts), "MMMM")


def year_month(ts: Column | str) -> Column:
    """'yyyy-MM' of the timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def is_weekend(ts: Column | str) -> Column:
    """Saturday or Sunday; false (never NULL) for a NULL input."""
    return F.coalesce(F.dayofweek(_col(ts)).isin(1, 7), F.lit(False))


def time_period(ts: Column | str) -> Column:
    """Named band of the hour of day (see TIME_PERIODS)."""
    hour = F.hour(_col(ts))
    expr = None
    for lo, hi, name in TIME_PERIODS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(OTHER_PERIOD))


def time_key(ts: Column | str) -> Column:
    """The digits yyyyMMddHHmm as a bigint; all instants of one minute share it.

    Computed arithmetically rather than by formatting, so it stays a cheap
    integer expression.
    """
    c = _col(ts)
    return (
        F.year(c).cast("bigint") * 100000000
        + F.month(c).cast("bigint") * 1000000
        + F.dayofmonth(c).cast("bigint") * 10000
        + F.hour(c).cast("bigint") * 100
        + F.minute(c).cast("bigint")
    )


def is_holiday(ts: Column | str) -> Column:
    """True exactly on the five holidays of FIXED_HOLIDAYS and FLOATING_HOLIDAYS.

    No shift to an observed weekday. NULL input gives false.
    """
    c = _col(ts)
    month, day, dow = F.month(c), F.dayofmonth(c), F.dayofweek(c)
    cond = None
    for m, d in FIXED_HOLIDAYS:
        part = (month == m) & (day == d)
        cond = part if cond is None else cond | part
    for m, weekday, first, last in FLOATING_HOLIDAYS:
        cond = cond | ((month == m) & (dow == weekday) & day.between(first, last))
    return F.coalesce(cond, F.lit(False))


def fiscal_quarter(ts: Column | str) -> Column:
    """'Q1'..'Q4'; the fiscal year equals the calendar year."""
    return F.concat(F.lit("Q"), F.quarter(_col(ts)).cast("string"))


def calendar_attributes(ts: Column | str) -> list[Column]:
    """The 17 attribute columns of the time dimension derived from one instant."""
    c = _col(ts)
    return [
        F.to_date(c).alias("date"),
        F.year(c).alias("year"),
        F.quarter(c).alias("quarter"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
        F.dayofweek(c).alias("dayofweek"),
        F.weekofyear(c).alias("weekofyear"),
        F.hour(c).alias("hour"),
        F.minute(c).alias("minute"),
        day_name(c).alias("dayname"),
        month_name(c).alias("monthname"),
        year_month(c).alias("yearmonth"),
        is_weekend(c).alias("is_weekend"),
        time_period(c).alias("time_period"),
        time_key(c).alias("time_key"),
        is_holiday(c).alias("is_holiday"),
        fiscal_quarter(c).alias("fiscal_quarter"),
    ]


def truncate_ntz(ts: Column | str, unit: str) -> Column:
    """Wall-clock truncation to 'day', 'hour' or 'minute', staying TIMESTAMP_NTZ.

    Built from the calendar fields, so no time zone is involved: date_trunc
    would pass through the session zone and move wall-clock hours that do not
    exist on a daylight-saving change.
    """
    c = _col(ts)
    zero = F.lit(0)
    hour = zero if unit == "day" else F.hour(c)
    minute = F.minute(c) if unit == "minute" else zero
    if unit not in ("day", "hour", "minute"):
        raise ValueError(f"unsupported unit {unit!r}")
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), hour, minute, zero)


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """Wall-clock microseconds from `earlier` to `later` (TIMESTAMP_NTZ, no zone)."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
