"""Derived trip measures: duration, speed, cost per mile and tip percentage.

Guarded ratios follow one rule: a NULL or non-positive denominator gives 0, while
a NULL numerator over a positive denominator gives NULL. Every measure is rounded
half-up to two places, and speed is computed from the already rounded duration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero (Spark's ROUND on doubles)."""
    return F.round(_col(c), places)


def trip_seconds(start: Column | str, end: Column | str) -> Column:
    """(end - start) in whole epoch seconds; NULL if either side is NULL."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def trip_duration_minutes(start: Column | str, end: Column | str) -> Column:
    """(end - start) in whole epoch seconds, divided by 60, 2 places.

    unix_timestamp drops fractions of a second and, on TIMESTAMP_NTZ, ignores the
    session time zone, so the result is the wall-clock duration. NULL if either
    side is NULL; may be negative.
    """
    return minutes_from_seconds(trip_seconds(start, end))


def minutes_from_seconds(seconds: Column | str) -> Column:
    """Whole seconds as minutes, rounded half-up to 2 places."""
    return round_half_up(_col(seconds) / F.lit(60.0))


def _guarded_ratio(num: Column, den: Column, scale: float | None = None) -> Column:
    ratio = num / den
    if scale is not None:
        ratio = ratio * F.lit(scale)
    return F.when(den > 0, round_half_up(ratio)).otherwise(F.lit(0.0))


def speed_mph(distance: Column | str, duration_minutes: Column | str) -> Column:
    """distance / (minutes / 60) when minutes > 0, else 0."""
    minutes = _col(duration_minutes)
    return F.when(minutes > 0, round_half_up(_col(distance) / (minutes / F.lit(60.0)))).otherwise(
        F.lit(0.0)
    )


def cost_per_mile(total: Column | str, distance: Column | str) -> Column:
    """total / distance when distance > 0, else 0."""
    return _guarded_ratio(_col(total), _col(distance))


def tip_percentage(tip: Column | str, fare: Column | str) -> Column:
    """(tip / fare) * 100 when fare > 0, else 0. Based on the fare, not the total."""
    return _guarded_ratio(_col(tip), _col(fare), 100.0)
