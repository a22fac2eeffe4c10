"""Validity rules for trips, in the order they are checked.

A trip is kept when it passes every rule. A rejected trip is attributed to the
first rule it fails, which makes the per-rule counts add up to the rejected total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEPT = "kept"

# Strict bounds of a valid trip: 0 < duration < 480 min, 0 < distance < 100 mi,
# 0 < total < 1000 dollars.
MAX_DURATION_MINUTES = 480.0
MAX_DURATION_SECONDS = int(MAX_DURATION_MINUTES * 60)
MAX_DISTANCE_MILES = 100.0
MAX_TOTAL_AMOUNT = 1000.0


def trip_rules(
    pickup: str = "pickup_datetime",
    dropoff: str = "dropoff_datetime",
    seconds: str = "trip_seconds",
    distance: str = "trip_distance",
    total: str = "total_amount",
) -> list[tuple[str, Column]]:
    """(rule name, failure condition) pairs in checking order.

    Each condition is true when the row fails the rule; a NULL measure fails.
    The duration bounds apply to the duration in minutes rounded to 2 places;
    durations are whole seconds s, and round(s / 60, 2) lies strictly between 0
    and 480 exactly when 0 < s < 28800, so the rules compare integers.
    """
    secs, dist, amt = F.col(seconds), F.col(distance), F.col(total)
    return [
        ("null_pickup", F.col(pickup).isNull()),
        ("null_dropoff", F.col(dropoff).isNull()),
        ("duration_not_positive", secs.isNull() | (secs <= 0)),
        ("duration_too_long", secs >= MAX_DURATION_SECONDS),
        ("distance_not_positive", dist.isNull() | (dist <= 0)),
        ("distance_too_long", dist >= MAX_DISTANCE_MILES),
        ("amount_not_positive", amt.isNull() | (amt <= 0)),
        ("amount_too_high", amt >= MAX_TOTAL_AMOUNT),
    ]


def outcome_names(rules: list[tuple[str, Column]] | None = None) -> list[str]:
    """Every outcome: each rule name in order, then 'kept'."""
    return [name for name, _ in (rules or trip_rules())] + [KEPT]


def first_failed_rule(rules: list[tuple[str, Column]] | None = None) -> Column:
    """Name of the first rule a row fails, or 'kept'."""
    rules = rules or trip_rules()
    expr = None
    for name, failed in rules:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr.otherwise(F.lit(KEPT))


def is_valid(rules: list[tuple[str, Column]] | None = None) -> Column:
    """True when a row passes every rule (never NULL)."""
    rules = rules or trip_rules()
    cond = None
    for _, failed in rules:
        ok = ~F.coalesce(failed, F.lit(False))
        cond = ok if cond is None else cond & ok
    return cond

