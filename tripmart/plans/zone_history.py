"""Every past version of each zone's labels, and trips labelled as of their pickup."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.relational import join_small

LABELS = ["borough", "zone", "service_zone"]
HISTORY_SCHEMA = "location_key bigint, borough string, zone string, service_zone string, valid_from date, valid_to date"


class OutdatedLookupError(ValueError):
    """A lookup older than the newest one taken in says something else than the history."""


def valid_on(day: dt.date | Column) -> Column:
    """Condition on history rows: the spell covers `day`."""
    day = day if isinstance(day, Column) else F.lit(day)
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))


def take_lookup(history: DataFrame, lookup: DataFrame, day: dt.date) -> DataFrame:
    """The history after a lookup (location_key and labels, one row per key) that holds from `day` on.

    A zone whose labels changed, or that left the lookup, ends its spell; new labels
    start one. Ended spells never change. The same lookup again changes nothing, and
    an older one is refused unless it says what the history says for its day.
    """
    lookup = lookup.select("location_key", *LABELS)
    newest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if newest is not None and day < newest:
        known = history.where(valid_on(day)).select("location_key", *LABELS)
        if not (known.exceptAll(lookup).isEmpty() and lookup.exceptAll(known).isEmpty()):
            raise OutdatedLookupError(f"lookup of {day} differs from the history, which goes up to {newest}")
        return history
    current = history.where("valid_to IS NULL")
    fresh = lookup.select(*(F.col(c).alias(f"new_{c}") for c in lookup.columns))
    same = functools.reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in lookup.columns))
    kept = current.join(fresh, same, "left_semi")
    ended = current.join(fresh, same, "left_anti").withColumn("valid_to", F.lit(day))
    started = fresh.join(current, same, "left_anti").select(
        *(F.col(f"new_{c}").alias(c) for c in lookup.columns), F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    )
    # A lookup corrected on its own day replaces what it said first.
    return history.where("valid_to IS NOT NULL").unionByName(kept).unionByName(ended.where("valid_from < valid_to")).unionByName(started)


def with_spell(rows: DataFrame, history: DataFrame, key: str, day: Column) -> DataFrame:
    """Add the labels and spell valid for location `key` on `day`; NULL where there is none.

    Spells of a zone never overlap, so no row is doubled.
    """
    spells = history.withColumnRenamed("location_key", "__key")
    return join_small(rows, spells, (F.col(key) == F.col("__key")) & valid_on(day)).drop("__key")


def trips_per_spell(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Each spell of the history with its number of pickups, and one row per zone for those in no spell.

    Spells begin and end at midnight, so trips are counted per zone and day first.
    """
    days = trips.groupBy(F.col("pickup_location_key").alias("zone_key"), F.to_date("pickup_datetime").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    counts = with_spell(days, history, "zone_key", F.col("day")).groupBy("zone_key", F.col("valid_from").alias("since")).agg(F.sum("n").alias("n"))
    spell = (F.col("zone_key") == F.col("location_key")) & (F.col("since") == F.col("valid_from"))
    return counts.join(history, spell, "full").select(
        F.coalesce("location_key", "zone_key").alias("location_key"), *LABELS, "valid_from", "valid_to", F.coalesce("n", F.lit(0)).alias("trip_count")
    )
