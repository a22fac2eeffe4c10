"""Days on which a zone's demand broke from its usual level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The usual level is the median of this many weeks before, on the same weekday.
WEEKS = 8
# Distance from the usual level, in standard deviations of a count of that size.
DEVIATIONS = 3


def demand_anomaly_days(trips: DataFrame, from_date: str | dt.date = "2021-03-01", to_date: str | dt.date = "2024-12-31") -> DataFrame:
    """Zones and dates with far more or far fewer trips than usual for that weekday.

    Trips are counted per zone and day first; each count then goes to its own day
    and to the same weekday of the next eight weeks. So a day without trips shows
    up through the days before it, and no grid of all zones and days is built: a day
    with no trips in nine weeks can't be unusual.
    """
    start, end = (F.lit(str(d)).cast("date") for d in (from_date, to_date))
    day = F.to_date("pickup_datetime")
    near = (day >= F.date_sub(start, 7 * WEEKS)) & (day <= end)
    counts = trips.where(F.col("pickup_location_key").isNotNull() & near).groupBy("pickup_location_key", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    weeks = F.explode(F.sequence(F.lit(0), F.lit(WEEKS)))
    dealt = counts.select("*", weeks.alias("week")).withColumn("trip_date", F.date_add("day", F.col("week") * 7))
    earlier = F.collect_list(F.when(F.col("week") > 0, F.col("n")))
    days = dealt.where(F.col("trip_date").between(start, end)).groupBy("pickup_location_key", "trip_date").agg(
        F.coalesce(F.max(F.when(F.col("week") == 0, F.col("n"))), F.lit(0)).alias("trip_count"), earlier.alias("earlier")
    )
    # Weeks without trips count as zeros, which sort first.
    ranked = F.array_sort(F.concat(F.array_repeat(F.lit(0).cast("long"), WEEKS - F.size("earlier")), "earlier"))
    usual = days.withColumn("ranked", ranked).withColumn("expected_trips", (F.col("ranked")[WEEKS // 2 - 1] + F.col("ranked")[WEEKS // 2]) / F.lit(2.0))
    off = F.col("trip_count") - F.col("expected_trips")
    unusual = usual.where(off * off > DEVIATIONS**2 * F.greatest("expected_trips", F.lit(1.0)))
    return unusual.select("pickup_location_key", "trip_date", "trip_count", "expected_trips", F.when(off > 0, "surge").otherwise("drop").alias("direction"))
