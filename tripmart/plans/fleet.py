"""Fleet reports: spells without trips of a vendor, and the cars each zone needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import truncate_ntz
from tripmart.operators.sessions import silences


def pickup_counts(trips: DataFrame) -> DataFrame:
    """trip_count per vendorID and pickup_datetime."""
    return trips.groupBy("vendorID", "pickup_datetime").agg(F.count(F.lit(1)).alias("trip_count"))


def outages(pickups: DataFrame, max_silence_hours: float = 6.0) -> DataFrame:
    """Spells longer than max_silence_hours between two pickups of a vendor.

    Takes rows of pickup_counts; the same vendor and instant may be found on several.
    other_trips counts the trips that other vendors, or unnamed ones, began meanwhile.
    The hours that an outage covers in full take their trips from hourly counts; only
    its first and last hour look at single instants.
    """
    spells = silences(pickups, "vendorID", "pickup_datetime", max_silence_hours * 60).select(
        "vendorID", F.col("silence_start").alias("outage_start"), F.col("silence_end").alias("outage_end")
    )
    first, last = truncate_ntz("outage_start", "hour"), truncate_ntz("outage_end", "hour")
    hours = spells.select("*", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    at_edge = (F.col("hour") == first) | (F.col("hour") == last)
    # The vendor itself has no pickup inside its outage, so every trip found there is another's.
    instants = pickups.groupBy("pickup_datetime").agg(F.sum("trip_count").alias("n")).withColumn("hour", truncate_ntz("pickup_datetime", "hour"))
    inside = (F.col("pickup_datetime") > F.col("outage_start")) & (F.col("pickup_datetime") < F.col("outage_end"))
    columns = [*spells.columns, "n"]
    edges = hours.where(at_edge).join(instants, "hour").where(inside).select(columns)
    whole = hours.where(~at_edge).join(instants.groupBy("hour").agg(F.sum("n").alias("n")), "hour").select(columns)
    none = spells.withColumn("n", F.lit(0).cast("long"))
    return none.union(edges).union(whole).groupBy(*spells.columns).agg(F.sum("n").alias("other_trips"))


def car_positioning(trips: DataFrame) -> DataFrame:
    """Fewest free cars each zone must hold at midnight so that no pickup of the day waits.

    A pickup takes a car from its zone, a dropoff leaves one; both at one instant
    cancel out. The day's lowest balance, worked out hour by hour, is what was
    missing at its start. An end without a zone is left out.
    """
    ends = F.array(
        *(
            F.struct(F.col(f"{end}_location_key").alias("location_key"), F.col(f"{end}_datetime").alias("at"), F.lit(p).alias("pickups"), F.lit(d).alias("dropoffs"))
            for end, p, d in (("pickup", 1, 0), ("dropoff", 0, 1))
        )
    )
    events = trips.select(F.inline(ends)).where("location_key IS NOT NULL")
    instants = events.groupBy("location_key", "at").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    zone_day = ["location_key", "service_date"]
    change = F.col("dropoffs") - F.col("pickups")
    instants = instants.withColumn("service_date", F.to_date("at")).withColumn("hour", F.hour("at"))
    in_hour = Window.partitionBy(*zone_day, "hour").orderBy("at")
    hours = instants.withColumn("balance", F.sum(change).over(in_hour)).groupBy(*zone_day, "hour").agg(
        F.min("balance").alias("lowest"), F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")
    )
    earlier = Window.partitionBy(*zone_day).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    lowest = F.col("lowest") + F.coalesce(F.sum(change).over(earlier), F.lit(0))
    days = hours.withColumn("lowest", lowest).groupBy(*zone_day).agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"), F.greatest(-F.min("lowest"), F.lit(0)).alias("start_cars")
    )
    return days.withColumn("end_cars", F.col("start_cars") + change)
