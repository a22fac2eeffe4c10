"""Reports on routes, the pairs of pickup and dropoff zones: prices over time and fastest ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import year_month
from tripmart.plans.reports import EXACT

ROUTE = ["pickup_location_key", "dropoff_location_key"]


def route_price_index(trips: DataFrame, from_month: str = "2021-01", to_month: str = "2024-12") -> DataFrame:
    """Monthly price level of trips, 100 in the first month (months as 'yyyy-MM', inclusive).

    Each month is compared with the one before it that has trips, over the routes
    found in both: the geometric mean of the price changes weighted by the earlier
    and by the present month's trips (a chained Fisher index). So a month with more
    long trips isn't dearer for it.
    """
    begin, end = (F.lit(f"{m}-01").cast("date") for m in (from_month, to_month))
    covered = (F.col("pickup_datetime") >= begin) & (F.col("pickup_datetime") < F.add_months(end, 1))
    keyed = trips.where(covered).dropna(subset=ROUTE)
    prices = keyed.groupBy(year_month("pickup_datetime").alias("yearmonth"), *ROUTE).agg(
        F.count(F.lit(1)).alias("q1"), F.sum(F.col("total_amount").cast(EXACT)).cast("double").alias("paid")
    ).select("yearmonth", *ROUTE, "q1", (F.col("paid") / F.col("q1")).alias("p1"))
    # One row per month from here on, so these windows stay small however many trips there are.
    in_time = Window.orderBy("yearmonth")
    months = prices.select("yearmonth").distinct().withColumn("before", F.lag("yearmonth").over(in_time))
    earlier = prices.select(F.col("yearmonth").alias("before"), *ROUTE, F.col("q1").alias("q0"), F.col("p1").alias("p0"))
    both = prices.join(F.broadcast(months), "yearmonth").join(earlier, ["before", *ROUTE])
    total = lambda p, q: F.sum(F.col(p) * F.col(q))
    ratio = F.sqrt(total("p1", "q0") / total("p0", "q0") * total("p1", "q1") / total("p0", "q1"))
    changes = both.groupBy("yearmonth").agg(F.count(F.lit(1)).alias("route_count"), ratio.alias("price_ratio"))
    return months.join(changes, "yearmonth", "left").select(
        "yearmonth", F.coalesce("route_count", F.lit(0)).alias("route_count"), "price_ratio",
        (F.lit(100.0) * F.product(F.coalesce("price_ratio", F.lit(1.0))).over(in_time)).alias("price_index"),
    )


# Trip minutes have two decimals and a median may halve them, so in these units times are whole.
UNITS_PER_MINUTE = 200


def fastest_routes(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Fastest way between any two zones by the median times of the trips between them.

    A leg needs min_trips trips. Ways grow by one leg at the front per pass, and only
    ways that the last pass found or shortened are tried again, until none is. The
    work depends on the number of zones; trips are read once. Needs a checkpoint folder.
    """
    ends = ["from_location_key", "to_location_key"]
    legs = (
        trips.dropna(subset=ROUTE).where("pickup_location_key <> dropoff_location_key")
        .groupBy(*(F.col(c).alias(e) for c, e in zip(ROUTE, ends)))
        .agg(F.count(F.lit(1)).alias("n"), F.median("trip_duration_minutes").alias("minutes"))
        .where(F.col("n") >= min_trips)
        .select(*ends, F.round(F.col("minutes") * UNITS_PER_MINUTE).cast("long").alias("direct"))
        .checkpoint()
    )
    best = legs.select(*ends, F.struct(F.col("direct").alias("time"), F.col("to_location_key").alias("next")).alias("way"), F.lit(True).alias("changed"))
    first_leg = legs.select("from_location_key", F.col("to_location_key").alias("via"), "direct")
    while not best.where("changed").isEmpty():
        rest = best.where("changed").select(F.col("from_location_key").alias("via"), "to_location_key", "way.time")
        longer = first_leg.join(rest, "via").where("from_location_key <> to_location_key").select(
            *ends, F.struct((F.col("direct") + F.col("time")).alias("time"), F.col("via").alias("next")).alias("found")
        )
        known = best.select(*ends, "way")
        shorter = F.col("way").isNull() | (F.col("found.time") < F.col("way.time"))
        best = known.join(longer.groupBy(*ends).agg(F.min("found").alias("found")), ends, "full").select(
            *ends, F.when(shorter & F.col("found").isNotNull(), F.col("found")).otherwise(F.col("way")).alias("way"),
            F.coalesce(shorter & F.col("found").isNotNull(), F.lit(False)).alias("changed"),
        ).checkpoint()
    minutes = lambda c: F.col(c) / F.lit(float(UNITS_PER_MINUTE))
    return best.join(legs, ends, "left").select(
        *ends, minutes("direct").alias("direct_minutes"), minutes("way.time").alias("best_minutes"), F.col("way.next").alias("next_location_key")
    )
