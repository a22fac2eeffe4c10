"""Trip data for publication, in which no row stands for fewer than k trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripmart.plans.reports import EXACT

MEANS = {"avg_distance": "trip_distance", "avg_minutes": "trip_duration_minutes", "avg_amount": "total_amount"}
ZONES = ["pickup_location_key", "dropoff_location_key"]
# How many of the zones and which period form the groups of each level, finest first.
LEVELS = [(2, "day"), (1, "day"), (1, "month"), (0, "month")]


def private_release(trips: DataFrame, k: int = 10, withheld: Observation | None = None) -> DataFrame:
    """Trips in groups of at least k, each trip in the finest group that is large enough.

    A group that is too small goes on to the next, coarser level as a whole, so
    later levels add up groups and never see single trips. Trips left after the last
    level are in no row; `withheld` reports their number as trips_withheld.
    """
    groups = trips.select(
        *ZONES, F.to_date("pickup_datetime").alias("period_start"),
        F.lit(1).cast("long").alias("trip_count"), *(F.col(source).cast(EXACT).alias(name) for name, source in MEANS.items()),
    )
    published = []
    for level, (zones, period) in enumerate(LEVELS, 1):
        start = F.col("period_start") if period == "day" else F.trunc("period_start", period).alias("period_start")
        groups = groups.groupBy(*ZONES[:zones], start).agg(*(F.sum(c).alias(c) for c in ("trip_count", *MEANS)))
        if level == len(LEVELS) and withheld is not None:
            left = F.sum(F.when(F.col("trip_count") < k, F.col("trip_count")).otherwise(0))
            groups = groups.observe(withheld, F.coalesce(left, F.lit(0)).alias("trips_withheld"))
        left_out = (F.lit(None).cast("long").alias(c) for c in ZONES[zones:])
        means = ((F.col(c).cast("double") / F.col("trip_count")).alias(c) for c in MEANS)
        published.append(groups.where(F.col("trip_count") >= k).select(F.lit(level).alias("level"), *ZONES[:zones], *left_out, "period_start", "trip_count", *means))
        groups = groups.where(F.col("trip_count") < k)
    return reduce(DataFrame.union, published)
