"""Small daily summaries that can be combined for any range of dates.

Each pickup date keeps an exact number of trips, a HyperLogLog sketch of its
routes and a quantile (KLL) sketch of its trip durations: some kilobytes, however
many trips there were. A range of dates is answered from the sketches alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 slots: distinct counts are off by about 0.8 % (one standard deviation).
ROUTE_SLOTS_LOG2 = 14
# Quantiles lie within about 0.4 % of the rank asked for.
DURATION_K = 800


def daily_sketches(trips: DataFrame) -> DataFrame:
    """One row per pickup date: trip_date, trip_count, routes and minutes (both sketches)."""
    route = F.concat_ws(">", *(F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in ("pickup_location_key", "dropoff_location_key")))
    return trips.groupBy(F.to_date("pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.hll_sketch_agg(route, ROUTE_SLOTS_LOG2).alias("routes"),
        F.kll_sketch_agg_double("trip_duration_minutes", DURATION_K).alias("minutes"),
    )


def combined(sketches: DataFrame, *by: str) -> DataFrame:
    """Trips, distinct routes and duration quantiles of all summaries that share the columns `by`."""
    merged = sketches.groupBy(*by).agg(
        F.sum("trip_count").alias("trip_count"), F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("route_count"), F.kll_merge_agg_double("minutes", DURATION_K).alias("minutes")
    )
    quantile = lambda share: F.kll_sketch_get_quantile_double("minutes", F.lit(share))
    return merged.select(*by, "trip_count", "route_count", quantile(0.5).alias("p50_minutes"), quantile(0.95).alias("p95_minutes"))


def rolling_answers(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Answers over each date with trips and the days before it, `days` in all."""
    reach = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    dealt = sketches.withColumn("later", reach).withColumn("trip_date", F.date_add("trip_date", F.col("later")))
    return combined(dealt.join(sketches.select("trip_date"), "trip_date", "left_semi"), "trip_date")
