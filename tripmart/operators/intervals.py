"""How many intervals are open at once, without a window over the whole table.

Each interval adds one at its start and takes one away at its end. It also leaves
a mark at the start of every later hour it reaches, so that each hour knows how
many intervals it began with and can be worked out by itself. Running sums go
over the minutes of an hour and the instants of a minute only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import micros_between, truncate_ntz

HOUR_MICROS = 3_600_000_000


def open_per_hour(df: DataFrame, start: str, end: str) -> DataFrame:
    """hour_start, peak and average number of open intervals, for every hour that has one.

    An interval is open from `start` on and no longer at `end` (TIMESTAMP_NTZ). Rows
    with a NULL or an end not after the start are ignored; repeated rows each count.
    Meant for intervals of hours, not years: each makes one row per hour it spans.
    """
    rows = df.select(F.col(start).alias("a"), F.col(end).alias("b")).where("a < b")
    hours = F.sequence(truncate_ntz("a", "hour"), truncate_ntz("b", "hour"), F.expr("INTERVAL 1 HOUR"))
    event = lambda at, change, carried: F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(carried).alias("carried"))
    later = F.transform(F.slice(hours, F.lit(2), F.size(hours)), lambda h: event(h, 0, 1))
    events = rows.select(F.inline(F.concat(F.array(event(F.col("a"), 1, 0), event(F.col("b"), -1, 0)), later)))
    # Starts and ends at one instant cancel out before any sum runs over them.
    instants = events.groupBy("at").agg(F.sum("change").alias("change"), F.sum("carried").alias("carried"))
    instants = instants.withColumn("hour_start", truncate_ntz("at", "hour")).withColumn("minute", F.minute("at"))
    so_far = Window.partitionBy("hour_start", "minute").orderBy("at")
    to_hour_end = F.lit(HOUR_MICROS) - micros_between("hour_start", "at")
    minutes = (
        instants.withColumn("level", F.sum("change").over(so_far))
        .groupBy("hour_start", "minute")
        .agg(
            F.max("level").alias("top"), F.sum("change").alias("change"), F.sum("carried").alias("carried"),
            F.sum(F.col("change") * to_hour_end + F.col("carried") * HOUR_MICROS).alias("open_micros"),
        )
    )
    earlier = Window.partitionBy("hour_start").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    levels = minutes.withColumn("top", F.col("top") + F.coalesce(F.sum("change").over(earlier), F.lit(0)))
    return (
        levels.groupBy("hour_start")
        .agg((F.max("top") + F.sum("carried")).alias("peak"), (F.sum("open_micros") / F.lit(float(HOUR_MICROS))).alias("average"))
        .where("peak > 0")
    )
