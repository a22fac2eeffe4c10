"""Gaps between consecutive events and sessions of events, per key.

A plain window partitioned by the key would put a hot key (a zone holding a
large share of all trips) into one task. Both operators therefore work in two
levels: exact results inside (key, time bucket) partitions, then a small table
of per-bucket summaries stitched together per key. The summary table has at
most one row per bucket and session piece, far fewer than the events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import micros_between, truncate_ntz


def _bucket(ts: str, unit: str) -> Column:
    return truncate_ntz(ts, unit)


def _minutes_between(later: Column, earlier: Column) -> Column:
    return micros_between(earlier, later) / F.lit(60_000_000.0)


def event_gaps(df: DataFrame, key: str, ts: str, bucket_unit: str = "day") -> DataFrame:
    """Per key: events, gaps (events - 1), mean and longest gap in minutes.

    The mean gap telescopes to (last - first) / gaps. The longest gap is the
    largest of the gaps inside each bucket and the gaps across bucket borders.
    """
    ev = df.select(key, ts).where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    ev = ev.withColumn("__b", _bucket(ts, bucket_unit))
    inner = Window.partitionBy(key, "__b").orderBy(ts)
    within = ev.withColumn("__gap", _minutes_between(F.col(ts), F.lag(ts).over(inner)))
    buckets = within.groupBy(key, "__b").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min(ts).alias("__first"),
        F.max(ts).alias("__last"),
        F.max("__gap").alias("__max_inner"),
    )
    across = Window.partitionBy(key).orderBy("__b")
    stitched = buckets.withColumn(
        "__border", _minutes_between(F.col("__first"), F.lag("__last").over(across))
    )
    per_key = stitched.groupBy(key).agg(
        F.sum("__n").alias("trip_count"),
        F.min("__first").alias("__first"),
        F.max("__last").alias("__last"),
        F.greatest(F.max("__max_inner"), F.max("__border")).alias("max_gap_minutes"),
    )
    gaps = F.col("trip_count") - 1
    return per_key.select(
        key,
        "trip_count",
        gaps.alias("gap_count"),
        # Gaps telescope: their exact sum is last - first (integer microseconds).
        F.when(gaps > 0, F.round(_minutes_between(F.col("__last"), F.col("__first")) / gaps, 2)).alias(
            "avg_gap_minutes"
        ),
        F.when(gaps > 0, F.col("max_gap_minutes")).alias("max_gap_minutes"),
    )


def sessionize(
    df: DataFrame,
    key: str,
    ts: str,
    max_gap_minutes: float,
    sums: dict[str, str],
    bucket_unit: str = "day",
) -> DataFrame:
    """Sessions per key: runs of events with no pause longer than max_gap_minutes.

    Returns key, session_start, session_end, trip_count and the sum of each
    column in `sums` (output name -> input column), unrounded. A gap of exactly
    max_gap_minutes continues a session.
    """
    ev = df.select(key, ts, *set(sums.values())).where(
        F.col(key).isNotNull() & F.col(ts).isNotNull()
    )
    ev = ev.withColumn("__b", _bucket(ts, bucket_unit))
    inner = Window.partitionBy(key, "__b").orderBy(ts)
    gap = _minutes_between(F.col(ts), F.lag(ts).over(inner))
    flagged = ev.withColumn("__new", F.when(gap.isNull() | (gap > max_gap_minutes), 1).otherwise(0))
    flagged = flagged.withColumn(
        "__piece", F.sum("__new").over(inner.rowsBetween(Window.unboundedPreceding, 0))
    )
    pieces = flagged.groupBy(key, "__b", "__piece").agg(
        F.min(ts).alias("__start"),
        F.max(ts).alias("__end"),
        F.count(F.lit(1)).alias("__n"),
        *[F.sum(src).alias(f"__s_{out}") for out, src in sums.items()],
    )
    pieces = pieces.select(
        key, F.col("__start").alias("session_start"), F.col("__end").alias("session_end"),
        F.col("__n").alias("trip_count"), *[F.col(f"__s_{out}").alias(out) for out in sums],
    )
    return merge_sessions(pieces, key, max_gap_minutes, list(sums))


def merge_sessions(pieces: DataFrame, key: str, max_gap_minutes: float, sums: Sequence[str] = ()) -> DataFrame:
    """Join sessions that overlap or lie no more than max_gap_minutes apart.

    Takes and returns key, session_start, session_end, trip_count and `sums`. The
    sessions of parts of the events, merged, are the sessions of all events,
    however the events were divided.
    """
    by_start = Window.partitionBy(key).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    pause = _minutes_between(F.col("session_start"), reached)
    flagged = pieces.withColumn("__new", F.when(pause.isNull() | (pause > max_gap_minutes), 1).otherwise(0))
    numbered = flagged.withColumn("__session", F.sum("__new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "__session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *[F.sum(c).alias(c) for c in ("trip_count", *sums)],
    ).drop("__session")


def silences(df: DataFrame, key: str, ts: str, max_gap_minutes: float) -> DataFrame:
    """key, silence_start, silence_end of every pause longer than max_gap_minutes between two events.

    No pause of an hour or more fits between two events of one clock hour. For such
    pauses the first and last event of each hour are enough, and no event is sorted.
    """
    if max_gap_minutes >= 60:
        known = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        hours = known.groupBy(key, _bucket(ts, "hour").alias("__b")).agg(
            F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("trip_count")
        )
        sessions = merge_sessions(hours, key, max_gap_minutes)
    else:
        sessions = sessionize(df, key, ts, max_gap_minutes, {})
    before = F.lag("session_end").over(Window.partitionBy(key).orderBy("session_start"))
    return sessions.select(key, before.alias("silence_start"), F.col("session_start").alias("silence_end")).where(
        "silence_start IS NOT NULL"
    )
