"""Streaming jobs. Each runs until every landed file is processed
(trigger availableNow), resumes from its checkpoint after a stop, and returns
what its sink holds.

The monitors must count late rows in their own windows, however late they are. They
keep no stream state for that: each batch stores a summary of its own rows, and the
summaries of all batches merge into the result.
A batch takes files_per_batch files, by default a fixed volume of data for each core.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripmart.functions.calendar import truncate_ntz, year_month
from tripmart.operators.numbering import assign_gap_free_id
from tripmart.operators.relational import join_small
from tripmart.operators.sessions import merge_sessions, sessionize
from tripmart.operators.validity import first_failed_rule, is_valid
from tripmart.plans.facts import location_keys, valid_trips, with_measures
from tripmart.plans.fleet import outages, pickup_counts
from tripmart.plans.reports import EXACT
from tripmart.schemas import BRONZE_NAMES, FACT_COLUMNS, PICKUP, bronze_struct
from tripmart.streaming.sinks import BATCH, all_batches, batch_folder_writer
from tripmart.streaming.sources import landing_stream

# Spark lists the files of a batch again, in a job of this many tasks at most.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Trip ids of streamed facts: (batch id + 1) in the upper bits, the row's
# number inside the batch in the lower 43 bits.
BATCH_ID_SHIFT = 43

# Partition column of the bronze table without repeats.
PICKUP_MONTH = "pickup_month"


def _run(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> None:
    """Take all landed files. Listing them needs a task for each core, not for each file."""
    listing = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, spark.sparkContext.defaultParallelism)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path)
        query.awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, listing)
    if query.exception() is not None:
        raise query.exception()


def incremental_ingest(
    spark: SparkSession, landing_root: str, bronze_path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append unseen data files to bronze with their source file; reruns add nothing.

    The stream's checkpoint records every file taken, and the Parquet file sink
    commits batches through its own log, so a stopped run resumes exactly once.
    """
    rows = landing_stream(spark, landing_root, files_per_batch)
    _run(spark, rows.writeStream.format("parquet"), checkpoint, bronze_path)
    return spark.read.parquet(bronze_path)


def dedup_ingest(
    spark: SparkSession, landing_root: str, bronze_path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Append each distinct bronze row once, however often it is delivered.

    The stream keeps no state: a batch drops its own repeats, then the rows that
    earlier batches stored. Equal rows have equal pickup times, so bronze is kept by
    pickup month and a batch reads only the months it holds. A replayed batch is
    compared with the batches before it and rewrites its own folder.
    """
    rows = landing_stream(spark, landing_root, files_per_batch).select(*BRONZE_NAMES)
    writer = batch_folder_writer(bronze_path, partition_by=[PICKUP_MONTH])
    schema = bronze_struct().add(PICKUP_MONTH, "string").add(BATCH, "long")
    # Structs are equal where all fields are, NULL equal to NULL. The hash goes first, as
    # it tells nearly all rows apart and sorts much faster than whole rows.
    identity = [F.xxhash64(*BRONZE_NAMES).alias("hash"), F.struct(*BRONZE_NAMES).alias("row")]

    def write(batch: DataFrame, batch_id: int) -> None:
        month = F.coalesce(year_month(PICKUP), F.lit("none"))
        fresh = batch.dropDuplicates(BRONZE_NAMES).withColumn(PICKUP_MONTH, month)
        if batch_id == 0:
            writer(fresh.hint("rebalance", PICKUP_MONTH), batch_id)
            return
        fresh.persist()
        try:
            months = [r[0] for r in fresh.select(PICKUP_MONTH).distinct().collect()]
            stored = batch.sparkSession.read.schema(schema).parquet(bronze_path)
            earlier = stored.where((F.col(BATCH) < batch_id) & F.col(PICKUP_MONTH).isin(months))
            new = fresh.select(PICKUP_MONTH, *identity).join(earlier.select(*identity), ["hash", "row"], "left_anti")
            writer(new.select("row.*", PICKUP_MONTH).hint("rebalance", PICKUP_MONTH), batch_id)
        finally:
            fresh.unpersist()

    _run(spark, rows.writeStream.foreachBatch(write), checkpoint)
    return spark.read.schema(schema).parquet(bronze_path).select(*BRONZE_NAMES)


def fact_append(
    spark: SparkSession,
    landing_root: str,
    dim_location: DataFrame,
    fact_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append valid, keyed and measured trips to the fact as files arrive.

    trip_id = (batch id + 1) << 43 | row number in the batch: unique, positive
    and fixed once written, however many tasks a batch has. A replayed batch
    rewrites its own folder.
    """
    trips = landing_stream(spark, landing_root, files_per_batch)
    rows = valid_trips(trips.select(*BRONZE_NAMES), dim_location)
    writer = batch_folder_writer(fact_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        numbered = assign_gap_free_id(batch, ["pickup_datetime"], "trip_id", tie_breakers=[])
        ids = F.lit((batch_id + 1) << BATCH_ID_SHIFT) + F.col("trip_id")
        writer(numbered.withColumn("trip_id", ids).select(*FACT_COLUMNS), batch_id)

    _run(spark, rows.writeStream.foreachBatch(write), checkpoint)
    return all_batches(spark, fact_path)


def _summaries(
    spark: SparkSession, rows: DataFrame, summarize: Callable[[DataFrame], DataFrame], out_path: str, checkpoint: str
) -> DataFrame:
    """Store a summary of each batch by itself and return those of all batches.

    For results that merge from summaries in any order: the stream keeps no state,
    and late rows correct the result like any others.
    """
    writer = batch_folder_writer(out_path)
    _run(spark, rows.writeStream.foreachBatch(lambda batch, batch_id: writer(summarize(batch), batch_id)), checkpoint)
    return all_batches(spark, out_path)


def _totals(
    spark: SparkSession, rows: DataFrame, keys: list[str], sums: dict[str, Column], out_path: str, checkpoint: str
) -> DataFrame:
    """Each sum per group of `keys` over all batches (NULL keys are keys too)."""
    summarize = lambda batch: batch.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sums])
    pieces = _summaries(spark, rows.select(*keys, *[c.alias(name) for name, c in sums.items()]), summarize, out_path, checkpoint)
    return summarize(pieces)


def _windowed_revenue(
    spark: SparkSession, trips: DataFrame, window: Column, place: str, out_path: str, checkpoint: str
) -> DataFrame:
    """trip_count and revenue per pickup-time window and place."""
    rows = trips.withColumn("w", window).withColumns({"window_start": F.col("w.start"), "window_end": F.col("w.end")})
    sums = {"trip_count": F.lit(1), "revenue": F.col("totalAmount").cast(EXACT)}
    totals = _totals(spark, rows, ["window_start", "window_end", place], sums, out_path, checkpoint)
    return totals.withColumn("revenue", F.round("revenue", 2).cast("double"))


def zone_demand_windows(
    spark: SparkSession,
    landing_root: str,
    dim_location: DataFrame,
    out_path: str,
    checkpoint: str,
    window: str = "15 minutes",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Valid trips and revenue per pickup zone in tumbling pickup-time windows."""
    trips = landing_stream(spark, landing_root, files_per_batch)
    valid = location_keys(with_measures(trips).where(is_valid()), dim_location)
    return _windowed_revenue(spark, valid, F.window(PICKUP, window), "pickup_location_key", out_path, checkpoint)


def borough_revenue_sliding(
    spark: SparkSession,
    landing_root: str,
    dim_location: DataFrame,
    out_path: str,
    checkpoint: str,
    window: str = "1 hour",
    slide: str = "15 minutes",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Valid trips and revenue per pickup borough over sliding pickup-time windows."""
    trips = landing_stream(spark, landing_root, files_per_batch)
    valid = location_keys(with_measures(trips).where(is_valid()), dim_location)
    boroughs = dim_location.select(F.col("location_key").alias("__k"), F.col("borough").alias("pickup_borough"))
    labelled = join_small(valid, boroughs, F.col("pickup_location_key") == F.col("__k"), "left")
    return _windowed_revenue(spark, labelled, F.window(PICKUP, window, slide), "pickup_borough", out_path, checkpoint)


def zone_sessions(
    spark: SparkSession,
    landing_root: str,
    dim_location: DataFrame,
    out_path: str,
    checkpoint: str,
    max_gap_minutes: float = 30.0,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Busy spells per pickup zone; a late trip may lengthen a spell or join two.

    Each batch stores the spells of its own trips, which merge into those of all trips.
    """
    trips = landing_stream(spark, landing_root, files_per_batch)
    valid = location_keys(with_measures(trips).where(is_valid()), dim_location).select(
        "pickup_location_key", "pickup_datetime", F.col("total_amount").cast(EXACT).alias("amount")
    )
    spells = lambda batch: sessionize(batch, "pickup_location_key", "pickup_datetime", max_gap_minutes, {"revenue": "amount"})
    pieces = _summaries(spark, valid, spells, out_path, checkpoint)
    return merge_sessions(pieces, "pickup_location_key", max_gap_minutes, ["revenue"]).withColumn(
        "revenue", F.round("revenue", 2).cast("double")
    )


def vendor_outages(
    spark: SparkSession,
    landing_root: str,
    out_path: str,
    checkpoint: str,
    max_silence_hours: float = 6.0,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Spells in which a vendor sent no trips; a late trip shortens, splits or removes one.

    Each batch stores how many trips every vendor started at each instant.
    """
    trips = landing_stream(spark, landing_root, files_per_batch)
    valid = with_measures(trips).where(is_valid()).select("vendorID", "pickup_datetime")
    return outages(_summaries(spark, valid, pickup_counts, out_path, checkpoint), max_silence_hours)


def invalid_trip_alerts(
    spark: SparkSession, landing_root: str, out_path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Rejected rows per pickup hour and first failed rule, with the hour's total rows."""
    trips = landing_stream(spark, landing_root, files_per_batch)
    classified = with_measures(trips).select(
        truncate_ntz(PICKUP, "hour").alias("hour_start"),
        first_failed_rule().alias("reason"),
    )
    state = _totals(spark, classified, ["hour_start", "reason"], {"n": F.lit(1)}, out_path, checkpoint)
    per_hour = Window.partitionBy("hour_start")
    return state.select(
        "hour_start", "reason", F.col("n").alias("rejected_count"), F.sum("n").over(per_hour).alias("total_count")
    ).where(F.col("reason") != "kept")


__all__ = [
    "incremental_ingest", "dedup_ingest", "fact_append", "zone_demand_windows",
    "borough_revenue_sliding", "zone_sessions", "vendor_outages", "invalid_trip_alerts",
]
