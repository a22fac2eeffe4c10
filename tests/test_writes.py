"""Stored layouts: partition rewrites, month backfills, Z-order clustering and
streaming ingest reruns, on folders made fresh for each test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.rows import ZONES, bronze_df, trip, zones_df
from tripmart import jobs
from tripmart.operators.layout import overwrite_partitions, zorder
from tripmart.plans import dimensions, facts, ingest, profiles
from tripmart.plans.context import TripSources
from tripmart.sources.tables import Lakehouse
from tripmart.streaming import jobs as stream_jobs


def _lake(spark, tag):
    return Lakehouse(spark, tempfile.mkdtemp(prefix=f"lake-{tag}-"), layers={"bronze": f"b_{tag}", "silver": f"s_{tag}"})


def test_partition_rewrite_touches_only_its_dates(spark):
    day = dt.datetime(2024, 3, 5, 8)
    rows = [trip(pickup=day + dt.timedelta(days=d, minutes=m)) for d in range(3) for m in range(4)]
    fact = facts.fact_trips(bronze_df(spark, rows), dimensions.zone_keys(zones_df(spark, ZONES)))
    fact = fact.withColumn("trip_date", F.to_date("pickup_datetime"))
    path = tempfile.mkdtemp(prefix="bydate-") + "/fact"
    overwrite_partitions(fact, path, ["trip_date"])
    before = {r.trip_date: r["count"] for r in spark.read.parquet(path).groupBy("trip_date").count().collect()}
    overwrite_partitions(fact.where("trip_date = date'2024-03-06'").limit(1), path, ["trip_date"])
    after = {r.trip_date: r["count"] for r in spark.read.parquet(path).groupBy("trip_date").count().collect()}
    assert after[dt.date(2024, 3, 5)] == before[dt.date(2024, 3, 5)] == 4
    assert after[dt.date(2024, 3, 7)] == 4 and after[dt.date(2024, 3, 6)] == 1
    overwrite_partitions(fact, path, ["trip_date"])
    overwrite_partitions(fact, path, ["trip_date"])
    assert spark.read.parquet(path).count() == 12


def test_month_backfill_is_idempotent(spark):
    src = data_dir("sf0.001")
    lake = _lake(spark, "backfill")
    once = {(r.puYear, r.puMonth): r.row_count for r in jobs.bronze_month_backfill(spark, src, lake=lake).collect()}
    again = jobs.bronze_month_backfill(spark, src, months=[(2021, 1), (2024, 12)], lake=lake)
    twice = {(r.puYear, r.puMonth): r.row_count for r in again.collect()}
    assert once == twice
    total = spark.read.parquet(f"{src}/green_trips.parquet").count() + spark.read.parquet(f"{src}/green_trips_ext.parquet").count()
    assert sum(once.values()) == total


def test_zorder_keeps_rows_and_narrows_files(spark):
    src = data_dir("sf0.01")
    lake = _lake(spark, "z")
    stored = jobs.zorder_clustered_write(spark, src, rows_per_file=2000, min_files=16, lake=lake)
    loc = lake.current_location("silver", "fact_trips_zordered")
    files = [os.path.join(loc, f) for f in os.listdir(loc) if f.endswith(".parquet")]
    assert len(files) >= 8
    ranges = []
    for f in files:
        t = pq.read_table(f, columns=["pickup_location_key", "pickup_time_key"])
        ranges.append((pa.compute.min(t["pickup_location_key"]).as_py(), pa.compute.max(t["pickup_location_key"]).as_py(),
                       pa.compute.min(t["pickup_time_key"]).as_py(), pa.compute.max(t["pickup_time_key"]).as_py()))
    keys = [k for k in range(1, 266, 13)]
    share_loc = sum(sum(1 for lo, hi, _, _ in ranges if lo is not None and lo <= k <= hi) for k in keys) / (len(keys) * len(files))
    assert share_loc < 0.5
    times = sorted(r.k for r in stored.select(F.col("pickup_time_key").alias("k")).sample(0.01, seed=3).collect())
    share_time = sum(lo <= t <= hi for t in times for _, _, lo, hi in ranges) / (len(times) * len(files))
    assert share_time < 0.5
    plain = stored.count()
    assert plain == lake.read("silver", "fact_trips").count()
    assert stored.exceptAll(lake.read("silver", "fact_trips")).count() == 0


def _land(root, name, month, rows, when):
    path = f"{root}/green/puYear=2024/puMonth={month}/{name}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table({"vendorID": pa.array([v for v, _ in rows], pa.int32()),
                             "lpepPickupDatetime": [t for _, t in rows]}), path)
    os.utime(path, (when, when))


def test_incremental_ingest_adds_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="ingest-")
    t = dt.datetime(2024, 1, 1)
    _land(root, "part-1.parquet", 1, [(1, t), (1, t)], 1_700_000_000)
    _land(root, "part-2.parquet", 1, [(2, t)], 1_700_000_100)
    with open(f"{root}/green/puYear=2024/puMonth=1/_SUCCESS", "w") as fh:
        fh.write("")
    first = stream_jobs.incremental_ingest(spark, root, f"{out}/bronze", f"{out}/ckpt", files_per_batch=1)
    assert first.count() == 3
    _land(root, "part-3.parquet", 2, [(3, t)], 1_700_000_200)
    second = stream_jobs.incremental_ingest(spark, root, f"{out}/bronze", f"{out}/ckpt", files_per_batch=1)
    third = stream_jobs.incremental_ingest(spark, root, f"{out}/bronze", f"{out}/ckpt", files_per_batch=1)
    got = sorted((r.vendorID, r.source_file) for r in third.collect())
    assert second.count() == third.count() == 4
    assert got == [(1, "green/puYear=2024/puMonth=1/part-1.parquet")] * 2 + [
        (2, "green/puYear=2024/puMonth=1/part-2.parquet"),
        (3, "green/puYear=2024/puMonth=2/part-3.parquet"),
    ]


def test_schema_merge_widens_and_fills(spark):
    old = spark.createDataFrame([(1, 2)], "vendorID int, passengerCount int")
    new = spark.createDataFrame([(3.0, 2.75, 2)], "passengerCount double, congestionSurcharge double, vendorID int")
    merged = ingest.merge_layouts([old, new])
    assert dict(merged.dtypes)["passengerCount"] == "double"
    rows = sorted(merged.select("vendorID", "passengerCount", "congestionSurcharge").collect())
    assert [tuple(r) for r in rows] == [(1, 2.0, None), (2, 3.0, 2.75)]


def test_backfill_empties_a_month_without_rows(spark):
    path = tempfile.mkdtemp(prefix="months-") + "/bronze"
    rows = spark.createDataFrame([(1, 2024, 1), (2, 2024, 2), (3, 2024, 3)], "vendorID int, puYear int, puMonth int")
    ingest.backfill_months(rows, path)
    ingest.backfill_months(rows.where("puMonth <> 2"), path, [(2024, 2), (2024, 3)])
    stored = spark.read.parquet(path)
    assert sorted((r.vendorID, r.puMonth) for r in stored.collect()) == [(1, 1), (3, 3)]


def test_distinct_fact_has_one_trip_for_equal_raw_rows(spark):
    other = trip(pickupLongitude=-73.9)
    rows = bronze_df(spark, [trip(), trip(), other, trip(seconds=700), trip(seconds=700), trip(vendorID=None), trip(vendorID=None), trip(tripDistance=0.0)])
    zones = dimensions.zone_keys(zones_df(spark, ZONES))
    once = facts.fact_trips(rows, zones, distinct=True)
    assert [(r.trip_id, r.trip_duration_minutes > 11) for r in once.orderBy("trip_id").collect()] == [(1, False), (2, False), (3, False), (4, True)]
    assert once.columns == facts.fact_trips(rows, zones).columns and facts.fact_trips(rows, zones).count() == 7


def test_repeated_rows_are_counted_without_grouping_whole_rows(spark):
    rows = bronze_df(spark, [trip(), trip(), trip(extra=None, mtaTax=0.5), trip(extra=0.5, mtaTax=None), trip(tollsAmount=-0.0)])
    report = profiles.duplicate_trip_report(rows)
    assert tuple(report.first()) == (5, 3, 1, 2)
    assert "hashpartitioning(vendorID" not in report._jdf.queryExecution().executedPlan().toString()


def test_dated_fact_is_sorted_in_small_parts(spark, tmp_path, monkeypatch):
    parts = []
    split = lambda: int(str(spark.conf.get("spark.sql.files.maxPartitionBytes")).removesuffix("b"))
    usual, write = split(), jobs.overwrite_partitions
    monkeypatch.setattr(jobs, "overwrite_partitions", lambda *args: parts.append(split()) or write(*args))
    assert jobs.date_partitioned_fact_write(spark, data_dir("sf0.001")).count()
    assert parts == [32 * 1024 * 1024] and split() == usual


def test_trips_are_numbered_in_small_ranges(spark, monkeypatch):
    bronze = TripSources(spark, data_dir("sf0.001")).bronze
    ranges = []
    monkeypatch.setattr(facts, "estimated_bytes", lambda df: 6 << 30)
    monkeypatch.setattr(facts, "assign_gap_free_id", lambda rows, *args, partitions, **more: ranges.append(partitions) or rows.withColumn("trip_id", F.lit(1)))
    facts.fact_trips(bronze, TripSources(spark, data_dir("sf0.001")).zone_keys)
    # Rows take over ten times as much memory as in their files.
    assert ranges[0] >= 6 * 16
