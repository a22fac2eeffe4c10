"""Live monitors: late trips correct spells already reported, and a stop changes no result."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.rows import ZONES, bronze_df, trip, zones_df
from tripmart.operators.sessions import silences
from tripmart.plans import dimensions
from tripmart.streaming import jobs as streams
from tripmart.streaming.sources import landing_stream

START = dt.datetime(2024, 3, 5, 8)


def at(minutes, **changes):
    return trip(pickup=START + dt.timedelta(minutes=minutes), **changes)


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="spells-")


def land(spark, folder, name, trips):
    bronze_df(spark, trips).coalesce(1).write.parquet(f"{folder}/staged/{name}")
    month = f"{folder}/landing/green/puYear=2024/puMonth=3"
    os.makedirs(month, exist_ok=True)
    part = next(f for f in os.listdir(f"{folder}/staged/{name}") if f.endswith(".parquet"))
    os.rename(f"{folder}/staged/{name}/{part}", f"{month}/{name}.parquet")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is not None, v) for v in row])


def minute(m):
    return START + dt.timedelta(minutes=m)


def test_late_trip_joins_two_sessions(spark, folder):
    zones = dimensions.zone_keys(zones_df(spark, ZONES))
    run = lambda: rows_of(streams.zone_sessions(spark, f"{folder}/landing", zones, f"{folder}/out", f"{folder}/ckpt"))
    land(spark, folder, "a", [at(0), at(60), at(60, puLocationId="2"), at(5, puLocationId="n/a")])
    assert [r[:4] for r in run()] == [(1, minute(0), minute(0), 1), (1, minute(60), minute(60), 1), (2, minute(60), minute(60), 1)]
    land(spark, folder, "b", [at(30), at(30, tripDistance=0.0), at(91, puLocationId="2")])
    want = [(1, minute(0), minute(60), 3, 39.9), (2, minute(60), minute(60), 1, 13.3), (2, minute(91), minute(91), 1, 13.3)]
    assert run() == want and run() == want


def test_late_trip_splits_an_outage(spark, folder):
    run = lambda: rows_of(streams.vendor_outages(spark, f"{folder}/landing", f"{folder}/out", f"{folder}/ckpt"))
    hours = lambda h, **changes: at(60 * h, **changes)
    land(spark, folder, "a", [hours(0), hours(20), hours(26), hours(0, vendorID=2), hours(3, vendorID=None), hours(3, vendorID=None), hours(20, vendorID=2)])
    assert run() == [(1, minute(0), minute(1200), 2), (2, minute(0), minute(1200), 2)]
    land(spark, folder, "b", [hours(7), hours(19.5, vendorID=2), hours(0.5, vendorID=None)])
    want = [(1, minute(0), minute(420), 3), (1, minute(420), minute(1200), 1), (2, minute(0), minute(1170), 4)]
    assert run() == want and run() == want


def test_repeats_are_dropped_within_and_across_files(spark, folder):
    run = lambda: rows_of(
        streams.dedup_ingest(spark, f"{folder}/landing", f"{folder}/out", f"{folder}/ckpt").select(
            "lpepPickupDatetime", F.coalesce("tripDistance", F.lit(-1.0)), F.coalesce("vendorID", F.lit(-1))
        )
    )
    undated = at(0, lpepPickupDatetime=None)
    a = [undated, undated, at(0), at(0), at(0, vendorID=None), at(0, vendorID=None), at(50000), at(50000, tripDistance=float("nan")), at(0, tripDistance=0.0)]
    land(spark, folder, "a", a)
    first = run()
    assert len(first) == 6
    land(spark, folder, "b", [*a, at(0, tripDistance=-0.0), at(1), at(1)])
    land(spark, folder, "c", [at(50001), at(0, vendorID=None, tripDistance=None)])
    second = run()
    assert len(second) == 9 and len(run()) == 9


@pytest.mark.parametrize("monitor", ["dedup_ingest", "vendor_outages", "zone_sessions", "zone_demand_windows", "borough_revenue_sliding", "invalid_trip_alerts"])
def test_stop_inside_a_batch_changes_no_result(spark, folder, monkeypatch, monitor):
    land(spark, folder, "a", [at(0), at(10), at(10, tripDistance=0.0)])
    land(spark, folder, "b", [at(1000), at(12), at(500, vendorID=2), at(11, tripDistance=0.0)])
    zones = [] if monitor in ("dedup_ingest", "vendor_outages", "invalid_trip_alerts") else [dimensions.dim_location(zones_df(spark, ZONES))]

    def run(name):
        out = [f"{folder}/{name}/out", f"{folder}/{name}/ckpt"]
        return rows_of(getattr(streams, monitor)(spark, f"{folder}/landing", *zones, *out, files_per_batch=1))

    write = streams.batch_folder_writer

    def stop_after_second(path, **layout):
        def stopping(batch, batch_id):
            write(path, **layout)(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped")

        return stopping

    with monkeypatch.context() as patch:
        patch.setattr(streams, "batch_folder_writer", stop_after_second)
        with pytest.raises(Exception, match="stopped"):
            run("stopped")
    resumed = run("stopped")
    assert resumed and resumed == run("whole")


# The monitors with their further inputs.
MANY_FILES = [
    ("borough_revenue_sliding", True),
    ("invalid_trip_alerts", False),
    ("zone_demand_windows", True),
    ("dedup_ingest", False),
    ("fact_append", True),
    ("zone_sessions", True),
    ("vendor_outages", False),
    ("incremental_ingest", False),
]


@pytest.mark.parametrize("monitor,needs_zones", MANY_FILES)
def test_many_small_files_make_one_batch(spark, folder, monitor, needs_zones):
    land(spark, folder, "a", [at(0), at(1000), at(10, tripDistance=0.0)])
    month = f"{folder}/landing/green/puYear=2024/puMonth=3"
    for n in range(2 * spark.sparkContext.defaultParallelism):
        shutil.copy(f"{month}/a.parquet", f"{month}/copy-{n}.parquet")
    zones = [dimensions.dim_location(zones_df(spark, ZONES))] if needs_zones else []
    assert getattr(streams, monitor)(spark, f"{folder}/landing", *zones, f"{folder}/out", f"{folder}/ckpt").count()
    assert [c for c in os.listdir(f"{folder}/ckpt/commits") if c.isdigit()] == ["0"]


def test_listing_takes_no_task_per_file(spark, folder):
    land(spark, folder, "a", [at(0)])
    month = f"{folder}/landing/green/puYear=2024/puMonth=3"
    for i in range(40):
        shutil.copy(f"{month}/a.parquet", f"{month}/a{i}.parquet")
    os.makedirs(f"{month}/old")
    shutil.copy(f"{month}/a.parquet", f"{month}/old/a.parquet")
    group = f"listing-{os.path.basename(folder)}"
    spark.sparkContext.setJobGroup(group, "list landed files")
    try:
        landing_stream(spark, f"{folder}/landing")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    assert streams.incremental_ingest(spark, f"{folder}/landing", f"{folder}/out", f"{folder}/ckpt").count() == 41


@pytest.mark.parametrize("monitor", ["zone_demand_windows", "borough_revenue_sliding", "invalid_trip_alerts"])
def test_monitors_keep_no_stream_state(spark, folder, monitor):
    land(spark, folder, "a", [at(0), at(10, tripDistance=0.0)])
    zones = [] if monitor == "invalid_trip_alerts" else [dimensions.dim_location(zones_df(spark, ZONES))]
    assert getattr(streams, monitor)(spark, f"{folder}/landing", *zones, f"{folder}/out", f"{folder}/ckpt").count()
    assert "state" not in os.listdir(f"{folder}/ckpt")


def test_late_trip_corrects_its_window(spark, folder):
    zones = dimensions.zone_keys(zones_df(spark, ZONES))
    run = lambda: rows_of(streams.zone_demand_windows(spark, f"{folder}/landing", zones, f"{folder}/out", f"{folder}/ckpt"))
    land(spark, folder, "a", [at(0), at(20), at(1, puLocationId="n/a")])
    first = [(minute(0), minute(15), None, 1, 13.3), (minute(0), minute(15), 1, 1, 13.3), (minute(15), minute(30), 1, 1, 13.3)]
    assert run() == first
    land(spark, folder, "b", [at(14), at(2, puLocationId="n/a", totalAmount=None)])
    want = [(minute(0), minute(15), None, 1, 13.3), (minute(0), minute(15), 1, 2, 26.6), (minute(15), minute(30), 1, 1, 13.3)]
    assert run() == want and run() == want


def test_first_batch_is_stored_without_caching_it(spark, folder, monkeypatch):
    land(spark, folder, "a", [at(0), at(0), at(1)])
    frame, cached = type(spark.range(1)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: cached.append(df) or persist(df, *level))
    assert streams.dedup_ingest(spark, f"{folder}/landing", f"{folder}/out", f"{folder}/ckpt").count() == 2
    assert not cached


def test_long_silences_are_found_without_sorting_events(spark):
    times = [0, 1, 59, 60, 119, 180, 241, 300, 361, 421, 600]
    events = spark.createDataFrame([(v, minute(m + v)) for v in (1, 2) for m in times] + [(None, minute(5)), (1, None)], "vendor int, at timestamp_ntz")
    for gap in (59, 60, 61, 90):
        found = silences(events, "vendor", "at", gap)
        want = [(v, minute(a + v), minute(b + v)) for v in (1, 2) for a, b in zip(times, times[1:]) if b - a > gap]
        assert rows_of(found) == want
    # Only the hours are put in order, by their first events.
    assert "Sort [vendor" in (plan := found._jdf.queryExecution().executedPlan().toString())
    assert not re.search(r"Sort \[[^]]*\bat#", plan)
