"""Intervals, table versions, zone history, demand, drift and sketches against brute force. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.rows import trip
from tripmart.operators.intervals import open_per_hour
from tripmart.operators.versions import version_diff
from tripmart.plans import deliveries, demand, sketches, zone_history
from tripmart.schemas import BRONZE_NAMES, bronze_struct

START = dt.datetime(2024, 3, 5)
HOUR = dt.timedelta(hours=1)


def test_open_intervals_match_a_sweep(spark):
    rng = random.Random(4)
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    spans = [(at(a := rng.choice([rng.randrange(0, 900), 60 * rng.randrange(15)])), at(a + rng.choice([1, 30, 60, 200]))) for _ in range(300)]
    spans += [(at(5000), at(5060)), (at(5060), at(5120)), (at(6000), at(6000) + dt.timedelta(microseconds=1))]
    odd = [(None, at(3)), (at(3), None), (at(9000), at(9000)), (at(9000), at(8000))]
    got = {r.hour_start: (r.peak, r.average) for r in open_per_hour(spark.createDataFrame(spans + odd, "a timestamp_ntz, b timestamp_ntz"), "a", "b").collect()}
    instants = sorted({t for span in spans for t in span} | {START + h * HOUR for h in range(120)})
    want = {}
    for h in (START + i * HOUR for i in range(120)):
        peak = max(sum(a <= t < b for a, b in spans) for t in instants if h <= t < h + HOUR)
        if peak:
            want[h] = peak, sum((min(b, h + HOUR) - max(a, h)) / HOUR for a, b in spans if a < h + HOUR and b > h)
    assert got.keys() == want.keys()
    assert all(got[h] == (want[h][0], pytest.approx(want[h][1])) and got[h][1] <= got[h][0] for h in want)


def test_version_diff_counts_repeats(spark):
    day = dt.date(2024, 1, 1)
    old = [(1, day, "a", None)] * 3 + [(2, day, "b", 1.0)] + [(3, dt.date(2024, 1, 2), None, None)]
    new = [(7, day, "a", None)] * 5 + [(8, day, "b ", 1.0)] + [(9, dt.date(2024, 1, 2), None, None)]
    table = lambda rows: spark.createDataFrame(rows, "trip_id int, d date, x string, y double")
    diff = lambda a, b: {tuple(r) for r in version_diff(table(a), table(b), F.col("d"), "trip_date", ignore=["trip_id"]).collect()}
    assert diff(old, new) == {(day, 3, 1, 3), (dt.date(2024, 1, 2), 0, 0, 1)}
    assert diff(new, old) == {(day, 1, 3, 3), (dt.date(2024, 1, 2), 0, 0, 1)}
    assert diff(old, old) == {(day, 0, 0, 4), (dt.date(2024, 1, 2), 0, 0, 1)}
    assert diff([], new[:5]) == {(day, 5, 0, 0)}
    with pytest.raises(ValueError):
        version_diff(table(old), table(new).drop("x"), F.col("d"), "trip_date")


def test_zone_history_keeps_old_names(spark):
    d1, d2, d3 = (dt.date(2024, m, 1) for m in (1, 2, 3))
    lookup = lambda *rows: spark.createDataFrame(rows, "location_key long, borough string, zone string, service_zone string")
    first = lookup((1, "N", "Alpha", None), (2, "S", "Beta", "x"), (3, "S", None, "x"))
    second = lookup((1, "N", "Alpha", None), (2, "S", "Beta Park", "x"), (4, "S", "New", "x"))
    read = lambda h: sorted((tuple(r) for r in h.collect()), key=str)
    empty = spark.createDataFrame([], zone_history.HISTORY_SCHEMA)
    one = zone_history.take_lookup(empty, first, d1)
    two = zone_history.take_lookup(one, second, d2)
    assert read(two) == [
        (1, "N", "Alpha", None, d1, None), (2, "S", "Beta Park", "x", d2, None), (2, "S", "Beta", "x", d1, d2),
        (3, "S", None, "x", d1, d2), (4, "S", "New", "x", d2, None),
    ]
    assert read(zone_history.take_lookup(two, second, d2)) == read(zone_history.take_lookup(two, second, d3)) == read(two)
    assert read(zone_history.take_lookup(two, first, d1)) == read(two)
    with pytest.raises(zone_history.OutdatedLookupError):
        zone_history.take_lookup(two, second, d1)
    fixed = zone_history.take_lookup(two, lookup((2, "S", "Beta Gardens", "x")), d2)
    assert [r for r in read(fixed) if r[0] == 2] == [(2, "S", "Beta Gardens", "x", d2, None), (2, "S", "Beta", "x", d1, d2)]
    at = lambda day, hour=0: dt.datetime.combine(day, dt.time(hour))
    trips = spark.createDataFrame([(2, at(d2) - dt.timedelta(microseconds=1)), (2, at(d2)), (2, at(d3)), (3, at(d2)), (None, at(d3)), (1, at(dt.date(2023, 1, 1)))], "pickup_location_key long, pickup_datetime timestamp_ntz")
    labelled = zone_history.with_spell(trips, two, "pickup_location_key", F.to_date("pickup_datetime"))
    assert [r.zone for r in labelled.orderBy("pickup_location_key", "pickup_datetime").collect()] == [None, None, "Beta", "Beta Park", "Beta Park", None]
    counts = {(r.location_key, r.zone, r.valid_from): r.trip_count for r in zone_history.trips_per_spell(trips, two).collect()}
    assert counts == {
        (1, "Alpha", d1): 0, (2, "Beta", d1): 1, (2, "Beta Park", d2): 2, (3, None, d1): 0, (4, "New", d2): 0,
        (1, None, None): 1, (3, None, None): 1, (None, None, None): 1,
    }


def test_surges_and_outages_are_found(spark):
    # 16 trips a day, then none for three days, then 29 and 28.
    counts = [16] * 70 + [0] * 3 + [29, 28]
    rows = [(1, START + dt.timedelta(days=d, minutes=i)) for d, n in enumerate(counts) for i in range(n)] + [(None, START)] * 500
    trips = spark.createDataFrame(rows, "pickup_location_key long, pickup_datetime timestamp_ntz")
    found = demand.demand_anomaly_days(trips, START.date() + dt.timedelta(days=60), START.date() + dt.timedelta(days=74)).collect()
    day = lambda d: START.date() + dt.timedelta(days=d)
    assert {tuple(r) for r in found} == {(1, day(d), 0, 16.0, "drop") for d in (70, 71, 72)} | {(1, day(73), 29, 16.0, "surge")}


def landed(spark, months):
    """One file per (year, month) with one trip per vendor code given, and the listing of those files."""
    rows = [(*(trip(vendorID=v)[c] for c in BRONZE_NAMES), f"{y}-{m}") for (y, m), codes in months.items() for v in codes]
    files = [(f"{y}-{m}", y, m, "parquet") for y, m in months] + [("2020-1", 2020, 1, "text")]
    return spark.createDataFrame(rows, bronze_struct().add("sourceFile", "string")), spark.createDataFrame(files, "file_path string, puYear int, puMonth int, file_format string")


def test_drift_is_zero_for_equal_and_one_for_disjoint_mixes(spark):
    months = {(2023, 11): [1, 2, None], (2023, 12): [2, None, 1] * 7, (2024, 2): [], (2024, 3): [3, 3, 4], (2024, 4): [3, 1, None, None]}
    got = deliveries.feed_drift_report(*landed(spark, months), columns=["vendorID", "tripType"]).collect()
    vendor = {(r.folder_year, r.folder_month): (r.null_share, r.drift, r.new_values) for r in got if r.column_name == "vendorID"}
    assert vendor == {(2023, 12): (7 / 21, 0.0, 0), (2024, 3): (0.0, 1.0, 2), (2024, 4): (0.5, 0.75, 0)}
    assert {r.drift for r in got if r.column_name == "tripType"} == {0.0}


def test_sketches_answer_any_range(spark):
    rng = random.Random(8)
    rows = [(START + dt.timedelta(days=rng.randrange(9)), rng.randrange(150), rng.choice([None, *range(150)]), rng.expovariate(0.1)) for _ in range(40_000)]
    trips = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz, pickup_location_key long, dropoff_location_key long, trip_duration_minutes double")
    stored = sketches.daily_sketches(trips).checkpoint()
    by_day = defaultdict(list)
    for at, *rest in rows:
        by_day[at.date()].append(rest)

    def check(r, days):
        covered = [x for d in days for x in by_day[d]]
        routes = len({(a, b) for a, b, _ in covered})
        assert r.trip_count == len(covered) and abs(r.route_count - routes) <= 0.05 * routes
        for value, share in ((r.p50_minutes, 0.5), (r.p95_minutes, 0.95)):
            assert abs(sum(m <= value for _, _, m in covered) / len(covered) - share) <= 0.02

    for r in sketches.rolling_answers(stored, days=3).collect():
        check(r, [r.trip_date - dt.timedelta(days=i) for i in range(3)])
    check(sketches.combined(stored.where("trip_date > date'2024-03-07'")).first(), [d for d in by_day if d > dt.date(2024, 3, 7)])


def test_deliveries_count_repeats_and_known_rows(spark):
    a, b, bad = trip(), trip(vendorID=None, totalAmount=0.1), trip(tripDistance=None)
    files = {"late": (5, [a, a, b, bad]), "early": (1, [a]), "middle": (5, [b, b, b]), "empty": (9, [])}
    rows = [(*(t[c] for c in BRONZE_NAMES), name) for name, (_, trips) in files.items() for t in trips]
    bronze = spark.createDataFrame(rows, bronze_struct().add("sourceFile", "string"))
    listing = spark.createDataFrame([(n, START + day * 24 * HOUR, "parquet") for n, (day, _) in files.items()], "file_path string, landed_at timestamp_ntz, file_format string")
    got = {r.file_path: tuple(r)[2:] for r in deliveries.file_delivery_audit(bronze, listing).collect()}
    # "late" comes before "middle": they landed together, and paths settle ties.
    assert got == {"early": (1, 0, 0, 1, 13.3), "late": (4, 1, 2, 3, 26.7), "middle": (3, 2, 3, 3, 0.3), "empty": (0, 0, 0, 0, 0.0)}
    assert Counter(dict(deliveries.file_delivery_audit(bronze, listing).select("file_path", "row_count").collect())).total() == len(rows)
    plan = deliveries.file_delivery_audit(bronze, listing)._jdf.queryExecution().toString()
    compared = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "tripDistance" in line]
    assert compared and not any("sourceFile" in line for line in compared)


def test_version_diff_shuffles_no_whole_rows(spark):
    table = lambda *rows: spark.createDataFrame(rows, "d date, x int, y int")
    day = dt.date(2024, 1, 1)
    diff = version_diff(table((day, None, 5), (day, None, None)), table((day, 5, None), (day, None, None)), F.col("d"), "trip_date")
    assert [tuple(r) for r in diff.collect()] == [(day, 1, 1, 1)]
    keys = re.findall(r"hashpartitioning\((.*?)\)", diff._jdf.queryExecution().executedPlan().toString())
    assert keys and not any(re.search(r"\b[xy]#", k) for k in keys)
