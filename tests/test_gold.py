"""The gold table stays the same however files are spread over runs, and after stops."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tests.conftest import data_dir
from tests.rows import ZONES, trip, zones_df
from tripmart import jobs
from tripmart.plans import dimensions, gold
from tripmart.schemas import BRONZE_NAMES, bronze_struct
from tripmart.sources.tables import Lakehouse

DAY = dt.datetime(2024, 3, 5, 8)
FILES = {
    "a": [trip(pickup=DAY), trip(pickup=DAY), trip(pickup=DAY, tipAmount=None, vendorID=None)],
    "b": [trip(pickup=DAY, fareAmount=0.005), trip(pickup=DAY + dt.timedelta(days=40))],
    "c": [trip(pickup=DAY - dt.timedelta(days=40)), trip(pickup=DAY, totalAmount=0.1, puLocationId="n/a")],
    "no valid trip": [trip(pickup=DAY, tripDistance=0.0)],
}


@pytest.fixture
def mart(spark):
    return gold.DailyMart(spark, tempfile.mkdtemp(prefix="gold-"))


def take(spark, mart, names):
    rows = [(*(t[c] for c in BRONZE_NAMES), name) for name, trips in FILES.items() for t in trips]
    bronze = spark.createDataFrame(rows, bronze_struct().add("sourceFile", "string"))
    files = spark.createDataFrame([(n,) for n in names], "file_path string")
    return mart.add_files(bronze, files, dimensions.zone_keys(zones_df(spark, ZONES)))


def stored(mart):
    return sorted((tuple(r) for r in mart.table().collect()), key=str)


def test_one_run_equals_many_in_any_order(spark, mart):
    assert stored(mart) == []
    assert take(spark, mart, [*FILES, "without rows"]) == 5
    want = stored(mart)
    assert sum(r[4] for r in want) == 7 and len(want) == 5
    assert (DAY.date(), 1, 1, 1, 3, 7.5, 30.0, 20.01, 6.0, 39.9) in want
    assert (DAY.date(), 1, None, 1, 1, 2.5, 10.0, 10.0, None, 13.3) in want
    other = gold.DailyMart(spark, tempfile.mkdtemp(prefix="gold-"))
    for names in (["c"], ["c", "no valid trip"], ["b", "c"], [], ["a", "b"]):
        take(spark, other, names)
    assert stored(other) == want
    batches = other.batches()
    assert take(spark, other, list(FILES)) == 0 and other.batches() == batches and stored(other) == want


@pytest.mark.parametrize("step", ["daily_sums", "overwrite_partitions", "create_marker"])
def test_stopped_run_is_made_up_for(spark, mart, monkeypatch, step):
    take(spark, mart, ["a"])

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(gold, step, stop)
        with pytest.raises(RuntimeError):
            take(spark, mart, ["a", "b"])
    take(spark, mart, ["b", "c"])
    whole = gold.DailyMart(spark, tempfile.mkdtemp(prefix="gold-"))
    take(spark, whole, ["a", "b", "c"])
    assert stored(mart) == stored(whole)


def test_job_takes_files_as_they_land(spark):
    source = data_dir("sf0.001")
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="gold-"))
    early = jobs.gold_daily_mart(spark, source, landed_before="2022-01-01", lake=lake).count()
    late = {tuple(r) for r in jobs.gold_daily_mart(spark, source, lake=lake).collect()}
    assert 0 < early < len(late) and late == {tuple(r) for r in jobs.gold_daily_mart(spark, source).collect()}
