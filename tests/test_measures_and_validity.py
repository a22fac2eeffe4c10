"""Trip measures, validity rules and fact keys on hand-computed rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.rows import BASE_PICKUP, ZONES, bronze_df, trip, zones_df
from tripmart.plans import dimensions, facts, quality


def _fact(spark, rows):
    bronze = bronze_df(spark, rows)
    keys = dimensions.zone_keys(zones_df(spark, ZONES))
    return facts.fact_trips(bronze, keys)


def _measures(spark, **changes):
    return facts.trip_measures(bronze_df(spark, [trip(**changes)])).first()


def test_base_trip_measures(spark):
    m = _measures(spark)
    assert (m.trip_duration_minutes, m.speed_mph, m.cost_per_mile, m.tip_percentage) == (10.0, 15.0, 5.32, 20.0)


def test_speed_uses_rounded_duration(spark):
    m = _measures(spark, seconds=61, tripDistance=1.0)
    assert m.trip_duration_minutes == 1.02
    assert m.speed_mph == 58.82


@pytest.mark.parametrize("seconds,minutes", [(1, 0.02), (28799, 479.98)])
def test_duration_edges_kept(spark, seconds, minutes):
    f = _fact(spark, [trip(seconds=seconds)]).first()
    assert f.trip_duration_minutes == minutes


@pytest.mark.parametrize(
    "changes,reason",
    [
        ({"seconds": 0}, "duration_not_positive"),
        ({"seconds": -60}, "duration_not_positive"),
        ({"seconds": 28800}, "duration_too_long"),
        ({"tripDistance": 0.0}, "distance_not_positive"),
        ({"tripDistance": None}, "distance_not_positive"),
        ({"tripDistance": 100.0}, "distance_too_long"),
        ({"totalAmount": 0.0}, "amount_not_positive"),
        ({"totalAmount": None}, "amount_not_positive"),
        ({"totalAmount": 1000.0}, "amount_too_high"),
        ({"pickup": None}, "null_pickup"),
        ({"lpepDropoffDatetime": None}, "null_dropoff"),
    ],
)
def test_rejections(spark, changes, reason):
    bronze = bronze_df(spark, [trip(**changes)])
    assert _fact(spark, [trip(**changes)]).count() == 0
    assert quality.rejected_trips(bronze).first().reject_reason == reason


def test_zero_duration_has_zero_speed(spark):
    assert _measures(spark, seconds=0).speed_mph == 0.0
    assert _measures(spark, seconds=-60).speed_mph == 0.0


def test_null_distance_gives_zero_cost(spark):
    assert _measures(spark, tripDistance=None).cost_per_mile == 0.0


@pytest.mark.parametrize("fare", [0.0, -5.0, None])
def test_non_positive_fare_kept_with_zero_tip_share(spark, fare):
    f = _fact(spark, [trip(fareAmount=fare)]).first()
    assert f is not None and f.tip_percentage == 0.0


def test_null_tip_gives_null_percentage(spark):
    f = _fact(spark, [trip(tipAmount=None)]).first()
    assert f is not None and f.tip_percentage is None


@pytest.mark.parametrize("raw,key", [(None, None), ("999", None), ("n/a", None), ("", None), (" 3", 3), ("7.0", None), ("1", 1)])
def test_location_keys(spark, raw, key):
    f = _fact(spark, [trip(puLocationId=raw)]).first()
    assert f.pickup_location_key == key


def test_time_keys_drop_seconds(spark):
    f = _fact(spark, [trip(pickup=dt.datetime(2024, 3, 1, 8, 15, 50), seconds=65)]).first()
    assert (f.pickup_time_key, f.dropoff_time_key) == (202403010815, 202403010816)


def test_identical_rows_get_consecutive_ids(spark):
    rows = [trip(), trip(), trip(pickup=BASE_PICKUP - dt.timedelta(hours=1))]
    ids = sorted(r.trip_id for r in _fact(spark, rows).collect())
    assert ids == [1, 2, 3]
    first = _fact(spark, rows).where("trip_id = 1").first()
    assert first.pickup_datetime == BASE_PICKUP - dt.timedelta(hours=1)


def test_null_pickup_key_sorts_first(spark):
    rows = [trip(puLocationId="1"), trip(puLocationId=None)]
    got = {r.trip_id: r.pickup_location_key for r in _fact(spark, rows).collect()}
    assert got == {1: None, 2: 1}


def test_ids_are_gap_free_under_many_partitions(spark):
    rows = [trip(pickup=BASE_PICKUP + dt.timedelta(minutes=i % 37), seconds=60 + i) for i in range(500)]
    bronze = bronze_df(spark, rows).repartition(13)
    fact = facts.fact_trips(bronze, dimensions.zone_keys(zones_df(spark, ZONES)))
    got = fact.orderBy("trip_id").collect()
    assert [r.trip_id for r in got] == list(range(1, 501))
    keys = [(r.pickup_datetime, r.dropoff_datetime) for r in got]
    assert keys == sorted(keys)


def test_time_role_join_equals_computed_keys(spark):
    from tests.conftest import data_dir
    from tripmart.plans.context import TripSources

    src = TripSources(spark, data_dir("sf0.001"))
    computed = src.trips
    dim_time = dimensions.dim_time(src.bronze)
    joined = facts.join_time_roles(
        computed.drop("pickup_time_key", "dropoff_time_key"), dim_time
    ).select(*computed.columns)
    assert joined.exceptAll(computed).count() == 0 and computed.exceptAll(joined).count() == 0


def test_stale_time_dimension_leaves_keys_null(spark):
    rows = [trip(), trip(pickup=BASE_PICKUP + dt.timedelta(days=1))]
    bronze = bronze_df(spark, rows)
    stale = dimensions.dim_time(bronze_df(spark, rows[:1]))
    trips = facts.valid_trips(bronze, dimensions.zone_keys(zones_df(spark, ZONES))).drop("pickup_time_key", "dropoff_time_key")
    keyed = facts.join_time_roles(trips, stale).orderBy("pickup_datetime").collect()
    assert keyed[0].pickup_time_key is not None and keyed[1].pickup_time_key is None
