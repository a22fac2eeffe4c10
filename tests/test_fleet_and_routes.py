"""Cars per zone, price index, fastest ways and the release of grouped trips, on small made-up trips."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics
import tempfile

import pytest
from pyspark.sql import Observation

from tests.conftest import data_dir
from tripmart import jobs
from tripmart.plans import fleet, release, routes
from tripmart.sources.tables import Lakehouse

DAY = dt.datetime(2024, 3, 5)
COLUMNS = (
    "pickup_location_key long, dropoff_location_key long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "trip_distance double, trip_duration_minutes double, total_amount double"
)


def trips_df(spark, rows):
    """Trips from (pickup zone, dropoff zone, pickup, minutes, amount)."""
    full = [(a, b, at, at + dt.timedelta(minutes=m), 1.5, float(m), float(x)) for a, b, at, m, x in rows]
    return spark.createDataFrame(full, COLUMNS)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_cars_at_start_and_end_of_day(spark):
    noon = DAY + dt.timedelta(hours=12)
    rows = [
        (1, 2, noon, 10, 5), (1, 2, noon, 10, 5),  # two cars must wait in zone 1
        (2, 1, noon + dt.timedelta(minutes=10), 5, 5),  # takes a car left at that instant
        (None, 3, DAY + dt.timedelta(hours=23, minutes=55), 10, 5),  # ends on the next day
    ]
    day, after = DAY.date(), DAY.date() + dt.timedelta(days=1)
    assert rows_of(fleet.car_positioning(trips_df(spark, rows))) == [(1, day, 2, 1, 2, 1), (2, day, 1, 2, 0, 1), (3, after, 0, 1, 0, 1)]
    assert rows_of(fleet.car_positioning(trips_df(spark, []))) == []


def test_price_index_ignores_the_mix_of_routes(spark):
    month = lambda m: dt.datetime(2023, m, 1)
    rows = [(1, 2, month(1), 5, 10)] * 3 + [(1, 3, month(1), 5, 50)]
    rows += [(1, 2, month(3), 5, 10)] + [(1, 3, month(3), 5, 50)] * 5  # dearer trips, same prices
    rows += [(4, 5, month(4), 5, 7), (1, None, month(5), 5, 7)]  # no route in common, no route at all
    rows += [(4, 5, month(6), 5, 14)]
    assert rows_of(routes.route_price_index(trips_df(spark, rows))) == [
        ("2023-01", 0, None, 100.0), ("2023-03", 2, 1.0, 100.0), ("2023-04", 0, None, 100.0), ("2023-06", 1, 2.0, 200.0),
    ]
    assert len(rows_of(routes.route_price_index(trips_df(spark, rows), "2023-03", "2023-04"))) == 2


def shortest(rows, min_trips):
    """Best minutes of every ordered pair, by trying each zone as a stop on the way."""
    legs = {}
    for a, b, _, minutes, _ in rows:
        if a is not None and b is not None and a != b:
            legs.setdefault((a, b), []).append(minutes)
    legs = {pair: statistics.median(times) for pair, times in legs.items() if len(times) >= min_trips}
    best, zones = dict(legs), {z for pair in legs for z in pair}
    for via, a, b in itertools.product(zones, repeat=3):
        if a != b and (a, via) in best and (via, b) in best:
            best[a, b] = min(best.get((a, b), 1e9), best[a, via] + best[via, b])
    return legs, best


@pytest.mark.parametrize("seed, count", [(1, 0), (2, 60), (3, 400)])
def test_fastest_routes_match_brute_force(spark, seed, count):
    pick = random.Random(seed)
    rows = [(pick.choice([None, *range(12)]), pick.randrange(12), DAY, pick.randrange(1, 90), 5) for _ in range(count)]
    rows += [(z, z + 1, DAY, 4, 5) for z in range(20, 40)] * 2  # one long chain of zones
    legs, best = shortest(rows, 2)
    found = {(a, b): (direct, minutes, after) for a, b, direct, minutes, after in rows_of(routes.fastest_routes(trips_df(spark, rows), 2))}
    assert {pair: minutes for pair, (_, minutes, _) in found.items()} == best
    for (a, b), (direct, minutes, after) in found.items():
        assert direct == legs.get((a, b))
        assert minutes == legs[a, after] + (0 if after == b else best[after, b])


def test_release_moves_small_groups_to_coarser_levels(spark):
    later = DAY + dt.timedelta(days=1)
    rows = [(1, 2, DAY, 5, 10)] * 3 + [(1, 3, DAY, 5, 10), (1, None, DAY, 5, 20), (1, 4, DAY, 5, 30)]
    rows += [(2, 1, DAY, 5, 10), (2, 1, later, 5, 10), (2, 3, later, 5, 10), (3, 1, DAY, 5, 10), (None, 1, later, 5, 10)]
    day, month = DAY.date(), DAY.date().replace(day=1)
    withheld = Observation()
    got = rows_of(release.private_release(trips_df(spark, rows), 3, withheld))
    assert got == [(1, 1, 2, day, 3, 1.5, 5.0, 10.0), (2, 1, None, day, 3, 1.5, 5.0, 20.0), (3, 2, None, month, 3, 1.5, 5.0, 10.0)]
    assert withheld.get == {"trips_withheld": 2}


def test_release_job_accounts_for_every_trip(spark):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="release-"))
    source = data_dir("sf0.001")
    published = jobs.private_trip_release(spark, source, k=25, lake=lake)
    total = published.groupBy().sum("trip_count").first()[0] or 0
    withheld = lake.metrics["gold.trip_release"]["trips_withheld"]
    assert withheld > 0 and total + withheld == jobs.fact_trips_build(spark, source).count()
    assert published.where("trip_count < 25").isEmpty()
