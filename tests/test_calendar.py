"""Calendar attributes of the time dimension on hand-picked instants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.functions.calendar import calendar_attributes


def _attrs(spark, ts: dt.datetime):
    df = spark.createDataFrame([(ts,)], "ts timestamp_ntz")
    return df.select(*calendar_attributes("ts")).first()


@pytest.mark.parametrize("day", ["2024-01-01", "2024-05-27", "2024-07-04", "2024-11-28", "2024-12-25"])
def test_holidays(spark, day):
    assert _attrs(spark, dt.datetime.fromisoformat(day)).is_holiday


@pytest.mark.parametrize("day", ["2024-05-20", "2024-11-21", "2018-11-29", "2021-07-05", "2024-09-02"])
def test_not_holidays(spark, day):
    assert not _attrs(spark, dt.datetime.fromisoformat(day)).is_holiday


def test_sunday_and_iso_week(spark):
    a = _attrs(spark, dt.datetime(2024, 12, 29, 12))
    assert (a.dayofweek, a.is_weekend, a.weekofyear, a.dayname) == (1, True, 52, "Sunday")
    b = _attrs(spark, dt.datetime(2024, 12, 30, 12))
    assert (b.year, b.weekofyear, b.fiscal_quarter, b.monthname, b.yearmonth) == (2024, 1, "Q4", "December", "2024-12")


@pytest.mark.parametrize(
    "before,after,p1,p2",
    [
        ("05:59", "06:00", "Late Night", "Morning Rush"),
        ("09:59", "10:00", "Morning Rush", "Midday"),
        ("15:59", "16:00", "Midday", "Evening Rush"),
        ("19:59", "20:00", "Evening Rush", "Night"),
    ],
)
def test_time_periods(spark, before, after, p1, p2):
    t1 = dt.datetime.fromisoformat(f"2024-03-02 {before}")
    t2 = dt.datetime.fromisoformat(f"2024-03-02 {after}")
    assert (_attrs(spark, t1).time_period, _attrs(spark, t2).time_period) == (p1, p2)


def test_one_minute_two_instants_share_a_key(spark):
    from tripmart.plans.quality import dim_time_checks

    rows = [(dt.datetime(2024, 3, 1, 8, 15, 5),), (dt.datetime(2024, 3, 1, 8, 15, 50),)]
    df = spark.createDataFrame(rows, "datetime timestamp_ntz").select("datetime", *calendar_attributes("datetime"))
    assert {r.time_key for r in df.collect()} == {202403010815}
    assert dim_time_checks(df).first().duplicated_time_keys == 1


def test_attributes_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30),)], "ts timestamp_ntz")
        a = df.select(*calendar_attributes("ts"), F.unix_timestamp("ts").alias("u")).first()
        assert (a.hour, a.minute, a.time_key) == (2, 30, 202403100230)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_gaps_and_truncation_ignore_daylight_saving(spark):
    from tripmart.functions.calendar import epoch_micros, micros_between, truncate_ntz
    from tripmart.operators.sessions import event_gaps

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = [(1, dt.datetime(2024, 3, 10, 1, 50)), (1, dt.datetime(2024, 3, 10, 3, 10, 0, 500000))]
        df = spark.createDataFrame(rows, "k long, ts timestamp_ntz")
        g = event_gaps(df, "k", "ts", "hour").first()
        assert abs(g.max_gap_minutes - 80.00833333333334) < 1e-9
        one = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 15),)], "ts timestamp_ntz")
        r = one.select(
            truncate_ntz("ts", "hour").alias("h"), truncate_ntz("ts", "day").alias("d"),
            micros_between("ts", "ts").alias("z"), (epoch_micros("ts") % 1_000_000).alias("f"),
        ).first()
        assert (r.h, r.d, r.z, r.f) == (dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 3, 10), 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
