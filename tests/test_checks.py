"""Checks with parameters: freshness at a fixed time and the quality report."""

from __future__ import annotations

import math

from tests.compare import duckdb_rows
from tests.conftest import data_dir
from tripmart import jobs

AS_OF = "2024-07-15 06:30:00"

FRESHNESS_SQL = f"""
WITH f AS (SELECT max(landed_at) AS l FROM trip_files WHERE file_format = 'parquet' AND landed_at <= TIMESTAMP '{AS_OF}'),
p AS (SELECT max(t) AS p FROM (SELECT lpepPickupDatetime AS t FROM green_trips UNION ALL
      SELECT lpepPickupDatetime FROM green_trips_ext) WHERE t <= TIMESTAMP '{AS_OF}')
SELECT TIMESTAMP '{AS_OF}' AS as_of, l AS newest_landed_at, p AS newest_pickup,
  (epoch_us(TIMESTAMP '{AS_OF}') - epoch_us(l)) / 3600000000.0 AS age_hours FROM f, p"""


def test_freshness_at_fixed_time(spark):
    source = data_dir("sf0.01")
    got = jobs.bronze_freshness(spark, source, as_of=AS_OF, max_age_hours=48).first()
    _, want = duckdb_rows(FRESHNESS_SQL, source)
    as_of, landed, pickup, age = want[0]
    assert (got.as_of, got.newest_landed_at, got.newest_pickup) == (as_of, landed, pickup)
    assert math.isclose(got.age_hours, age, rel_tol=1e-12)
    assert got.is_fresh == (age <= 48)


def test_freshness_before_any_file(spark):
    got = jobs.bronze_freshness(spark, data_dir("sf0.001"), as_of="1990-01-01 00:00:00").first()
    assert got.newest_landed_at is None and got.age_hours is None and got.is_fresh is False


def test_quality_report_flags(spark):
    report = {
        (r.table_name, r.check_name): r
        for r in jobs.quality_report(spark, data_dir("sf0.01"), as_of=AS_OF).collect()
    }
    assert len(report) == 12
    assert report[("bronze", "row_count")].passed
    assert report[("fact_trips", "duplicated_trip_id")].observed == 0
    assert report[("dim_time", "duplicated_time_keys")].observed > 0
    assert not report[("dim_time", "duplicated_time_keys")].passed
    assert report[("fact_trips", "orphan_vendor_key")].observed > 0
    share = report[("fact_trips", "rejected_share")]
    assert 0 < share.observed < 1 and share.threshold == 0.1


def test_padded_zone_id_with_equal_text_is_no_conflict(spark):
    from tripmart.plans.quality import zone_lookup_validation

    zones = [("6", "Queens", "A", "x"), (" 6", "Queens", "A", "x"), ("7", "Queens", "B", "x"), ("7", "Bronx", "B", "x")]
    frame = spark.createDataFrame(zones, "LocationID string, Borough string, Zone string, service_zone string")
    assert dict(zone_lookup_validation(frame).collect())["conflicting_id"] == 2


def test_replaced_zone_lookup_is_read_again(spark, tmp_path):
    from tripmart.plans.dimensions import dim_location

    schema = "LocationID string, Borough string, Zone string, service_zone string"
    for name in ("Old", "New"):
        spark.createDataFrame([("1", "Queens", name, "x")], schema).write.mode("overwrite").parquet(str(tmp_path / "zones"))
        assert [r.zone for r in dim_location(spark.read.parquet(str(tmp_path / "zones"))).collect()] == [name]


def test_file_older_than_those_read_is_still_streamed(spark, tmp_path):
    import os

    from tests.rows import bronze_df, trip
    from tripmart.streaming.jobs import incremental_ingest

    landing = tmp_path / "landing"
    for month, days in ((2, 0), (1, 60)):
        folder = landing / "green" / "puYear=2024" / f"puMonth={month}"
        bronze_df(spark, [trip()]).coalesce(1).write.parquet(str(folder))
        for f in folder.glob("*.parquet"):
            os.utime(f, (f.stat().st_mtime - days * 86400,) * 2)
        got = incremental_ingest(spark, str(landing), str(tmp_path / "bronze"), str(tmp_path / "ckpt"))
    assert got.select("source_file").distinct().count() == 2
