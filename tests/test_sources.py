"""Readers and writers on small files built by the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from tests.conftest import data_dir
from tripmart import jobs
from tripmart.plans import dimensions
from tripmart.sources.landing import read_landing
from tripmart.sources.tables import Lakehouse, describe_schema
from tripmart.sources.zones import read_zone_csv, zone_lookup


def test_zone_csv_quotes_and_padding(spark, tmp_path):
    # Made-up zone lines: a quoted comma, doubled quotes, a padded id, a repeated
    # header, an empty quoted name and an all-empty line.
    text = (
        "LocationID,Borough,Zone,service_zone\n"
        '1,North,"Fen, Lower",Core Zone\n'
        '2,South,"The ""Old"" Docks",Outer Zone\n'
        " 3,East ,Gamma,Airports\n"
        "LocationID,Borough,Zone,service_zone\n"
        '4,West,"",N/A\n'
        ",,,\n"
    )
    path = tmp_path / "zones.csv"
    path.write_text(text)
    rows = zone_lookup(read_zone_csv(spark, str(path))).collect()
    assert [r.LocationID for r in rows] == [1, 2, 3, None, 4, None]
    assert rows[0].Zone == "Fen, Lower"
    assert rows[1].Zone == 'The "Old" Docks'
    assert rows[2].Borough == "East "
    assert rows[4].Zone == ""
    assert rows[5].Borough is None


def test_dim_location_fails_on_conflict(spark):
    zones = spark.createDataFrame(
        [("5", "A", "Z", "s"), ("5", "A", "Z", "s"), ("6", "B", "Y", "s"), (" 6", "B", "Y2", "s")],
        "LocationID string, Borough string, Zone string, service_zone string",
    )
    try:
        dimensions.dim_location(zones).collect()
        raise AssertionError("expected a conflict")
    except dimensions.ConflictingZoneError as e:
        assert "6" in str(e)
    ok = dimensions.dim_location(zones.where("LocationID <> ' 6'"))
    assert sorted((r.location_key, r.zone) for r in ok.collect()) == [(5, "Z"), (6, "Y")]


def _write(path: str, table: pa.Table) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


def test_landing_reads_data_files_only(spark, tmp_path):
    root = str(tmp_path)
    ts = dt.datetime(2024, 1, 2, 3, 4, 5)
    old = pa.table({"vendorID": pa.array([1], pa.int32()), "lpepPickupDatetime": [ts], "passengerCount": pa.array([2], pa.int32()),
                    "unmapped": ["x"]})
    new = pa.table({"passengerCount": [3.0], "vendorID": pa.array([2], pa.int32()), "congestionSurcharge": [2.5],
                    "lpepPickupDatetime": [ts]})
    _write(f"{root}/green/puYear=2024/puMonth=1/part-a.parquet", old)
    _write(f"{root}/green/puYear=2024/puMonth=2/part-b.parquet", new)
    with open(f"{root}/green/puYear=2024/puMonth=1/notes.txt", "w") as fh:
        fh.write("not data\n")
    open(f"{root}/green/puYear=2024/puMonth=1/_SUCCESS", "w").close()
    df = read_landing(spark, root, with_file=True)
    assert "unmapped" not in df.columns and "puYear" not in df.columns and "congestionSurcharge" not in df.columns
    rows = sorted(df.collect(), key=lambda r: r.vendorID)
    assert [(r.vendorID, r.passengerCount) for r in rows] == [(1, 2), (2, 3)]
    assert rows[0].source_file.endswith("puMonth=1/part-a.parquet")
    assert dict(df.dtypes)["passengerCount"] == "int"


def test_overwrite_replaces_rows_and_schema(spark):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"), layers={"bronze": "bronze_t1", "silver": "silver_t1"})
    lake.overwrite(spark.createDataFrame([(1, "a")], "x int, y string"), "silver", "t")
    second = lake.overwrite(spark.createDataFrame([(2.5,), (3.5,)], "z double"), "silver", "t")
    assert second.columns == ["z"] and second.count() == 2
    assert lake.table("silver", "t").count() == 2
    assert [r.table_name for r in lake.list_tables("silver").collect()] == ["t"]
    assert lake.metrics["silver.t"]["rows_written"] == 2
    schema = describe_schema(second).collect()
    assert (schema[0].position, schema[0].column_name, schema[0].data_type, schema[0].nullable) == (1, "z", "double", True)


def test_empty_input_gives_empty_fact(spark):
    from tests.rows import ZONES, bronze_df, zones_df
    from tripmart.plans import facts

    fact = facts.fact_trips(bronze_df(spark, []), dimensions.zone_keys(zones_df(spark, ZONES)))
    assert fact.count() == 0


def test_loads_read_real_files(spark, tmp_path):
    """Month folders and a CSV file give the same tables as the prepared input."""
    source = data_dir("sf0.001")
    for month, name in ((1, "green_trips"), (2, "green_trips_ext")):
        _write(f"{tmp_path}/green/puYear=2024/puMonth={month}/part.parquet", pq.read_table(f"{source}/{name}.parquet"))
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"), layers={"bronze": "bronze_files"})
    loaded = jobs.bronze_trip_load(spark, source, landing_dir=str(tmp_path), lake=lake)
    counts = lake.metrics["bronze.nyctlc"]
    prepared = jobs.bronze_trip_load(spark, source)
    assert loaded.schema == prepared.schema and loaded.exceptAll(prepared).count() == 0
    assert counts["rows_read"] == counts["rows_written"] == prepared.count()
    field = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    lines = ["LocationID,Borough,Zone,service_zone"] + [",".join(map(field, r.values())) for r in pq.read_table(f"{source}/taxi_zones.parquet").to_pylist()]
    (tmp_path / "zones.csv").write_text("\n".join(lines) + "\n")
    zones = jobs.zone_lookup_load(spark, source, csv_path=str(tmp_path / "zones.csv"))
    table = jobs.zone_lookup_load(spark, source)
    assert zones.count() == table.count() and zones.exceptAll(table).count() == 0


def test_replaced_versions_can_be_removed(spark):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"), layers={"silver": "silver_old"})
    for x in range(3):
        lake.overwrite(spark.createDataFrame([(x,)], "x int"), "silver", "t")
    other = Lakehouse(spark, lake.root, layers=lake.layers)
    assert other.remove_replaced() == []
    removed = lake.remove_replaced()
    assert len(removed) == 2 and not any(os.path.exists(r) for r in removed)
    assert [r.x for r in lake.table("silver", "t").collect()] == [2] and lake.remove_replaced() == []


def test_builds_report_their_counts(spark):
    source = data_dir("sf0.001")
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-"), layers={"silver": "silver_counts"})
    fact = jobs.fact_trips_build(spark, source, lake=lake)
    raw = sum(pq.read_metadata(f"{source}/{t}.parquet").num_rows for t in ("green_trips", "green_trips_ext"))
    assert lake.metrics["fact_trips.filter"] == {"rows_before_filter": raw, "rows_after_filter": fact.count()}
    jobs.dim_vendor_build(spark, source, lake=lake)
    assert lake.metrics["dim_vendor.unknown_codes"] == {"codes": 1}
