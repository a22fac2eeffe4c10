"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tripmart import jobs
from tripmart.plans import reports
from tripmart.plans.context import TripSources
from tripmart.sources.tables import describe_schema


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_rows_never_meet_in_one_partition(spark):
    src = TripSources(spark, data_dir("sf0.001"))
    plan = _plan(src.fact())
    lines = plan.splitlines()
    broadcast_at = next(i for i, ln in enumerate(lines) if "BroadcastExchange" in ln)
    singles = [i for i, ln in enumerate(lines) if "SinglePartition" in ln]
    # The only single-partition exchange feeds the per-partition offset table,
    # which sits under the broadcast; trip rows are read from the staged table.
    assert singles and all(i > broadcast_at for i in singles)
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_report_prunes_columns_and_pushes_filters(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    src = TripSources(spark, data_dir("sf0.001"))
    df = reports.payment_summary(src.trips)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lpepPickupDatetime), IsNotNull(lpepDropoffDatetime)" in plan
    trip_scan = [part for part in plan.split("ReadSchema: ") if part.startswith("struct<lpepPickupDatetime")]
    assert trip_scan, plan
    read = trip_scan[0].split(">")[0]
    assert "paymentType:int" in read and "totalAmount:double" in read
    for unused in ("fareAmount", "tipAmount", "pickupLongitude", "improvementSurcharge", "sourceFile"):
        assert unused not in read
    assert "Join" not in plan, "no zone is asked for, so no zone is looked up"
    by_zone = src.trips.groupBy("pickup_location_key").count()._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in by_zone and "SortMergeJoin" not in by_zone
    for p in (plan, by_zone):
        assert "PythonUDF" not in p and "CartesianProduct" not in p


def test_zone_reports_pre_aggregate_before_shuffle(spark):
    src = TripSources(spark, data_dir("sf0.001"))
    plan = _plan(reports.hourly_zone_demand(src.trips))
    assert plan.count("HashAggregate") >= 2


@pytest.mark.parametrize("name", ["borough_zone_rollup", "calendar_rollup", "vendor_payment_cube", "fact_orphan_keys", "relationship_discovery"])
def test_only_aggregated_trips_are_expanded(spark, name):
    """Below every Expand or Generate over trips there is an aggregate before the scan."""
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    for i, line in enumerate(lines):
        if "Expand " in line or "Generate " in line:
            below = next(ln for ln in lines[i + 1 :] if "Aggregate" in ln or "Relation" in ln)
            assert "Aggregate" in below or "lpepPickupDatetime" in line, line


def test_latest_instants_get_their_attributes_after_the_cut(spark):
    df = jobs.latest_time_rows(spark, data_dir("sf0.001"), 10)
    every = jobs.dim_time_build(spark, data_dir("sf0.001")).orderBy("datetime", ascending=False).limit(10)
    assert df.collect() == every.select(df.columns).collect()


def test_schema_report_equals_the_stored_table(spark):
    stored = jobs.bronze_trip_load(spark, data_dir("sf0.001"))
    assert jobs.table_schema_report(spark, data_dir("sf0.001")).collect() == describe_schema(stored).collect()
