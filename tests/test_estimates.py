"""Queries with open or approximate results stay within their stated bounds."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tripmart import jobs
from tripmart.plans import reports
from tripmart.plans.context import TripSources


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def source(spark, folder):
    return TripSources(spark, folder)


def test_preview_holds_twenty_stored_rows(spark, folder, source):
    got = Counter(jobs.trip_preview(spark, folder).collect())
    assert got.total() == 20
    assert got <= Counter(source.bronze.collect())


def test_files_are_compared_with_the_mapping(spark, folder, source):
    got = {r.file_path: r for r in jobs.file_schema_check(spark, folder).collect()}
    names = set(source.bronze.columns)
    want = {}
    for rows in source.raw_trip_tables:
        columns = set(rows.columns) - {"sourceFile"}
        for r in rows.select("sourceFile").distinct().collect():
            want[r.sourceFile] = (sorted(columns - names), sorted(names - columns))
    listed = {r.file_path for r in source.trip_files.where("file_format = 'parquet'").collect()}
    assert {f: (r.extra_columns, r.missing_columns) for f, r in got.items()} == {f: w for f, w in want.items() if f in listed}
    assert all(r.matches == (not (r.extra_columns or r.missing_columns or r.retyped_columns)) for r in got.values())


def test_silver_layer_lists_its_tables(spark, folder):
    rows = jobs.layer_table_listing(spark, folder).collect()
    assert sorted(r.table_name for r in rows) == [
        "dim_location", "dim_payment_type", "dim_rate_code", "dim_time", "dim_trip_type", "dim_vendor", "fact_trips", "quality_report",
    ]
    assert len({r.layer for r in rows}) == 1


def test_borough_quantiles_are_within_one_percent_of_rank(spark, folder, source):
    rows = reports.with_pickup_labels(source.trips, source.dim_location).select("pickup_borough", "total_amount").toPandas()
    amounts = {None if b != b else b: g.to_numpy() for b, g in rows.groupby("pickup_borough", dropna=False)["total_amount"]}
    got = jobs.fare_quantiles_by_borough(spark, folder).collect()
    assert {r.pickup_borough for r in got} == set(amounts)
    for r in got:
        x = amounts[r.pickup_borough]
        assert r.trip_count == len(x)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (x <= v).mean() >= p - 0.01 and (x < v).mean() <= p + 0.01


def test_top_zones_hold_their_share_of_the_month(spark, folder, source):
    keyed = source.trips.where("pickup_location_key is not null")
    month = F.date_format("pickup_datetime", "yyyy-MM").alias("m")
    exact = {(r.m, r.pickup_location_key): r["count"] for r in keyed.groupBy(month, "pickup_location_key").count().collect()}
    total = Counter()
    for (m, _), n in exact.items():
        total[m] += n
    got = {(r.yearmonth, r.pickup_location_key): r for r in jobs.approx_top_pickup_zones(spark, folder).collect()}
    assert {k for k, n in exact.items() if n >= 0.06 * total[k[0]]} <= set(got)
    for k, r in got.items():
        assert exact[k] >= 0.04 * total[k[0]]
        assert abs(r.approx_trips - exact[k]) <= 0.01 * total[k[0]]


def test_distinct_estimates_are_within_five_percent(spark, folder, source):
    got = {r.column_name: r for r in jobs.approx_column_profile(spark, folder).collect()}
    bronze = source.bronze
    exact = bronze.agg(*(F.count_distinct(c).alias(c) for c in bronze.columns)).first()
    filled = bronze.agg(F.count("*").alias("rows"), *(F.count(c).alias(c) for c in bronze.columns)).first()
    assert set(got) == set(bronze.columns)
    for c, r in got.items():
        assert (r.row_count, r.null_count) == (filled["rows"], filled["rows"] - filled[c])
        assert abs(r.approx_distinct - exact[c]) <= (1 if exact[c] < 20 else 0.05 * exact[c]), c


def test_zone_scores_solve_the_flow_equation(spark, folder, source):
    flows = source.trips.select("pickup_location_key", "dropoff_location_key").dropna().toPandas().to_numpy(np.int64)
    zones, at = np.unique(flows, return_inverse=True)
    at = at.reshape(flows.shape)
    weight = np.zeros((len(zones), len(zones)))
    np.add.at(weight, (at[:, 0], at[:, 1]), 1)
    out = weight.sum(axis=1, keepdims=True)
    step = np.where(out > 0, weight / np.maximum(out, 1), 1 / len(zones))
    want = np.linalg.solve(np.eye(len(zones)) - 0.85 * step.T, np.full(len(zones), 0.15 / len(zones)))
    got = {r.location_key: r for r in jobs.zone_flow_centrality(spark, folder).collect()}
    assert set(got) == set(zones.tolist())
    assert np.allclose([got[z].score for z in zones.tolist()], want, rtol=1e-4, atol=0)
    ranked = sorted(got.values(), key=lambda r: r.rank_no)
    assert [r.rank_no for r in ranked] == list(range(1, len(zones) + 1))
    assert all(a.score >= b.score for a, b in zip(ranked, ranked[1:], strict=False))
