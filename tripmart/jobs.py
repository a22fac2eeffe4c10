"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables (green_trips, green_trips_ext, trip_files, taxi_zones as Parquet) and
returns a DataFrame.

Jobs that store tables write into a Lakehouse; when none is given, a fresh one
is opened inside the session's shared folder (spark.checkpoint.dir).
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.layout import overwrite_partitions, zorder
from tripmart.operators.relational import semi_join_small
from tripmart.operators.versions import version_diff
from tripmart.plans import deliveries, demand, dimensions, facts, fleet, gold, ingest, profiles, quality, release, reports, routes, sketches
from tripmart.plans import zone_history as zone_labels
from tripmart.plans.context import TripSources
from tripmart.schemas import BRONZE_NAMES, SOURCE_FILE
from tripmart.sources import landing
from tripmart.sources.tables import Lakehouse, describe_schema, small_splits, workspace
from tripmart.sources.zones import read_zone_csv, zone_lookup

log = logging.getLogger("tripmart")

# Defaults of the parameterised jobs.
DEFAULT_MAX_AGE_HOURS = 48.0
# Unknown trip codes that a dimension build names in its log; it always reports how many there are.
CODES_SHOWN = 20
SILVER_TABLES = [
    "dim_payment_type", "dim_vendor", "dim_rate_code", "dim_trip_type",
    "dim_time", "dim_location", "fact_trips", "quality_report",
]


def _as_of(as_of: str | dt.datetime | None):
    if as_of is None:
        return F.localtimestamp()
    return F.lit(str(as_of)).cast("timestamp_ntz")


def _code_dims(spark: SparkSession, run_date=None) -> dict[str, DataFrame]:
    return {name: spec[0](spark, run_date) for name, spec in dimensions.CODE_DIMENSIONS.items()}


# -- bronze ---------------------------------------------------------------------------


def bronze_trip_load(spark: SparkSession, source_dir: str, landing_dir: str | None = None, lake: Lakehouse | None = None) -> DataFrame:
    """Full reload of bronze from every data file.

    Reads the month folders of `landing_dir` when that is given, else the trip
    tables of `source_dir`, of which the rows of listed data files count. The rows
    read and written are in the lakehouse's metrics.
    """
    lake = lake or workspace(spark)
    if landing_dir:
        bronze = landing.read_landing(spark, landing_dir)
        read = bronze.count()
    else:
        src = TripSources(spark, source_dir)
        bronze = landing.bronze_from_tables(src.raw_trip_tables, files=src.trip_files)
        read = src.bronze.count()
    stored = lake.overwrite(bronze, "bronze", "nyctlc")
    lake.metrics["bronze.nyctlc"]["rows_read"] = read
    log.info("bronze rows: %s", lake.metrics["bronze.nyctlc"])
    return stored


def zone_lookup_load(spark: SparkSession, source_dir: str, csv_path: str | None = None, lake: Lakehouse | None = None) -> DataFrame:
    """Load the zone lookup from its CSV file, or from the table of `source_dir` when no file is given."""
    lake = lake or workspace(spark)
    lines = read_zone_csv(spark, csv_path) if csv_path else TripSources(spark, source_dir).zones_raw
    return lake.overwrite(zone_lookup(lines), "bronze", "taxi_zone_lookup")


def table_schema_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the bronze table as a load would store it; no trip is read."""
    return describe_schema(TripSources(spark, source_dir).bronze)


def trip_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    from tripmart.operators.relational import preview_rows

    return preview_rows(TripSources(spark, source_dir).bronze, n)


def trip_lineage_tagging(
    spark: SparkSession, source_dir: str, run_date: str | dt.date | None = None, lake: Lakehouse | None = None
) -> DataFrame:
    lake = lake or workspace(spark)
    tagged = ingest.lineage_columns(TripSources(spark, source_dir).bronze_with_source, run_date or dt.date.today())
    return lake.overwrite(tagged, "bronze", "nyctlc_lineage")


def schema_evolution_merge(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or workspace(spark)
    merged = ingest.merge_layouts(TripSources(spark, source_dir).raw_trip_tables)
    return lake.overwrite(merged, "bronze", "nyctlc_evolved")


def file_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each data file's columns against the 23-column mapping."""
    from tripmart.schemas import BRONZE_COLUMNS

    src = TripSources(spark, source_dir)
    files = src.trip_files.where(F.col("file_format") == "parquet").select("file_path")
    cols = semi_join_small(landing.file_columns(src.raw_trip_tables), files, "file_path")
    mapping = spark.createDataFrame(BRONZE_COLUMNS, "column_name string, expected_type string")
    # Names the mapping expects but a file lacks come from the per-file name set.
    present = cols.join(F.broadcast(mapping), "column_name", "left")
    grouped = present.groupBy("file_path").agg(
        F.array_sort(F.collect_list(F.when(F.col("expected_type").isNull(), F.col("column_name")))).alias("extra_columns"),
        F.array_sort(
            F.collect_list(
                F.when(F.col("expected_type").isNotNull() & (F.col("data_type") != F.col("expected_type")), F.col("column_name"))
            )
        ).alias("retyped_columns"),
        F.collect_set("column_name").alias("__names"),
    )
    expected = F.array(*[F.lit(n) for n, _ in BRONZE_COLUMNS])
    return grouped.select(
        "file_path",
        "extra_columns",
        F.array_sort(F.array_except(expected, F.col("__names"))).alias("missing_columns"),
        "retyped_columns",
    ).withColumn(
        "matches",
        (F.size("extra_columns") == 0) & (F.size("missing_columns") == 0) & (F.size("retyped_columns") == 0),
    )


def bronze_month_backfill(
    spark: SparkSession, source_dir: str, months: list[tuple[int, int]] | None = None, lake: Lakehouse | None = None
) -> DataFrame:
    """Load the requested landing months (default: every month) into month-partitioned bronze."""
    lake = lake or workspace(spark)
    src = TripSources(spark, source_dir)
    path = lake.table_root("bronze", "nyctlc_by_month")
    ingest.backfill_months(ingest.folder_months(src.bronze_with_source, src.trip_files), path, months)
    return ingest.stored_month_counts(spark, path)


# -- silver builds -------------------------------------------------------------------


def _code_dim_job(name: str):
    def job(spark: SparkSession, source_dir: str, run_date=None, lake: Lakehouse | None = None) -> DataFrame:
        lake = lake or workspace(spark)
        builder, id_col, code_col, _ = dimensions.CODE_DIMENSIONS[name]
        dim = builder(spark, run_date)
        unknown = dimensions.unknown_codes(TripSources(spark, source_dir).bronze, dim, code_col, id_col)
        found = Observation("unknown_codes")
        most = unknown.observe(found, F.count(F.lit(1)).alias("codes")).orderBy(F.desc("trip_rows"), code_col).limit(CODES_SHOWN).collect()
        lake.metrics[f"{name}.unknown_codes"] = dict(found.get)
        log.info("%s: %s codes seen in trips are not in the dimension; most frequent: %s", name, found.get["codes"], most)
        return lake.overwrite(dim, "silver", name)

    job.__name__ = f"{name}_build"
    job.__doc__ = f"Write {name}, after reporting trip codes it does not list."
    return job


dim_payment_type_build = _code_dim_job("dim_payment_type")
dim_vendor_build = _code_dim_job("dim_vendor")
dim_rate_code_build = _code_dim_job("dim_rate_code")
dim_trip_type_build = _code_dim_job("dim_trip_type")


def dim_time_build(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or workspace(spark)
    stored = lake.overwrite(dimensions.dim_time(TripSources(spark, source_dir).bronze), "silver", "dim_time")
    log.info("dim_time checks: %s", quality.dim_time_checks(stored).first())
    return stored


def dim_location_build(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or workspace(spark)
    return lake.overwrite(TripSources(spark, source_dir).dim_location, "silver", "dim_location")


def fact_trips_build(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or workspace(spark)
    src = TripSources(spark, source_dir)
    return _write_fact(lake, src.bronze, src.zone_keys)


def _write_fact(lake: Lakehouse, bronze: DataFrame, dim_location: DataFrame) -> DataFrame:
    stored = lake.overwrite(facts.fact_trips(bronze, dim_location), "silver", "fact_trips")
    lake.metrics["fact_trips.filter"] = {
        # A bare count reads no column. Counting inside the build would count twice
        # what its sort samples.
        "rows_before_filter": bronze.count(),
        "rows_after_filter": lake.metrics["silver.fact_trips"]["rows_written"],
    }
    log.info("fact_trips filter: %s", lake.metrics["fact_trips.filter"])
    return stored


def silver_refresh(
    spark: SparkSession, source_dir: str, run_date=None, as_of=None, lake: Lakehouse | None = None
) -> DataFrame:
    """Rebuild every dimension, then the fact, then the quality report.

    A failing build raises and stops the refresh before later steps run. Returns
    (table_name, row_count) for each silver table written, counted during the
    writes.
    """
    lake = lake or workspace(spark)
    src = TripSources(spark, source_dir)
    written: dict[str, DataFrame] = {}
    for name, dim in _code_dims(spark, run_date).items():
        written[name] = lake.overwrite(dim, "silver", name)
    written["dim_time"] = lake.overwrite(dimensions.dim_time(src.bronze), "silver", "dim_time")
    written["dim_location"] = lake.overwrite(src.dim_location, "silver", "dim_location")
    written["fact_trips"] = _write_fact(lake, src.bronze, written["dim_location"])
    report = _quality_report(src, written, as_of)
    lake.overwrite(report, "silver", "quality_report")
    rows = [(t, int(lake.metrics[f"silver.{t}"]["rows_written"])) for t in SILVER_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _quality_report(src: TripSources, tables: dict[str, DataFrame], as_of) -> DataFrame:
    code_dims = {k: tables[k] for k in dimensions.CODE_DIMENSIONS}
    return quality.quality_report(
        src.bronze, src.trip_files, tables["dim_time"], tables["dim_location"], tables["fact_trips"],
        code_dims, _as_of(as_of), DEFAULT_MAX_AGE_HOURS,
    )


def quality_report(spark: SparkSession, source_dir: str, as_of=None, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or workspace(spark)
    src = TripSources(spark, source_dir)
    tables = dict(_code_dims(spark))
    tables["dim_time"] = dimensions.dim_time(src.bronze)
    # Built without the conflict guard, so conflicting zone lines show up as
    # duplicated location ids in the report instead of stopping it.
    tables["dim_location"] = dimensions.dim_location(src.zones_raw, fail_on_conflict=False)
    tables["fact_trips"] = src.fact()
    return lake.overwrite(_quality_report(src, tables, as_of), "silver", "quality_report")


def layer_table_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = workspace(spark)
    silver_refresh(spark, source_dir, lake=lake)
    return lake.list_tables("silver")


def register_silver_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write dim_time and fact_trips as files, register them by location, read back by name."""
    lake = workspace(spark)
    src = TripSources(spark, source_dir)
    lake.overwrite(dimensions.dim_time(src.bronze), "silver", "dim_time", register=False)
    lake.overwrite(facts.fact_trips(src.bronze, src.zone_keys), "silver", "fact_trips", register=False)
    for t in ("dim_time", "fact_trips"):
        lake.register("silver", t)
    counts = [
        lake.table("silver", t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for t in ("dim_time", "fact_trips")
    ]
    return counts[0].unionByName(counts[1])


def date_partitioned_fact_write(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or workspace(spark)
    src = TripSources(spark, source_dir)
    path = lake.table_root("silver", "fact_trips_by_date")
    # The fact comes out range-partitioned on pickup time, so each task already
    # holds a contiguous run of dates and writes few files per date.
    fact = src.fact().withColumn("trip_date", F.to_date("pickup_datetime"))
    # A task sorts what it reads by date, in memory.
    with small_splits(spark, facts.RANGE_BYTES):
        overwrite_partitions(fact, path, ["trip_date"])
    stored = spark.read.parquet(path)
    return stored.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("row_count"), reports.sum2("total_amount").alias("total_amount_sum")
    )


def zorder_clustered_write(
    spark: SparkSession, source_dir: str, rows_per_file: int = 1_000_000, min_files: int = 8, lake: Lakehouse | None = None
) -> DataFrame:
    lake = lake or workspace(spark)
    fact = lake.overwrite(TripSources(spark, source_dir).fact(), "silver", "fact_trips")
    rows = lake.metrics["silver.fact_trips"]["rows_written"]
    files = max(min_files, -(-rows // rows_per_file))
    clustered = zorder(fact, ["pickup_location_key", "pickup_time_key"], files)
    return lake.overwrite(clustered, "silver", "fact_trips_zordered")


# -- reports over the fact -----------------------------------------------------------


def _trips_report(fn, *dims: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        src = TripSources(spark, source_dir)
        extra = []
        for d in dims:
            if d == "dim_location":
                extra.append(src.dim_location)
            else:
                extra.append(dimensions.CODE_DIMENSIONS[d][0](spark))
        return fn(src.trips, *extra)

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


daily_trip_summary = _trips_report(reports.daily_trip_summary)
payment_summary = _trips_report(reports.payment_summary)
vendor_summary = _trips_report(reports.vendor_summary)
hourly_zone_demand = _trips_report(reports.hourly_zone_demand)
weekday_hour_heatmap = _trips_report(reports.weekday_hour_heatmap)
time_period_demand = _trips_report(reports.time_period_demand)
holiday_demand_comparison = _trips_report(reports.holiday_demand_comparison)
airport_trip_summary = _trips_report(reports.airport_trip_summary, "dim_rate_code")
card_tip_distribution = _trips_report(reports.card_tip_distribution, "dim_location")
monthly_revenue_by_vendor = _trips_report(reports.monthly_revenue_by_vendor)
zone_revenue_share_by_month = _trips_report(reports.zone_revenue_share_by_month)
speed_by_hour_borough = _trips_report(reports.speed_by_hour_borough, "dim_location")
trip_distance_histogram = _trips_report(reports.trip_distance_histogram)
zone_daily_rank = _trips_report(reports.zone_daily_rank)
fare_quantiles_by_borough = _trips_report(reports.fare_quantiles_by_borough, "dim_location")
approx_top_pickup_zones = _trips_report(reports.approx_top_pickup_zones)
daily_trend_with_moving_average = _trips_report(reports.daily_trend_with_moving_average)
monthly_running_revenue = _trips_report(reports.monthly_running_revenue)
zone_pickup_gaps = _trips_report(reports.zone_pickup_gaps)
zone_activity_sessions = _trips_report(reports.zone_activity_sessions)
unserved_zones = _trips_report(reports.unserved_zones, "dim_location")
borough_zone_rollup = _trips_report(reports.borough_zone_rollup, "dim_location")
calendar_rollup = _trips_report(reports.calendar_rollup)
vendor_payment_cube = _trips_report(reports.vendor_payment_cube)
borough_flow_matrix = _trips_report(reports.borough_flow_matrix, "dim_location")
zone_pair_top_flows = _trips_report(reports.zone_pair_top_flows)
zone_flow_centrality = _trips_report(reports.zone_flow_centrality)
fare_anomaly_flags = _trips_report(quality.fare_anomaly_flags)
trips_in_progress = _trips_report(reports.trips_in_progress)


def demand_anomaly_days(spark: SparkSession, source_dir: str, from_date: str = "2021-03-01", to_date: str = "2024-12-31") -> DataFrame:
    return demand.demand_anomaly_days(TripSources(spark, source_dir).trips, from_date, to_date)


def fact_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.fact_quality_summary(TripSources(spark, source_dir).fact())


def labeled_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSources(spark, source_dir)
    return reports.labeled_trips(src.fact(), src.dim_location, _code_dims(spark))


# -- bronze profiles and checks -------------------------------------------------------


def observed_instants(spark: SparkSession, source_dir: str) -> DataFrame:
    from tripmart.operators.relational import union_instants
    from tripmart.schemas import DROPOFF, PICKUP

    return union_instants(TripSources(spark, source_dir).bronze, [PICKUP, DROPOFF], "datetime")


def trip_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.trip_measures(TripSources(spark, source_dir).bronze)


def dim_time_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dim_time_checks(dimensions.dim_time(TripSources(spark, source_dir).bronze))


def latest_time_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return dimensions.dim_time(TripSources(spark, source_dir).bronze, latest=n)


def trip_rejection_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.trip_rejection_reconciliation(TripSources(spark, source_dir).bronze)


def rejected_trip_quarantine(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    lake = lake or workspace(spark)
    return lake.overwrite(quality.rejected_trips(TripSources(spark, source_dir).bronze), "bronze", "nyctlc_quarantine")


def column_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.column_completeness(TripSources(spark, source_dir).bronze)


def column_storage_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.column_storage_profile(TripSources(spark, source_dir).bronze)


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.approx_column_profile(TripSources(spark, source_dir).bronze)


def semantic_default_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.semantic_default_summary(TripSources(spark, source_dir).bronze)


def duplicate_trip_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.duplicate_trip_report(TripSources(spark, source_dir).bronze)


def surcharge_amount_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.surcharge_amount_parse(TripSources(spark, source_dir).bronze)


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSources(spark, source_dir)
    return profiles.stage_row_counts(src.bronze, dimensions.dim_time(src.bronze), src.trips)


def fact_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSources(spark, source_dir)
    return quality.fact_orphan_keys(src.trips, dimensions.time_keys(src.bronze), src.zone_keys, _code_dims(spark))


def bronze_freshness(spark: SparkSession, source_dir: str, as_of=None, max_age_hours: float = DEFAULT_MAX_AGE_HOURS) -> DataFrame:
    src = TripSources(spark, source_dir)
    return quality.bronze_freshness(src.bronze, src.trip_files, _as_of(as_of), max_age_hours)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSources(spark, source_dir)
    return quality.late_arrival_report(src.bronze_with_source, src.trip_files)


def zone_lookup_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.zone_lookup_validation(TripSources(spark, source_dir).zones_raw)


# Fact columns and dimension id columns scored as candidate relationships.
RELATIONSHIP_FACT_COLUMNS = [
    "pickup_time_key", "dropoff_time_key", "pickup_location_key", "dropoff_location_key",
    "vendor_key", "payment_type_key", "rate_code_key", "trip_type_key", "passenger_count",
]


def relationship_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSources(spark, source_dir)
    code = _code_dims(spark)
    dims = {
        "dim_time": (dimensions.dim_time(src.bronze), "time_key"),
        "dim_location": (src.zone_keys, "location_id"),
        "dim_vendor": (code["dim_vendor"], "vendor_id"),
        "dim_payment_type": (code["dim_payment_type"], "payment_type_id"),
        "dim_rate_code": (code["dim_rate_code"], "rate_code_id"),
        "dim_trip_type": (code["dim_trip_type"], "trip_type_id"),
    }
    return quality.relationship_discovery(src.trips, dims, RELATIONSHIP_FACT_COLUMNS)


def file_delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSources(spark, source_dir)
    return deliveries.file_delivery_audit(src.bronze_with_source, src.trip_files)


def month_completeness_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSources(spark, source_dir)
    return deliveries.month_completeness_curve(src.bronze_with_source, src.trip_files)


def feed_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    src = TripSources(spark, source_dir)
    return deliveries.feed_drift_report(src.bronze_with_source, src.trip_files)


def fare_component_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trips whose charged total differs from the sum of its parts, per month and vendor."""
    return quality.fare_component_audit(ingest.merge_layouts(TripSources(spark, source_dir).raw_trip_tables))


# -- fleet and routes --------------------------------------------------------------------


def zone_car_positioning(spark: SparkSession, source_dir: str) -> DataFrame:
    return fleet.car_positioning(TripSources(spark, source_dir).trips)


def route_price_index(spark: SparkSession, source_dir: str, from_month: str = "2021-01", to_month: str = "2024-12") -> DataFrame:
    return routes.route_price_index(TripSources(spark, source_dir).trips, from_month, to_month)


def fastest_zone_routes(spark: SparkSession, source_dir: str, min_trips: int = 3) -> DataFrame:
    return routes.fastest_routes(TripSources(spark, source_dir).trips, min_trips)


# -- stored summaries and histories ----------------------------------------------------


def gold_daily_mart(
    spark: SparkSession, source_dir: str, landed_before: str | dt.datetime | None = None, lake: Lakehouse | None = None
) -> DataFrame:
    """Take the trips of files not taken yet into the gold table and return it.

    With landed_before, only files that landed before that time are taken.
    """
    src = TripSources(spark, source_dir)
    files = src.trip_files.where(F.col("file_format") == "parquet")
    if landed_before is not None:
        files = files.where(F.col("landed_at") < _as_of(landed_before))
    mart = gold.DailyMart(spark, (lake or workspace(spark)).table_root("gold", "daily_trips"))
    log.info("gold daily trips: %s files taken", mart.add_files(src.bronze_with_source, files, src.zone_keys))
    return mart.table()


def private_trip_release(spark: SparkSession, source_dir: str, k: int = 10, lake: Lakehouse | None = None) -> DataFrame:
    """Write trips in groups of at least k; the table's metrics name the trips_withheld."""
    lake = lake or workspace(spark)
    withheld = Observation("trip_release")
    stored = lake.overwrite(release.private_release(TripSources(spark, source_dir).trips, k, withheld), "gold", "trip_release")
    lake.metrics["gold.trip_release"] |= withheld.get
    log.info("trip release: %s", lake.metrics["gold.trip_release"])
    return stored


def daily_sketches(spark: SparkSession, source_dir: str, days: int = 28, lake: Lakehouse | None = None) -> DataFrame:
    """Store one small summary per pickup date, then answer for each date and the days before it."""
    lake = lake or workspace(spark)
    stored = lake.overwrite(sketches.daily_sketches(TripSources(spark, source_dir).trips), "gold", "daily_sketches")
    return sketches.rolling_answers(stored, days)


def zone_history(spark: SparkSession, source_dir: str, lookups: Iterable[tuple[dt.date, DataFrame]], lake: Lakehouse | None = None) -> DataFrame:
    """Take in zone lookups, each with the date it holds from, and count trips under the labels of their day.

    The history is stored after each lookup. A lakehouse that has one already goes on with it.
    """
    lake = lake or workspace(spark)
    history = lake.read("silver", "zone_history") if lake.has("silver", "zone_history") else spark.createDataFrame([], zone_labels.HISTORY_SCHEMA)
    for day, lookup in lookups:
        history = lake.overwrite(zone_labels.take_lookup(history, lookup, day), "silver", "zone_history")
    return zone_labels.trips_per_spell(TripSources(spark, source_dir).trips, history)


def refresh_diff(spark: SparkSession, source_dir: str, cutoff: str | dt.datetime = "2024-07-01 00:00:00", lake: Lakehouse | None = None) -> DataFrame:
    """Compare the fact of files landed before `cutoff` with one of all files, each distinct raw row once."""
    lake = lake or workspace(spark)
    src = TripSources(spark, source_dir)
    files = deliveries.data_files(src.trip_files.where(F.col("landed_at") < _as_of(cutoff)))
    before = semi_join_small(src.bronze_with_source, files, SOURCE_FILE).select(*BRONZE_NAMES)
    old = lake.overwrite(facts.fact_trips(before, src.zone_keys), "silver", "fact_trips")
    new = lake.overwrite(facts.fact_trips(src.bronze, src.zone_keys, distinct=True), "silver", "fact_trips_refreshed")
    return version_diff(old, new, F.to_date("pickup_datetime"), "trip_date", ignore=["trip_id"])


# -- learned reports ------------------------------------------------------------------


def _model_job(fn, model_name: str):
    def job(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None, **params) -> DataFrame:
        from tripmart.plans import models

        lake = lake or workspace(spark)
        src = TripSources(spark, source_dir)
        trips = lake.overwrite(src.trips, "silver", "fact_trips_for_models", register=False)
        return getattr(models, fn)(trips, model_path=f"{lake.root}/models/{model_name}", **params)

    job.__name__ = fn
    return job


fare_pricing_model = _model_job("fare_pricing_model", "fare_pricing")
tip_amount_model = _model_job("tip_amount_model", "tip_amount")
trip_duration_estimate = _model_job("trip_duration_estimate", "trip_duration")


def demand_forecast_by_zone(spark: SparkSession, source_dir: str, cutoff_date: str | None = None) -> DataFrame:
    from tripmart.plans import models

    return models.demand_forecast_by_zone(
        TripSources(spark, source_dir).trips, cutoff_date or models.DEFAULT_FORECAST_CUTOFF
    )


def zone_demand_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    from tripmart.plans import models

    return models.zone_demand_clusters(TripSources(spark, source_dir).trips)


def trip_anomaly_scores(spark: SparkSession, source_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    from tripmart.plans import models

    lake = lake or workspace(spark)
    fact = lake.overwrite(TripSources(spark, source_dir).fact(), "silver", "fact_trips", options={"parquet.block.size": models.TRAINING_BYTES})
    return models.trip_anomaly_scores(fact)


def vendor_quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.vendor_quality_scorecard(TripSources(spark, source_dir).bronze)


def refund_and_void_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.refund_and_void_report(TripSources(spark, source_dir).bronze)
