"""Dimension builders: time, location and the four code dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.calendar import calendar_attributes
from tripmart.functions.parsing import parse_zone_id
from tripmart.operators.columns import audit_columns, flag_in_set
from tripmart.operators.relational import latest_n, union_instants
from tripmart.schemas import DROPOFF, PICKUP

# Payment types: (id, name, description, category).
PAYMENT_TYPES = [
    (1, "Credit Card", "Credit card payment", "Electronic"),
    (2, "Cash", "Cash payment", "Cash"),
    (3, "No Charge", "No charge - ride was free", "Other"),
    (4, "Dispute", "Disputed fare", "Other"),
    (5, "Unknown", "Unknown payment method", "Other"),
    (6, "Voided Trip", "Trip was voided", "Other"),
]

# Vendors: (id, name, abbreviation, vendor type).
VENDORS = [
    (1, "Creative Mobile Technologies", "CMT", "Yellow Cab"),
    (2, "VeriFone Inc.", "VTS", "Yellow Cab"),
    (3, "Other", "Other", "Other"),
    (4, "Unknown", "Unknown", "Unknown"),
]

# Rate codes: (id, name, description, flat fare in dollars).
RATE_CODES = [
    (1, "Standard Rate", "Standard metered fare", 0.0),
    (2, "JFK", "JFK Airport flat fare", 52.0),
    (3, "Newark", "Newark Airport flat fare", 0.0),
    (4, "Nassau or Westchester", "Nassau or Westchester rate", 0.0),
    (5, "Negotiated Fare", "Negotiated flat fare", 0.0),
    (6, "Group Ride", "Group ride rate", 0.0),
]
# Rate codes that are airport rates.
AIRPORT_RATE_CODES = [2, 3]

# Trip types: (id, name, description).
TRIP_TYPES = [
    (1, "Street Hail", "Street hail trip"),
    (2, "Dispatch", "Dispatch trip"),
]


class ConflictingZoneError(ValueError):
    """Two lines of the zone lookup give one id different names."""


def _inline(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, T.StructType.fromDDL(ddl))


def _run_date(run_date: dt.date | str | None) -> dt.date:
    if run_date is None:
        return dt.date.today()
    if isinstance(run_date, str):
        return dt.date.fromisoformat(run_date)
    return run_date


def dim_payment_type(spark: SparkSession, run_date: dt.date | str | None = None) -> DataFrame:
    rows = _inline(
        spark, PAYMENT_TYPES,
        "payment_type_id int not null, payment_type_name string not null, "
        "payment_type_description string, payment_category string",
    )
    return audit_columns(rows, _run_date(run_date))


def dim_vendor(spark: SparkSession, run_date: dt.date | str | None = None) -> DataFrame:
    rows = _inline(
        spark, VENDORS,
        "vendor_id int not null, vendor_name string not null, vendor_abbreviation string, vendor_type string",
    )
    return audit_columns(rows, _run_date(run_date))


def dim_rate_code(spark: SparkSession, run_date: dt.date | str | None = None) -> DataFrame:
    rows = _inline(
        spark, RATE_CODES,
        "rate_code_id int not null, rate_code_name string not null, "
        "rate_code_description string, flat_fare_amount double",
    )
    return audit_columns(rows, _run_date(run_date), active=None).withColumn(
        "is_airport_rate", flag_in_set("rate_code_id", AIRPORT_RATE_CODES)
    )


def dim_trip_type(spark: SparkSession, run_date: dt.date | str | None = None) -> DataFrame:
    rows = _inline(
        spark, TRIP_TYPES, "trip_type_id int not null, trip_type_name string not null, trip_type_description string"
    )
    return audit_columns(rows, _run_date(run_date))


# Code dimensions by table name: (builder, id column, bronze code column, fact key column).
CODE_DIMENSIONS = {
    "dim_payment_type": (dim_payment_type, "payment_type_id", "paymentType", "payment_type_key"),
    "dim_vendor": (dim_vendor, "vendor_id", "vendorID", "vendor_key"),
    "dim_rate_code": (dim_rate_code, "rate_code_id", "rateCodeID", "rate_code_key"),
    "dim_trip_type": (dim_trip_type, "trip_type_id", "tripType", "trip_type_key"),
}


def unknown_codes(bronze: DataFrame, dim: DataFrame, code_col: str, id_col: str) -> DataFrame:
    """Codes seen in trips but missing from a code dimension, with their row counts.

    The dimension stays as defined; this is what a steward reviews before adding
    a code. Trips are pre-aggregated per code before the (tiny) anti join.
    """
    seen = bronze.where(F.col(code_col).isNotNull()).groupBy(code_col).agg(
        F.count(F.lit(1)).alias("trip_rows")
    )
    return seen.join(F.broadcast(dim.select(F.col(id_col).alias(code_col))), code_col, "left_anti")


def dim_time(bronze: DataFrame, latest: int | None = None) -> DataFrame:
    """One row per distinct non-NULL pickup or dropoff instant, with its attributes.

    With `latest`, only that many of the newest instants, newest first; attributes
    are then computed for those alone.

    Every trip contributes, valid or not. The distinct is a hash aggregate on the
    instant, so a hot instant is combined map-side before the shuffle.
    """
    instants = union_instants(bronze, [PICKUP, DROPOFF], "datetime")
    if latest is not None:
        instants = latest_n(instants, "datetime", latest)
    return instants.select("datetime", *calendar_attributes("datetime"))


def zone_keys(zones_raw: DataFrame) -> DataFrame:
    """(location_id, location_key) for every usable zone id of the lookup.

    These are exactly dim_location's keys. Trip keys need only this set, which is
    well defined even when two lines give one id different names.
    """
    ids = zones_raw.select(parse_zone_id("LocationID").alias("location_id")).where(
        F.col("location_id").isNotNull()
    ).distinct()
    return ids.select("location_id", F.col("location_id").alias("location_key"))


def time_keys(bronze: DataFrame) -> DataFrame:
    """The distinct time_key values of dim_time, straight from the raw instants.

    Equal to dim_time's set of keys, with one aggregate over minute keys instead
    of first de-duplicating every instant; enough for key-membership checks.
    """
    from tripmart.functions.calendar import time_key

    instants = bronze.select(F.explode(F.array(F.col(PICKUP), F.col(DROPOFF))).alias("__t"))
    return instants.where(F.col("__t").isNotNull()).select(time_key("__t").alias("time_key")).distinct()


def dim_location(zones_raw: DataFrame, fail_on_conflict: bool = True) -> DataFrame:
    """One row per zone id from the zone lookup; the key equals the id.

    Lines whose id is not a trimmed run of digits are left out; identical lines
    collapse. Two lines with one id and different text raise ConflictingZoneError.
    """
    lines = zones_raw.select(
        parse_zone_id("LocationID").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    ).where(F.col("location_id").isNotNull()).distinct()
    if fail_on_conflict:
        conflicts = lines.groupBy("location_id").count().where(F.col("count") > 1)
        bad = [r["location_id"] for r in conflicts.limit(5).collect()]
        if bad:
            raise ConflictingZoneError(f"zone ids with conflicting lines: {bad}")
    return lines.select(
        F.col("location_id").alias("location_key"), "location_id", "borough", "zone", "service_zone"
    )
