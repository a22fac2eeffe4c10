"""Column names and types of the bronze and silver tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 columns of the raw trip feed, in table order, with the type bronze keeps.
BRONZE_COLUMNS: list[tuple[str, str]] = [
    ("vendorID", "int"),
    ("lpepPickupDatetime", "timestamp_ntz"),
    ("lpepDropoffDatetime", "timestamp_ntz"),
    ("passengerCount", "int"),
    ("tripDistance", "double"),
    ("puLocationId", "string"),
    ("doLocationId", "string"),
    ("pickupLongitude", "double"),
    ("pickupLatitude", "double"),
    ("dropoffLongitude", "double"),
    ("dropoffLatitude", "double"),
    ("rateCodeID", "int"),
    ("storeAndFwdFlag", "string"),
    ("paymentType", "int"),
    ("fareAmount", "double"),
    ("extra", "double"),
    ("mtaTax", "double"),
    ("improvementSurcharge", "string"),
    ("tipAmount", "double"),
    ("tollsAmount", "double"),
    ("ehailFee", "double"),
    ("totalAmount", "double"),
    ("tripType", "int"),
]

BRONZE_NAMES: list[str] = [name for name, _ in BRONZE_COLUMNS]

# Columns added by the newer file layout.
EXTENDED_COLUMNS: list[tuple[str, str]] = [
    ("congestionSurcharge", "double"),
    ("cbdCongestionFee", "double"),
]

# Column that names the file a raw row came from.
SOURCE_FILE = "sourceFile"

PICKUP = "lpepPickupDatetime"
DROPOFF = "lpepDropoffDatetime"

# Fact table columns in order (trip_id first).
FACT_COLUMNS: list[str] = [
    "trip_id",
    "pickup_time_key",
    "dropoff_time_key",
    "pickup_location_key",
    "dropoff_location_key",
    "vendor_key",
    "payment_type_key",
    "rate_code_key",
    "trip_type_key",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "speed_mph",
    "fare_amount",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "total_amount",
    "cost_per_mile",
    "tip_percentage",
    "pickup_datetime",
    "dropoff_datetime",
]

DIM_TIME_COLUMNS: list[str] = [
    "datetime", "date", "year", "quarter", "month", "day", "dayofweek",
    "weekofyear", "hour", "minute", "dayname", "monthname", "yearmonth",
    "is_weekend", "time_period", "time_key", "is_holiday", "fiscal_quarter",
]

DIM_LOCATION_COLUMNS: list[str] = [
    "location_key", "location_id", "borough", "zone", "service_zone",
]

ZONE_COLUMNS: list[str] = ["LocationID", "Borough", "Zone", "service_zone"]


def bronze_struct() -> T.StructType:
    """The bronze schema as a StructType, every column nullable."""
    return T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in BRONZE_COLUMNS))
