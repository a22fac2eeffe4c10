"""The trip fact: keyed, measured, validated and numbered trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.calendar import time_key
from tripmart.functions.measures import (
    cost_per_mile,
    minutes_from_seconds,
    speed_mph,
    tip_percentage,
    trip_seconds,
)
from tripmart.functions.parsing import parse_zone_id
from tripmart.operators.columns import project_rename
from tripmart.operators.numbering import assign_gap_free_id
from tripmart.operators.relational import estimated_bytes, join_small
from tripmart.operators.validity import first_failed_rule, is_valid
from tripmart.schemas import BRONZE_NAMES, DROPOFF, FACT_COLUMNS, PICKUP

# Order of trip ids: pickup, dropoff, pickup location key (ascending, NULL first).
TRIP_ID_ORDER = [PICKUP, DROPOFF, "pickup_location_key"]
# Raw columns that settle ties; coordinates are no part of the fact.
TRIP_ID_TIES = [
    "dropoff_location_key", "vendorID", "paymentType", "rateCodeID", "tripType", "storeAndFwdFlag", "passengerCount",
    "tripDistance", "fareAmount", "extra", "mtaTax", "improvementSurcharge", "tipAmount", "tollsAmount", "ehailFee", "totalAmount",
]


def fact_projection() -> dict:
    """Fact columns (all but trip_id) from keyed, measured bronze rows: the four
    raw codes become *_key columns unchanged, other raw columns take snake_case
    names, and the minute keys are computed from the timestamps."""
    return {
        "pickup_time_key": time_key("pickup_datetime"),
        "dropoff_time_key": time_key("dropoff_datetime"),
        "pickup_location_key": "pickup_location_key",
        "dropoff_location_key": "dropoff_location_key",
        "vendor_key": "vendorID",
        "payment_type_key": "paymentType",
        "rate_code_key": "rateCodeID",
        "trip_type_key": "tripType",
        "store_and_fwd_flag": "storeAndFwdFlag",
        "passenger_count": "passengerCount",
        "trip_distance": "trip_distance",
        "trip_duration_minutes": "trip_duration_minutes",
        "speed_mph": "speed_mph",
        "fare_amount": "fare_amount",
        "extra": "extra",
        "mta_tax": "mtaTax",
        "improvement_surcharge": "improvementSurcharge",
        "tip_amount": "tip_amount",
        "tolls_amount": "tollsAmount",
        "ehail_fee": "ehailFee",
        "total_amount": "total_amount",
        "cost_per_mile": "cost_per_mile",
        "tip_percentage": "tip_percentage",
        "pickup_datetime": "pickup_datetime",
        "dropoff_datetime": "dropoff_datetime",
    }


def with_measures(bronze: DataFrame) -> DataFrame:
    """Bronze rows plus the four derived measures under their fact names.

    Adds trip_seconds, pickup_datetime, dropoff_datetime, trip_distance,
    fare_amount, tip_amount, total_amount and trip_duration_minutes, speed_mph,
    cost_per_mile, tip_percentage; no row is dropped.
    """
    return (
        bronze.withColumns(
            {
                "trip_seconds": trip_seconds(PICKUP, DROPOFF),
                "pickup_datetime": F.col(PICKUP),
                "dropoff_datetime": F.col(DROPOFF),
                "trip_distance": F.col("tripDistance"),
                "fare_amount": F.col("fareAmount"),
                "tip_amount": F.col("tipAmount"),
                "total_amount": F.col("totalAmount"),
            }
        )
        .withColumn("trip_duration_minutes", minutes_from_seconds("trip_seconds"))
        .withColumns(
            {
                "speed_mph": speed_mph("trip_distance", "trip_duration_minutes"),
                "cost_per_mile": cost_per_mile("total_amount", "trip_distance"),
                "tip_percentage": tip_percentage("tip_amount", "fare_amount"),
            }
        )
    )


def trip_measures(bronze: DataFrame) -> DataFrame:
    """Measures of every raw trip, before any filtering."""
    return with_measures(bronze).select(
        "pickup_datetime", "dropoff_datetime", "trip_distance", "fare_amount", "tip_amount",
        "total_amount", "trip_duration_minutes", "speed_mph", "cost_per_mile", "tip_percentage",
    )


def with_outcome(bronze: DataFrame, name: str = "outcome") -> DataFrame:
    """Bronze rows (23 columns) plus the first validity rule each fails, or 'kept'."""
    return with_measures(bronze).select(*BRONZE_NAMES, first_failed_rule().alias(name))


def location_keys(trips: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Add pickup_location_key and dropoff_location_key.

    The raw text id is trimmed and parsed; the key is set when dim_location holds
    it, else NULL (the trip is kept). The dimension is broadcast when its plan
    size is under the broadcast bound, which matters because pickups are skewed
    towards a few zones and a shuffle join would pile them into one task.
    """
    dims = dim_location.select("location_id", "location_key")
    pu = dims.select(F.col("location_id").alias("__pu_id"), F.col("location_key").alias("pickup_location_key"))
    do = dims.select(F.col("location_id").alias("__do_id"), F.col("location_key").alias("dropoff_location_key"))
    t = trips.withColumns(
        {"__pu_raw": parse_zone_id("puLocationId"), "__do_raw": parse_zone_id("doLocationId")}
    )
    t = join_small(t, pu, F.col("__pu_raw") == F.col("__pu_id"), "left")
    t = join_small(t, do, F.col("__do_raw") == F.col("__do_id"), "left")
    return t.drop("__pu_raw", "__do_raw", "__pu_id", "__do_id")


def join_time_roles(trips: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Add pickup_time_key and dropoff_time_key by exact instant match on dim_time.

    For a fact built against a time dimension that may be older than the trips:
    an instant missing from dim_time gets a NULL key. The dimension grows with
    the data, so this is a shuffle join, never a broadcast. When dim_time comes
    from the same raw rows, the keys equal time_key() of the timestamps and
    valid_trips computes them without a join.
    """
    keys = dim_time.select("datetime", "time_key")
    pu = keys.select(F.col("datetime").alias("__pu_dt"), F.col("time_key").alias("pickup_time_key"))
    do = keys.select(F.col("datetime").alias("__do_dt"), F.col("time_key").alias("dropoff_time_key"))
    out = trips.join(pu, F.col("pickup_datetime") == F.col("__pu_dt"), "left")
    out = out.join(do, F.col("dropoff_datetime") == F.col("__do_dt"), "left")
    return out.drop("__pu_dt", "__do_dt")


def valid_trips(bronze: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Fact rows without trip_id: valid trips keyed, measured and renamed.

    The validity filter runs before the location joins, so rejected rows never
    reach them. Time keys are computed from the timestamps (yyyyMMddHHmm), which
    equals the time dimension's key for the same instant without joining the
    per-instant dimension.
    """
    return project_rename(with_measures(_keyed(bronze, dim_location)), fact_projection())


def _keyed(bronze: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Valid trips with their raw columns and location keys."""
    kept = with_measures(bronze).where(is_valid()).select(*BRONZE_NAMES)
    return location_keys(kept, dim_location)


# Raw data per task of the sort that numbers the trips.
# Rows take ten to twenty times as much memory as in their files.
RANGE_BYTES = 32 * 1024 * 1024


def fact_trips(bronze: DataFrame, dim_location: DataFrame, distinct: bool = False) -> DataFrame:
    """The trip fact with trip_id = 1..N by pickup, dropoff, pickup location key.

    Remaining columns break ties, so the numbering is reproducible. The sort is
    split into ranges of about RANGE_BYTES of raw data, however large that is. It
    samples its input first, so raw rows are sorted, and their measures are
    computed once, on the numbered rows. With `distinct`, equal raw rows make one trip.
    """
    columns = [*TRIP_ID_ORDER, *TRIP_ID_TIES]
    rows = _keyed(bronze, dim_location)
    least = int(bronze.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = estimated_bytes(bronze)
    # Rows that come from no file have no known size; Catalyst then reports exabytes.
    ranges = max(least, size // RANGE_BYTES + 1) if size < 1 << 58 else least
    numbered = assign_gap_free_id(
        rows if distinct else rows.select(*columns), TRIP_ID_ORDER, id_col="trip_id", partitions=ranges, distinct=distinct, keep=columns
    )
    return project_rename(with_measures(numbered), {"trip_id": "trip_id"} | fact_projection()).select(*FACT_COLUMNS)
