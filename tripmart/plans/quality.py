"""Data-quality checks over bronze and silver tables.

Checks return small DataFrames (one row per check, rule or key). Several
scalar checks over different tables are combined without joins: each source
contributes a one-row aggregate and the rows are merged by a final aggregate.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.calendar import epoch_micros, micros_between
from tripmart.functions.parsing import parse_amount, parse_zone_id
from tripmart.operators.relational import duplicate_keys, join_small
from tripmart.operators.validity import outcome_names
from tripmart.plans.facts import with_outcome
from tripmart.schemas import PICKUP, SOURCE_FILE


def merge_rows(*rows: DataFrame) -> DataFrame:
    """Merge one-row DataFrames with disjoint columns into one row (no join).

    Each input is unioned with the others' columns as NULL; max() then picks the
    single non-NULL value of every column.
    """
    u = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return u.agg(*[F.max(c).alias(c) for c in u.columns])


def trip_rejection_reconciliation(bronze: DataFrame) -> DataFrame:
    """Rows per first failing validity rule, plus 'kept'; every outcome listed."""
    counts = with_outcome(bronze, "outcome").groupBy("outcome").agg(F.count(F.lit(1)).alias("__n"))
    names = bronze.sparkSession.createDataFrame([(o,) for o in outcome_names()], "outcome string")
    return names.join(F.broadcast(counts), "outcome", "left").select(
        "outcome", F.coalesce("__n", F.lit(0)).cast("bigint").alias("row_count")
    )


def rejected_trips(bronze: DataFrame) -> DataFrame:
    """Raw rows the fact rejects, with the first rule each fails as reject_reason."""
    return with_outcome(bronze, "reject_reason").where(F.col("reject_reason") != "kept")


def dim_time_checks(dim_time: DataFrame) -> DataFrame:
    """NULL instants, repeated minute keys (a count of keys) and the time range."""
    base = dim_time.agg(
        F.count_if(F.col("datetime").isNull()).alias("null_datetime_count"),
        F.min("datetime").alias("earliest_datetime"),
        F.max("datetime").alias("latest_datetime"),
    )
    dups = duplicate_keys(dim_time, ["time_key"]).withColumnRenamed("duplicated_keys", "duplicated_time_keys")
    return merge_rows(base, dups).select(
        "null_datetime_count", "duplicated_time_keys", "earliest_datetime", "latest_datetime"
    )


# Fact keys with a value for every minute of the data.
TIME_KEYS = ("pickup_time_key", "dropoff_time_key")


def _fk_specs(dim_time, dim_location, code_dims):
    return [
        ("pickup_time_key", "dim_time", dim_time, "time_key"),
        ("dropoff_time_key", "dim_time", dim_time, "time_key"),
        ("pickup_location_key", "dim_location", dim_location, "location_key"),
        ("dropoff_location_key", "dim_location", dim_location, "location_key"),
        ("vendor_key", "dim_vendor", code_dims["dim_vendor"], "vendor_id"),
        ("payment_type_key", "dim_payment_type", code_dims["dim_payment_type"], "payment_type_id"),
        ("rate_code_key", "dim_rate_code", code_dims["dim_rate_code"], "rate_code_id"),
        ("trip_type_key", "dim_trip_type", code_dims["dim_trip_type"], "trip_type_id"),
    ]


def value_counts(rows: DataFrame, columns: list[str], apart: tuple[str, ...] = TIME_KEYS) -> DataFrame:
    """(column_name, value, rows) for every distinct value of each column, as bigint.

    Columns in `apart` have many values and are counted each on its own. The
    others are counted together first, so only their combinations are unpivoted,
    never the rows themselves.
    """
    together = [c for c in columns if c not in apart]
    parts = []
    for cols in [[c] for c in columns if c in apart] + ([together] if together else []):
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value")) for c in cols])
        parts.append(rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")).select("__n", F.inline(pairs)))
    counts = functools.reduce(DataFrame.unionByName, parts)
    return counts.groupBy("column_name", "value").agg(F.sum("__n").alias("rows"))


def fact_orphan_keys(
    fact: DataFrame, dim_time: DataFrame, dim_location: DataFrame, code_dims: dict[str, DataFrame]
) -> DataFrame:
    """NULL and orphan counts for the eight foreign keys of the fact.

    The fact is reduced to (key column, key value, rows) - bounded by distinct key
    values, not by trips - and then matched against the union of dimension keys.
    """
    specs = _fk_specs(dim_time, dim_location, code_dims)
    values = value_counts(fact, [fk for fk, _, _, _ in specs]).withColumnRenamed("column_name", "fk_column")
    dim_keys = functools.reduce(
        DataFrame.unionByName,
        [
            d.select(F.lit(fk).alias("fk_column"), F.col(k).cast("bigint").alias("value"), F.lit(True).alias("found"))
            .where(F.col("value").isNotNull())
            .distinct()
            for fk, _, d, k in specs
        ],
    )
    matched = values.join(dim_keys, ["fk_column", "value"], "left")
    per_fk = matched.groupBy("fk_column").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
        F.coalesce(
            F.sum(F.when(F.col("value").isNotNull() & F.col("found").isNull(), F.col("rows"))), F.lit(0)
        ).alias("orphan_rows"),
        F.count_if(F.col("value").isNotNull() & F.col("found").isNull()).alias("orphan_values"),
    )
    names = fact.sparkSession.createDataFrame(
        [(fk, dn) for fk, dn, _, _ in specs], "fk_column string, dimension string"
    )
    return names.join(per_fk, "fk_column", "left").select(
        "fk_column",
        "dimension",
        F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.coalesce("orphan_values", F.lit(0)).cast("bigint").alias("orphan_values"),
    )


def bronze_freshness(
    bronze: DataFrame, trip_files: DataFrame, as_of: Column, max_age_hours: float = 48.0
) -> DataFrame:
    """Age of the newest landed data file and the newest plausible pickup at as_of.

    Both maxima come from one aggregate over a union of the two inputs.
    """
    files = trip_files.where((F.col("file_format") == "parquet") & (F.col("landed_at") <= as_of)).select(
        F.col("landed_at").alias("__landed")
    )
    pickups = bronze.where(F.col(PICKUP) <= as_of).select(F.col(PICKUP).alias("__pickup"))
    newest = merge_rows(
        files.agg(F.max("__landed").alias("newest_landed_at")),
        pickups.agg(F.max("__pickup").alias("newest_pickup")),
    )
    micros = micros_between(F.col("newest_landed_at"), as_of.cast("timestamp_ntz"))
    age = micros / F.lit(3_600_000_000.0)
    return newest.select(
        as_of.cast("timestamp_ntz").alias("as_of"),
        F.col("newest_landed_at").cast("timestamp_ntz").alias("newest_landed_at"),
        F.col("newest_pickup").cast("timestamp_ntz").alias("newest_pickup"),
        age.alias("age_hours"),
        F.coalesce(age <= max_age_hours, F.lit(False)).alias("is_fresh"),
    )


def late_arrival_report(bronze_with_source: DataFrame, trip_files: DataFrame) -> DataFrame:
    """Rows per landing month folder, split by how the pickup month compares."""
    folders = trip_files.select(
        F.col("file_path").alias(SOURCE_FILE), F.col("puYear").alias("folder_year"), F.col("puMonth").alias("folder_month")
    )
    rows = join_small(bronze_with_source.select(SOURCE_FILE, PICKUP), folders, SOURCE_FILE, "inner")
    pick = F.year(PICKUP) * 12 + F.month(PICKUP)
    folder = F.col("folder_year") * 12 + F.col("folder_month")
    return rows.groupBy("folder_year", "folder_month").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(pick == folder).alias("same_month_rows"),
        F.count_if(pick < folder).alias("late_rows"),
        F.count_if(pick > folder).alias("early_rows"),
        F.count_if(F.col(PICKUP).isNull()).alias("null_pickup_rows"),
    )


def zone_lookup_validation(zones_raw: DataFrame) -> DataFrame:
    """Counts of unusable ids, surplus repeated lines, conflicting ids, padded text."""
    cols = ["LocationID", "Borough", "Zone", "service_zone"]
    lines = zones_raw.select(*cols, parse_zone_id("LocationID").alias("__id"))
    padded = None
    for c in cols:
        p = F.coalesce(F.col(c).rlike(r"^\s|\s$"), F.lit(False))
        padded = p if padded is None else padded | p
    distinct_lines = lines.select(*cols, "__id").distinct()
    conflict_ids = (
        lines.where(F.col("__id").isNotNull())
        .select("__id", *cols[1:])
        .distinct()
        .groupBy("__id")
        .agg(F.count(F.lit(1)).alias("__k"))
        .where(F.col("__k") > 1)
        .select("__id", F.lit(True).alias("__conflict"))
    )
    flagged = lines.join(conflict_ids, "__id", "left")
    counts = merge_rows(
        flagged.agg(
            F.count_if(F.col("__id").isNull()).alias("bad_id"),
            F.count(F.lit(1)).alias("__lines"),
            F.count_if(F.col("__conflict").isNotNull()).alias("conflicting_id"),
            F.count_if(padded).alias("padded_text"),
        ),
        distinct_lines.agg(F.count(F.lit(1)).alias("__distinct")),
    )
    return counts.select(
        F.expr(
            "stack(4, 'bad_id', bad_id, 'repeated_line', __lines - __distinct, "
            "'conflicting_id', conflicting_id, 'padded_text', padded_text) as (issue, line_count)"
        )
    ).select("issue", F.col("line_count").cast("bigint"))


def relationship_discovery(
    fact: DataFrame,
    dims: dict[str, tuple[DataFrame, str]],
    fact_columns: list[str],
    min_containment: float = 0.95,
) -> DataFrame:
    """Score every (fact column, dimension id column) pair by containment and uniqueness.

    Distinct fact values per column and distinct dimension values per column are
    matched by one join on the value; all work is on distinct values.
    """
    spark = fact.sparkSession
    fvals = (
        value_counts(fact, fact_columns)
        .where(F.col("value").isNotNull())
        .select(F.col("column_name").alias("fact_column"), "value")
    )
    dvals_parts, dstats_parts = [], []
    for name, (d, col) in dims.items():
        v = d.select(F.col(col).cast("bigint").alias("value"))
        dvals_parts.append(v.where(F.col("value").isNotNull()).distinct().select(F.lit(name).alias("dim_table"), "value"))
        dstats_parts.append(
            v.agg(
                F.lit(name).alias("dim_table"),
                F.lit(col).alias("dim_column"),
                F.count_distinct("value").alias("__dd"),
                F.count(F.lit(1)).alias("__dn"),
            )
        )
    dvals = functools.reduce(DataFrame.unionByName, dvals_parts)
    dstats = functools.reduce(DataFrame.unionByName, dstats_parts)
    fstats = fvals.groupBy("fact_column").agg(F.count(F.lit(1)).alias("__fd"))
    matches = fvals.join(dvals, "value").groupBy("fact_column", "dim_table").agg(F.count(F.lit(1)).alias("__m"))
    pairs = spark.createDataFrame([(f, d) for f in fact_columns for d in dims], "fact_column string, dim_table string")
    scored = (
        pairs.join(dstats, "dim_table")
        .join(fstats, "fact_column", "left")
        .join(matches, ["fact_column", "dim_table"], "left")
    )
    containment = F.when(F.coalesce("__fd", F.lit(0)) > 0, F.coalesce("__m", F.lit(0)) / F.col("__fd")).otherwise(0.0)
    uniqueness = F.when(F.col("__dn") > 0, F.col("__dd") / F.col("__dn")).otherwise(0.0)
    return scored.select(
        "fact_column", "dim_table", "dim_column",
        containment.cast("double").alias("containment"),
        uniqueness.cast("double").alias("uniqueness"),
        ((containment >= min_containment) & (uniqueness == 1)).alias("is_candidate"),
    )


def fare_anomaly_flags(trips: DataFrame, k: float = 1.5) -> DataFrame:
    """Interquartile fences of total_amount per pickup zone and the trips outside them.

    Trips are first counted per zone and amount. Quartiles (exact, with linear
    interpolation at p(n-1)) and outliers both come from those counts, so no trip
    row is shuffled on its zone.
    """
    key = "pickup_location_key"
    amounts = trips.groupBy(key, "total_amount").agg(F.count(F.lit(1)).alias("__n"))
    fences = amounts.groupBy(key).agg(
        F.sum("__n").alias("trip_count"),
        F.percentile("total_amount", 0.25, F.col("__n")).alias("q1"),
        F.percentile("total_amount", 0.75, F.col("__n")).alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = fences.withColumns(
        {"lower_fence": F.col("q1") - k * F.col("iqr"), "upper_fence": F.col("q3") + k * F.col("iqr")}
    )
    marks = fences.select(F.col(key).alias("__k"), "lower_fence", "upper_fence")
    flagged = join_small(amounts, marks, F.col(key).eqNullSafe(F.col("__k")), "left")
    outside = flagged.groupBy(key).agg(
        F.sum(
            F.when((F.col("total_amount") < F.col("lower_fence")) | (F.col("total_amount") > F.col("upper_fence")), F.col("__n"))
        ).alias("anomaly_count")
    )
    return fences.join(outside, fences[key].eqNullSafe(outside[key]), "left").select(
        fences[key], "trip_count", "q1", "q3", "iqr", "lower_fence", "upper_fence",
        F.coalesce("anomaly_count", F.lit(0)).cast("bigint").alias("anomaly_count"),
    )


# Thresholds of the quality report: (table, check, threshold); row_count passes when
# observed >= threshold, every other check when observed <= threshold.
QUALITY_THRESHOLDS = [
    ("bronze", "row_count", 1.0),
    ("dim_time", "null_datetime", 0.0),
    ("dim_time", "duplicated_time_keys", 0.0),
    ("dim_location", "duplicated_location_id", 0.0),
    ("fact_trips", "duplicated_trip_id", 0.0),
    ("fact_trips", "rejected_share", 0.1),
    ("fact_trips", "null_pickup_location_share", 0.05),
    ("fact_trips", "orphan_vendor_key", 0.0),
    ("fact_trips", "orphan_payment_type_key", 0.0),
    ("fact_trips", "orphan_rate_code_key", 0.0),
    ("fact_trips", "orphan_trip_type_key", 0.0),
    ("bronze", "freshness_hours", 48.0),
]


def code_key_orphans(fact: DataFrame, code_dims: dict[str, DataFrame]) -> DataFrame:
    """One row: orphan rows for each code key of the fact (keys absent from their dimension)."""
    from tripmart.plans.dimensions import CODE_DIMENSIONS

    parts = []
    for name, (_, id_col, _, key) in CODE_DIMENSIONS.items():
        ids = code_dims[name].select(F.col(id_col).alias(f"__{key}")).distinct()
        per_value = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        orphan = per_value.join(F.broadcast(ids), F.col(key) == F.col(f"__{key}"), "left_anti")
        parts.append(orphan.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias(f"orphan_{key}")))
    return merge_rows(*parts)


def quality_report(
    bronze: DataFrame,
    trip_files: DataFrame,
    dim_time: DataFrame,
    dim_location: DataFrame,
    fact: DataFrame,
    code_dims: dict[str, DataFrame],
    as_of: Column,
    max_age_hours: float = 48.0,
) -> DataFrame:
    """Pass/fail checks over bronze and silver, one row per check."""
    observed = merge_rows(
        bronze.agg(F.count(F.lit(1)).alias("bronze_rows")),
        dim_time.agg(F.count_if(F.col("datetime").isNull()).alias("null_datetime")),
        duplicate_keys(dim_time, ["time_key"]).withColumnRenamed("duplicated_keys", "duplicated_time_keys"),
        duplicate_keys(dim_location, ["location_id"]).withColumnRenamed("duplicated_keys", "duplicated_location_id"),
        duplicate_keys(fact, ["trip_id"]).withColumnRenamed("duplicated_keys", "duplicated_trip_id"),
        fact.agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_if(F.col("pickup_location_key").isNull()).alias("null_pickup_keys"),
        ),
        code_key_orphans(fact, code_dims),
        bronze_freshness(bronze, trip_files, as_of, max_age_hours).select(F.col("age_hours").alias("freshness_hours")),
    )
    metrics = observed.select(
        F.col("bronze_rows").cast("double").alias("row_count"),
        F.col("null_datetime").cast("double"),
        F.col("duplicated_time_keys").cast("double"),
        F.col("duplicated_location_id").cast("double"),
        F.col("duplicated_trip_id").cast("double"),
        F.when(F.col("bronze_rows") > 0, (F.col("bronze_rows") - F.col("fact_rows")) / F.col("bronze_rows")).alias(
            "rejected_share"
        ),
        F.when(F.col("fact_rows") > 0, F.col("null_pickup_keys") / F.col("fact_rows")).otherwise(F.lit(0.0)).alias(
            "null_pickup_location_share"
        ),
        *[F.col(f"orphan_{k}").cast("double") for k in ("vendor_key", "payment_type_key", "rate_code_key", "trip_type_key")],
        F.col("freshness_hours").cast("double"),
    )
    args = ", ".join(f"'{t}', '{c}', `{c}`, CAST({th} AS DOUBLE)" for t, c, th in QUALITY_THRESHOLDS)
    rows = metrics.select(
        F.expr(f"stack({len(QUALITY_THRESHOLDS)}, {args}) as (table_name, check_name, observed, threshold)")
    )
    passed = F.when(F.col("check_name") == "row_count", F.col("observed") >= F.col("threshold")).otherwise(
        F.col("observed") <= F.col("threshold")
    )
    return rows.select(
        "table_name", "check_name", F.col("observed").cast("double"), F.col("threshold").cast("double"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


# Columns a device without code support leaves empty all together.
CODE_COLUMNS = ["passengerCount", "rateCodeID", "storeAndFwdFlag", "paymentType", "tripType"]


def vendor_quality_scorecard(bronze: DataFrame) -> DataFrame:
    """Per vendor code (NULL its own group): rows, rejection share, share of rows
    sent without any codes, and share with fractional-second timestamps.

    Faulty device fleets show up as vendors with high shares. One pass with a
    partial aggregate per vendor.
    """
    outcome = with_outcome(bronze, "__outcome")
    no_codes = None
    for c in CODE_COLUMNS:
        cond = F.col(c).isNull()
        no_codes = cond if no_codes is None else no_codes & cond
    fraction = (epoch_micros(PICKUP) % 1_000_000 != 0) | (epoch_micros("lpepDropoffDatetime") % 1_000_000 != 0)
    n = F.count(F.lit(1))
    return outcome.groupBy(F.col("vendorID").alias("vendor_key")).agg(
        n.alias("total_rows"),
        F.count_if(F.col("__outcome") == "kept").alias("kept_rows"),
        (F.count_if(F.col("__outcome") != "kept") / n).alias("rejected_share"),
        (F.count_if(no_codes) / n).alias("missing_codes_share"),
        (F.count_if(F.coalesce(fraction, F.lit(False))) / n).alias("fractional_time_share"),
    )


def refund_and_void_report(bronze: DataFrame) -> DataFrame:
    """Raw rows whose fare and total are both negative (refunds and voids), per
    pickup month and payment type: rows and summed total, rounded to cents."""
    neg = bronze.where((F.col("fareAmount") < 0) & (F.col("totalAmount") < 0))
    return neg.groupBy(
        F.date_format(PICKUP, "yyyy-MM").alias("pickup_month"), F.col("paymentType").alias("payment_type")
    ).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.round(F.sum(F.col("totalAmount").cast("decimal(38,18)")), 2).cast("double").alias("total_amount"),
    )


# Parts of a fare; the last two exist in the newer file layout only.
FARE_COMPONENTS = [
    "fareAmount", "extra", "mtaTax", "improvementSurcharge", "tipAmount", "tollsAmount", "ehailFee",
    "congestionSurcharge", "cbdCongestionFee",
]


def fare_component_audit(evolved: DataFrame) -> DataFrame:
    """Per pickup month and vendor, raw trips whose total is above or below the sum of its parts.

    `evolved` has the columns of both file layouts. Amounts are rounded to whole
    cents first; a missing part counts as 0, a missing total has no difference.
    """
    cents = lambda c: F.round(c.cast("decimal(38,18)"), 2)
    part = lambda name: parse_amount(name) if name == "improvementSurcharge" else F.col(name)
    parts = functools.reduce(lambda a, b: a + b, (F.coalesce(cents(part(c)), F.lit(0)) for c in FARE_COMPONENTS))
    rows = evolved.select(F.date_format(PICKUP, "yyyy-MM").alias("pickup_month"), "vendorID", (cents(F.col("totalAmount")) - parts).alias("difference"))
    return rows.groupBy("pickup_month", "vendorID").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("difference").isNull()).alias("no_total_rows"),
        F.count_if(F.col("difference") > 0).alias("above_rows"),
        F.count_if(F.col("difference") < 0).alias("below_rows"),
        F.coalesce(F.sum("difference"), F.lit(0)).cast("double").alias("difference_sum"),
    )
