"""Column profiles and row-set summaries of the bronze trip table.

Wide profiles compute every column's statistics in one aggregate (one scan) and
turn the single wide row into one row per column with stack().
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.parsing import parse_amount
from tripmart.operators.relational import fingerprint
from tripmart.plans.quality import merge_rows
from tripmart.schemas import BRONZE_NAMES, PICKUP

# Default aggregate of each bronze column in the reporting model: 'count' for two
# codes, 'sum' for fifteen numeric columns; timestamps and text get none.
DEFAULT_SUMMARIZE = {
    "vendorID": "count",
    "rateCodeID": "count",
    "passengerCount": "sum",
    "tripDistance": "sum",
    "pickupLongitude": "sum",
    "pickupLatitude": "sum",
    "dropoffLongitude": "sum",
    "dropoffLatitude": "sum",
    "paymentType": "sum",
    "fareAmount": "sum",
    "extra": "sum",
    "mtaTax": "sum",
    "tipAmount": "sum",
    "tollsAmount": "sum",
    "ehailFee": "sum",
    "totalAmount": "sum",
    "tripType": "sum",
}

# Logical bytes per non-NULL value by type; text counts its UTF-8 length.
FIXED_WIDTH_BYTES = {"int": 4, "bigint": 8, "double": 8, "timestamp_ntz": 8, "timestamp": 8, "date": 4, "boolean": 1}


def _unpivot(wide: DataFrame, columns: list[str], fields: list[str], types: dict[str, str]) -> DataFrame:
    """Turn one wide row with `{field}__{column}` values into one row per column."""
    n = len(columns)
    args = ", ".join(
        f"'{c}', " + ", ".join(f"`{f}__{c}`" for f in fields) for c in columns
    )
    out = ", ".join(["column_name", *fields])
    stacked = wide.select(F.expr(f"stack({n}, {args}) as ({out})"))
    return stacked.select("column_name", *[F.col(f).cast(types[f]).alias(f) for f in fields])


def column_completeness(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL count and rate of every column in one pass."""
    columns = columns or df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_count__{c}") for c in columns],
    )
    wide = wide.select(
        "*", *[F.col("__rows").alias(f"row_count__{c}") for c in columns]
    )
    out = _unpivot(wide, columns, ["row_count", "null_count"], {"row_count": "bigint", "null_count": "bigint"})
    return out.withColumn(
        "null_rate",
        F.when(F.col("row_count") > 0, F.col("null_count") / F.col("row_count")).otherwise(F.lit(0.0)),
    )


def _value_bytes(df: DataFrame, c: str) -> Column:
    dtype = dict(df.dtypes)[c]
    if dtype == "string":
        return F.octet_length(F.col(c)).cast("bigint")
    return F.when(F.col(c).isNotNull(), F.lit(FIXED_WIDTH_BYTES.get(dtype, 8))).cast("bigint")


def exact_distinct_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, distinct_count) of non-NULL values, one aggregate per column.

    Each branch reads a single column and de-duplicates it with a partial
    aggregate before its shuffle, and the branches run side by side in one job.
    This avoids expanding every row once per column, which a single aggregate
    with many exact distinct counts would do.
    """
    parts = [
        df.select(F.col(c).alias("__v"))
        .where(F.col("__v").isNotNull())
        .distinct()
        .agg(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("distinct_count"))
        for c in columns
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def column_storage_profile(df: DataFrame, columns: list[str] | None = None, exact: bool = True) -> DataFrame:
    """Rows, NULLs, distinct values, logical bytes and byte share per column.

    exact=False swaps the exact distinct counts for HyperLogLog++ estimates
    computed in the same scan as the other statistics.
    """
    columns = columns or df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_count__{c}") for c in columns],
        *[F.coalesce(F.sum(_value_bytes(df, c)), F.lit(0)).alias(f"logical_bytes__{c}") for c in columns],
        *([] if exact else [F.approx_count_distinct(c, 0.015).alias(f"distinct_count__{c}") for c in columns]),
    )
    wide = wide.select("*", *[F.col("__rows").alias(f"row_count__{c}") for c in columns])
    fields = ["row_count", "null_count", "logical_bytes"] + ([] if exact else ["distinct_count"])
    out = _unpivot(wide, columns, fields, {f: "bigint" for f in fields})
    if exact:
        out = out.join(exact_distinct_counts(df, columns), "column_name")
    out = out.select("column_name", "row_count", "null_count", F.col("distinct_count").cast("bigint"), "logical_bytes")
    total = F.sum("logical_bytes").over(Window.partitionBy())
    return out.withColumn("byte_share", F.when(total > 0, F.col("logical_bytes") / total).otherwise(0.0))


def approx_column_profile(df: DataFrame, columns: list[str] | None = None, rsd: float = 0.015) -> DataFrame:
    """Exact rows and NULLs with HyperLogLog++ distinct estimates.

    One aggregate per column, each reading only its column; the branches run
    side by side in one job and no value is shuffled (sketches merge).
    rsd 0.015 gives 2**13 registers, a standard error of about 1.2%.
    """
    columns = columns or df.columns
    parts = [
        df.select(F.col(c).alias("__v")).agg(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("__v").isNull()).alias("null_count"),
            F.approx_count_distinct("__v", rsd).alias("approx_distinct"),
        )
        for c in columns
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def default_summarize(df: DataFrame, by: list[Column], rules: dict[str, str] = DEFAULT_SUMMARIZE) -> DataFrame:
    """Group by `by` and apply each column's default aggregate ('count' or 'sum')."""
    exprs = []
    for c, rule in rules.items():
        if rule == "count":
            exprs.append(F.count(c).alias(f"count_{c}"))
        elif rule == "sum":
            exprs.append(F.sum(c).alias(f"sum_{c}"))
    return df.groupBy(*by).agg(*exprs)


def semantic_default_summary(bronze: DataFrame) -> DataFrame:
    """Monthly ('yyyy-MM' of pickup) default summary of the bronze trips."""
    return default_summarize(bronze, [F.date_format(PICKUP, "yyyy-MM").alias("pickup_month")])


def duplicate_trip_report(bronze: DataFrame, columns: list[str] = BRONZE_NAMES) -> DataFrame:
    """Total, distinct, repeated-group and surplus row counts over `columns`.

    Copies are grouped with a partial aggregate, so even a group of copies holding
    a large share of the rows is combined map-side. Rows are grouped by fingerprint:
    tasks hold every group in memory, and whole rows take several times as much.
    """
    groups = bronze.select(*fingerprint(columns)).groupBy("__hash64", "__hash32").agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("__n") > 1).alias("repeated_groups"),
    ).withColumn("surplus_rows", F.col("total_rows") - F.col("distinct_rows"))


def surcharge_amount_parse(bronze: DataFrame) -> DataFrame:
    """Each distinct surcharge text, its parsed amount and its row count."""
    return bronze.groupBy(F.col("improvementSurcharge").alias("improvement_surcharge")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).select("improvement_surcharge", parse_amount("improvement_surcharge").alias("amount"), "row_count")


def stage_row_counts(bronze: DataFrame, dim_time: DataFrame, trips: DataFrame) -> DataFrame:
    """Rows at each refresh stage: bronze, dim_time, fact_trips, rejected."""
    counts = merge_rows(
        bronze.agg(F.count(F.lit(1)).alias("bronze")),
        dim_time.agg(F.count(F.lit(1)).alias("dim_time")),
        trips.agg(F.count(F.lit(1)).alias("fact_trips")),
    )
    return counts.select(
        F.expr(
            "stack(4, 'bronze', bronze, 'dim_time', dim_time, 'fact_trips', fact_trips, "
            "'rejected', bronze - fact_trips) as (stage, row_count)"
        )
    ).select("stage", F.col("row_count").cast("bigint"))
