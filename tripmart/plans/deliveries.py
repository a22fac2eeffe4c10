"""Reports on the trip feed by delivery: what each file brought, when a month's
trips became known, and how the mix of values moves from month to month."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.calendar import year_month
from tripmart.operators.relational import join_small
from tripmart.operators.validity import is_valid
from tripmart.plans.facts import with_measures
from tripmart.plans.reports import EXACT
from tripmart.schemas import BRONZE_NAMES, SOURCE_FILE


def data_files(trip_files: DataFrame, *columns: str) -> DataFrame:
    """The listed data files, named as trip rows name them, with further columns of the listing."""
    return trip_files.where(F.col("file_format") == "parquet").select(F.col("file_path").alias(SOURCE_FILE), *columns)


def file_delivery_audit(bronze_with_source: DataFrame, trip_files: DataFrame) -> DataFrame:
    """Per data file: rows, repeats within it, rows an earlier file had already, and what reached the fact.

    Rows are equal when all bronze columns are, NULL equal to NULL. They are first
    counted per file, so that a row repeated any number of times is one row in the
    comparison of files. Files are numbered by landing time, then by path. Only the
    compared columns, that number and a count are shuffled per row; what reached the
    fact is summed up in a pass of its own.
    """
    files = data_files(trip_files, "landed_at").withColumn("delivery", F.row_number().over(Window.orderBy("landed_at", SOURCE_FILE)))
    rows = join_small(bronze_with_source, files.select(SOURCE_FILE, "delivery"), SOURCE_FILE, "inner")
    reached = with_measures(rows).withColumn("valid", is_valid()).groupBy("delivery").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("valid").alias("fact_count"),
        F.round(F.sum(F.when(F.col("valid"), F.col("total_amount").cast(EXACT))), 2).cast("double").alias("fact_revenue"),
    )
    per_file = rows.groupBy(*BRONZE_NAMES, "delivery").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min("delivery").over(Window.partitionBy(*BRONZE_NAMES))
    compared = per_file.withColumn("known", first < F.col("delivery")).groupBy("delivery").agg(
        F.sum(F.col("copies") - 1).alias("repeated_count"),
        F.sum(F.when(F.col("known"), F.col("copies"))).alias("redelivered_count"),
    )
    counts = ["row_count", "repeated_count", "redelivered_count", "fact_count", "fact_revenue"]
    audit = files.join(reached, "delivery", "left").join(compared, "delivery", "left")
    return audit.select(F.col(SOURCE_FILE).alias("file_path"), "landed_at", *counts).fillna(0, counts)


def month_completeness_curve(bronze_with_source: DataFrame, trip_files: DataFrame) -> DataFrame:
    """How much of each pickup month was known by each month in which files landed."""
    files = data_files(trip_files, year_month("landed_at").alias("landed_month"))
    trips = join_small(with_measures(bronze_with_source).where(is_valid()), files, SOURCE_FILE, "inner")
    months = trips.groupBy(year_month("pickup_datetime").alias("pickup_month"), "landed_month").agg(
        F.count(F.lit(1)).alias("new_trips"), F.sum(F.col("total_amount").cast(EXACT)).alias("revenue")
    )
    known = Window.partitionBy("pickup_month").orderBy("landed_month")
    whole = Window.partitionBy("pickup_month")
    return months.select(
        "pickup_month", "landed_month", "new_trips",
        F.sum("new_trips").over(known).alias("known_trips"),
        F.round(F.sum("revenue").over(known), 2).cast("double").alias("known_revenue"),
        (F.sum("new_trips").over(known) / F.sum("new_trips").over(whole)).alias("known_share"),
    )


# Code and text columns whose mix of values is compared from month to month.
MIX_COLUMNS = [
    "vendorID", "passengerCount", "puLocationId", "doLocationId", "rateCodeID",
    "storeAndFwdFlag", "paymentType", "improvementSurcharge", "tripType",
]


def feed_drift_report(bronze_with_source: DataFrame, trip_files: DataFrame, columns: list[str] = MIX_COLUMNS) -> DataFrame:
    """Per column and folder month, how far its mix of values is from the month before that had rows.

    Every column is counted by itself, side by side, so no trip is expanded. Shares
    are compared as products of whole counts: equal mixes give exactly 0, and mixes
    without a common value exactly 1.
    """
    month = (F.col("puYear") * 12 + F.col("puMonth") - 1).alias("month")
    rows = join_small(bronze_with_source, data_files(trip_files, month), SOURCE_FILE, "inner")
    counts = functools.reduce(DataFrame.union, [
        rows.groupBy("month", F.col(c).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n")).select(F.lit(c).alias("column_name"), "month", "value", "n")
        for c in columns
    ])
    # One row per month: its rows, and the month with rows before and after it.
    in_order = Window.orderBy("month")
    totals = rows.groupBy("month").agg(F.count(F.lit(1)).alias("total"))
    months = totals.select("month", "total", F.lag("total").over(in_order).alias("total_before"), F.lead("month").over(in_order).alias("next"))
    placed = join_small(counts, months.select("month", "next"), "month", "inner")
    # A value counts in its own month, and as "before" in the month that follows.
    both = F.array(
        F.struct("month", F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
        F.struct(F.col("next").alias("month"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")),
    )
    mixes = placed.select("column_name", "value", F.inline(both)).where("month IS NOT NULL").groupBy("column_name", "month", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    apart = F.abs(whole("now") * whole("total_before") - whole("before") * whole("total"))
    drift = (
        join_small(mixes, months, "month", "inner")
        .where("total_before IS NOT NULL")
        .groupBy("column_name", "month", "total", "total_before")
        .agg(F.sum(apart).cast("double").alias("apart"), F.sum(F.when(F.col("value").isNull(), F.col("now")).otherwise(0)).alias("nulls"))
    )
    new = counts.where("value IS NOT NULL").groupBy("column_name", "value").agg(F.min("month").alias("month")).groupBy("column_name", "month").agg(F.count(F.lit(1)).alias("new_values"))
    return drift.join(new, ["column_name", "month"], "left").select(
        F.floor(F.col("month") / 12).cast("int").alias("folder_year"),
        (F.col("month") % 12 + 1).cast("int").alias("folder_month"),
        "column_name",
        (F.col("nulls") / F.col("total")).alias("null_share"),
        (F.col("apart") / (F.lit(2.0) * F.col("total") * F.col("total_before"))).alias("drift"),
        F.coalesce("new_values", F.lit(0)).cast("long").alias("new_values"),
    )
