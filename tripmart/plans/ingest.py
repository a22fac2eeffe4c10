"""Bronze ingest: month backfills, lineage tags and schema merges. Incremental
file ingest is a stream (tripmart.streaming.jobs)."""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.layout import overwrite_partitions
from tripmart.operators.relational import join_small
from tripmart.schemas import BRONZE_COLUMNS, BRONZE_NAMES, EXTENDED_COLUMNS, SOURCE_FILE
from tripmart.sources.landing import map_columns


def lineage_columns(bronze_with_source: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Bronze columns plus source_file and ingest_run_date."""
    d = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    return bronze_with_source.select(
        *BRONZE_NAMES, F.col(SOURCE_FILE).alias("source_file"), F.lit(d).alias("ingest_run_date")
    )


def merge_layouts(tables: Iterable[DataFrame]) -> DataFrame:
    """Union raw batches of any layout by column name into the evolved schema.

    The result has the 23 source columns (passengerCount widened to double) and
    then every added column; batches lacking a column get NULL there.
    """
    evolved = [(n, "double" if n == "passengerCount" else t) for n, t in BRONZE_COLUMNS] + EXTENDED_COLUMNS
    parts = [map_columns(t, evolved) for t in tables]
    return functools.reduce(DataFrame.unionByName, parts)


def folder_months(bronze_with_source: DataFrame, trip_files: DataFrame) -> DataFrame:
    """Bronze rows of data files with the (puYear, puMonth) of the folder they came from."""
    folders = trip_files.where(F.col("file_format") == "parquet").select(
        F.col("file_path").alias(SOURCE_FILE), "puYear", "puMonth"
    )
    return join_small(bronze_with_source, folders, SOURCE_FILE, "inner").select(*BRONZE_NAMES, "puYear", "puMonth")


def backfill_months(
    bronze_by_month: DataFrame, path: str, months: Iterable[tuple[int, int]] | None = None
) -> None:
    """Replace exactly the requested (year, month) folders of a month-partitioned bronze table.

    With months=None every month present in the input is (re)loaded. A requested
    month without rows ends up empty.
    """
    rows = bronze_by_month
    emptied = []
    if months is not None:
        wanted = bronze_by_month.sparkSession.createDataFrame(
            [(int(y), int(m)) for y, m in months], "puYear int, puMonth int"
        )
        rows = rows.join(F.broadcast(wanted), ["puYear", "puMonth"], "left_semi")
        emptied = wanted.join(rows.select("puYear", "puMonth").distinct(), ["puYear", "puMonth"], "left_anti").collect()
    overwrite_partitions(rows, path, ["puYear", "puMonth"])
    for year, month in emptied:
        rows.drop("puYear", "puMonth").limit(0).write.mode("overwrite").parquet(f"{path}/puYear={year}/puMonth={month}")


def stored_month_counts(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.parquet(path)
        .groupBy(F.col("puYear").cast("int").alias("puYear"), F.col("puMonth").cast("int").alias("puMonth"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
