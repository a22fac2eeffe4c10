"""Gold layer: a daily summary table kept current from newly landed files.

A run sums the trips of the files that no earlier run took and stores the sums
as one batch, next to the names of those files. The batch counts from the moment
its sums are completely written: a run that stops before leaves nothing behind
that counts, and the next one takes the same files again. Sums are exact decimals,
so neither the order of files nor the number of runs changes a cent.

The published table is partitioned by month, as a day's summary is small. Only
months found in new batches are rewritten, from all batches, so publishing may stop
and start again at any point. One run at a time may write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.calendar import year_month
from tripmart.operators.layout import overwrite_partitions
from tripmart.operators.relational import join_small, semi_join_small
from tripmart.plans.facts import valid_trips
from tripmart.plans.reports import EXACT
from tripmart.schemas import BRONZE_NAMES, SOURCE_FILE
from tripmart.sources.tables import create_marker, list_paths, new_version

KEYS = {"trip_date": "date", "pickup_location_key": "bigint", "vendor_key": "int", "payment_type_key": "int"}
# Summed columns and the trip columns they come from.
SUMS = {
    "distance_sum": "trip_distance",
    "minutes_sum": "trip_duration_minutes",
    "fare_sum": "fare_amount",
    "tip_sum": "tip_amount",
    "revenue": "total_amount",
}


def _schema(sum_type: str) -> str:
    columns = KEYS | {"trip_count": "bigint"} | dict.fromkeys(SUMS, sum_type)
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def daily_sums(trips: DataFrame) -> DataFrame:
    """Trips and exact, unrounded sums per date, pickup zone, vendor and payment type."""
    return trips.groupBy(F.to_date("pickup_datetime").alias("trip_date"), *list(KEYS)[1:]).agg(
        F.count(F.lit(1)).alias("trip_count"), *(F.sum(F.col(source).cast(EXACT)).alias(name) for name, source in SUMS.items())
    )


class DailyMart:
    """The daily summary table under `root`, with the batches it is built from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def batches(self, marker: str = "trips/_SUCCESS") -> set[str]:
        """Folders of the batches that hold `marker`; by default all complete ones."""
        return {path.removesuffix(f"/{marker}") for path in list_paths(self.spark, f"{self.root}/batches/*/{marker}")}

    def files_taken(self) -> DataFrame:
        """(file_path) of every file whose trips are in the table."""
        folders = [f"{batch}/files" for batch in sorted(self.batches())]
        schema = "file_path string"
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def add_files(self, bronze_with_source: DataFrame, files: DataFrame, dim_location: DataFrame) -> int:
        """Take in the trips of those `files` (file_path) not taken yet; return how many files that were."""
        batch = f"{self.root}/batches/{new_version()}"
        join_small(files.select("file_path").distinct(), self.files_taken(), "file_path", "left_anti").write.parquet(f"{batch}/files")
        new = self.spark.read.schema("file_path string").parquet(f"{batch}/files")
        count = new.count()
        if count:
            rows = semi_join_small(bronze_with_source, new.withColumnRenamed("file_path", SOURCE_FILE), SOURCE_FILE)
            daily_sums(valid_trips(rows.select(*BRONZE_NAMES), dim_location)).write.parquet(f"{batch}/trips")
        self.publish()
        return count

    def publish(self) -> None:
        """Rewrite the months of batches that are complete but not published yet."""
        complete = self.batches()
        waiting = complete - self.batches("_PUBLISHED")
        if not waiting:
            return
        month = year_month("trip_date").alias("trip_month")
        sums = lambda batches: self.spark.read.schema(_schema(EXACT)).parquet(*(f"{b}/trips" for b in sorted(batches))).select("*", month)
        months = sums(waiting).select("trip_month").distinct()
        rows = semi_join_small(sums(complete), months, "trip_month").groupBy("trip_month", *KEYS).agg(
            F.sum("trip_count").alias("trip_count"), *(F.round(F.sum(name), 2).cast("double").alias(name) for name in SUMS)
        )
        overwrite_partitions(rows.repartition("trip_month"), f"{self.root}/table", ["trip_month"])
        for batch in waiting:
            create_marker(self.spark, f"{batch}/_PUBLISHED")

    def table(self) -> DataFrame:
        """The published table; empty before the first run."""
        if not list_paths(self.spark, f"{self.root}/table"):
            return self.spark.createDataFrame([], _schema("double"))
        return self.spark.read.schema(_schema("double")).parquet(f"{self.root}/table").drop("trip_month")
