"""Lazily built DataFrames over one source folder of raw tables.

A job names the tables it needs; nothing is read or computed until an action
runs, and Catalyst prunes every scan to the columns the job really uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans import dimensions, facts
from tripmart.sources import landing


class TripSources:
    """Raw trip tables, the landing listing and the zone lookup of one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return landing.read_table(self.spark, self.source_dir, name)

    @cached_property
    def raw_trip_tables(self) -> list[DataFrame]:
        """Both raw layouts."""
        return landing.trip_tables(self.spark, self.source_dir)

    @cached_property
    def bronze(self) -> DataFrame:
        """All raw rows of both layouts, mapped to the 23 bronze columns."""
        return landing.bronze_from_tables(self.raw_trip_tables)

    @cached_property
    def bronze_with_source(self) -> DataFrame:
        """Bronze rows with the source file name as a 24th column."""
        return landing.bronze_from_tables(self.raw_trip_tables, keep=["sourceFile"])

    @cached_property
    def trip_files(self) -> DataFrame:
        return self.table(landing.FILES_TABLE)

    @cached_property
    def zones_raw(self) -> DataFrame:
        return self.table(landing.ZONES_TABLE)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dimensions.dim_location(self.zones_raw)

    @cached_property
    def zone_keys(self) -> DataFrame:
        """Usable zone ids of the lookup (the location keys)."""
        return dimensions.zone_keys(self.zones_raw)

    @cached_property
    def trips(self) -> DataFrame:
        """Valid fact rows without trip_id, for reports that need no id."""
        return facts.valid_trips(self.bronze, self.zone_keys)

    def fact(self) -> DataFrame:
        """The full fact with gap-free trip ids (checkpoints once)."""
        return facts.fact_trips(self.bronze, self.zone_keys)
