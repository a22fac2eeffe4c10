"""Readers and writers: raw trip files, the zone lookup file, and layered tables."""

from tripmart.sources.landing import (
    bronze_from_tables,
    file_columns,
    map_columns,
    read_landing,
    trip_tables,
)
from tripmart.sources.tables import Lakehouse, describe_schema, workspace
from tripmart.sources.zones import read_zone_csv, zone_lookup

__all__ = [
    "bronze_from_tables", "file_columns", "map_columns", "read_landing",
    "trip_tables", "Lakehouse", "describe_schema", "workspace",
    "read_zone_csv", "zone_lookup",
]
