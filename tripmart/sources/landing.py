"""Raw trip files: the landing folder, column mapping and the bronze row set."""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.relational import semi_join_small
from tripmart.schemas import BRONZE_COLUMNS, EXTENDED_COLUMNS, SOURCE_FILE

# Month folders of the landing area; folder values are not turned into columns.
MONTH_GLOB = "green/puYear=*/puMonth=*"
LANDING_GLOB = f"{MONTH_GLOB}/*.parquet"

# Names of the raw trip tables and of the landing listing inside a source folder.
TRIP_TABLES = ("green_trips", "green_trips_ext")
FILES_TABLE = "trip_files"
ZONES_TABLE = "taxi_zones"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of a source folder, by name."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def trip_tables(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    """The raw trip tables of both file layouts, as read."""
    return [read_table(spark, source_dir, t) for t in TRIP_TABLES]


def map_columns(
    df: DataFrame,
    columns: Iterable[tuple[str, str]] = BRONZE_COLUMNS,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Select, name and type the mapped columns by name; drop all others.

    A mapped column missing from the input comes out NULL. Columns in `keep` are
    passed through unchanged after the mapped ones.
    """
    present = set(df.columns)
    exprs = [
        (F.col(name) if name in present else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in columns
    ]
    return df.select(*exprs, *[F.col(k) for k in keep])


def bronze_from_tables(
    tables: Iterable[DataFrame], files: DataFrame | None = None, keep: Iterable[str] = ()
) -> DataFrame:
    """Union of raw trip tables mapped by name to the bronze schema.

    When `files` (the landing listing) is given, only rows whose source file is a
    listed 'parquet' object are kept; marker and text objects are never data.
    """
    keep = list(keep)
    need_source = files is not None and SOURCE_FILE not in keep
    mapped = [
        map_columns(t, keep=keep + ([SOURCE_FILE] if need_source else [])) for t in tables
    ]
    out = functools.reduce(DataFrame.unionByName, mapped)
    if files is not None:
        data_files = files.filter(F.col("file_format") == "parquet").select(
            F.col("file_path").alias(SOURCE_FILE)
        )
        out = semi_join_small(out, data_files, SOURCE_FILE)
        if need_source:
            out = out.drop(SOURCE_FILE)
    return out


def read_landing(
    spark: SparkSession, landing_root: str, pattern: str = LANDING_GLOB, with_file: bool = False
) -> DataFrame:
    """Read every Parquet data file of the month folders under landing_root.

    The glob is read without basePath, so partition discovery is off and folder
    values never become columns. Files of both layouts are read by name through
    one superset schema (missing columns come out NULL, integer counts widen)
    and mapped to the bronze schema. with_file adds the source path as
    `source_file`.
    """
    raw = (
        spark.read.schema(landing_schema())
        .option("pathGlobFilter", "*.parquet")
        .parquet(f"{landing_root.rstrip('/')}/{pattern}")
    )
    keep = []
    if with_file:
        raw = raw.withColumn("source_file", F.col("_metadata.file_path"))
        keep = ["source_file"]
    return map_columns(raw, keep=keep)


def landing_schema() -> T.StructType:
    """Superset schema of both landing layouts: the 23 source columns with
    passengerCount as double (the newer layout's type), then the added columns."""
    evolved = [(n, "double" if n == "passengerCount" else t) for n, t in BRONZE_COLUMNS] + EXTENDED_COLUMNS
    return T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in evolved))


def relative_path(col: str) -> F.Column:
    """Path of a landed file from its month folder on, as the landing listing names it."""
    return F.regexp_extract(F.col(col), r"(green/puYear=[^/]+/puMonth=[^/]+/[^/]+)$", 1)


def file_columns(tables: Iterable[DataFrame]) -> DataFrame:
    """(file_path, column_name, data_type) for every data file's columns.

    A file's columns are those of the table holding its rows. The result has one
    row per file and column, built from a distinct list of files per table.
    """
    parts = []
    for t in tables:
        cols = [c for c in t.dtypes if c[0] != SOURCE_FILE]
        schema_rows = F.array(
            *[
                F.struct(F.lit(n).alias("column_name"), F.lit(d).alias("data_type"))
                for n, d in cols
            ]
        )
        parts.append(
            t.select(F.col(SOURCE_FILE).alias("file_path"))
            .distinct()
            .select("file_path", F.inline(schema_rows))
        )
    return functools.reduce(DataFrame.unionByName, parts)
