"""The zone lookup file: CSV text in, typed zone table out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.parsing import parse_zone_id
from tripmart.schemas import ZONE_COLUMNS


# Stands in for a quoted empty field while parsing; Spark would otherwise read
# it as NULL, like an unquoted empty field.
_EMPTY_MARK = "\u0000empty\u0000"


def read_zone_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read the zone CSV with its first line as header and every field as text.

    Quoted fields may hold the separator and doubled quotes; a line break always
    ends a row. White space inside fields is kept as is. An unquoted empty field
    is NULL, a quoted empty field ("") is the empty string.
    """
    schema = ", ".join(f"`{c}` string" for c in ZONE_COLUMNS)
    raw = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "true")
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    return raw.select(
        *[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in ZONE_COLUMNS]
    )


def zone_lookup(raw: DataFrame) -> DataFrame:
    """Type the zone table: LocationID as bigint (NULL unless digits), text as read.

    One row per input line, repeats kept; a repeated header or an empty line
    gets a NULL id.
    """
    return raw.select(
        parse_zone_id("LocationID").alias("LocationID"),
        F.col("Borough"),
        F.col("Zone"),
        F.col("service_zone"),
    )
