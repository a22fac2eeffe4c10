"""The landing folder as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.landing import MONTH_GLOB, landing_schema, map_columns, relative_path


# Landed data that a batch takes for each core of the cluster. A batch has costs of its
# own, so their number must follow the volume of data, not the number of files.
BATCH_BYTES_PER_CORE = 64 * 1024 * 1024


def landing_stream(spark: SparkSession, landing_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw trip rows of newly landed data files, oldest file first.

    Both file layouts are read through one superset schema (added columns come
    out NULL for older files, integer counts widen to double) and mapped to the
    23 bronze columns, plus source_file, the file's path from its month folder on.
    Marker and text objects never match the *.parquet filter. A file counts as new
    however old its time is, so one that was copied in late is still read. A batch takes
    files_per_batch files, by default as many as hold BATCH_BYTES_PER_CORE for each core.
    Month folders are listed whole, as a listing of single files takes a task for each;
    files in their subfolders are not data.
    """
    if files_per_batch:
        limit, most = "maxFilesPerTrigger", files_per_batch
    else:
        limit, most = "maxBytesPerTrigger", BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    raw = (
        spark.readStream.schema(landing_schema())
        .option(limit, most)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .option("pathGlobFilter", "*.parquet")
        .parquet(f"{landing_root.rstrip('/')}/{MONTH_GLOB}")
        .where(F.col("_metadata.file_path").rlike("/puMonth=[^/]+/[^/]+$"))
    )
    return map_columns(raw.withColumn("source_file", relative_path("_metadata.file_path")), keep=["source_file"])
