"""Idempotent sinks for micro-batches.

Each batch is written into its own folder, replacing only that folder, so a
replayed batch after a failure rewrites the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

BATCH = "__batch"


def batch_folder_writer(path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to path/__batch=<id>."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).partitionBy(*partition_by).save(f"{path.rstrip('/')}/{BATCH}={batch_id}")

    return write


def all_batches(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path).drop(BATCH)
