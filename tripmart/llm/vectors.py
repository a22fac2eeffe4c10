"""Vectors as whole numbers, so that products and distances come out exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Longest vector, as its squared length: sums of products then stay exact in doubles.
MAX_SQUARE = 2.0**52


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, vector): each component x as the integer floor(scale * x), x taken as a double.

    Left out are vectors that are null, empty, without an id, or with a null, NaN
    or infinite component, and those whose squared length after scaling reaches 2**52.
    """
    x = F.transform(F.col(vector_col).cast("array<double>"), lambda v: v * scale)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    square = F.aggregate(x, F.lit(0.0), lambda total, v: total + v * v)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), x.alias("x"), (finite & (square < MAX_SQUARE)).alias("sound"))
    return rows.where("id IS NOT NULL AND sound AND size(x) > 0").select("id", F.transform("x", lambda v: F.floor(v).cast("int")).alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An array column as a matrix with one row per value; all arrays have `width` numbers."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def arrays(rows: np.ndarray) -> pa.Array:
    """A matrix as an array column."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def best_rows(found: DataFrame, key: str, score: str, tie: str, k: int, parts: int = 64) -> DataFrame:
    """Per key the k rows of highest score, ties to the smaller `tie`, with their rank from 1.

    Ranks inside parts of a key first, so that a key with very many rows is cut
    down by many tasks.
    """
    order = [F.col(score).desc(), F.col(tie)]
    part = F.pmod(F.xxhash64(tie), F.lit(parts))
    near = found.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy(key, "part").orderBy(*order))).where(F.col("rank") <= k)
    return near.drop("part").withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= k)
