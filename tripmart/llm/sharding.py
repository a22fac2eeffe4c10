"""Shards along a Hilbert curve, so that files can be skipped on several columns.

Each column is cut into quantiles, a row's cell in that grid gets its place on
the curve, and rows in curve order are cut into shards of equal row counts.
Neighbours on the curve are neighbours in the grid, so a shard covers a narrow
range of every column.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.numbering import assign_gap_free_id


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid cells (rows x dimensions, 0 to 2**bits - 1)."""
    x = cells.T.astype(np.int64).copy()
    for k in range(bits - 1, 0, -1):
        low = (1 << k) - 1
        for axis in range(len(x)):
            flip = x[axis] >> k & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for k in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> k & 1 == 1, (1 << k) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for k in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | axis >> k & 1
    return index


def text_cuts(docs: DataFrame, column: str, parts: int) -> list[str]:
    """Texts that cut the rows, in order of a string column, into `parts` runs of equal size.

    Only this column is sorted, and only the texts at the cuts reach the driver.
    """
    ranked = assign_gap_free_id(docs.select(column).where(F.col(column).isNotNull()), [column], id_col="place", tie_breakers=[])
    total = ranked.count()
    places = [-(-total * i // parts) for i in range(1, parts)]
    return [r[0] for r in ranked.where(F.col("place").isin(places)).select(column).collect()]


def quantised(docs: DataFrame, columns: list[str], bits: int) -> list[Column]:
    """Each column's quantile, 0 to 2**bits - 1; strings count by their whole text, and a null as 0."""
    texts = {c for c, kind in docs.dtypes if kind == "string"}
    shares = [i / 2**bits for i in range(1, 2**bits)]
    numbers = [c for c in columns if c not in texts]
    cuts = {c: text_cuts(docs, c, 2**bits) for c in columns if c in texts}
    if numbers:
        found = docs.agg(*(F.percentile_approx(F.col(c).cast("double"), shares).alias(f"c{i}") for i, c in enumerate(numbers))).first()
        cuts |= {c: at or [] for c, at in zip(numbers, found, strict=True)}
    above = lambda c: sum((F.col(c) > cut).cast("int") for cut in sorted(set(cuts[c])))
    return [F.coalesce(above(c), F.lit(0)) if cuts[c] else F.lit(0) for c in columns]


def hilbert_shards(docs: DataFrame, columns: list[str], tie: list[str], shards: int = 24, bits: int = 4) -> DataFrame:
    """`docs` with shard (0 to shards - 1) and slot (gapless from 0 in each shard).

    Row counts of shards differ by at most one. Rows of one grid cell are ordered
    by the columns of `tie`, nulls first. Fewer rows than shards leave the last
    shards empty. Columns named shard or slot are replaced.
    """

    @F.pandas_udf("long")
    def place(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(cells.to_numpy(), bits))

    docs = docs.drop("shard", "slot")
    cells = [c.cast("int").alias(f"d{i}") for i, c in enumerate(quantised(docs, columns, bits))]
    on_curve = docs.withColumn("__curve", place(F.struct(*cells)))
    rows = assign_gap_free_id(on_curve, ["__curve", *tie], id_col="__row", tie_breakers=[])
    total = rows.count()
    small, larger = divmod(total, shards)
    row, edge = F.col("__row") - 1, larger * (small + 1)
    in_larger = row < edge
    shard = F.when(in_larger, F.floor(row / (small + 1))).otherwise(larger + F.floor((row - edge) / max(small, 1)))
    slot = F.when(in_larger, row % (small + 1)).otherwise((row - edge) % max(small, 1))
    return rows.select(*docs.columns, shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard at a new path, rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
