"""Physical layouts: date-partitioned tables and Z-order clustered rewrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Write `df` partitioned by `partition_by`, replacing only the partitions it holds.

    Dynamic partition overwrite: partitions absent from `df` are left untouched,
    so a rerun for some dates rewrites exactly those dates.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def _rank_bits(df: DataFrame, col: str, bits: int, out: str, relative_error: float) -> DataFrame:
    """Replace `col`'s values by its approximate quantile bucket in [0, 2**bits).

    Bucket edges come from one approximate-quantile pass; the lookup is a binary
    search in the JVM. Equal-frequency buckets give every column the same weight
    in the interleaved key whatever its range or skew. NULLs go to bucket 0.
    """
    disc = QuantileDiscretizer(
        numBuckets=2**bits, inputCol=f"__{out}_in", outputCol=out,
        relativeError=relative_error, handleInvalid="keep",
    )
    staged = df.withColumn(f"__{out}_in", F.col(col).cast("double"))
    model = disc.fit(staged.where(F.col(f"__{out}_in").isNotNull()))
    n_edges = len(model.getSplits()) - 1
    bucketed = model.transform(staged.fillna({f"__{out}_in": float("nan")}))
    value = F.when(F.isnan(f"__{out}_in"), F.lit(0)).otherwise(F.col(out) + 1)
    # Squeeze the (possibly fewer) buckets into the fixed bit width.
    scaled = F.least(F.floor(value * F.lit((2**bits - 1) / max(n_edges, 1))), F.lit(2**bits - 1))
    return bucketed.withColumn(out, scaled.cast("long")).drop(f"__{out}_in")


def interleave_bits(cols: Sequence[Column | str], bits: int) -> Column:
    """Morton code: bit i of column j lands at position i * len(cols) + j."""
    k = len(cols)
    z = F.lit(0).cast("long")
    for i in range(bits):
        for j, c in enumerate(cols):
            c = F.col(c) if isinstance(c, str) else c
            bit = F.shiftright(c, i).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, i * k + j))
    return z


def zorder(df: DataFrame, cols: Sequence[str], num_files: int, bits: int = 10, relative_error: float = 0.001) -> DataFrame:
    """Cluster rows on the interleaved quantile ranks of `cols`.

    Rows are range-partitioned on the Morton code into num_files ranges and sorted
    inside each, so every written file covers a compact box of the joint space:
    its min/max on each column is narrow, and a filter on either column skips
    most files through Parquet statistics.
    """
    ranked = df
    names = []
    for c in cols:
        name = f"__z_{c}"
        ranked = _rank_bits(ranked, c, bits, name, relative_error)
        names.append(name)
    keyed = ranked.withColumn("__zvalue", interleave_bits(names, bits))
    return (
        keyed.repartitionByRange(num_files, "__zvalue", *cols)
        .sortWithinPartitions("__zvalue", *cols)
        .drop("__zvalue", *names)
    )
