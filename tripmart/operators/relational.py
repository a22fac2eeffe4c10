"""Relational helpers: size-checked joins, row counts, distinct instants, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest plan-estimated size, in bytes, that a join side may have to be broadcast.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a DataFrame's optimized plan.

    For file scans and the operators above them this is an upper bound derived
    from file sizes, so it can be checked without running a job.
    """
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def fits_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    return estimated_bytes(df) <= max_bytes


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "left",
    max_bytes: int | None = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join, broadcasting `small` only when its estimated size is under max_bytes.

    Above the bound the join is left to the planner (sort-merge, with AQE free to
    convert or split skewed partitions at run time). Pass max_bytes=None for a
    side whose few rows are given in code, which Catalyst takes for a huge one.
    """
    side = F.broadcast(small) if max_bytes is None or fits_broadcast(small, max_bytes) else small
    return big.join(side, on, how)


def semi_join_small(
    big: DataFrame, small: DataFrame, on: str | Sequence[str], max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Keep rows of `big` with a match in `small` (EXISTS), broadcast when small."""
    return join_small(big, small, on, "left_semi", max_bytes)


def union_instants(df: DataFrame, cols: Sequence[str], name: str = "datetime") -> DataFrame:
    """Distinct non-NULL values that appear in any of `cols`, as one column.

    One scan: each row emits its values through explode, NULLs are dropped and the
    distinct runs as a partial + final hash aggregate.
    """
    from tripmart.operators.columns import filter_not_null

    values = df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(name))
    return filter_not_null(values, [name]).distinct()


def latest_n(df: DataFrame, col: str, n: int = 10) -> DataFrame:
    """The n rows with the largest `col`, newest first (a top-k, not a full sort)."""
    return df.orderBy(F.col(col).desc()).limit(n)


def preview_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Any n rows; only the count is determined."""
    return df.limit(n)


def sort_by_count(df: DataFrame, key: str, count_col: str = "trip_count") -> DataFrame:
    """Groups ordered by count descending, ties by key ascending with NULL first."""
    return df.orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_first())


def fingerprint(columns: Sequence[str]) -> list[Column]:
    """Two hashes, 96 bits together, that stand for a row where its values are only compared.

    Rows have the same hashes when all `columns` are equal, NULL equal to NULL. Hashes
    pass over NULLs, so every value goes with a mark that says whether it is one.
    """
    parts = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return [F.xxhash64(*parts).alias("__hash64"), F.hash(*parts).alias("__hash32")]


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-row count of key values that occur on more than one row (NULL is a value)."""
    return (
        df.groupBy(*keys)
        .count()
        .agg(F.count_if(F.col("count") > 1).alias("duplicated_keys"))
    )
