"""Difference of two versions of a table, repeated rows included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.relational import fingerprint


def version_diff(old: DataFrame, new: DataFrame, by: Column, name: str, ignore: Sequence[str] = ()) -> DataFrame:
    """added_rows, removed_rows and unchanged_rows for each value of `by` found in either version.

    Both versions have the same columns, in any order. Rows are equal when all
    columns but those in `ignore` are, NULL equal to NULL. Of a row found a times in
    the old version and b times in the new one, min(a, b) are unchanged. Equal rows
    are counted before the shuffle, so one repeated very often is no hot key. Only
    `by` and a fingerprint of each row are shuffled, as whole rows take several times that.
    """
    if set(old.columns) != set(new.columns):
        raise ValueError(f"columns differ: {sorted(set(old.columns) ^ set(new.columns))}")
    columns = [c for c in old.columns if c not in set(ignore)]
    one = F.lit(1).cast("long")
    tagged = old.select(*columns, one.alias("__old"), (one - 1).alias("__new")).unionByName(new.select(*columns, (one - 1).alias("__old"), one.alias("__new")))
    rows = tagged.select(by.alias(name), *fingerprint(columns), "__old", "__new")
    rows = rows.groupBy(name, "__hash64", "__hash32").agg(F.sum("__old").alias("__old"), F.sum("__new").alias("__new"))
    kept = F.least("__old", "__new")
    return rows.groupBy(name).agg(
        F.sum(F.col("__new") - kept).alias("added_rows"), F.sum(F.col("__old") - kept).alias("removed_rows"), F.sum(kept).alias("unchanged_rows")
    )
