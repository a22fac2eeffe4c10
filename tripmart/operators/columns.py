"""Column-level operators: renames, casts, audit columns and set flags."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select output columns in mapping order: name -> source column name or expression."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name) for name, src in mapping.items()])


def reorder_columns(df: DataFrame, first: Iterable[str]) -> DataFrame:
    """Move `first` to the front, keeping the other columns in their order."""
    first = list(first)
    return df.select(*first, *[c for c in df.columns if c not in first])


def filter_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def audit_columns(df: DataFrame, run_date: dt.date, active: bool | None = True) -> DataFrame:
    """Add created_date = run_date and, unless active is None, is_active."""
    out = df.withColumn("created_date", F.lit(run_date))
    return out if active is None else out.withColumn("is_active", F.lit(active))


def flag_in_set(col: str | Column, values: Iterable) -> Column:
    """True when the value is one of `values`; never NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(list(values)), F.lit(False))
