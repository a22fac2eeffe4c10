"""Gap-free row numbers in a global order without a single-partition window.

row_number() over an unpartitioned window sends every row to one task. Instead:

1. range-partition the rows on the ordering (Spark samples the keys, so the
   ranges are balanced even when one key value is hot) and sort each range;
2. tag each row with its partition id and its position inside the partition,
   and write the tagged rows once as a Parquet table in the shared folder, so
   both passes below see the very same rows (and a lost executor cannot
   reshuffle them);
3. count the rows of each partition, reading only the partition-id column:
   a table with one row per partition, a size fixed by the partition count,
   turned into running offsets;
4. id = offset of the partition + position in the partition + 1.

Rows equal on every ordering column are spread by a random salt, so a large
group of identical rows still splits across tasks; identical rows are
interchangeable, so their relative order does not matter.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.sources.tables import shared_root

_PID, _POS, _N, _OFF, _SALT = "__pid", "__pos", "__n", "__offset", "__salt"


def _asc(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first()


def assign_gap_free_id(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str = "row_id",
    tie_breakers: Sequence[str] | None = None,
    partitions: int | None = None,
    seed: int = 17,
    staging_path: str | None = None,
    distinct: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `id_col` = 1..N following `order_by` (ascending, NULLs first).

    `tie_breakers` (default: every other column) make the order total up to
    identical rows. The id is a bigint. The tagged rows are staged at
    `staging_path` (default: a new folder under spark.checkpoint.dir).

    With `distinct`, equal rows of `df` are numbered once. Ranges then follow `order_by`
    alone, so equal rows meet in one task and need no shuffle of their own. Only the
    columns in `keep` (default: all) are stored and returned; all of them tell rows apart.
    """
    keep = list(keep or df.columns)
    named = {c for c in order_by if isinstance(c, str)}
    if tie_breakers is None:
        tie_breakers = [c for c in keep if c not in named]
    order = [_asc(c) for c in order_by]
    keys = order + [_asc(c) for c in tie_breakers]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spark = df.sparkSession
    staging = staging_path or f"{shared_root(spark)}/tripmart-staging/numbering-{uuid.uuid4().hex}"
    if distinct:
        ranges = df.repartitionByRange(n, *order).distinct()
    else:
        keys.append(F.col(_SALT).asc())
        ranges = df.withColumn(_SALT, F.rand(seed)).repartitionByRange(n, *keys)
    (
        ranges.select(*keep, *([] if distinct else [_SALT]))
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .drop(_SALT)
        .write.mode("errorifexists")
        .parquet(staging)
    )
    ranged = spark.read.parquet(staging)
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_N))
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum(_N).over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFF),
    )
    numbered = ranged.join(F.broadcast(offsets), _PID).withColumn(
        id_col, (F.col(_OFF) + local + 1).cast("bigint")
    )
    return numbered.select(id_col, *keep)
