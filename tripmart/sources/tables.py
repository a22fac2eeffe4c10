"""Layered table storage: bronze and silver tables under one root.

Every write goes to a fresh version folder of the table and then re-points the
catalog entry at it. Readers of the previous version are never disturbed, a job
may rewrite a table it is reading. A replaced version stops being the current one
and stays until remove_replaced() is called.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("tripmart")

CHECKPOINT_CONF = "spark.checkpoint.dir"
SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables."""
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(
        CHECKPOINT_CONF, None
    )
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


@contextmanager
def small_splits(spark: SparkSession, size: int) -> Iterator[None]:
    """Let the actions inside read files in parts of `size` bytes at most, as far as row groups allow."""
    usual = spark.conf.get(SPLIT_BYTES)
    spark.conf.set(SPLIT_BYTES, size)
    try:
        yield
    finally:
        spark.conf.set(SPLIT_BYTES, usual)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths that match a glob pattern, on any file system Spark can reach."""
    fs, path = _jvm_fs(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(path) or []]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, or leave the one that is there."""
    fs, target = _jvm_fs(spark, path)
    fs.create(target, True).close()


def new_version() -> str:
    """Name of a new folder; names sort by the time they were made."""
    return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


@dataclass
class Lakehouse:
    """Tables of the bronze and silver layers under one root folder.

    `layers` maps a layer's role ('bronze', 'silver') to its catalog database
    name, which is also the layer's configured name.
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    layers: dict[str, str] = field(default_factory=lambda: {"bronze": "bronze", "silver": "silver"})
    metrics: dict[str, dict] = field(default_factory=dict)
    written: dict[str, list[str]] = field(default_factory=dict)

    def database(self, layer: str) -> str:
        return self.layers.get(layer, layer)

    def qualified(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def table_root(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    # -- writing -------------------------------------------------------------

    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: list[str] | None = None,
        register: bool = True,
        options: dict[str, object] | None = None,
    ) -> DataFrame:
        """Replace a table's rows and schema; return the stored table.

        Rows written are counted during the write with an Observation, so no
        second pass over the data is needed. `options` go to the writer.
        """
        location = f"{self.table_root(layer, table)}/{new_version()}"
        obs = Observation(f"{layer}.{table}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows_written"))
        writer = observed.write.mode("errorifexists").format(self.fmt).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(location)
        self.written.setdefault(self.table_root(layer, table), []).append(location)
        self.metrics[f"{layer}.{table}"] = dict(obs.get)
        log.info("wrote %s.%s: %s", layer, table, obs.get)
        if register:
            self.register(layer, table, location)
        return self.read(layer, table, location)

    def remove_replaced(self) -> list[str]:
        """Delete the versions that this object wrote and has replaced since; return their folders.

        Call it when nothing reads them any more. Versions of other runs stay.
        """
        replaced = [v for versions in self.written.values() for v in versions[:-1]]
        for location in replaced:
            fs, path = _jvm_fs(self.spark, location)
            fs.delete(path, True)
        self.written = {root: versions[-1:] for root, versions in self.written.items()}
        return replaced

    def register(self, layer: str, table: str, location: str | None = None) -> None:
        """Expose stored files under the layer's qualified name, replacing any earlier entry."""
        location = location or self.current_location(layer, table)
        db = self.database(layer)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root.rstrip('/')}/{layer}'"
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(layer, table)}")
        self.spark.sql(
            f"CREATE TABLE {self.qualified(layer, table)} USING {self.fmt} LOCATION '{location}'"
        )
        if self.spark.read.format(self.fmt).load(location).columns and self._is_partitioned(location):
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(layer, table)}")

    def _is_partitioned(self, location: str) -> bool:
        fs, path = _jvm_fs(self.spark, location)
        return any(s.isDirectory() and "=" in s.getPath().getName() for s in fs.listStatus(path))

    # -- reading -------------------------------------------------------------

    def current_location(self, layer: str, table: str) -> str:
        """Location of the latest complete version of a table."""
        fs, path = _jvm_fs(self.spark, self.table_root(layer, table))
        if not fs.exists(path):
            raise FileNotFoundError(f"no table {layer}.{table} under {self.root}")
        versions = sorted(
            s.getPath().getName()
            for s in fs.listStatus(path)
            if s.isDirectory() and s.getPath().getName().startswith("v")
        )
        for name in reversed(versions):
            loc = f"{self.table_root(layer, table)}/{name}"
            if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(loc + "/_SUCCESS")):
                return loc
        raise FileNotFoundError(f"no complete version of {layer}.{table}")

    def has(self, layer: str, table: str) -> bool:
        """Whether a complete version of the table is stored."""
        return bool(list_paths(self.spark, f"{self.table_root(layer, table)}/v*/_SUCCESS"))

    def read(self, layer: str, table: str, location: str | None = None) -> DataFrame:
        return self.spark.read.format(self.fmt).load(location or self.current_location(layer, table))

    def table(self, layer: str, table: str) -> DataFrame:
        """Read a registered table through its qualified name."""
        return self.spark.table(self.qualified(layer, table))

    def list_tables(self, layer: str) -> DataFrame:
        """(layer, table_name) for every table of a layer; temporary views are left out."""
        db = self.database(layer)
        return (
            self.spark.sql(f"SHOW TABLES IN `{db}`")
            .filter(~F.col("isTemporary"))
            .select(F.lit(db).alias("layer"), F.lower(F.col("tableName")).alias("table_name"))
        )


def workspace(spark: SparkSession, name: str | None = None) -> Lakehouse:
    """A fresh lakehouse inside the session's shared folder.

    Its layer databases carry a run tag, so runs sharing one session never see
    each other's tables.
    """
    tag = name or uuid.uuid4().hex[:10]
    root = f"{shared_root(spark)}/tripmart/{tag}"
    return Lakehouse(spark, root, layers={layer: f"{layer}_{tag}" for layer in ("bronze", "silver", "gold")})


def describe_schema(df: DataFrame) -> DataFrame:
    """The schema as rows: position (1-based), column_name, data_type, nullable."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields)
    ]
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
            T.StructField("nullable", T.BooleanType(), False),
        ]
    )
    return df.sparkSession.createDataFrame(rows, schema)
