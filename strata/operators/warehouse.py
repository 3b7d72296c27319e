"""Layered tables in the Spark catalog.

The four layers (raw, staging, transform, business) are Spark databases whose
location lies under one root folder: by default a new folder under the shared
``spark.checkpoint.dir``, so every executor reads and writes the same storage.

Tables are plain Parquet tables.  Replacing a table whose new contents were
computed from the table itself writes the new contents once, as a new version
folder under the warehouse root, and then points the table at it
(``ALTER TABLE ... SET LOCATION``).  The old files are never overwritten
while they are read, readers see the old version until the pointer moves, and
a write retried after a lost executor only touches the new folder.  Older
versions stay in storage (as snapshots of a table format would); retention is
left to the operator.

A warehouse named by root and prefix, as arguments or session settings, keeps
its tables from run to run; Spark finds them again through its catalog, which
has to be a persistent one (Hive) if runs are separate processes.  Without a
name every run takes a new warehouse.  A row-level table format (Delta, Iceberg) would do the
same with ``MERGE INTO``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.session import checkpoint_root, run_folder

LAYERS = ("raw", "stg", "wi", "br")

# Session settings that name the warehouse of every job, so that later runs find its tables.
ROOT_SETTING = "spark.strata.warehouse.root"
PREFIX_SETTING = "spark.strata.warehouse.prefix"


class Warehouse:
    """The four layer databases of one warehouse root, and table writes that are safe to repeat."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str | None = None):
        self.spark = spark
        root = root or spark.conf.get(ROOT_SETTING, None)
        self.root = (root or run_folder(spark, "warehouse")).rstrip("/")
        self.prefix = prefix or spark.conf.get(PREFIX_SETTING, None) or f"strata_{uuid.uuid4().hex[:8]}"
        for layer in LAYERS:
            db = self.database(layer)
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{self.root}/{db}'")

    def database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer}")
        return f"{self.prefix}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table.lower()}"

    def exists(self, full_name: str) -> bool:
        return self.spark.catalog.tableExists(full_name)

    def read(self, full_name: str) -> DataFrame:
        return self.spark.table(full_name)

    def create_like(self, full_name: str, schema: StructType) -> bool:
        """Create an empty table with ``schema`` when absent; True when created."""
        if self.exists(full_name):
            return False
        self.spark.createDataFrame([], schema).write.format("parquet").saveAsTable(full_name)
        return True

    def create(self, full_name: str, df: DataFrame) -> None:
        df.write.format("parquet").saveAsTable(full_name)

    def replace(self, full_name: str, df: DataFrame) -> None:
        """Make ``df`` the contents of ``full_name``; ``df`` may read ``full_name`` itself."""
        if not self.exists(full_name):
            self.create(full_name, df)
            return
        target_cols = self.read(full_name).columns
        version = f"{self.root}/versions/{full_name}/{uuid.uuid4().hex}"
        df.select(*target_cols).write.parquet(version)
        self.spark.sql(f"ALTER TABLE {full_name} SET LOCATION '{version}'")
        self.spark.catalog.refreshTable(full_name)

    def create_partitioned(self, full_name: str, df: DataFrame, partition_cols) -> None:
        df.write.format("parquet").partitionBy(*partition_cols).saveAsTable(full_name)

    def replace_partitions(self, full_name: str, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``; the others stay untouched.

        ``df`` may read the partitions it replaces: it is checkpointed first
        (reliable storage), which cuts its lineage back to the table before the
        partitions are overwritten.
        """
        target_cols = self.read(full_name).columns
        checkpoint_root(self.spark)  # the checkpoint below needs the shared folder
        materialised = df.select(*target_cols).checkpoint(eager=True)
        (materialised.write.option("partitionOverwriteMode", "dynamic")
         .insertInto(full_name, overwrite=True))
