"""Staging loads and the load-control table.

The control table holds one high-water mark per source, ``(table_name,
last_load_date)``.  A full refresh copies all source rows into the staging
table and stamps the source's control rows with the run time; an incremental
load stages only rows landed after the stored mark and then advances it.

Order of writes makes a failed run safe to repeat: the staging table is
written first and the mark is advanced last, so a run that stops half way
leaves the mark where it was and the next run stages the same rows again.
The run time is an argument (``as_of``), never read from the clock inside an
operator, so reruns are reproducible.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from strata.functions.dates import ntz_literal
from strata.operators.warehouse import Warehouse
from strata.sources.names import SourceTable, existing_sources

INITIAL_MARK = dt.datetime(1900, 1, 1)
CONTROL_SCHEMA = StructType([StructField("table_name", StringType()),
                             StructField("last_load_date", TimestampNTZType())])


def normalized(part: str) -> str:
    """A part of a table name in letters, digits and underscores."""
    return re.sub(r"\W", "_", part).lower()


def _ts(value) -> F.Column:
    return ntz_literal(value)


def seed_control(control: DataFrame, sources: Sequence[str], initial=INITIAL_MARK) -> DataFrame:
    """Add a row ``(name, initial)`` for every source without a row of exactly that name."""
    spark = control.sparkSession
    names = spark.createDataFrame([(s,) for s in sources], "table_name string")
    missing = names.join(control.select("table_name"), "table_name", "left_anti")
    return control.unionByName(missing.withColumn("last_load_date", _ts(initial)))


def stamp_control(control: DataFrame, sources: Sequence[str], as_of) -> DataFrame:
    """Set ``last_load_date = as_of`` on every row whose name equals a source exactly."""
    return control.withColumn(
        "last_load_date",
        F.when(F.col("table_name").isin(list(sources)), _ts(as_of)).otherwise(F.col("last_load_date")))


def read_mark(control: DataFrame, source: str, initial=INITIAL_MARK):
    """Greatest mark stored for ``source`` (exact name), else ``initial``; one scalar."""
    row = (control.filter(F.col("table_name") == source)
           .agg(F.max("last_load_date").alias("m")).collect()[0])
    return row["m"] if row["m"] is not None else initial


def advance_control(control: DataFrame, source: str, new_mark) -> DataFrame:
    """Move the source's rows to ``new_mark``; add a row when the source has none."""
    seeded = seed_control(control, [source], new_mark)
    return stamp_control(seeded, [source], new_mark)


def stage_whole(warehouse: Warehouse, source: SourceTable) -> DataFrame:
    """Copy a source table into the staging schema of its own database, columns as they are; the copy."""
    spark, copy = warehouse.spark, source.staging
    namespace = copy.namespace(spark)
    if "." in namespace:  # a catalog of its own says where its tables lie
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{warehouse.root}/{namespace.strip('`')}'")
    source.read(spark).write.mode("overwrite").saveAsTable(copy.identifier(spark))
    return copy.read(spark)


class StagingLoader:
    """Full-refresh and incremental staging into a warehouse, with its control table."""

    def __init__(self, warehouse: Warehouse, control_table: str = "dataload"):
        self.wh = warehouse
        self.control_name = warehouse.name("stg", control_table)

    def init_control(self, initial: DataFrame | None = None) -> None:
        """Create the control table when absent, from ``initial`` rows or empty."""
        if self.wh.exists(self.control_name):
            return
        if initial is None:
            self.wh.create_like(self.control_name, CONTROL_SCHEMA)
        else:
            self.wh.create(self.control_name, initial.select(
                F.col("table_name").cast("string"), F.col("last_load_date").cast("timestamp_ntz")))

    def control(self) -> DataFrame:
        return self.wh.read(self.control_name)

    def staging_name(self, source: str) -> str:
        """The staging table of a source; one named database.schema.table has its own, apart from namesakes."""
        if "." not in source:
            return self.wh.name("stg", f"stg_{source}")
        named = SourceTable.parse(source)
        return self.wh.name("stg", "_".join(normalized(p) for p in ("stg", named.database, named.schema, named.table)))

    def full_refresh(self, sources: dict[str, DataFrame], as_of) -> DataFrame:
        """Copy every source whole into its staging table, then stamp the control rows."""
        self.init_control()
        self.wh.replace(self.control_name, seed_control(self.control(), list(sources)))
        for name, df in sources.items():
            stg = self.staging_name(name)
            self.wh.create_like(stg, df.schema)  # CREATE TABLE IF NOT EXISTS ... LIKE source
            df.write.insertInto(stg, overwrite=True)
        self.wh.replace(self.control_name, stamp_control(self.control(), list(sources), as_of))
        return self.control()

    def stage_new(self, source: str, df: DataFrame | None, ts_col: str, upper=None) -> tuple[DataFrame, object]:
        """Stage rows with ``mark < ts_col`` (and ``ts_col < upper`` when given).

        ``source`` may be the name of a table, database.schema.table, which is then read if ``df`` is None.

        Returns the staged rows as written and the mark to ``advance`` to once
        they are processed; it is None when nothing was staged.
        """
        if df is None:
            df = existing_sources(self.wh.spark, [source])[0].read(self.wh.spark)
        self.init_control()
        cond = F.col(ts_col) > _ts(read_mark(self.control(), source))
        if upper is not None:
            cond = cond & (F.col(ts_col) < _ts(upper))
        stg = self.staging_name(source)
        if self.wh.exists(stg) and self.wh.read(stg).dtypes != df.dtypes:  # the source has changed its columns
            df.filter(cond).write.mode("overwrite").saveAsTable(stg)
        else:
            self.wh.create_like(stg, df.schema)
            df.filter(cond).write.insertInto(stg, overwrite=True)
        staged = self.wh.read(stg)
        return staged, staged.agg(F.max(ts_col).alias("m")).collect()[0]["m"]

    def advance(self, source: str, new_mark) -> None:
        """Move the source's mark; None leaves it."""
        if new_mark is not None:
            self.wh.replace(self.control_name, advance_control(self.control(), source, new_mark))

    def incremental(self, source: str, df: DataFrame | None, ts_col: str, upper=None) -> DataFrame:
        """Stage the rows landed after the mark, then advance it; the staged rows."""
        staged, new_mark = self.stage_new(source, df, ts_col, upper)
        self.advance(source, new_mark)
        return staged
