"""Replay-safe micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.warehouse import Warehouse


def write_batch_partition(wh: Warehouse, table: str, batch: DataFrame, batch_id: int) -> None:
    """Append a micro-batch as partition ``batch_id`` of ``table``.

    The partition is overwritten dynamically, so a batch replayed after a
    failure replaces its own earlier output instead of adding to it.
    """
    out = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if not wh.exists(table):
        out.write.format("parquet").partitionBy("batch_id").saveAsTable(table)
        return
    cols = wh.read(table).columns
    (out.select(*cols).write.option("partitionOverwriteMode", "dynamic")
     .insertInto(table, overwrite=True))
