"""Stored API responses and CSV uploads as streams.

Each payload (upload) counts once: the stream drops repeated ids with
streaming deduplication (its state holds the ids seen, checkpointed with the
query), and every micro-batch is written as its own partition of the sink
tables, keyed by batch id, so a replayed batch overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.warehouse import Warehouse
from strata.sources import json_payloads as J
from strata.streaming.sinks import write_batch_partition


def _payload_batch(wh: Warehouse, records_table: str, quarantine_table: str, batch: DataFrame,
                   batch_id: int) -> None:
    classified = J.classify(batch).persist()
    try:
        recs = (classified.filter(F.col("skip_reason").isNull())
                .select("payload_id", F.posexplode("records").alias("record_index", "record"))
                .select("payload_id", F.col("record_index").cast("int"), "record"))
        write_batch_partition(wh, records_table, recs, batch_id)
        bad = classified.filter(F.col("skip_reason").isNotNull()).select(
            "payload_id", "endpoint", "fetched_at", "http_status", "skip_reason")
        write_batch_partition(wh, quarantine_table, bad, batch_id)
    finally:
        classified.unpersist()


def extract_payload_stream(stream: DataFrame, wh: Warehouse, records_table: str, quarantine_table: str,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    once = stream.dropDuplicates(["payload_id"])
    return (once.writeStream
            .foreachBatch(lambda b, i: _payload_batch(wh, records_table, quarantine_table, b, i))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def _upload_batch(wh: Warehouse, table: str, batch: DataFrame, batch_id: int) -> None:
    from strata.plans.landing import land_csv_uploads
    report = land_csv_uploads(wh, batch)
    write_batch_partition(wh, table, report, batch_id)


def land_upload_stream(stream: DataFrame, wh: Warehouse, report_table: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Land each arriving CSV upload in its raw table; the report lists what each batch landed."""
    trigger = trigger or {"availableNow": True}
    once = stream.dropDuplicates(["upload_id"])
    return (once.writeStream.foreachBatch(lambda b, i: _upload_batch(wh, report_table, b, i))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())
