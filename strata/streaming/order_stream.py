"""Order lines as a stream: the current-version fact and daily landed volume.

``keep_current_versions`` upserts every micro-batch into the fact.  The
upsert keeps, per grain, the better row under the version rule (latest order
date, then latest landing time, then larger final price, NULLs last, then the
remaining columns), not simply the newer batch.  The result is therefore the
same for any split of the stream into micro-batches, for any arrival order
(versions landing months late included), and for a micro-batch replayed after
a restart.  A grain that the batch doesn't hold keeps its row.

``daily_volume`` is a stateful streaming aggregation without a watermark:
late rows of any age update their day's totals, and the totals of the days
touched by a micro-batch replace the stored ones (update mode), so replaying
a batch rewrites the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.dates import parse_date
from strata.operators.dedup import latest_by_key
from strata.operators.merge import merge_upsert
from strata.operators.warehouse import Warehouse
from strata.plans.transform import CURRENT_VERSION_COLUMNS, current_versions
from strata.session import one_state_partition_per_core

VERSION_ORDER = ["order_date", "loaded_at", "final_price"]
from strata.sources.tables import ORDER_GRAIN

FACT_COLUMNS = [*ORDER_GRAIN, "order_date", "sales_quantity", "final_price", "loaded_at"]


def _best(df: DataFrame) -> DataFrame:
    """Current version per grain, with the same rule and tie order as the batch view."""
    return current_versions(df, CURRENT_VERSION_COLUMNS)


BUCKET = "_grain_bucket"


def grain_bucket(buckets: int) -> F.Column:
    """A stable bucket of the grain (NULL parts included) that partitions the fact."""
    return F.pmod(F.xxhash64(*ORDER_GRAIN), F.lit(buckets)).cast("int")


def upsert_current(wh: Warehouse, table: str, batch: DataFrame, buckets: int = 64) -> None:
    """Merge one batch of landed order lines into the current-version fact.

    The fact is partitioned by a hash bucket of the grain.  Only the buckets
    the batch touches are read (the semi-join on the bucket prunes partitions)
    and rewritten (dynamic partition overwrite); the rest of the fact is not
    touched.  Within them, each grain keeps the better of its stored row and
    the batch's rows under the version rule.
    """
    bucket = grain_bucket(buckets)
    incoming = _best(batch.select(*CURRENT_VERSION_COLUMNS)).withColumn(BUCKET, bucket)
    if not wh.exists(table):
        wh.create_partitioned(table, incoming.repartition(BUCKET), [BUCKET])
        return
    touched_buckets = batch.select(bucket.alias(BUCKET)).distinct()
    contenders = wh.read(table).join(touched_buckets, BUCKET, "left_semi").unionByName(incoming)
    # dealt by bucket once, for the ranking and for the files
    winners = latest_by_key(contenders.repartition(BUCKET), [BUCKET, *ORDER_GRAIN],
                            [F.col(c).desc_nulls_last() for c in VERSION_ORDER], VERSION_ORDER)
    wh.replace_partitions(table, winners)


def keep_current_versions(stream: DataFrame, wh: Warehouse, table: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return (stream.writeStream.foreachBatch(lambda b, _id: upsert_current(wh, table, b))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def daily_volume_updates(stream: DataFrame) -> DataFrame:
    """Running totals per parsed order day: landed rows and quantity (NULL as 0)."""
    day = parse_date("order_date")
    return (stream.filter(day.isNotNull())
            .groupBy(day.alias("order_date"))
            .agg(F.count(F.lit(1)).alias("landed_rows"),
                 F.sum(F.coalesce(F.col("sales_quantity"), F.lit(0))).cast("bigint").alias("quantity")))


def upsert_day_totals(wh: Warehouse, table: str, updates: DataFrame) -> None:
    if not wh.exists(table):
        wh.create(table, updates)
        return
    wh.replace(table, merge_upsert(wh.read(table), updates, ["order_date"]))


def daily_volume(stream: DataFrame, wh: Warehouse, table: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    with one_state_partition_per_core(stream.sparkSession):  # a key is a day
        return (daily_volume_updates(stream).writeStream.outputMode("update")
                .foreachBatch(lambda b, _id: upsert_day_totals(wh, table, b))
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())
