"""Staging runs over the raw landing zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import ntz_literal, parse_date
from strata.operators.journal import RunJournal
from strata.operators.staging import INITIAL_MARK, StagingLoader
from strata.operators.warehouse import Warehouse
from strata.sources.csv_text import strip_value
from strata.sources.tables import ORDER_GRAIN, RawZone

# Control-table names of the five raw sources.
SOURCE_NAMES = ("ORDERS", "INVENTORY", "PRODUCT", "SUPPLIER", "CUSTOMER")
DEFAULT_AS_OF = dt.datetime(2026, 1, 1)


def raw_sources(zone: RawZone) -> dict[str, DataFrame]:
    return {"ORDERS": zone.order_lines, "INVENTORY": zone.inventory, "PRODUCT": zone.products,
            "SUPPLIER": zone.suppliers, "CUSTOMER": zone.customers}


def staging_full_refresh(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Full-refresh the five staging copies and stamp the load-control table; the control table after."""
    zone = RawZone(spark, base)
    loader = StagingLoader(Warehouse(spark))
    loader.init_control(zone.load_control)
    return loader.full_refresh(raw_sources(zone), as_of)


STAGE_COLUMNS = ["sales_order_no", "productid", "supplierid", "order_date", "sales_quantity", "loaded_at"]


def orders_incremental_stage(spark: SparkSession, base: str) -> DataFrame:
    """Stage the order lines landed after the stored ORDERS mark, then advance the mark."""
    zone = RawZone(spark, base)
    loader = StagingLoader(Warehouse(spark))
    loader.init_control(zone.load_control)
    staged = loader.incremental("ORDERS", zone.order_lines, "loaded_at")
    return staged.select(*STAGE_COLUMNS)


def replayed_runs(order_lines: DataFrame) -> DataFrame:
    """What a daily incremental staging run would stage, and where its mark would move.

    One run per calendar day d from the first to the last landing day stages
    rows with ``mark < loaded_at < d + 1 day`` and moves the mark to the
    greatest staged ``loaded_at``.  Starting from 1900-01-01, the mark after
    run d is the greatest ``loaded_at`` before d + 1 day, so run d stages
    exactly the rows landed on day d.  The report is therefore a daily count
    and a running maximum over the calendar of landing days -- one
    aggregation and one window over days, not one Spark job per day.
    ``StagingLoader.incremental`` is the operator that performs such a run.
    """
    daily = order_lines.groupBy(F.col("loaded_at").cast("date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("staged_rows"), F.max("loaded_at").alias("day_max"))
    span = daily.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("run_date"))
    w = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = calendar.join(daily, "run_date", "left")
    return runs.select(
        "run_date",
        F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
        F.coalesce(F.max("day_max").over(w), ntz_literal(INITIAL_MARK)).alias("mark_after"))


def incremental_mark_replay(spark: SparkSession, base: str) -> DataFrame:
    """Replay the daily staging runs and keep each one's mark in the journal of runs; the report of the runs."""
    journal = RunJournal(Warehouse(spark))
    journal.record_all(replayed_runs(RawZone(spark, base).order_lines).select(
        F.lit("ORDERS").alias("source"), F.col("run_date").cast("string").alias("run"), "staged_rows", F.lit(True).alias("committed"),
        F.col("mark_after").alias("mark"), F.lit(None).cast("string").alias("reason")))
    return journal.runs("ORDERS").select(F.col("run").cast("date").alias("run_date"), "staged_rows", F.col("mark").alias("mark_after"))


def load_freshness(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   stale_days: int = 30) -> DataFrame:
    """Freshness of every control-table source as of ``as_of``.

    One row per source name (trimmed, upper-cased, so spellings of one source
    fold together): its latest load mark (NULL when never loaded), whole days
    since then, ``stale`` when never loaded or older than ``stale_days``, and
    whether the latest catalog listing of any database holds the table.
    """
    from strata.operators.drift import latest_listing
    zone = RawZone(spark, base)
    marks = (zone.load_control.groupBy(F.upper(F.trim("table_name")).alias("source"))
             .agg(F.max("last_load_date").alias("last_load_date")))
    listed = latest_listing(zone.schema_snapshots).select(F.col("table_name").alias("source")).distinct() \
        .withColumn("in_catalog", F.lit(True))
    days = F.datediff(ntz_literal(as_of).cast("date"), F.col("last_load_date").cast("date"))
    return marks.join(listed, "source", "left").select(
        "source", "last_load_date", days.alias("days_since_load"),
        (F.col("last_load_date").isNull() | (days > stale_days)).alias("stale"),
        F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))


def held_back_reasons() -> Column:
    """Why a landed order line can't be merged or dated, in ascending order; empty if it can."""
    def unread(c: str) -> Column:
        return F.when((strip_value(F.col(c)) != "") & parse_date(c).isNull(), F.lit(c))

    null_key = F.when(F.greatest(*[F.col(c).isNull() for c in ORDER_GRAIN]), F.lit("null_key"))
    return F.array_compact(F.array(unread("actual_delivery_date"), unread("expected_delivery_date"), null_key,
                                   unread("order_date")))


def gate_orders(wh: Warehouse, order_lines: DataFrame) -> DataFrame:
    """Stage the order lines without a fault; the others go to quarantine, with the reasons."""
    judged = order_lines.withColumn("reasons", held_back_reasons())
    quarantine = wh.name("stg", "order_lines_quarantine")
    wh.replace(wh.name("stg", "order_lines_accepted"), judged.filter(F.size("reasons") == 0).drop("reasons"))
    wh.replace(quarantine, judged.filter(F.size("reasons") > 0))
    return wh.read(quarantine)


def order_quality_gate(spark: SparkSession, base: str) -> DataFrame:
    """The order lines held back from staging, with the reasons."""
    return gate_orders(Warehouse(spark), RawZone(spark, base).order_lines).select(
        *ORDER_GRAIN, "order_date", "expected_delivery_date", "actual_delivery_date", "loaded_at", "reasons")
