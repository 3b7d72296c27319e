"""Incremental refresh: new order lines into the order fact, then the supplier-product summary."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import ntz_literal
from strata.operators.merge import align_to, report_unshared
from strata.operators.mergetable import MergeTable, write_or_merge
from strata.operators.staging import StagingLoader
from strata.operators.warehouse import Warehouse
from strata.plans import business as B
from strata.plans import ordersums as S
from strata.plans import transform as T
from strata.session import run_folder
from strata.sources.tables import ORDER_GRAIN, ORDER_LINES, SCHEMAS, RawZone

SOURCE = "ORDERS"


def refresh_layers(wh: Warehouse, zone: RawZone, order_lines: DataFrame | None = None) -> DataFrame:
    """Stage the order lines landed after the mark and bring fact and summary up to date; the summary.

    The fact keeps the current version of every line seen so far, whatever order versions land
    in.  Only the groups of new or replaced lines are summed again, and a write leaves the files of
    other rows as they were.  ``order_lines`` may lack columns or have others: both are listed in the
    table of unshared columns, and missing values are NULL.

    The mark moves last, so a run that fails is repeated whole by the next one.  If nothing
    has landed, mark, fact and summary stay as they are.
    """
    loader = StagingLoader(wh)
    fact = MergeTable(wh, wh.name("wi", "order_current"), ORDER_GRAIN, S.PAIR, null_safe=True)
    sums = MergeTable(wh, wh.name("br", "supplier_product_sums"), S.PAIR, null_safe=True)
    summary = wh.name("br", "supplier_product_averages")
    lines = zone.order_lines if order_lines is None else order_lines
    staged, mark = loader.stage_new(SOURCE, lines, "loaded_at")
    if mark is None and wh.exists(summary):
        return wh.read(summary)
    if fact.exists():
        report_unshared(wh, fact.name, staged)
    versions = T.parse_order_dates(align_to(order_line_columns(wh.spark), staged))
    fact.publish(fact.prepare_latest(versions, T.VERSION_ORDER))
    changed = S.line_sums(fact.matching(staged, S.PAIR)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sums.publish(sums.prepare_latest(changed))
    finally:
        changed.unpersist()
    groups = S.with_group_metrics(sums.read(), T.inventory_latest(zone.inventory),
                                  T.product_latest_by_eol(zone.products), T.supplier_dedup(zone.suppliers))
    write_or_merge(wh, summary, B.pair_averages(groups), S.PAIR, null_safe=True)
    loader.advance(SOURCE, mark)
    return wh.read(summary)


def order_line_columns(spark: SparkSession) -> DataFrame:
    """An empty table with the columns of the fact, dates still as text."""
    return spark.createDataFrame([], SCHEMAS[ORDER_LINES]).select(*T.CURRENT_VERSION_COLUMNS)


def incremental_layer_refresh(spark: SparkSession, base: str, cut: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Refresh with the lines landed before ``cut``, then twice with all, each time in a new session."""
    root, prefix = run_folder(spark, "refresh"), f"refresh_{uuid.uuid4().hex[:8]}"
    for until in (cut, None, None):
        session = spark.newSession()
        zone = RawZone(session, base)
        lines = zone.order_lines if until is None else zone.order_lines.filter(F.col("loaded_at") < ntz_literal(until))
        summary = refresh_layers(Warehouse(session, root, prefix), zone, lines)
    return summary
