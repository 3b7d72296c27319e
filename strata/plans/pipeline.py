"""The layered run: staging, then transform, then business.

Each layer reads what the previous layer wrote: the transform builds the
order fact from the staging tables, the business layer summarises the fact
table.  Layers run in order; the first failure stops the run and the layers
after it are reported as skipped.  The report is one row per layer.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.mergetable import MergeTable, write_or_merge
from strata.operators.staging import StagingLoader
from strata.operators.warehouse import Warehouse
from strata.plans import business as B
from strata.plans import facts as FX
from strata.plans.staging import DEFAULT_AS_OF, raw_sources
from strata.sources.tables import RawZone

REPORT_SCHEMA = "layer string, step int, status string, rows_written bigint, seconds double, error string"


class StagedZone(RawZone):
    """The five sources as the staging layer holds them."""

    def __init__(self, loader: StagingLoader):
        super().__init__(loader.wh.spark, "")
        self.loader = loader

    def _stg(self, source: str) -> DataFrame:
        return self.loader.wh.read(self.loader.staging_name(source))

    @property
    def order_lines(self):
        return self._stg("ORDERS")

    @property
    def inventory(self):
        return self._stg("INVENTORY")

    @property
    def products(self):
        return self._stg("PRODUCT")

    @property
    def suppliers(self):
        return self._stg("SUPPLIER")

    @property
    def customers(self):
        return self._stg("CUSTOMER")


def run_layers(spark: SparkSession, base: str, wh: Warehouse | None = None,
               as_of: dt.datetime = DEFAULT_AS_OF) -> list[tuple]:
    wh = wh or Warehouse(spark)
    zone = RawZone(spark, base)
    loader = StagingLoader(wh)
    fact_table = wh.name("wi", "trf_order_inventory_fact")
    summary_table = wh.name("br", "br_supplier_product_summary")

    def staging() -> int:
        loader.init_control(zone.load_control)
        loader.full_refresh(raw_sources(zone), as_of)
        return sum(wh.read(loader.staging_name(s)).count() for s in raw_sources(zone))

    def transform() -> int:
        return FX.build_fact(wh, "trf_order_inventory_fact", StagedZone(loader), FX.order_inventory_fact_frame).count()

    def business() -> int:
        fact = wh.read(fact_table)
        placement = MergeTable(wh, summary_table, B.MODE_SUMMARY_KEYS, null_safe=True).placement(fact)
        return write_or_merge(wh, summary_table, B.mode_summary(placement.deal(fact)), B.MODE_SUMMARY_KEYS,
                              null_safe=True, types=B.MODE_SUMMARY_TYPES, placement=placement).count()

    report, failed = [], False
    for step, (name, fn) in enumerate([("staging", staging), ("transform", transform),
                                       ("business", business)], start=1):
        if failed:
            report.append((name, step, "SKIPPED", None, None, None))
            continue
        t0 = time.monotonic()
        try:
            rows = fn()
            report.append((name, step, "SUCCESS", int(rows), round(time.monotonic() - t0, 3), None))
        except Exception as exc:  # the report carries the failure; later layers are skipped
            failed = True
            report.append((name, step, "FAILED", None, round(time.monotonic() - t0, 3), str(exc)))
    return report


def layer_run_report(spark: SparkSession, base: str) -> DataFrame:
    """Run the three layers over the landing zone; one report row per layer."""
    return spark.createDataFrame(run_layers(spark, base), REPORT_SCHEMA).withColumn(
        "rows_written", F.col("rows_written").cast("bigint"))
