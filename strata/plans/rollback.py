"""Loads that go through staging, fact and summary whole or not at all.

A run writes each layer as a version that readers don't see yet.  Once all are written it publishes them
and records the run, which moves the mark.  If anything fails before, the versions are discarded with their
files, and the journal keeps the reason.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import ntz_literal, parse_date
from strata.operators.journal import RunJournal
from strata.operators.mergetable import MergeTable
from strata.operators.staging import INITIAL_MARK
from strata.operators.warehouse import Warehouse
from strata.plans.transform import VERSION_ORDER
from strata.sources.tables import ORDER_GRAIN, RawZone

SOURCE = "ORDERS"
PAIR = ["supplierid", "productid"]
LINE_COLUMNS = [*ORDER_GRAIN, "order_date", "sales_quantity", "final_price", "loaded_at"]


class LayeredLoad:
    """Order lines in three layers: the rows of the last run, the current lines, and their quantity per pair."""

    def __init__(self, warehouse: Warehouse):
        self.staging = MergeTable(warehouse, warehouse.name("stg", "load_orders"), [], ["loaded_at"])
        self.fact = MergeTable(warehouse, warehouse.name("wi", "load_order_lines"), ORDER_GRAIN, PAIR, null_safe=True)
        self.summary = MergeTable(warehouse, warehouse.name("br", "load_quantities"), PAIR, null_safe=True)
        self.journal = RunJournal(warehouse)

    def run(self, order_lines: DataFrame, until: dt.datetime, name: str, before_summary: Callable[[], None] = lambda: None) -> None:
        """Load the rows landed after the mark and before ``until``.

        ``before_summary`` is called once the fact is written.  What it raises fails the run, as any
        other error does: then no layer changes, the journal gets the reason, and the next run takes
        the rows again.
        """
        new = order_lines.select(*LINE_COLUMNS).filter(
            (F.col("loaded_at") > ntz_literal(self.journal.mark(SOURCE, INITIAL_MARK))) & (F.col("loaded_at") < ntz_literal(until)))
        prepared: list[tuple[MergeTable, int]] = []

        def keep(table: MergeTable, version: int) -> int:
            prepared.append((table, version))
            return version

        n = 0
        try:
            staged = self.staging.read(keep(self.staging, self.staging.prepare_write(new)))
            n, mark = staged.agg(F.count(F.lit(1)), F.max("loaded_at")).first()
            lines = staged.withColumn("order_date", parse_date("order_date"))
            fact = keep(self.fact, self.fact.prepare_latest(lines, [*VERSION_ORDER, "sales_quantity"]))
            before_summary()
            sums = self.fact.matching(staged, PAIR, fact).groupBy(*PAIR).agg(F.sum("sales_quantity").alias("sales_quantity")).persist()
            try:
                keep(self.summary, self.summary.prepare_latest(sums))
            finally:
                sums.unpersist()
            for table, version in prepared:
                table.publish(version)
            self.journal.record(SOURCE, name, n, mark)
        except Exception as error:
            for table, version in prepared:
                if version != table.version():
                    table.discard(version)
            self.journal.record(SOURCE, name, n, None, f"{type(error).__name__}: {error}")

    def state(self) -> tuple:
        """The mark, the rows of fact and summary, and the summary's total quantity."""
        if not self.fact.exists():
            return self.journal.mark(SOURCE, INITIAL_MARK), 0, 0, 0
        total = self.summary.read().agg(F.count(F.lit(1)), F.coalesce(F.sum("sales_quantity"), F.lit(0))).first()
        return (self.journal.mark(SOURCE, INITIAL_MARK), self.fact.read().count(), *total)


class RunStopped(RuntimeError):
    """A run was told to stop midway."""


def _quarter_after(day: dt.date) -> dt.date:
    return dt.date(day.year + day.month // 10, (day.month + 2) % 12 + 1, 1)


def load_rollback(spark: SparkSession, base: str, fails: Callable[[dt.date], bool] = lambda quarter: quarter.month == 4) -> DataFrame:
    """Load order lines quarter by quarter; runs of quarters that ``fails`` names stop once the fact is written."""
    lines, load = RawZone(spark, base).order_lines, LayeredLoad(Warehouse(spark))
    first, last = lines.agg(F.trunc(F.min("loaded_at"), "quarter"), F.max("loaded_at")).first()
    report = []
    while first is not None and first <= last.date():
        def stop(quarter: dt.date = first) -> None:
            if fails(quarter):
                raise RunStopped(f"run of {quarter} stopped before its summary")

        end = _quarter_after(first)
        load.run(lines, dt.datetime(end.year, end.month, 1), str(first), stop)
        run = load.journal.runs(SOURCE).filter(F.col("run") == str(first)).first()
        report.append((first, run.staged_rows, run.committed, *load.state()))
        first = end
    return spark.createDataFrame(report, "quarter_start date, staged_rows bigint, committed boolean, mark_after timestamp_ntz, "
                                         "fact_rows bigint, summary_rows bigint, total_quantity bigint")
