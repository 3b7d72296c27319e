"""A lasting record of load runs, from which the current load mark is read.

The journal is only ever appended to: one row per run, with what it staged, whether it was committed, the
mark it set and the reason if it failed.  The current mark of a source is the greatest one of its committed
runs, so a run that fails, or is lost before its row is written, leaves the mark where it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.warehouse import Warehouse

SCHEMA = "source string, run string, staged_rows bigint, committed boolean, mark timestamp_ntz, reason string"


class RunJournal:
    def __init__(self, warehouse: Warehouse, table: str = "load_runs"):
        self.wh, self.name = warehouse, warehouse.name("stg", table)
        warehouse.create_like(self.name, warehouse.spark.createDataFrame([], SCHEMA).schema)

    def runs(self, source: str) -> DataFrame:
        return self.wh.read(self.name).filter(F.col("source") == source)

    def mark(self, source: str, initial: dt.datetime) -> dt.datetime:
        """The mark that the source's committed runs have reached."""
        reached = self.runs(source).filter("committed").agg(F.max("mark").alias("mark")).first().mark
        return initial if reached is None else reached

    def record(self, source: str, run: str, staged_rows: int, mark: dt.datetime | None, reason: str | None = None) -> None:
        """Add a run; it is committed unless there is a reason why it failed."""
        row = [(source, run, staged_rows, reason is None, None if reason else mark, reason)]
        self.record_all(self.wh.spark.createDataFrame(row, SCHEMA))

    def record_all(self, runs: DataFrame) -> None:
        """Add runs given as rows of the journal."""
        runs.select(*self.wh.read(self.name).columns).write.insertInto(self.name)
