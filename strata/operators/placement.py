"""Rows dealt to tasks once, for a ranking, several joins and a write.

Each large join on a key of its own shuffles all rows it is given.  Rows that a :class:`Placement` has
dealt stay where they are: what is joined to them is sent to the tasks that need it, which moves
the few columns of the masters in place of the many of the rows.  The number of a row's task stands in
the column ``strata_task``, which joins and windows have to include in their keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET, TASK = "strata_bucket", "strata_task"


def bucket_of(columns: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def placed(rows: DataFrame) -> list[str]:
    """The column with the task of rows that were dealt; none for others."""
    return [TASK] if TASK in rows.columns else []


class Placement:
    """Tasks for rows in buckets by a hash of ``by``.

    ``sizes`` has the rows of each bucket.  One with more than ``rows_per_task`` has several tasks, among which a
    hash of ``keys`` decides, so that a value with very many rows doesn't end in one task.
    """

    def __init__(self, by: Sequence[str], keys: Sequence[str], sizes: dict[int, int], buckets: int, rows_per_task: int):
        self.by, self.keys, self.sizes, self.buckets = list(by), list(keys), sizes, buckets
        self.shares = [max(-(-sizes.get(b, 0) // rows_per_task), 1) for b in range(buckets)]
        self.first = list(accumulate(self.shares, initial=0))
        self.tasks = self.first[-1]

    def _task(self) -> Column:
        number = bucket_of(self.by, self.buckets) + 1
        share = F.pmod(F.hash(*self.keys), F.element_at(F.lit(self.shares), number))
        return (F.element_at(F.lit(self.first), number) + share).cast("int")

    def deal(self, rows: DataFrame) -> DataFrame:
        """Rows with all of a key in one task and each task's rows in one bucket."""
        return rows.withColumn(TASK, self._task()).repartitionById(self.tasks, TASK)

    def follow(self, masters: DataFrame, by: Sequence[str]) -> DataFrame:
        """Masters at all tasks of the bucket of their columns ``by``, which match those of the rows."""
        number = bucket_of(by, self.buckets) + 1
        tasks = F.sequence(F.element_at(F.lit(self.first), number), F.element_at(F.lit(self.first), number + 1) - 1)
        return masters.withColumn(TASK, F.explode(tasks)).repartitionById(self.tasks, TASK)

    def send(self, masters: DataFrame, key: str, rows: DataFrame, row_key: str) -> DataFrame:
        """Masters at the tasks that have a row with their ``key``."""
        wanted = rows.filter(F.col(row_key).isNotNull()).select(self._task().alias(TASK), F.col(row_key).alias(key)).distinct()
        return masters.join(wanted, key).repartitionById(self.tasks, TASK)
