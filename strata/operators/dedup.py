"""Latest row per key.

``ROW_NUMBER() OVER (PARTITION BY keys ORDER BY ...) = 1`` as a DataFrame
operator.  Spark plans it with a partial ``WindowGroupLimit`` before the
shuffle, so each map task keeps at most one row per key and a hot key (even one
holding a third of all rows) reaches the reducer as one row per map task.
NULL key parts group together, as in SQL window partitions.

The caller's order decides the winner; the remaining columns are appended as
tie-breakers so that the result is deterministic, which makes reruns and merges
of the result idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

_RANK = "__strata_rank"


def _sortable(df: DataFrame, name: str) -> bool:
    dtype = df.schema[name].dataType
    return not isinstance(dtype, (MapType, VariantType, ArrayType, StructType))


def tie_breakers(df: DataFrame, used: Sequence[str]) -> list[Column]:
    """Ascending, NULLs first, over every sortable column not already used."""
    taken = {u.lower() for u in used}
    return [F.col(c).asc_nulls_first() for c in df.columns
            if c.lower() not in taken and _sortable(df, c)]


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  order_names: Sequence[str] = (), deterministic: bool = True) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order``.

    ``order_names`` lists the columns already used in ``order`` so that the
    tie-breakers skip them.
    """
    sort = list(order)
    if deterministic:
        sort += tie_breakers(df, list(keys) + list(order_names))
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*sort)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def smallest_by(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """One row per key with the smallest ``by`` in binary (code point) order."""
    return latest_by_key(df, keys, [F.col(by).asc_nulls_last()], [by])
