"""MERGE-style upsert on plain tables, as DataFrame plans.

SQL ``MERGE INTO t USING s ON keys WHEN MATCHED THEN UPDATE ... WHEN NOT
MATCHED THEN INSERT`` is rewritten into joins Spark can plan and scale:

* full-row update: ``target LEFT ANTI JOIN source`` on the keys, then
  ``UNION`` the source: matched target rows are replaced, new rows inserted,
  target-only rows kept;
* partial update (only some columns change): ``target LEFT JOIN source`` takes
  the listed columns from a matched source row, and ``source LEFT ANTI JOIN
  target`` gives the inserts.  A match is marked by a literal column, never by
  a non-NULL value, so a NULL in the source overwrites.

With plain equality a NULL key part never matches: such source rows are
inserted on every run.  ``null_safe=True`` matches NULL with NULL (``<=>``),
which Spark still plans as an equi-join.

The source must hold one row per key, else the merge is ambiguous;
``assert_unique_keys`` checks that with one aggregation job.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

log = logging.getLogger(__name__)

_MATCHED = "__strata_matched"
_SRC = "__src_"


class AmbiguousMergeError(ValueError):
    """The merge source holds a key on more than one row."""


def key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str],
                  null_safe: bool | Sequence[str] = False) -> Column:
    """Equality on ``keys``; ``null_safe`` is a flag or the list of keys compared with <=>."""
    safe = set(keys) if null_safe is True else set(null_safe or ())
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if k in safe else (left[k] == right[k])
        cond = c if cond is None else cond & c
    return cond


def assert_unique_keys(source: DataFrame, keys: Sequence[str],
                       null_safe: bool | Sequence[str] = False) -> None:
    if not keys:
        return
    safe = set(keys) if null_safe is True else set(null_safe or ())
    rows = source
    for k in keys:
        if k not in safe:  # a NULL part never matches, so it cannot be ambiguous
            rows = rows.filter(F.col(k).isNotNull())
    dup = rows.groupBy(*keys).count().filter(F.col("count") > 1).agg(F.first(F.struct(*keys))).first()[0]
    if dup is not None:
        raise AmbiguousMergeError(f"merge source holds key {dup.asDict()} on more than one row")


def unshared_columns(target: DataFrame, source: DataFrame) -> dict[str, list[str]]:
    """Columns that only one side of a merge has."""
    return {"target_only": [c for c in target.columns if c not in source.columns],
            "source_only": [c for c in source.columns if c not in target.columns]}


def report_unshared(warehouse, table: str, source: DataFrame, source_name: str = "",
                    target: DataFrame | None = None) -> DataFrame:
    """Keep a list of the columns that a merge source and its target ``table`` don't share.

    The list is the warehouse table ``stg.unshared_columns`` (table_name, source_name, column_name, only_in:
    ``source`` or ``target``); each finding stands there once.  ``target`` stands for a table that is yet to be made.  Source-only columns aren't merged,
    target-only ones become NULL in new rows.
    """
    found = unshared_columns(warehouse.read(table) if target is None else target, source)
    name = warehouse.name("stg", "unshared_columns")
    warehouse.create_like(name, StructType([StructField(c, StringType()) for c in ("table_name", "source_name", "column_name", "only_in")]))
    rows = [(table, source_name, c, side.removesuffix("_only")) for side, columns in found.items() for c in columns]
    known = set(map(tuple, warehouse.read(name).filter(F.col("table_name") == table).collect()))
    if set(rows) - known:
        log.warning("merge source and %s differ in columns: %s", table, found)
        warehouse.spark.createDataFrame(sorted(set(rows) - known), warehouse.read(name).schema).write.insertInto(name)
    return warehouse.read(name).filter(F.col("table_name") == table)


def align_to(target: DataFrame, source: DataFrame) -> DataFrame:
    """``source`` with the target's columns and types: missing ones are NULL, others are left out."""
    return source.select(*[
        (F.col(c) if source.schema[c].dataType == target.schema[c].dataType
         else F.col(c).cast(target.schema[c].dataType)).alias(c) if c in source.columns
        else F.lit(None).cast(target.schema[c].dataType).alias(c)
        for c in target.columns])


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 update_cols: Sequence[str] | None = None,
                 null_safe: bool | Sequence[str] = False, check_unique: bool = True) -> DataFrame:
    """Contents of ``target`` after merging ``source`` on ``keys`` (lazy).

    ``update_cols=None`` replaces matched rows whole; otherwise only the listed
    columns take source values.  Inserted rows get NULL in target columns the
    source lacks.
    """
    keys = list(keys)
    if check_unique:
        assert_unique_keys(source, keys, null_safe)
    cols = target.columns
    src = align_to(target, source)
    if update_cols is None:
        src_keys = src.select(*keys)
        kept = target.join(src_keys, key_condition(target, src_keys, keys, null_safe), "left_anti")
        return kept.unionByName(src)
    update_cols = [c for c in update_cols if c not in keys]
    renamed = src.select(*keys, *[F.col(c).alias(_SRC + c) for c in update_cols],
                         F.lit(True).alias(_MATCHED))
    joined = target.join(renamed, key_condition(target, renamed, keys, null_safe), "left")
    updated = joined.select(*[
        F.when(F.col(_MATCHED), F.col(_SRC + c)).otherwise(target[c]).alias(c) if c in update_cols
        else target[c].alias(c) for c in cols])
    tgt_keys = target.select(*keys)
    inserts = src.join(tgt_keys, key_condition(src, tgt_keys, keys, null_safe), "left_anti")
    return updated.unionByName(inserts)


def conform(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to declared target types (e.g. ``decimal(18,6)``); others unchanged.

    Under ANSI mode a value that does not fit raises, as a typed warehouse
    column would.
    """
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
