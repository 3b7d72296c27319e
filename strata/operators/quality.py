"""Data-quality checks as DataFrames.

Each check returns rows, not a boolean, so results can be stored, unioned
into a scorecard and compared across runs.  All are aggregations combined
map-side; none collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return cond


def key_text(keys: Sequence[str]) -> Column:
    """Key parts joined by '|', a NULL part written as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def duplicate_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Keys on more than one row (NULL equal to NULL, exact comparison)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1)
            .select(F.lit(table).alias("table_name"), key_text(keys).alias("key_value"), "row_count"))


def null_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Rows whose key has a NULL part: they never match in a merge."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count_if(any_null(keys)).alias("null_key_rows")) \
        .select(F.lit(table).alias("table_name"), "total_rows", "null_key_rows")


def exact_duplicates(df: DataFrame, table: str) -> DataFrame:
    """Rows that repeat another row exactly: total minus distinct rows."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(F.sum("n").cast("bigint").alias("total_rows"),
                       (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows")) \
        .select(F.lit(table).alias("table_name"),
                F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                F.coalesce("repeated_rows", F.lit(0)).cast("bigint").alias("repeated_rows"))


def join_fanout(base: DataFrame, dim: DataFrame, base_keys: Sequence[str], dim_keys: Sequence[str],
                name: str) -> DataFrame:
    """How much a left join of ``base`` to ``dim`` would multiply rows.

    The dimension is first reduced to a match count per key, so the join adds
    one row per base row and never materialises the fan-out itself.
    """
    counts = dim.filter(~any_null(dim_keys)).groupBy(*dim_keys).agg(F.count(F.lit(1)).alias("_m"))
    renamed = counts.select(*[F.col(d).alias(f"_k{i}") for i, d in enumerate(dim_keys)], "_m")
    cond = None
    for i, b in enumerate(base_keys):
        c = F.col(b) == F.col(f"_k{i}")
        cond = c if cond is None else cond & c
    j = base.select(*base_keys).join(renamed, cond, "left")
    matches = F.coalesce(F.col("_m"), F.lit(0))
    return j.agg(F.count(F.lit(1)).alias("base_rows"),
                 F.sum(F.greatest(matches, F.lit(1))).cast("bigint").alias("joined_rows"),
                 F.max(matches).cast("bigint").alias("max_matches")) \
        .select(F.lit(name).alias("dimension"), "base_rows",
                F.coalesce("joined_rows", F.lit(0)).cast("bigint").alias("joined_rows"),
                F.coalesce("max_matches", F.lit(0)).cast("bigint").alias("max_matches"))


def orphans(base: DataFrame, key: str, master: DataFrame, master_key: str, name: str) -> DataFrame:
    """Base rows whose non-NULL id is absent from the master (exact text match)."""
    ids = master.select(F.col(master_key).alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    j = base.select(key).join(ids, F.col(key) == F.col("_id"), "left")
    orphan = F.col(key).isNotNull() & F.col("_id").isNull()
    return j.agg(F.count_if(orphan).alias("orphan_lines"),
                 F.count_distinct(F.when(orphan, F.col(key))).alias("orphan_ids"),
                 F.count_if(F.col(key).isNull()).alias("null_ids"),
                 F.count(F.lit(1)).alias("base_rows")) \
        .select(F.lit(name).alias("dimension"), "orphan_lines", "orphan_ids", "null_ids", "base_rows")


def cast_loss(df: DataFrame, table: str, pairs: dict[str, Column]) -> DataFrame:
    """Per column: non-NULL inputs, and those whose parsed value is NULL."""
    aggs = []
    for c, parsed in pairs.items():
        aggs += [F.count(F.col(c)).alias(f"{c}__nn"),
                 F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"{c}__lost")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__nn`, `{c}__lost`" for c in pairs)
    return wide.selectExpr(f"stack({len(pairs)}, {stack}) as (column_name, non_null, lost)") \
        .select(F.lit(table).alias("table_name"), "column_name",
                F.col("non_null").cast("bigint"), F.col("lost").cast("bigint"))


def status(offending: Column, checked: Column, partial_share: float = 0.01) -> Column:
    """PASS with no offending rows, PARTIAL up to ``partial_share`` of checked rows, else FAIL."""
    return (F.when(offending == 0, F.lit("PASS"))
            .when(offending <= checked * F.lit(partial_share), F.lit("PARTIAL"))
            .otherwise(F.lit("FAIL")))


def scorecard(checks: DataFrame) -> DataFrame:
    """Status per check and an overall score: 100 x mean of 1 / 0.5 / 0 for PASS / PARTIAL / FAIL.

    ``checks`` holds (check_name, offending_rows, checked_rows); the score is
    a window over all checks, a handful of rows.
    """
    from pyspark.sql import Window
    st = status(F.col("offending_rows"), F.col("checked_rows"))
    points = F.when(st == "PASS", 1.0).when(st == "PARTIAL", 0.5).otherwise(0.0)
    return checks.withColumn("status", st).withColumn(
        "score", F.lit(100.0) * F.avg(points).over(Window.partitionBy(F.lit(1)))) \
        .select("check_name", F.col("offending_rows").cast("bigint"),
                F.col("checked_rows").cast("bigint"), "status", "score")
