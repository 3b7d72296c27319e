"""Schema listings and drift, with listings held as rows.

A listing is the column set of every table of one database at one time:
rows ``(database_name, snapshot_id, taken_at, table_name, ordinal,
column_name, data_type)``.  Listings are normalised before comparison: the
schema name is ignored, a table is keyed by ``lower(trim(name))`` and shown
upper-cased, a column by ``lower(trim(name))``, a type by ``upper(trim(type))``;
blank column names are skipped and a column listed twice in one listing keeps
its higher-ordinal entry.  Case-only changes and reordering are therefore no
drift; a rename is one column removed and one added.

Drift pairs each listing with the previous listing of its database (by
``taken_at``, then ``snapshot_id``) and full-outer-joins their columns on
(table, column): one side only is ``added``/``removed``, both sides with a
different type is ``modified``.  Everything is a join, window or aggregation;
listings of any number of databases are compared in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedup import latest_by_key

LISTING = ["database_name", "snapshot_id"]


def normalize_listings(snapshots: DataFrame) -> DataFrame:
    """Normalised rows: database_name, snapshot_id, taken_at, table_key, column_name, ordinal, data_type."""
    rows = snapshots.select(
        "database_name", "snapshot_id", "taken_at",
        F.lower(F.trim(F.col("table_name"))).alias("table_key"),
        F.lower(F.trim(F.col("column_name"))).alias("column_name"),
        F.col("ordinal").cast("int").alias("ordinal"),
        F.upper(F.trim(F.col("data_type"))).alias("data_type"))
    rows = rows.filter(F.col("column_name").isNotNull() & (F.col("column_name") != ""))
    return latest_by_key(rows, [*LISTING, "table_key", "column_name"],
                         [F.col("ordinal").desc_nulls_last()], ["ordinal"])


def listing_order(norm: DataFrame) -> DataFrame:
    """One row per listing with its previous listing and its position in the database's history."""
    listings = norm.select(*LISTING, "taken_at").distinct()
    w = Window.partitionBy("database_name").orderBy("taken_at", "snapshot_id")
    return listings.select(
        *LISTING, "taken_at",
        F.lag("snapshot_id").over(w).alias("prev_snapshot_id"),
        F.row_number().over(w).alias("seq"),
        (F.row_number().over(w) == F.count(F.lit(1)).over(Window.partitionBy("database_name")))
        .alias("is_latest"))


def compare_listings(old: DataFrame, new: DataFrame, on) -> DataFrame:
    """Column-level drift between paired listings.

    ``old`` and ``new`` hold ``on`` + table_key, column_name, data_type; rows
    are paired on ``on`` + table_key + column_name.
    """
    keys = list(on) + ["table_key", "column_name"]
    o = old.select(*keys, F.col("data_type").alias("old_type"))
    n = new.select(*keys, F.col("data_type").alias("new_type"))
    j = o.join(n, keys, "full_outer")
    change = (F.when(F.col("old_type").isNull(), F.lit("added"))
              .when(F.col("new_type").isNull(), F.lit("removed"))
              .when(F.col("old_type") != F.col("new_type"), F.lit("modified")))
    return (j.withColumn("change", change).filter(F.col("change").isNotNull())
            .select(*on, F.upper("table_key").alias("table_name"), "change", "column_name",
                    F.when(F.col("change") != "added", F.col("old_type")).alias("old_type"),
                    F.when(F.col("change") != "removed", F.col("new_type")).alias("new_type")))


def detect_drift(snapshots: DataFrame) -> DataFrame:
    """Drift of every listing against the previous listing of its database."""
    norm = normalize_listings(snapshots)
    order = listing_order(norm).filter(F.col("prev_snapshot_id").isNotNull())
    cols = ["table_key", "column_name", "data_type"]
    new = norm.join(order.select(*LISTING), LISTING).select(*LISTING, *cols)
    prev = order.select("database_name", F.col("prev_snapshot_id").alias("snapshot_id"),
                        F.col("snapshot_id").alias("_new_id"))
    old = (norm.join(prev, LISTING)
           .select("database_name", F.col("_new_id").alias("snapshot_id"), *cols))
    return compare_listings(old, new, LISTING)


def drift_summary(drift: DataFrame) -> DataFrame:
    """Per drifted table and listing: columns added, removed and modified."""
    return drift.groupBy(*LISTING, "table_name").agg(
        F.count_if(F.col("change") == "added").alias("added"),
        F.count_if(F.col("change") == "removed").alias("removed"),
        F.count_if(F.col("change") == "modified").alias("modified"),
        F.lit(True).alias("has_drift"))


def latest_listing(snapshots: DataFrame) -> DataFrame:
    """The latest listing of every database (greatest taken_at, then snapshot_id), normalised."""
    norm = normalize_listings(snapshots)
    latest = listing_order(norm).filter("is_latest").select(*LISTING)
    return norm.join(latest, LISTING).select(
        "database_name", "snapshot_id", F.upper("table_key").alias("table_name"), "column_name",
        "ordinal", "data_type")


def column_lifecycle(snapshots: DataFrame) -> DataFrame:
    """History of every column across the listings of its database.

    A type change is counted when the column's type differs from its type in
    the previous listing that holds the column.
    """
    norm = normalize_listings(snapshots)
    order = listing_order(norm)
    rows = norm.join(order.select(*LISTING, "seq", "is_latest"), LISTING)
    w = Window.partitionBy("database_name", "table_key", "column_name").orderBy("seq")
    changed = F.col("_prev_type") != F.col("data_type")
    rows = rows.withColumn("_prev_type", F.lag("data_type").over(w))
    return rows.groupBy("database_name", "table_key", "column_name").agg(
        F.min("taken_at").alias("first_seen"), F.max("taken_at").alias("last_seen"),
        F.count(F.lit(1)).alias("listings"), F.count_if(changed).alias("type_changes"),
        F.max(F.col("is_latest")).alias("current")) \
        .select("database_name", F.upper("table_key").alias("table_name"), "column_name",
                "first_seen", "last_seen", "listings", "type_changes", "current")


def missing_tables(requested_names: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(database, requested name) pairs absent from the database's latest listing.

    ``requested_names`` holds a ``table_name`` column.  The requested set is a
    scalar subquery (one array, the size of a control table); each database's
    present tables are one array per database, so no pair of rows is joined.
    """
    requested = (requested_names.select(F.upper(F.trim("table_name")).alias("n"))
                 .filter(F.col("n").isNotNull())
                 .agg(F.array_sort(F.collect_set("n"))).scalar())
    present = latest_listing(snapshots).groupBy("database_name").agg(
        F.collect_set("table_name").alias("present"))
    return present.select("database_name",
                          F.explode(F.array_except(requested, F.col("present"))).alias("table_name"))


# Warehouse type names of Spark types, as catalog listings show them.
def warehouse_type(dtype) -> str:
    from pyspark.sql import types as T
    if isinstance(dtype, T.StringType):
        return "VARCHAR"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "NUMBER"
    if isinstance(dtype, T.DecimalType):
        return "NUMBER" if dtype.scale == 0 else f"NUMBER({dtype.precision},{dtype.scale})"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return "FLOAT"
    if isinstance(dtype, T.BooleanType):
        return "BOOLEAN"
    if isinstance(dtype, T.DateType):
        return "DATE"
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return "TIMESTAMP_NTZ"
    return "VARIANT"


def snapshot_tables(spark, tables: dict, database: str, snapshot_id: int, taken_at,
                    schema_name: str = "RAW") -> DataFrame:
    """A catalog listing of live tables, in the listing row format.

    ``tables`` maps a table name to a DataFrame or a catalog table name; only
    schemas are read (metadata, one row per column), never data.  Append the
    result to a listing history to detect drift with ``detect_drift``.
    """
    rows = []
    for name, source in tables.items():
        schema = (spark.table(source) if isinstance(source, str) else source).schema
        for ordinal, field in enumerate(schema.fields, start=1):
            rows.append((snapshot_id, taken_at, database, schema_name, name.upper(), ordinal,
                         field.name.upper(), warehouse_type(field.dataType)))
    return spark.createDataFrame(rows, "snapshot_id bigint, taken_at timestamp_ntz, database_name string, "
                                       "schema_name string, table_name string, ordinal int, "
                                       "column_name string, data_type string")


def reconcile_to_schema(df: DataFrame, target, on_new: str = "keep") -> DataFrame:
    """Align ``df`` to a target ``StructType`` after drift.

    Columns are matched case-insensitively; a target column the data lacks
    becomes a typed NULL, a column of another type is cast with ``try_cast``
    (values that do not fit become NULL), and columns the target lacks are
    kept after the target columns (``on_new="keep"``) or dropped (``"drop"``).
    """
    by_lower = {c.lower(): c for c in df.columns}
    out = []
    for field in target.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            out.append(F.col(src).alias(field.name))
        else:
            out.append(F.col(src).try_cast(field.dataType).alias(field.name))
    if on_new == "keep":
        wanted = {f.name.lower() for f in target.fields}
        out += [F.col(c) for c in df.columns if c.lower() not in wanted]
    elif on_new != "drop":
        raise ValueError("on_new must be 'keep' or 'drop'")
    return df.select(*out)
