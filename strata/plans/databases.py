"""Order tables of several databases merged into one table of current order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.operators.dedup import latest_by_key
from strata.operators.merge import align_to, report_unshared
from strata.operators.mergetable import write_or_merge
from strata.operators.staging import stage_whole
from strata.operators.warehouse import Warehouse
from strata.plans import transform as T
from strata.sources.names import existing_sources
from strata.sources.tables import ORDER_GRAIN

MERGED_SCHEMA = ("sales_order_no string, productid string, supplierid string, source string, order_date date, sales_quantity bigint, "
                 "final_price double, customer_segment string, loaded_at timestamp_ntz")


def merge_order_sources(wh: Warehouse, sources: Sequence[str], target: str = "orders_merged") -> DataFrame:
    """Keep the current version of every order line of all ``sources``, named database.schema.table; the merged table.

    Sources may differ in columns: what one lacks is NULL in its rows, and what a source and the merged
    table don't share is listed in the table of unshared columns.  All sources must exist, else none is
    staged.  ``source`` is the full name of the table that a row came from.  Neither the order of the sources
    nor a second run changes the result.
    """
    spark, merged = wh.spark, wh.name("wi", target)
    found = existing_sources(spark, sources)
    columns = spark.createDataFrame([], MERGED_SCHEMA)
    every = None
    for source in found:
        staged = stage_whole(wh, source)
        report_unshared(wh, merged, staged, source.name, columns.drop("source"))
        # dates and quantities that are text in this source become values, and NULL if they can't
        read = staged.withColumns({"source": F.lit(source.name), "order_date": T.parse_date("order_date")})
        if isinstance(staged.schema["sales_quantity"].dataType, StringType):
            read = read.withColumn("sales_quantity", F.trim("sales_quantity").try_cast("bigint"))
        rows = align_to(columns, read)
        every = rows if every is None else every.unionByName(rows)
    order = [*T.VERSION_ORDER, "sales_quantity", "customer_segment"]
    current = latest_by_key(every, ORDER_GRAIN, [F.col(c).desc_nulls_last() for c in order], order)
    return write_or_merge(wh, merged, current, ORDER_GRAIN, null_safe=True)
