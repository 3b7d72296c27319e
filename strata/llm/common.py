"""Helpers shared by the corpus operators: stored intermediate tables, free column names
and Arrow batches cut to a bounded number of text bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.session import run_folder

# Text bytes that one call of a Python function handles at once.
PIECE_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and read it back.

    This cuts the lineage so that lost executors cost no recomputation, and gives Spark the
    table's true size, which decides whether a later join may broadcast it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(columns: Iterable[str], name: str) -> str:
    """`name`, with underscores added until no column is called so in any letter case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def pieces(batch: pa.RecordBatch, column: str, max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about `max_bytes` of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + max_bytes, side="right")), start + 1)
        yield batch.slice(start, end - start)
        start = end


def with_columns(df: DataFrame, column: str, added: str, compute: Callable[[], Callable[[pa.Array], list]],
                 keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from one text column in Arrow batches.

    `added` is a DDL list of new columns; they replace columns of the same name.  `compute` is
    called once per task and returns the function that turns an array of texts into one
    array or list per new column.  `keep` names the input columns to keep (default: all).
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    types = [_arrow_type(f.dataType) for f in new]

    def run(batches):
        work = compute()
        for batch in batches:
            for part in pieces(batch, column):
                results = [x if isinstance(x, pa.Array) else pa.array(x, t, from_pandas=False)
                           for x, t in zip(work(part.column(column)), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + results, schema.names)

    source = df.select(*dict.fromkeys([*kept, column]))
    return source.mapInArrow(run, schema)


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def byte_values(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [x or b"" for x in texts.cast(pa.large_binary()).to_pylist()]
