"""CSV files on storage, of any size, read with as many tasks as they have pieces.

Spark cuts a large file into pieces of ``spark.sql.files.maxPartitionBytes`` that start at a line.
Whether such a line starts a record depends on the quotes before it: inside a quoted field a line
break is text.  Each piece is therefore numbered for both cases, once as if it started outside
quotes and once as if inside.  Its number of quotes says in which state the next piece starts, so a
running count over the pieces, of which there are few, picks the right case for each.  The records
are the same wherever the file is cut, and follow the rules of :mod:`strata.sources.csv_text`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources import csv_text as C

PIECE = ["upload_id", "piece"]


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files at ``path``: upload_id, file_name, uploaded_at, piece (its first byte), line_no, line.

    ``upload_id`` is a stable hash of the path and ``uploaded_at`` the file's modification time.
    ``line_no`` rises within a piece.  Bytes that are not valid UTF-8 become U+FFFD.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    text = F.make_valid_utf8("value")
    start = F.col("_metadata.file_block_start")
    return lines.select(
        F.xxhash64("_metadata.file_path").alias("upload_id"), F.url_decode(F.regexp_replace("_metadata.file_name", r"\+", "%2B")).alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("uploaded_at"), start.alias("piece"),
        F.monotonically_increasing_id().alias("line_no"),
        F.when(start == 0, F.regexp_replace(text, "^﻿", "")).otherwise(text).alias("line"))


def records(lines: DataFrame) -> DataFrame:
    """Non-blank records of each file, with the columns that :func:`strata.sources.csv_text.records` gives.

    No task needs more than one piece's lines or one record.  A file without a record has no row.
    """
    in_piece = Window.partitionBy(*PIECE).orderBy("line_no")
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"')))
    before = F.coalesce(F.sum(quotes).over(in_piece.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    marked = lines.select("upload_id", "file_name", "piece", "line_no", "line", quotes.alias("_quotes"), before.alias("_before"),
                          F.col("line").isin("", "\r").alias("_blank"))
    running = in_piece.rowsBetween(Window.unboundedPreceding, 0)
    # record starts up to each line, if the piece starts outside quotes (0) or inside (1)
    numbered = marked.select("*", *(F.count_if(~F.col("_blank") & (F.col("_before") == state)).over(running).alias(f"_starts{state}")
                                    for state in (0, 1)))

    pieces = numbered.groupBy(*PIECE).agg((F.sum("_quotes") % 2).alias("_odd"), F.max("_starts0").alias("_all0"), F.max("_starts1").alias("_all1"))
    of_file = Window.partitionBy("upload_id").orderBy("piece")
    earlier = of_file.rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("_odd").over(earlier), F.lit(0)) % 2
    placed = pieces.select(*PIECE, inside.alias("_inside"), F.when(inside == 0, F.col("_all0")).otherwise(F.col("_all1")).alias("_own"))
    placed = placed.select(*PIECE, "_inside", F.coalesce(F.sum("_own").over(earlier), F.lit(0)).alias("_earlier"))

    known = numbered.join(placed, PIECE)
    starts = F.when(F.col("_inside") == 0, F.col("_starts0")).otherwise(F.col("_starts1"))
    own = known.filter(~(F.col("_blank") & (F.col("_before") == F.col("_inside")))).select(
        "upload_id", "file_name", "piece", "line_no", "line", (F.col("_earlier") + starts - 1).alias("record_index"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "line_no", "line"))), lambda p: p["line"]), "\n")
    found = own.groupBy("upload_id", "record_index").agg(F.first("file_name").alias("file_name"), C.split_fields(text).alias("fields"))

    # one row per file: its header and number of records, which the upload rules need
    files = found.groupBy("upload_id").agg(F.first("file_name").alias("file_name"), F.count(F.lit(1)).alias("n_records"),
                                           F.max(F.when(F.col("record_index") == 0, F.col("fields"))).alias("header"))
    rule = C.upload_rule(F.col("file_name"), F.lit(False), F.col("header"), F.col("n_records"))
    files = files.select("upload_id", "header", "n_records", rule.isNull().alias("accepted"))
    return found.join(files, "upload_id").select("upload_id", "file_name", F.col("record_index").cast("int").alias("record_index"), "fields", "header",
                                                 "n_records", "accepted")
