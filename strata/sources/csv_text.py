"""Uploaded CSV files held as text, one file per row, read with Spark.

Rules for reading a file: UTF-8 text (a leading BOM dropped), RFC 4180
quoting (quoted commas, doubled quotes, line breaks inside quotes), CRLF or LF
line ends, blank lines skipped, first record is the header.

The file text is exploded into physical lines; a running count of quote
characters (a window per upload, in line order) tells whether a line break
falls inside a quoted field, which joins continuation lines back into one
record.  Fields are split on commas outside quotes and unquoted with built-in
string functions.  No file is parsed on the driver and no Python runs per
row; the only per-file state is the window over that file's lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import inference as I
from strata.functions.identifiers import normalize_identifier

# A field with the comma before it: plain text and quoted sections, whose commas belong to it.  The
# last section may lack its closing quote.  Nothing is read twice, so long fields take linear time.
FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
SAMPLE_ROWS = 200


def unquote(field: Column) -> Column:
    """``"a""b"`` -> ``a"b``; unquoted fields as they are.  A file's last field may lack its closing quote."""
    quoted = field.rlike(r'(?s)^".*"\z|^"[^"]*+(?:""[^"]*+)*+\z')
    inner = F.replace(F.regexp_replace(field, r'(?s)^"(.*?)"?\z', "$1"), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_fields(record: Column) -> Column:
    """The unquoted fields of a record's text, which may end with a carriage return."""
    text = F.concat(F.lit(","), F.regexp_replace(record, "\r$", ""))
    return F.transform(F.regexp_extract_all(text, F.lit(FIELD), 1), unquote)


def strip_value(c: Column) -> Column:
    """Trim white space of every kind at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def records(uploads: DataFrame) -> DataFrame:
    """Non-blank records of every upload.

    Columns: upload_id, file_name, record_index (0 = header), fields
    (array<string>), header (the header record's fields, on every record) and
    n_records.  Header and count ride along through the same window, so the
    upload rules and the column types need no join back to the header.
    """
    text = F.regexp_replace(F.col("content"), "^\ufeff", "")
    lines = uploads.select("upload_id", "file_name",
                           F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    w = Window.partitionBy("upload_id").orderBy("line_no")
    before = F.coalesce(F.sum(quotes).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = lines.withColumn("_start", (before % 2 == 0).cast("int"))
    numbered = starts.withColumn("record_no", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = numbered.groupBy("upload_id", "record_no").agg(
        F.first("file_name").alias("file_name"),
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
    joined = grouped.select(
        "upload_id", "file_name", "record_no",
        F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("text"))
    non_blank = joined.filter(~F.col("text").isin("", "\r")).withColumn("fields", split_fields(F.col("text")))
    rw = Window.partitionBy("upload_id").orderBy("record_no")
    whole = Window.partitionBy("upload_id")
    out = non_blank.select(
        "upload_id", "file_name", (F.row_number().over(rw) - 1).alias("record_index"), "fields",
        F.first("fields").over(rw).alias("header"), F.count(F.lit(1)).over(whole).alias("n_records"))
    # The upload rules are evaluated once, on the header record, and shared
    # with the upload's other records through the same partitioning.
    verdict = F.when(F.col("record_index") == 0,
                     upload_rule(F.col("file_name"), F.lit(False), F.col("header"), F.col("n_records")))
    return out.withColumn("_verdict", F.first(verdict, ignorenulls=True).over(whole)) \
        .withColumn("accepted", F.col("_verdict").isNull()).drop("_verdict")


def header_fields(recs: DataFrame) -> DataFrame:
    """One row per header field: upload_id, position (from 1), header as read, column_name."""
    head = recs.filter(F.col("record_index") == 0)
    return head.select("upload_id", F.posexplode("fields").alias("pos", "header")).select(
        "upload_id", (F.col("pos") + 1).cast("int").alias("position"), "header",
        normalize_identifier(F.col("header")).alias("column_name"))


def _duplicate_headers(header: Column) -> Column:
    """Normalised names that more than one header has, each once, sorted."""
    names = F.transform(header, lambda h: normalize_identifier(h))
    return F.array_sort(F.array_distinct(F.filter(names, lambda n: F.size(F.filter(names, lambda m: m == n)) > 1)))


def upload_rule(file_name: Column, empty: Column, header: Column, n_records: Column) -> Column:
    """First failing upload rule, NULL when the upload is accepted."""
    n = F.coalesce(n_records, F.lit(0))
    blank = F.exists(header, lambda h: strip_value(h) == "")
    return (F.when(~F.lower(file_name).endswith(".csv"), F.lit("not_csv"))
            .when(empty, F.lit("empty"))
            .when(n == 0, F.lit("no_header"))
            .when(blank, F.lit("blank_header"))
            .when(F.size(_duplicate_headers(header)) > 0, F.lit("duplicate_columns"))
            .when(n < 2, F.lit("no_rows")))


def header_check(uploads: DataFrame, recs: DataFrame | None = None) -> DataFrame:
    """Accept or reject each upload, first failing rule wins.

    not_csv, empty, no_header, blank_header, duplicate_columns (detail: the
    normalised names that several headers share, sorted, comma-joined), no_rows.
    """
    recs = records(uploads) if recs is None else recs
    heads = recs.filter(F.col("record_index") == 0).select("upload_id", "header", "n_records")
    j = uploads.select("upload_id", "file_name", "content").join(heads, "upload_id", "left")
    reason = upload_rule(F.col("file_name"), F.col("content") == "", F.col("header"), F.col("n_records"))
    return j.select("upload_id", "file_name", reason.isNull().alias("accepted"), reason.alias("reason"),
                    F.when(reason == "duplicate_columns",
                           F.array_join(_duplicate_headers(F.col("header")), ",")).alias("detail"))


def accepted_records(uploads: DataFrame) -> DataFrame:
    """Records of accepted uploads only (the rules are checked on each record, no join)."""
    # an upload with records is not empty, so the emptiness rule needs no content here
    return records(uploads).filter("accepted")


def column_profile(recs: DataFrame, sample_rows: int | None = SAMPLE_ROWS) -> DataFrame:
    """One pass over the data cells of accepted uploads: type rule and cast loss per column.

    Every data record yields one cell per header position (missing cells of a
    short row are blank, cells past the header are dropped).  The rule tests
    are folded over the first ``sample_rows`` records (``bool_and``, blanks
    ignored) and, for the loss, failures of every rule are counted over all
    records; the loss of the chosen rule is then picked.  Output: upload_id,
    position, column_name, rule, data_type, data_rows, non_blank, lost.
    """
    data = recs.filter(F.col("record_index") > 0)
    cells = data.select("upload_id", "record_index", "n_records",
                        F.posexplode("header").alias("pos", "header_name"),
                        "fields")
    cells = cells.select(
        "upload_id", "record_index", "n_records", (F.col("pos") + 1).cast("int").alias("position"),
        "header_name", strip_value(F.coalesce(F.try_element_at("fields", F.col("pos") + 1), F.lit(""))).alias("value"))
    v = F.col("value")
    present = v != ""
    sampled = present if sample_rows is None else present & (F.col("record_index") <= sample_rows)
    tests = I.rule_tests(v)
    # every test evaluated once per cell, then folded
    cells = cells.select("upload_id", "position", "header_name", "n_records",
                         present.alias("_present"), sampled.alias("_sampled_cell"),
                         *[F.when(present, tests[r]).alias(f"_t{i}") for i, r in enumerate(I.RULES)])
    present, sampled = F.col("_present"), F.col("_sampled_cell")
    aggs = [F.bool_and(F.when(sampled, F.col(f"_t{i}"))).alias(I.flag_name(r)) for i, r in enumerate(I.RULES)]
    aggs += [F.count_if(present & ~F.col(f"_t{i}")).alias(f"_fail_{i}") for i in range(len(I.RULES))]
    prof = cells.groupBy("upload_id", "position").agg(
        F.first("header_name").alias("header_name"), F.max("n_records").alias("_n"),
        F.count_if(sampled).alias("_sampled"), F.count_if(present).alias("non_blank"), *aggs)
    rule = I.choose_rule(F.col("_sampled"))
    lost = F.when(rule == "VARCHAR", F.lit(0))
    for i, r in enumerate(I.RULES):
        lost = lost.when(rule == r, F.col(f"_fail_{i}"))
    return prof.select(
        "upload_id", "position", normalize_identifier(F.col("header_name")).alias("column_name"),
        rule.alias("rule"), I.base_type(rule).alias("data_type"),
        (F.col("_n") - 1).cast("bigint").alias("data_rows"), F.col("non_blank").cast("bigint"),
        lost.cast("bigint").alias("lost"))


def file_stem(file_name: Column) -> Column:
    """The file name without its last dot and extension."""
    return F.regexp_replace(file_name, r"\.[^.]*$", "")


def table_name(stem: Column) -> Column:
    """'CSV_' + the normalised stem."""
    return F.concat(F.lit("CSV_"), normalize_identifier(stem))


def raw_table_name(file_name: Column) -> Column:
    """The raw table that a file lands in."""
    return table_name(file_stem(file_name))


def raw_table_names(uploads: DataFrame) -> DataFrame:
    csv = uploads.filter(F.lower(F.col("file_name")).endswith(".csv"))
    return csv.select("upload_id", "file_name", raw_table_name(F.col("file_name")).alias("raw_table"))
