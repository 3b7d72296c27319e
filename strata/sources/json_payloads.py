"""Stored JSON API responses turned into records, with Spark's JSON functions.

Payload shape rules: a response counts once per ``payload_id``; responses
with an HTTP status other than 200, bodies that are not valid JSON, and lists
holding a non-object are skipped into a quarantine with the reason.  A list
of objects gives its elements; an object gives the first member value (in
text order) that is a list whose items are all objects -- an empty list
qualifies and gives no records -- and otherwise the object itself is the one
record.

Everything is row-local: ``json_object_keys`` keeps the text order of keys,
``from_json`` into ``array<string>`` / ``map<string,string>`` keeps each
element or value as raw JSON text, and ``json_array_length`` tests validity.  No
payload is parsed on the driver and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import inference as I
from strata.functions.identifiers import normalize_identifier

ARRAY_OF_TEXT = "array<string>"
MAP_OF_TEXT = "map<string,string>"


def _is_object_text(t: Column) -> Column:
    return F.coalesce(F.ltrim(t).startswith("{") & F.json_object_keys(t).isNotNull(), F.lit(False))


def _is_list_of_objects(t: Column) -> Column:
    items = F.from_json(t, ARRAY_OF_TEXT)
    return F.coalesce(F.ltrim(t).startswith("[") & items.isNotNull()
                      & F.forall(items, lambda e: _is_object_text(e)), F.lit(False))


# White space that may stand around a JSON value.
JSON_SPACE = " \t\r\n"


def _valid_json(body: Column) -> Column:
    """Whether a text is one JSON value and nothing else.

    try_parse_json would refuse repeated keys and very long strings, which JSON allows; the other
    functions stop after the first value.  So the text has to be the only element of a list and
    the only member of an object.
    """
    element = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    member = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), body, F.lit("}"))))
    return F.coalesce((element == 1) & (member == 1), F.lit(False))


def classify(payloads: DataFrame) -> DataFrame:
    """Each payload once, with ``records`` (array of raw JSON texts) or a ``skip_reason``."""
    once = payloads.dropDuplicates(["payload_id"])
    body = F.col("body")
    b = F.ltrim(body, F.lit(JSON_SPACE))
    items = F.from_json(body, ARRAY_OF_TEXT)
    keys = F.json_object_keys(body)
    members = F.from_json(body, MAP_OF_TEXT)
    first_list_key = F.try_element_at(F.filter(keys, lambda k: _is_list_of_objects(members[k])), F.lit(1))
    from_object = F.when(first_list_key.isNotNull(), F.from_json(members[first_list_key], ARRAY_OF_TEXT)) \
        .otherwise(F.array(body))
    is_list = b.startswith("[")
    is_object = b.startswith("{")
    list_ok = F.forall(items, lambda e: _is_object_text(e))
    reason = (F.when(F.col("http_status") != 200, F.lit("http_status"))
              .when(~_valid_json(body), F.lit("invalid_json"))
              .when(is_list & ~F.coalesce(list_ok, F.lit(False)), F.lit("list_with_non_object"))
              .when(~is_list & ~is_object, F.lit("not_object_or_list")))
    records = F.when(reason.isNull(), F.when(is_list, items).otherwise(from_object))
    return once.select("payload_id", "endpoint", "fetched_at", "http_status",
                       reason.alias("skip_reason"), records.alias("records"))


def extract_records(payloads: DataFrame) -> DataFrame:
    """payload_id, endpoint, fetched_at, record_index (from 0), record (raw JSON text)."""
    c = classify(payloads).filter(F.col("skip_reason").isNull())
    return c.select("payload_id", "endpoint", "fetched_at",
                    F.posexplode("records").alias("record_index", "record")) \
        .withColumn("record_index", F.col("record_index").cast("int"))


def quarantine(payloads: DataFrame) -> DataFrame:
    return classify(payloads).filter(F.col("skip_reason").isNotNull()).drop("records")


def endpoint_base(c="endpoint") -> Column:
    """The endpoint URL without its query string."""
    return F.regexp_replace(F.col(c), r"\?.*$", "")


def api_table_name(endpoint: Column) -> Column:
    """'API_' + the normalised stem of the last path segment of the URL."""
    path = F.regexp_replace(F.regexp_replace(endpoint, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*", ""), r"[?#].*$", "")
    last = F.regexp_extract(path, r"([^/]*)/*$", 1)
    stem = F.regexp_replace(last, r"(?<=.)\.[^.]*$", "")
    return F.concat(F.lit("API_"), normalize_identifier(F.when(stem == "", F.lit("API_SOURCE")).otherwise(stem)))


def record_values(records: DataFrame) -> DataFrame:
    """One row per (record, normalised key): the value text of the later key when two normalise alike.

    Adds ``column_name`` and ``value`` (JSON null -> NULL, strings unquoted,
    numbers and booleans as written, nested values as JSON text) and
    ``key_pos``, the position in the record text at which the name is first seen.  Keys are parsed and
    deduplicated inside the record's row (higher-order functions), so no
    shuffle is needed.
    """
    keys = F.json_object_keys("record")
    members = F.from_json("record", MAP_OF_TEXT)
    parsed = records.withColumns({"_keys": keys, "_members": members}).withColumn(
        "_names", F.transform("_keys", lambda k: normalize_identifier(k)))
    entries = F.transform("_keys", lambda k, i: F.struct(
        F.col("_names")[i].alias("column_name"),
        (F.array_position("_names", F.col("_names")[i]) - 1).cast("int").alias("key_pos"), F.col("_members")[k].alias("value")))
    kept = F.filter(entries, lambda e, i: ~F.exists(
        F.slice("_names", i + 2, F.greatest(F.size("_names"), F.lit(1))), lambda n: n == e["column_name"]))
    out = parsed.select(*records.columns, F.explode(kept).alias("_e"))
    return out.select(*records.columns, F.col("_e.column_name").alias("column_name"),
                      F.col("_e.key_pos").alias("key_pos"), F.col("_e.value").alias("value"))


def infer_columns(records: DataFrame, group: list[str], sample: int | None = 200, fits_number: bool = False) -> DataFrame:
    """Columns and types per group of records (e.g. per endpoint).

    Records are ordered by fetched_at, payload_id, record_index within the
    group; columns take the first-seen order of their normalised names; types
    come from the first ``sample`` records (None: all), NULL or absent values are blank,
    and DATE / TIMESTAMP_NTZ are reported as VARCHAR.  With ``fits_number`` so are whole numbers of
    more than 38 digits, which a table's number column can't hold.

    A group may hold most of the records, so no step ranks a whole group:
    first-seen order is a ``min`` aggregation (combined map-side), and only the
    sample is ranked, with ``row_number() <= sample``, which Spark limits per
    map task before the shuffle.
    """
    order = ["fetched_at", "payload_id", "record_index"]
    vals = record_values(records)
    first = vals.groupBy(*group, "column_name").agg(
        F.min(F.struct(*order, "key_pos")).alias("_first"))
    pw = Window.partitionBy(*group).orderBy("_first")
    cols = first.select(*group, "column_name", F.row_number().over(pw).cast("int").alias("position"))
    w = Window.partitionBy(*group).orderBy(*order)
    head = records if sample is None else (
        records.withColumn("_rec_no", F.row_number().over(w)).filter(F.col("_rec_no") <= sample).drop("_rec_no"))
    sampled = record_values(head).select(*group, "column_name", strip_text(F.col("value")).alias("v")) \
        .filter(F.col("v") != "")
    flags = sampled.groupBy(*group, "column_name").agg(
        F.count(F.lit(1)).alias("_nb"), F.bool_or(F.col("v").rlike(I.TOO_LONG)).alias("_long"), *I.fold_rules(F.col("v")))
    j = cols.join(flags, [*group, "column_name"], "left")
    t = I.base_type(I.choose_rule(F.col("_nb")))
    as_text = t.isin("DATE", "TIMESTAMP_NTZ") | (F.col("_long") if fits_number else F.lit(False))
    t = F.when(as_text, F.lit("VARCHAR")).otherwise(t)
    return j.select(*group, "position", "column_name", t.alias("data_type"))


def strip_text(c: Column) -> Column:
    """Trim white space of every kind at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def with_members(records: DataFrame, record: str = "record") -> DataFrame:
    """Parse each record once: ``_keys`` (text order), ``_members`` (key -> value text) and
    ``_named`` (each key with its normalised name)."""
    parsed = records.withColumns({"_keys": F.json_object_keys(record),
                                  "_members": F.from_json(record, MAP_OF_TEXT)})
    return parsed.withColumn("_named", F.transform(
        "_keys", lambda k: F.struct(k.alias("key"), normalize_identifier(k).alias("name"))))


def value_of(name: str) -> Column:
    """Value text of the last key whose normalised name is ``name`` (after ``with_members``)."""
    last = F.try_element_at(F.filter("_named", lambda e: e["name"] == F.lit(name)), F.lit(-1))
    return F.col("_members")[last["key"]]


def typed(value: Column, data_type: str, number: str = "bigint") -> Column:
    """Text value as a warehouse type, whole numbers as ``number``; values that do not fit become NULL."""
    v = strip_text(value)
    if data_type == "NUMBER":
        return F.when(v.rlike(I.INTEGER), v.try_cast(number))
    if data_type == "FLOAT":
        return F.when(v.rlike(I.DECIMAL), v.try_cast("double"))
    if data_type == "BOOLEAN":
        lv = F.lower(v)
        return F.when(lv.isin(I.TRUE_WORDS), F.lit(True)).when(lv.isin(I.BOOLEAN_WORDS), F.lit(False))
    return value
