"""Type inference and cast loss agree with a plain-Python statement of the rules."""

import csv
import datetime as dt
import io
import json
import os
import re

import pytest

from strata.sources import csv_text as C
from strata.sources import json_payloads as J

WORDS = {"true", "false", "0", "1", "yes", "no", "y", "n"}
DATES = [(r"(\d{4})-(\d{1,2})-(\d{1,2})", (1, 2, 3)), (r"(\d{1,2})-(\d{1,2})-(\d{4})", (3, 2, 1)),
         (r"(\d{1,2})/(\d{1,2})/(\d{4})", (3, 1, 2)), (r"(\d{4})/(\d{1,2})/(\d{1,2})", (1, 2, 3))]
STAMPS = [(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})", (1, 2, 3, 4, 5, 6)),
          (r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\.\d{1,6}", (1, 2, 3, 4, 5, 6)),
          (r"(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})", (3, 2, 1, 4, 5, 6))]
from tests.conftest import expected_name


def _fits(v, pattern, groups):
    m = re.fullmatch(pattern, v, flags=re.ASCII)
    if not m:
        return False
    parts = [int(m.group(g)) for g in groups]
    try:
        if len(parts) == 3:
            dt.date(*parts)
        else:
            dt.datetime(*parts)
    except ValueError:
        return False
    return True


TESTS = ([("BOOLEAN", lambda v: v.lower() in WORDS),
          ("NUMBER", lambda v: re.fullmatch(r"[+-]?\d+", v, flags=re.ASCII) is not None),
          ("FLOAT", lambda v: re.fullmatch(r"[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|nan|inf|infinity)",
                                           v, flags=re.ASCII | re.IGNORECASE) is not None)]
         + [(f"DATE{i}", lambda v, p=p, g=g: _fits(v, p, g)) for i, (p, g) in enumerate(DATES)]
         + [(f"TS{i}", lambda v, p=p, g=g: _fits(v, p, g)) for i, (p, g) in enumerate(STAMPS)])


def rule_of(values):
    vals = [v.strip() for v in values if v is not None and v.strip() != ""]
    if not vals:
        return "VARCHAR"
    for name, test in TESTS:
        if all(test(v) for v in vals):
            return name
    return "VARCHAR"


def type_of(rule):
    return {"DATE": "DATE", "TS": "TIMESTAMP_NTZ"}.get(rule.rstrip("0123456789"), rule)


def python_records(content):
    if content.startswith("﻿"):
        content = content[1:]
    return [r for r in csv.reader(io.StringIO(content, newline="")) if r != []]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_csv_types_and_loss_match_python(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    uploads = spark.read.parquet(f"{base}/csv_uploads.parquet")
    prof = C.column_profile(C.accepted_records(uploads)).collect()
    got_types = {(r.upload_id, r.position): (r.column_name, r.data_type) for r in prof}
    got_loss = {(r.upload_id, r.column_name): (r.data_rows, r.non_blank, r.lost) for r in prof}
    want_types, want_loss = {}, {}
    for u in uploads.collect():
        rows = python_records(u.content)
        if len(rows) < 2:
            continue
        head, data = rows[0], rows[1:]
        for pos, h in enumerate(head):
            col = [r[pos] if pos < len(r) else None for r in data]
            rule = rule_of(col[:200])
            want_types[(u.upload_id, pos + 1)] = (expected_name(h), type_of(rule))
            test = dict(TESTS).get(rule, lambda v: True)
            vals = [v.strip() for v in col if v is not None and v.strip() != ""]
            want_loss[(u.upload_id, expected_name(h))] = (len(data), len(vals), sum(not test(v) for v in vals))
    assert got_types == want_types
    assert got_loss == want_loss


def python_extract(body, status):
    if status != 200:
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    if isinstance(v, list):
        return v if all(isinstance(x, dict) for x in v) else None
    if isinstance(v, dict):
        for value in v.values():
            if isinstance(value, list) and all(isinstance(x, dict) for x in value):
                return value
        return [v]
    return None


# Made-up API responses for the test, one per shape rule.
ODD_BODIES = [
    (1, 200, '[{"a": 1}, {"b": {"c": [1, 2]}}]'),
    (2, 200, '{"meta": {"n": 1}, "rows": [], "data": [{"x": 1}]}'),
    (3, 200, '{"meta": {"n": 1}, "data": [{"x": 1}], "more": [{"y": 2}]}'),
    (4, 200, '{"id": 5, "tags": ["a", "b"]}'),
    (5, 200, '[1, {"a": 2}]'),
    (6, 200, '{"a": 1,'),
    (7, 429, '{"error": {"code": 429}}'),
    (8, 200, '{}'),
    (9, 200, '[]'),
    (10, 200, '{"list": [{"a": 1}, 3], "objs": [{"b": 2}]}'),
]


def _check_extract(spark, payloads):
    got = {}
    for r in J.extract_records(payloads).collect():
        got.setdefault(r.payload_id, []).append((r.record_index, json.loads(r.record)))
    want = {}
    for p in payloads.dropDuplicates(["payload_id"]).collect():
        recs = python_extract(p.body, p.http_status)
        if recs:
            want[p.payload_id] = list(enumerate(recs))
    assert {k: sorted(v, key=lambda x: x[0]) for k, v in got.items()} == want
    skipped = {r.payload_id for r in J.quarantine(payloads).collect()}
    expected_skips = {p.payload_id for p in payloads.collect() if python_extract(p.body, p.http_status) is None}
    assert skipped == expected_skips


def test_extract_matches_python_on_odd_bodies(spark):
    rows = [(pid, "https://x.example/api/items?page=1", dt.datetime(2024, 1, pid), status, body)
            for pid, status, body in ODD_BODIES]
    df = spark.createDataFrame(rows, "payload_id bigint, endpoint string, fetched_at timestamp_ntz, "
                                     "http_status int, body string")
    _check_extract(spark, df.unionByName(df))  # every payload stored twice


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_matches_python_on_given_payloads(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    _check_extract(spark, spark.read.parquet(f"{base}/api_payloads.parquet"))


def test_json_columns_match_python(spark, sf001):
    payloads = spark.read.parquet(f"{sf001}/api_payloads.parquet")
    got = {(r.endpoint, r.position): (r.column_name, r.data_type)
           for r in J.infer_columns(J.extract_records(payloads).withColumn("endpoint", J.endpoint_base()),
                                    ["endpoint"]).collect()}
    by_endpoint = {}
    for p in sorted(payloads.dropDuplicates(["payload_id"]).collect(), key=lambda p: (p.fetched_at, p.payload_id)):
        recs = python_extract(p.body, p.http_status) or []
        by_endpoint.setdefault(p.endpoint.split("?")[0], []).extend(recs)
    want = {}
    for ep, recs in by_endpoint.items():
        order, values = [], {}
        for i, rec in enumerate(recs):
            seen = {}
            for k, v in rec.items():
                seen[expected_name(k)] = v
            for name in [expected_name(k) for k in rec]:
                if name not in order:
                    order.append(name)
            if i < 200:
                for name, v in seen.items():
                    text = None if v is None else (json.dumps(v) if isinstance(v, (dict, list)) else str(v))
                    values.setdefault(name, []).append(text)
        for pos, name in enumerate(order, start=1):
            t = type_of(rule_of(values.get(name, [])))
            want[(ep, pos)] = (name, "VARCHAR" if t in ("DATE", "TIMESTAMP_NTZ") else t)
    assert got == want
