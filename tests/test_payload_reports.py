"""API payload reports against plain-Python statements of their rules."""

import json
import re

from strata.plans import ingest
from tests.test_inference import python_extract, rule_of, type_of

WORDS_TRUE = {"true", "1", "yes", "y"}
WORDS = WORDS_TRUE | {"false", "0", "no", "n"}
from tests.conftest import expected_name


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


def _convert(text, t):
    if text is None:
        return None
    v = text.strip()
    if t == "NUMBER":
        return int(v) if re.fullmatch(r"[+-]?\d+", v, flags=re.ASCII) else None
    if t == "FLOAT":
        ok = re.fullmatch(r"[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|nan|inf|infinity)", v,
                          flags=re.ASCII | re.IGNORECASE)
        return float(v) if ok else None
    if t == "BOOLEAN":
        return (v.lower() in WORDS_TRUE) if v.lower() in WORDS else None
    return text


def test_reconcile_matches_python(spark, sf001):
    got = {(r.payload_id, r.record_index): tuple(r)[2:] for r in ingest.payload_reconcile(spark, sf001).collect()}
    payloads = spark.read.parquet(f"{sf001}/api_payloads.parquet").dropDuplicates(["payload_id"]).collect()
    want = {}
    for p in payloads:
        if p.endpoint.split("?")[0] != ingest.ORDERS_ENDPOINT:
            continue
        for i, rec in enumerate(python_extract(p.body, p.http_status) or []):
            by_name = {}
            for k, v in rec.items():
                by_name[expected_name(k)] = v
            want[(p.payload_id, i)] = tuple(
                _convert(_text(by_name.get(name)), t) for name, t in ingest.ORDERS_TARGET)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


def test_batch_drift_matches_python(spark, sf001):
    got = {(r.endpoint, r.month, r.column_name): (r.change, r.old_type, r.new_type)
           for r in ingest.payload_batch_drift(spark, sf001).collect()}
    payloads = sorted(spark.read.parquet(f"{sf001}/api_payloads.parquet").dropDuplicates(["payload_id"]).collect(),
                      key=lambda p: (p.fetched_at, p.payload_id))
    batches = {}
    for p in payloads:
        recs = python_extract(p.body, p.http_status) or []
        key = (p.endpoint.split("?")[0], p.fetched_at.date().replace(day=1))
        batches.setdefault(key, []).extend(recs)
    listings = {}
    for (ep, month), recs in batches.items():
        if not recs:
            continue
        values = {}
        for i, rec in enumerate(recs):
            seen = {}
            for k, v in rec.items():
                seen[expected_name(k)] = v
            for name in seen:
                values.setdefault(name, [])
            if i < 200:
                for name, v in seen.items():
                    values[name].append(_text(v) if not isinstance(v, bool) else str(v))
        cols = {}
        for name, vals in values.items():
            t = type_of(rule_of(vals))
            cols[name] = "VARCHAR" if t in ("DATE", "TIMESTAMP_NTZ") else t
        listings.setdefault(ep, []).append((month, cols))
    want = {}
    for ep, seq in listings.items():
        seq.sort()
        for (m0, old), (m1, new) in zip(seq, seq[1:]):
            for c in set(old) | set(new):
                if c not in old:
                    want[(ep, m1, c)] = ("added", None, new[c])
                elif c not in new:
                    want[(ep, m1, c)] = ("removed", old[c], None)
                elif old[c] != new[c]:
                    want[(ep, m1, c)] = ("modified", old[c], new[c])
    assert got == want
