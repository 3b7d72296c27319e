import math
import os
import re
import sys
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)

TABLES = ["order_lines", "inventory_snapshots", "product_master", "supplier_master", "customer_master",
          "load_control", "schema_snapshots", "csv_uploads", "api_payloads"]


def expected_name(text: str | None) -> str:
    """The warehouse identifier of a header: its runs of letters, digits and underscores."""
    runs = re.findall("[0-9A-Za-z_]+", text or "")
    return "_".join(runs).strip("_").upper() or "CSV_TABLE"


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    from strata.session import build_session
    ckpt = tempfile.mkdtemp(prefix="strata-test-ckpt-", dir="/tmp")
    session = build_session("strata-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="strata-wh-", dir="/tmp"),
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck(base: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm_value(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def _sort_key(row):
    """Sort by exact values, floats rounded so that summation-order noise does not reorder rows."""
    return tuple((0, "") if v is None else
                 (1, "float", float(f"{v:.6g}")) if isinstance(v, float) else (1, str(type(v).__name__), v)
                 for v in row)


def _same(x, y) -> bool:
    if len(x) != len(y):
        return False
    for a, b in zip(x, y):
        if isinstance(a, float) and isinstance(b, float):
            if not math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
            if not math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif a != b:
            return False
    return True


def normalize_rows(rows):
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(spark_rows, duck_rows, name=""):
    a, b = normalize_rows(spark_rows), normalize_rows(duck_rows)
    assert len(a) == len(b), f"{name}: {len(a)} rows from Spark, {len(b)} from the reference SQL"
    diffs = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    assert not diffs, f"{name}: {len(diffs)} rows differ, first: {diffs[:3]}"
