import math
import os
import tempfile
import time
import datetime as dt
from decimal import Decimal

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = [
    "campaign_spend",
    "experiment_quotas",
    "campaign_clicks",
    "purchases",
    "campaigns",
    "kpi_report_prior",
    "name_counts_raw",
    "ab_outcomes",
    "experiment_plans",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("signalyard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", checkpoint)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duckdb_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{round(v, 6):.6f}" if isinstance(v, float) else str(v))
        for v in row
    )


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9, ordered=False):
    """Compare two row lists as multisets (or sequences), doubles with a tolerance."""
    a = [tuple(_norm(v) for v in row) for row in actual]
    e = [tuple(_norm(v) for v in row) for row in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: {ra} vs {re_}"
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None, f"row {i}: {ra} vs {re_}"
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), f"row {i}: {ra} vs {re_}"
            else:
                assert va == ve, f"row {i}: {ra} vs {re_}"
