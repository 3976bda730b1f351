"""Shared fixtures: one local Spark session and DuckDB views of the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` data folders
comes from the environment variable ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import sys
import tempfile
import time

import pytest

REPO_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# Timestamps collected from Spark and DuckDB are compared as UTC wall clocks.
os.environ["TZ"] = "UTC"
time.tzset()
# Python workers started by Spark must import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in [REPO_ROOT, os.environ.get("PYTHONPATH", "")] if p
)
if REPO_ROOT not in sys.path:
    sys.path.insert(0, REPO_ROOT)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no test data folder {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[8]")
        .appName("logscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="logscope-test-"))
    yield session


def duck_connection(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("access_lines", "edge_lines", "log_files", "host_labels"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is not None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_of(spark_df):
    return [tuple(_norm(x) for x in r) for r in spark_df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, ordered=False):
    """Compare two row lists as multisets (or in order), floats approximately."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: {a} vs {e}"
        assert all(_close(x, y) for x, y in zip(a, e)), f"row {i}: {a} != {e}"
