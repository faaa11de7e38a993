"""Shared fixtures: one local Spark session, data folders and DuckDB views."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time
from collections import Counter

import duckdb
import pytest

from roost.session import build_session

# Python turns Spark timestamps into local wall-clock times; pin them to UTC.
os.environ["TZ"] = "UTC"
time.tzset()

TABLES = (
    "hosts", "listings", "reviews", "rated_reviews", "availability", "listing_scores", "score_history", "review_aspects",
    "note_rules", "next_hosts", "next_listings", "next_rated_reviews",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]",
        app_name="roost-tests",
        shuffle_partitions=4,
        extra_conf={
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_sorted_nulls_last(values):
    present = [v for v in values if v is not None]
    assert present == sorted(present), "rows are not in ascending key order"
    assert all(v is None for v in values[len(present):]), "NULL keys are not last"


def assert_same_rows(spark_rows, duck_rows, *, ordered: bool = False):
    """Equal multisets of rows; with ``ordered``, Spark's first column must also be sorted."""
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    if ordered:
        assert_sorted_nulls_last([r[0] for r in a])
    ca, cb = normalise(a), normalise(b)
    if ca != cb:
        only_a = list((ca - cb).elements())[:5]
        only_b = list((cb - ca).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {len(a)} vs sql {len(b)}\nonly in spark: {only_a}\nonly in sql: {only_b}"
        )
