"""The as-of join against a plain one, on random and on odd rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import assert_same_rows
from roost.functions.parsing import truncated_int
from roost.operators.as_of import as_of_join
from roost.operators.insights import superhost_changes_by_month
from roost.schemas import LANDING_HOSTS
from roost.sources.sinks import publish_table


def _moment(hours):
    return None if hours is None else dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)


def _in_force(row, versions):
    """The latest version not after the row, the greatest of those that begin together."""
    rank = lambda v: [(x is not None, x) for x in v[1:]]
    known = [v for v in versions if None not in (row[0], row[1], v[0], v[1]) and v[0] == row[0] and v[1] <= row[1]]
    return max(known, key=rank)[1:] if known else None


# All keys are cut into slices, only the hot one, or none.
@pytest.mark.parametrize("slice_unit, rows_per_stream", [("day", 0), ("hour", 0), ("year", 0), ("day", 100), ("day", 1000)])
def test_rows_meet_the_last_version_begun_by_then(spark, slice_unit, rows_per_stream):
    draw = random.Random(1)
    hours = lambda: draw.choice([None, *range(0, 200, 3)])
    # Key "hot" holds most rows.
    key = lambda: draw.choice(["hot"] * 6 + ["a", "b", None])
    rows = [(key(), _moment(hours()), i % 7) for i in range(300)]
    versions = [(key(), _moment(hours()), draw.choice([None, "x", "y"])) for _ in range(60)]
    left = spark.createDataFrame(rows, "id string, at timestamp, n int")
    right = spark.createDataFrame(versions, "id string, since timestamp, label string")
    expected = [(*r, *(_in_force(r, versions) or (None, None))) for r in rows]
    cut = {"slice_unit": slice_unit, "rows_per_stream": rows_per_stream}
    joined = as_of_join(left, right, "id", "at", "since", how="left", **cut)
    assert joined.columns == ["id", "at", "n", "since", "label"]
    assert_same_rows(joined.collect(), expected)
    inner = as_of_join(left, right, "id", "at", "since", **cut)
    assert_same_rows(inner.collect(), [r for r in expected if r[3]])


def test_as_of_join_of_empty_tables(spark):
    left = spark.createDataFrame([("a", _moment(1))], "id string, at timestamp")
    right = spark.createDataFrame([("a", _moment(1))], "id string, since timestamp")
    assert as_of_join(left, right.limit(0), "id", "at", "since").count() == 0
    assert as_of_join(left, right.limit(0), "id", "at", "since", how="left").collect() == [("a", _moment(1), None)]
    assert as_of_join(left.limit(0), right, "id", "at", "since", how="left").count() == 0


def test_quiet_keys_are_dealt_out_once(spark):
    """Without a hot key nothing is looked up by slice: rows and versions are shuffled together, once."""
    left = spark.createDataFrame([("a", _moment(1), "x"), ("b", _moment(30), None)], "id string, at timestamp, note string")
    right = spark.createDataFrame([("a", _moment(0), "y")], "id string, since timestamp, label string")
    joined = as_of_join(left, right, "id", "at", "since")
    assert joined.collect() == [("a", _moment(1), "x", _moment(0), "y")]
    final = joined._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning(_key") == 1 and "Join" not in final


def test_whole_numbers_with_trailing_line_breaks(spark):
    texts = spark.createDataFrame([("2.5\n\n",), ("\n7.9 \n",), ("3\n4",)], "t string")
    assert [r[0] for r in texts.select(truncated_int("t")).collect()] == [2, 7, None]


def test_superhost_changes_count_in_utc_months(spark):
    start, change = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1, 2)
    hosts = spark.createDataFrame([("a", "n", "f", start, start), ("a", "n", "t", start, change)], LANDING_HOSTS)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert superhost_changes_by_month(hosts).collect() == [(dt.date(2024, 6, 1), 1, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_published_table_never_disappears(spark, monkeypatch):
    """Readers find either the old or the new rows: a table with the same columns is not dropped."""
    first = publish_table(spark.range(3), "moved_numbers")
    run, statements = spark.sql, []
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *args, **kw: (statements.append(text), run(text, *args, **kw))[1])
    assert publish_table(spark.range(5), "moved_numbers").count() == 5
    assert not [s for s in statements if s.startswith("DROP")]
    assert first.count() == 3
    assert spark.table("moved_numbers").count() == 5
    assert publish_table(spark.range(4).selectExpr("id AS other"), "moved_numbers").columns == ["other"]
