"""The warehouse of trusted rows.  Rows written out here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from conftest import assert_same_rows, data_dir
from roost.plans import trusted
from roost.schemas import LANDING_HOSTS, LANDING_LISTINGS, SOURCE_REVIEWS
from roost.sources import read_table

OLD, NEW, DAY = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.date(2024, 3, 1)
HOSTS = [("h1", "Old", "f", OLD, OLD), ("h1", "New", "t", OLD, NEW), ("h1", "New", "t", OLD, NEW), ("h2", "Two", "f", OLD, OLD), (None, "None", "f", OLD, OLD)]
LISTINGS = [
    ("a", "u", "A", "r", "1", "10", "h1", OLD, OLD), ("b", "u", "B", "r", "1", "-1", "h1", OLD, NEW), ("b", "u", "B", "r", "1", "5", "h1", OLD, OLD),
    ("c", "u", "C", "r", "1", None, "h9", OLD, OLD), ("d", "u", "D", "r", "1", None, "h2", OLD, OLD), ("e", "u", "E", "r", "1", None, None, OLD, OLD),
]
REVIEWS = [
    ("a", DAY, "Ann", "fine", "neutral"), ("a", DAY, "Ann", "fine", "positive"), ("a", DAY, "Bob", "x", "mixed"), ("a", None, "Cid", "x", "positive"),
    ("b", DAY, "Dee", "x", "positive"), (None, DAY, "Eve", "x", "positive"), ("d", DAY, "Fay", "x", None),
]


def _folder(spark, hosts, listings, reviews):
    folder = tempfile.mkdtemp(prefix="run-sources-", dir="/tmp")
    for name, rows in (("hosts", hosts), ("listings", listings), ("rated_reviews", reviews)):
        rows.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_rejected_rows_are_named_and_do_not_count(spark):
    frames = [spark.createDataFrame(r, s) for r, s in ((HOSTS, LANDING_HOSTS), (LISTINGS, LANDING_LISTINGS), (REVIEWS, SOURCE_REVIEWS))]
    found = trusted.trusted_gold_refresh(spark, _folder(spark, *frames)).collect()
    counts = [(r.host_id, r.host_name, r.total_listings, r.total_reviews_on_listings, r.total_positive_reviews) for r in found]
    assert counts == [("h1", "New", 1, 1, 1), ("h2", "Two", 1, 1, 0)]
    failed = spark.table("trusted_quarantine").collect()
    named = {(r.failed_check, json.loads(r.row).get("reviewer_name") or json.loads(r.row).get("listing_name")) for r in failed}
    assert {("accepted_values", "Bob"), ("not_null", "Cid"), ("relationships", "Dee"), ("not_null", "Eve"), ("unique", "Ann")} <= named
    assert {("at-least-zero", "B"), ("relationships", "C"), ("not_null", "E")} <= named
    # Every source row is either kept or quarantined.
    assert sum(r.copies for r in failed) == len(HOSTS) - 2 + len(LISTINGS) - 2 + len(REVIEWS) - 2


def test_repeated_source_rows_change_nothing(spark):
    frames = [read_table(spark, data_dir("odd"), t) for t in ("hosts", "listings", "rated_reviews")]
    once = trusted.trusted_gold_refresh(spark, data_dir("odd")).collect()
    twice = trusted.trusted_gold_refresh(spark, _folder(spark, *[f.unionAll(f) for f in frames])).collect()
    assert len({r.host_id for r in once}) == len(once) > 0
    assert_same_rows(twice, once)


def test_failed_check_leaves_published_tables_alone(spark, monkeypatch):
    before = trusted.trusted_gold_refresh(spark, data_dir("odd")).collect()
    monkeypatch.setattr(trusted, "SENTIMENT_LABELS", ("positive", "negative", "neutral", "mixed"))
    frames = [spark.createDataFrame(r, s) for r, s in ((HOSTS, LANDING_HOSTS), (LISTINGS, LANDING_LISTINGS), (REVIEWS, SOURCE_REVIEWS))]
    with pytest.raises(ValueError, match="stage_reviews.review_sentiment accepted_values"):
        trusted.trusted_gold_refresh(spark, _folder(spark, *frames))
    assert_same_rows(spark.table("trusted_host_summary").collect(), before)
