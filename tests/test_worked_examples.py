"""Checks, calendars, merges and quarantines against answers worked out by hand on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows
from roost.operators import calendar, quality, quarantine
from roost.operators.versions import latest_versions
from roost.schemas import AVAILABILITY, LANDING_HOSTS, LANDING_LISTINGS, LANDING_REVIEWS

ONE, TWO, THREE = (dt.date(2024, 5, d) for d in (1, 2, 3))
OLD, NEW = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


@pytest.mark.parametrize(
    "check, passing, failing, found",
    [
        (lambda df: quality.check_unique(df, "k"), [("a", 1), ("b", 1), (None, 1), (None, 2)], [("a", 1), ("a", 2), ("b", 1)], [("a", 2)]),
        (lambda df: quality.check_not_null(df, "k"), [("a", None), ("", 1)], [("a", 1), (None, 2)], [(None, 2)]),
        (lambda df: quality.check_accepted_values(df, "k", ["a", "b"]), [("a", 1), ("b", 1), (None, 1)], [("a", 1), ("A", 1), ("A", 2), ("b ", 1)], [("A", 2), ("b ", 1)]),
        (lambda df: quality.check_between(df, "n", 0, 5), [("a", 0), ("b", 5), ("c", None)], [("a", -1), ("b", 6), ("c", 3)], [("a", -1), ("b", 6)]),
        (
            lambda df: quality.check_relationships(df, "k", df.sparkSession.createDataFrame([("a",), ("a",), (None,)], "id string"), "id"),
            [("a", 1), ("a", 2), (None, 3)], [("a", 1), ("x", 2), ("x", 2)], [("x", 2), ("x", 2)],
        ),
    ],
    ids=["unique", "not_null", "accepted_values", "between", "relationships"],
)
def test_check_passes_good_rows_and_names_bad_ones(spark, check, passing, failing, found):
    schema = "k string, n int"
    assert check(spark.createDataFrame(passing, schema)).count() == 0
    assert_same_rows(check(spark.createDataFrame(failing, schema)).collect(), found)


@pytest.fixture(scope="module")
def days(spark):
    rows = [
        ("a", ONE, True, None), ("a", ONE, False, None), ("a", ONE, False, None), ("a", TWO, True, None), ("a", TWO, None, None),
        ("a", THREE, None, None), ("b", ONE, None, None), ("c", ONE, True, None), ("c", ONE, True, None),
    ]
    return spark.createDataFrame(rows, AVAILABILITY)


def test_occupancy_resolves_conflicting_days(days):
    found = calendar.listing_occupancy(days).collect()
    assert_same_rows(found, [("a", 3, 1, 1, 1, 0.5), ("b", 1, 0, 0, 1, None), ("c", 1, 1, 0, 0, 0.0)])


def test_host_calendar_counts_a_listing_for_each_owner(spark, days):
    owners = [("a", "h1"), ("a", "h1"), ("a", "h2"), ("b", "h2"), ("c", None), ("d", "h3")]
    listings = spark.createDataFrame(owners, "id string, host_id string")
    found = calendar.host_availability_summary(calendar.listing_occupancy(days), listings)
    assert_same_rows(found.collect(), [("h1", 1, 1, 1, 0.5), ("h2", 2, 1, 1, 0.5)])


def test_conflicts_are_days_with_both_answers(days):
    assert_same_rows(calendar.availability_conflicts(days).collect(), [("a", ONE, 1, 2, 0)])


def test_newest_version_wins_then_creation_then_text(spark):
    rows = [
        ("1", "Old", "t", NEW, OLD), ("1", "New", "f", OLD, NEW),
        ("2", "Early", "t", OLD, NEW), ("2", "Late", "f", NEW, NEW),
        ("3", "Ab", "t", OLD, OLD), ("3", "ab", "f", OLD, OLD), ("3", None, "t", OLD, OLD),
        ("4", "Dated", "f", OLD, OLD), ("4", "Undated", "t", NEW, None), (None, "Nobody", "t", NEW, NEW),
    ]
    found = latest_versions(spark.createDataFrame(rows, LANDING_HOSTS)).select("id", "name").collect()
    assert_same_rows(found, [("1", "New"), ("2", "Late"), ("3", "ab"), ("4", "Dated")])


def test_listing_quarantine_names_the_first_fault(spark):
    rows = [("1", "$1,000.50", "2.5"), ("2", None, None), (None, "x", "x"), ("4", "call me", "two"), ("5", "10", "two"), ("6", "", "1")]
    listings = spark.createDataFrame([(i, "u", "n", "r", nights, price, "h", OLD, OLD) for i, price, nights in rows], LANDING_LISTINGS)
    passing, failed = quarantine.split_listings(listings)
    assert sorted(r.id for r in passing.collect()) == ["1", "2"]
    assert {(r.id, r.reason) for r in failed.collect()} == {(None, "null_id"), ("4", "bad_price"), ("5", "bad_nights"), ("6", "bad_price")}


def test_review_quarantine_tells_missing_from_unreadable_dates(spark):
    dates = ["2024-05-01", "2024-5-1 10:30", None, " ", "2024-02-30", "2024-01-05 hello", "May 1"]
    reviews = spark.createDataFrame([(str(i), "a", d, "Ann", "x") for i, d in enumerate(dates)], LANDING_REVIEWS)
    dated, failed = quarantine.split_reviews_by_date(reviews)
    assert sorted(r.id for r in dated.collect()) == ["0", "1"]
    reasons = {r.id: r.reason for r in failed.collect()}
    assert reasons == {"2": "missing_date", "3": "missing_date", "4": "bad_date", "5": "bad_date", "6": "bad_date"}
