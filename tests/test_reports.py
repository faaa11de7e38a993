"""Reports on aspects, approval over time and blocked days, against rows worked out by hand.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from roost.operators import approval, aspects, calendar, review_trends
from roost.operators.rules import MARKETS
from roost.operators.staging import stage_availability, stage_listings
from roost.plans import approval as approval_jobs
from roost.plans import lasting_views
from roost.plans.models import WarehouseModels
from roost.schemas import AVAILABILITY, LANDING_LISTINGS, LISTING_SCORES, REVIEW_ASPECTS
from roost.sources import read_table


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def listing(key, host, price="100", updated="2024-01-01", name="Loft", nights="2"):
    return (key, "u", name, "Private room", nights, price, host, day("2020-01-01"), day(updated) if updated else None)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        ("r1", "a", None, 4, [(" Host ", "NEGATIVE"), ("host", "positive"), ("noise", None), None]),
        ("r1", "a", None, None, [("host", "negative")]),
        ("r2", "a", None, 5, None),
        ("r3", "a", None, 2, [("noise", "negative"), ("", "positive"), (None, "positive")]),
        ("r3", "b", None, None, [("host", "mixed")]),
        (None, "a", None, 1, [("host", "negative")]),
        ("r4", None, None, 1, [("host", "negative")]),
    ]
    return spark.createDataFrame(rows, REVIEW_ASPECTS)


def test_host_response_quality_counts_each_review_once(spark, labelled):
    listings = spark.createDataFrame([listing("a", "h1"), listing("a", "h1"), listing("b", "h1"), listing("a", "h2"), listing("b", None)], LANDING_LISTINGS)
    found = aspects.host_response_quality(labelled, listings)
    assert_same_rows(found.collect(), [("h1", 3, 2, 1, 1 / 3), ("h2", 3, 1, 1, 1 / 3)])


def test_listing_aspect_quality_rates_each_review_once(labelled):
    found = aspects.listing_aspect_quality(labelled)
    assert_same_rows(found.collect(), [("a", "host", 1, 1, 1, 4.0), ("a", "noise", 2, 0, 1, 3.0), ("b", "host", 1, 0, 0, None)])


def test_unavailability_cost_values_each_blocked_day_once(spark):
    first, second, later = dt.date(2024, 5, 1), dt.date(2024, 5, 2), dt.date(2024, 6, 1)
    rows = [
        ("a", first, False, "closed"), ("a", first, False, "painting"), ("a", first, True, "holiday"), ("a", second, False, "painting"),
        ("a", later, False, None), ("b", first, False, "painting"), ("c", first, False, None), ("a", later, None, "holiday"),
    ]
    listings = spark.createDataFrame([listing("a", "h", "$10.50"), listing("b", "h", "-1"), listing("d", "h")], LANDING_LISTINGS)
    found = calendar.unavailability_cost(stage_availability(spark.createDataFrame(rows, AVAILABILITY)), stage_listings(listings))
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    assert_same_rows(found.collect(), [
        ("h", may, "MAINTENANCE_OR_REPAIR", 3, 2, Decimal("21.00")),
        ("h", june, "OTHER_UNAVAILABILITY", 1, 1, Decimal("10.50")),
        (None, may, "OTHER_UNAVAILABILITY", 1, 0, None),
    ])


def test_replay_judges_the_version_in_force(spark):
    listings = [listing("a", "h", "2000", "2024-01-10"), listing("a", "h", "100", "2024-02-10"), listing("b", "h", updated=None)]
    scores = [
        ("a", 9, 4.5, day("2024-01-01")), ("a", 9, 4.5, day("2024-01-20")), ("a", 9, 4.5, day("2024-02-10")), ("a", 9, 4.9, day("2024-03-01")),
        ("a", 1, 1.0, day("2024-03-01")), ("a", 9, 3.0, day("2024-04-01")), ("a", 9, 4.5, None), ("b", 9, 4.5, day("2024-04-01")),
    ]
    found = approval.approval_replay(spark.createDataFrame(scores, LISTING_SCORES), spark.createDataFrame(listings, LANDING_LISTINGS))
    assert_same_rows(found.collect(), [
        ("a", day("2024-01-20"), False, "first"), ("a", day("2024-02-10"), True, "gained"),
        ("a", day("2024-03-01"), True, "same"), ("a", day("2024-04-01"), False, "lost"),
    ])


def test_replay_takes_one_of_several_snapshots_of_one_time(spark):
    at, later = day("2024-02-01"), day("2024-03-01")
    rows = [
        ("a", 9, 4.5, at), ("a", 9, 4.5, at), ("a", 9, None, at), ("a", None, 5.0, at), ("a", 9, None, later), ("a", None, 5.0, later),
        ("b", None, None, at), (None, 9, 4.5, at), ("c", 9, 4.5, at),
    ]
    # Version "a" comes twice, once without a room type, which counts as the lower one.
    versions = [listing("a", "h"), (*listing("a", "h")[:3], None, *listing("a", "h")[4:]), listing("b", None, name=None), listing(None, "h")]
    found = approval.approval_replay(spark.createDataFrame(rows, LISTING_SCORES), spark.createDataFrame(versions, LANDING_LISTINGS))
    assert_same_rows(found.collect(), [("a", at, True, "first"), ("a", later, False, "lost"), ("b", at, False, "first")])
    none = approval.approval_replay(spark.createDataFrame([], LISTING_SCORES), spark.createDataFrame(versions, LANDING_LISTINGS))
    assert none.count() == 0


def test_recent_reviews_are_summed_up_where_a_host_has_its_days(spark):
    rows = [
        ("h", dt.date(2024, 1, 31), "r1"), ("h", dt.date(2024, 1, 31), "r1"), ("h", dt.date(2024, 1, 31), "r2"), ("h", dt.date(2024, 3, 2), "r3"),
        ("i", dt.date(2023, 3, 1), "r4"), ("i", dt.date(2023, 5, 31), None), ("h", None, "r5"), (None, dt.date(2024, 3, 1), "r6"), ("j", dt.date(2024, 5, 1), "r7"),
    ]
    facts = spark.createDataFrame(rows, "host_id string, review_date date, review_id string")
    found = review_trends.host_recent_reviews(facts, "2024-05-15")
    ends = [dt.date(y, m, 1) - dt.timedelta(1) for y, m in [(2023, m) for m in range(4, 13)] + [(2024, m) for m in range(1, 6)]]
    expected = []
    for host in ("h", "i", "j"):
        for end in ends:
            recent = lambda n: {(d, r) for h, d, r in rows if h == host and d and 0 <= (end - d).days < n}
            if recent(365):
                expected.append((host, end, *[len({r for _, r in recent(n) if r}) for n in (30, 90, 365)]))
    assert_same_rows(found.collect(), expected)
    exchanges = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]
    assert exchanges and not [line for line in exchanges if "month_end" in line]


def test_blockers_add_up_to_the_rejected_listings(spark):
    found = approval_jobs.approval_blockers(spark, data_dir("odd")).collect()
    assert len(found) == 25
    rates = {r.market: r.listing_rows - r.approved_rows for r in approval_jobs.market_approval_rates(spark, data_dir("odd")).collect()}
    for market in MARKETS:
        own = [r for r in found if r.market == market]
        assert sum(r.sole_failing_rows for r in own) <= rates[market] <= sum(r.failing_rows for r in own)
    rows = [listing("a", "h", "1"), listing("b", "h", "1", name="a fake"), listing("c", "h", name=None), listing("d", "h")]
    stats = spark.createDataFrame([], "listing_id string, review_count bigint, review_score double")
    staged = stage_listings(spark.createDataFrame(rows, LANDING_LISTINGS))
    counts = {r.criterion: r[2:] for r in approval.approval_blockers(staged, stats, ["new_york"]).collect()}
    assert counts["price"] == (2, 1) and counts["name"] == (2, 1) and counts["reviews"] == (0, 0)


def test_lasting_views_equal_the_models_and_follow_their_sources(spark):
    folder = tempfile.mkdtemp(prefix="run-sources-", dir="/tmp")
    for table in lasting_views.SOURCE_TABLES:
        read_table(spark, data_dir("odd"), table).write.parquet(os.path.join(folder, f"{table}.parquet"))
    assert lasting_views.lasting_model_views(spark, folder).count() > 0
    for name in lasting_views.model_view_sql():
        expected = getattr(WarehouseModels(spark, folder), name)
        found = spark.newSession().table(f"{lasting_views.MODEL_DATABASE}.{name}")
        assert found.columns == expected.columns
        assert [f.dataType for f in found.schema] == [f.dataType for f in expected.schema]
        assert_same_rows(found.collect(), expected.collect())
    spark.table(f"{lasting_views.SOURCE_DATABASE}.hosts").limit(1).withColumn("name", F.lit("Newcomer")).write.mode(
        "append"
    ).insertInto(f"{lasting_views.SOURCE_DATABASE}.hosts")
    summary = spark.newSession().table(f"{lasting_views.MODEL_DATABASE}.host_summary")
    assert summary.where("host_name = 'Newcomer'").count() == 1
