"""The star schema and host summary on a small hand-built warehouse."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from roost.operators import marts
from roost.plans.models import models_from_tables
from roost.schemas import LANDING_HOSTS, LANDING_LISTINGS, SOURCE_REVIEWS

AS_OF = "2024-02-01"


def _ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def _warehouse(spark):
    hosts = spark.createDataFrame(
        [
            ("1", " Ana ", "t", _ts("2024-01-01 23:59:00"), None),
            ("2", None, "true", _ts("2024-01-31 00:00:00"), None),
            ("3", "Cy", None, None, None),
        ],
        LANDING_HOSTS,
    )
    listing_rows = [
        ("10", "1", "$1,200.50", "2024-01-02"),
        ("11", "1", "call us", "2024-01-05"),
        ("12", "1", "$99.50", "2024-01-03"),
        ("20", "2", "$80", "2024-01-31"),
        ("90", "9", "-$5", "2024-01-10"),
    ]
    listings = spark.createDataFrame(
        [(i, None, None, None, None, price, h, _ts(c + " 00:00:00"), None) for i, h, price, c in listing_rows],
        LANDING_LISTINGS,
    )
    review_rows = [
        ("10", "2024-01-10", "Bo", "Great stay", "positive", 3),
        ("10", "2024-01-11", None, "bad wifi", " Negative ", 1),
        ("11", "2024-01-12", "Di", None, "neutral", 1),
        ("11", "2024-01-13", "Ed", "hmm", "", 1),
        ("12", None, "Fi", "undated", "positive", 1),
        ("77", "2024-01-14", "Gus", "no listing", "neutral", 1),
        ("90", "2024-01-15", "Hal", "no host", "positive", 1),
    ]
    reviews = spark.createDataFrame(
        [
            (lid, dt.date.fromisoformat(d) if d else None, who, text, label)
            for lid, d, who, text, label, copies in review_rows
            for _ in range(copies)
        ],
        SOURCE_REVIEWS,
    )
    return models_from_tables(spark, hosts, listings, reviews, as_of=AS_OF)


def test_review_counts_through_the_layers(spark):
    m = _warehouse(spark)
    assert m.rated_reviews.count() == 9
    assert m.stage_reviews.count() == 8
    assert m.review_facts.count() == 7


def test_host_summary_hand_case(spark):
    rows = _warehouse(spark).host_summary.collect()
    got = [
        (
            r.host_id, r.host_name, r.is_superhost, r.host_tenure_days, r.total_listings, r.avg_listing_price,
            r.first_listing_date, r.last_listing_date, r.total_reviews_on_listings, r.avg_review_sentiment_score,
            r.total_positive_reviews, r.total_negative_reviews, r.total_neutral_reviews,
        )
        for r in rows
    ]
    assert got == [
        ("1", "Ana", True, 31, 3, Decimal("650.000000"), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 5),
         4, 0.4, 3, 1, 1),
        ("2", None, False, 1, 1, Decimal("80.000000"), dt.datetime(2024, 1, 31), dt.datetime(2024, 1, 31),
         0, None, 0, 0, 0),
        ("3", "Cy", False, None, 0, None, None, None, 0, None, 0, 0, 0),
    ]


def test_summary_is_sorted_with_null_host_last(spark):
    m = _warehouse(spark)
    extra = spark.createDataFrame([(None, "Nobody", "f", None, None), ("0", "Zero", "f", None, None)], LANDING_HOSTS)
    m2 = models_from_tables(spark, m.hosts.unionByName(extra), m.listings, m.rated_reviews, as_of=AS_OF)
    ids = [r.host_id for r in m2.host_summary.collect()]
    assert ids == ["0", "1", "2", "3", None]


def test_repeated_host_ids_multiply_listing_rows(spark):
    m = _warehouse(spark)
    repeated = m.hosts.unionByName(m.hosts.where(F.col("id") == "1"))
    m2 = models_from_tables(spark, repeated, m.listings, m.rated_reviews, as_of=AS_OF)
    assert m2.listing_dimension.where(F.col("host_id") == "1").count() == 6
    summary = m2.host_summary.where(F.col("host_id") == "1").collect()
    assert len(summary) == 2
    # Repeated dimension rows repeat facts too; the distinct key total stays 4.
    assert {r.total_reviews_on_listings for r in summary} == {4}
    assert {r.total_positive_reviews for r in summary} == {6}


def test_reviews_of_a_hot_listing_are_joined_in_several_tasks(spark):
    rows = 800_000
    reviews = spark.range(rows).select(
        F.col("id").cast("string").alias("review_id"),
        F.when(F.col("id") % 1000 == 0, "rare").when(F.col("id") % 1000 == 1, None).otherwise("hot").alias("listing_id"),
        *[F.lit(None).cast("string").alias(c) for c in ("review_date", "reviewer_name", "review_comment", "review_sentiment")],
    )
    # The hot listing has two dimension rows, so its reviews come twice.
    listings = spark.createDataFrame([("hot", "h1"), ("hot", "h2"), ("rare", "h1"), (None, "h1")], "listing_id string, host_id string")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        facts = marts.review_facts(reviews, listings)
        found = facts.groupBy("listing_id", "host_id", F.spark_partition_id().alias("task")).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    total = {}
    for r in found:
        total[r.listing_id, r.host_id] = total.get((r.listing_id, r.host_id), 0) + r["count"]
    assert total == {("hot", "h1"): rows * 998 // 1000, ("hot", "h2"): rows * 998 // 1000, ("rare", "h1"): rows // 1000}
    assert max(r["count"] for r in found) < rows // 2
