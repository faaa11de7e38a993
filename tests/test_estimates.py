"""Approximate aggregates against exact brute-force answers, and the model's held-out accuracy."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from conftest import data_dir
from roost.operators import sentiment_model as sm
from roost.plans import estimates
from roost.plans.models import WarehouseModels
from roost.sources import read_rated_reviews, read_reviews
from roost.sources.sinks import fresh_work_path


def test_distinct_reviewers_within_error(spark):
    path = data_dir("sf0.01")
    approx = {r.host_id: (r.review_rows, r.approx_reviewers) for r in estimates.approx_distinct_reviewers_per_host(spark, path).collect()}
    facts = WarehouseModels(spark, path).review_facts
    exact = {
        r.host_id: (r.rows, r.reviewers)
        for r in facts.groupBy("host_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("reviewer_name").alias("reviewers"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    within_5 = 0
    for host, (rows, reviewers) in exact.items():
        got_rows, got = approx[host]
        assert got_rows == rows
        if reviewers == 0:
            assert got == 0
        assert abs(got - reviewers) <= 0.10 * reviewers
        within_5 += abs(got - reviewers) <= 0.05 * reviewers
    assert within_5 >= 0.99 * len(exact)


def test_price_quantiles_within_rank_error(spark):
    path = data_dir("sf0.01")
    result = estimates.approx_price_quantiles_by_room_type(spark, path).collect()
    staged = WarehouseModels(spark, path).stage_listings.where(F.col("price_usd").isNotNull())
    prices = {}
    for r in staged.select("room_type", F.col("price_usd").cast("double").alias("p")).collect():
        prices.setdefault(r.room_type, []).append(r.p)
    assert {r.room_type for r in result} == set(prices)
    for r in result:
        group = prices[r.room_type]
        n = len(group)
        assert r.priced_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in group
            assert sum(p < v for p in group) <= (q + 0.01) * n
            assert sum(p <= v for p in group) >= (q - 0.01) * n


def test_top_reviewed_listings_bounds(spark):
    path = data_dir("sf0.01")
    top = {r.listing_id: r.approx_rows for r in estimates.approx_top_reviewed_listings(spark, path).collect()}
    counts = {
        r.listing_id: r.c
        for r in read_reviews(spark, path).where(F.col("listing_id").isNotNull()).groupBy("listing_id")
        .agg(F.count(F.lit(1)).alias("c")).collect()
    }
    n = sum(counts.values())
    assert len(top) <= 100
    for lid, approx_rows in top.items():
        assert abs(approx_rows - counts[lid]) <= 0.001 * n
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    for lid, c in counts.items():
        if c > hundredth + 0.002 * n:
            assert lid in top


def test_sentiment_model_beats_keyword_rule_on_held_out_rows(spark):
    path = data_dir("sf0.01")
    labelled = sm.labelled_reviews(read_rated_reviews(spark, path)).persist()
    model_path = fresh_work_path(spark, "test-model")
    sm.train(labelled).write().save(model_path)
    model = PipelineModel.load(model_path)
    acc = sm.held_out_accuracy(model, labelled).collect()[0]
    assert acc.held_out_rows > 0
    assert acc.model_accuracy >= 0.80
    assert acc.model_accuracy > acc.keyword_accuracy
    # Case and outer spaces do not change a prediction.
    reviews = read_reviews(spark, path).where(F.col("comments").isNotNull()).limit(200)
    variants = reviews.select("id", F.concat(F.lit("  "), F.upper("comments"), F.lit(" ")).alias("comments"))
    a = {r.id: r.predicted_sentiment for r in sm.predict(model, reviews).collect()}
    b = {r.id: r.predicted_sentiment for r in sm.predict(model, variants).collect()}
    assert a == b
    assert set(a.values()) <= {"positive", "negative", "neutral"}
