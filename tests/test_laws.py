"""Laws the jobs promise, checked on the odd folder (repeats, NULLs, repeated keys)."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from roost.operators import quarantine
from roost.operators.staging import stage_hosts
from roost.plans import checks, cleaning, warehouse
from roost.sources import read_listings, read_rated_reviews, read_reviews


def test_dropout_stages_account_for_every_source_review(spark):
    path = data_dir("odd")
    rows = {r.stage: r.review_rows for r in checks.review_dropout_audit(spark, path).collect()}
    assert set(rows) == {"no_date", "unknown_listing", "unknown_host", "kept"}
    assert sum(rows.values()) == read_rated_reviews(spark, path).count()


def test_confusion_table_sums_to_all_rated_reviews(spark):
    path = data_dir("odd")
    total = checks.keyword_label_agreement(spark, path).agg(F.sum("row_count")).first()[0]
    assert total == read_rated_reviews(spark, path).count()


def test_quarantine_and_passing_rows_add_up(spark):
    path = data_dir("odd")
    listings = read_listings(spark, path)
    passing, quarantined = quarantine.split_listings(listings)
    assert passing.count() + quarantined.count() == listings.count()
    dated, bad_dates = quarantine.split_reviews_by_date(read_reviews(spark, path))
    assert dated.count() + bad_dates.count() == read_reviews(spark, path).count()
    assert bad_dates.where(~F.col("reason").isin("missing_date", "bad_date")).count() == 0


def test_second_warehouse_build_publishes_identical_tables(spark):
    path = data_dir("odd")
    warehouse.gold_refresh(spark, path)
    first = {t: spark.table(t).collect() for t in ("host_dimension", "listing_dimension", "review_facts", "host_summary")}
    warehouse.gold_refresh(spark, path)
    for table, rows in first.items():
        assert_same_rows(spark.table(table).collect(), rows)


def test_adapted_hosts_keep_cleaned_superhost_flags_when_staged(spark):
    path = data_dir("odd")
    adapted = cleaning.adapt_hosts_to_source(spark, path)
    staged = stage_hosts(adapted).select("is_superhost").collect()
    cleaned = cleaning.clean_hosts(spark, path).select("is_superhost").collect()
    assert_same_rows(staged, cleaned)


def test_sentiment_labels_of_adapted_reviews_are_always_known(spark):
    adapted = cleaning.adapt_reviews_to_source(spark, data_dir("odd"))
    assert adapted.where(~F.col("sentiment").isin("positive", "negative", "neutral")).count() == 0


def test_checks_of_the_published_warehouse_equal_the_build_and_check_report(spark):
    path = data_dir("odd")
    built = checks.quality_report(spark, path).collect()
    published = checks.quality_report_published(spark, path).collect()
    assert_same_rows(published, built)


def test_unknown_market_uses_the_default_policy(spark):
    from roost.plans import approval

    path = data_dir("sf0.001")
    unknown = approval.listing_approval_for(spark, path, "paris").collect()
    default = approval.listing_approval_default(spark, path).collect()
    assert_same_rows(unknown, default)


def test_warehouse_build_takes_market_and_profile_as_run_parameters(spark):
    from roost.plans.warehouse_build import build_warehouse

    built = build_warehouse(spark, data_dir("sf0.001"), market="tokyo", profile="special_events")
    assert "listing_approval_tokyo" in built
    reasons = {r[0] for r in spark.table("stage_availability").select("unavailability_reason").distinct().collect()}
    assert reasons <= {
        "HOLIDAY_CLOSURE", "HOST_PERSONAL_USE", "MAINTENANCE_OR_REPAIR", "CLEANING_OR_TURNOVER",
        "LISTING_SUSPENDED", "EVENT_BLOCK", "OTHER_UNAVAILABILITY",
    }
