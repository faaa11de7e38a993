"""Each query against its expected-result SQL, on the small and the odd data folders."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck_for
from roost.plans import approval, calendar, checks, cleaning, deliveries, landing, profiles, reviews, warehouse
from roost.streaming import availability as availability_stream
from roost.streaming import closures as closures_stream
from roost.streaming import listings as listings_stream
from roost.streaming import reviews as reviews_stream
from roost.streaming import summary as summary_stream

CASES = {
    "stage_hosts": (warehouse.stage_hosts, warehouse.STAGE_HOSTS_SQL),
    "stage_listings": (warehouse.stage_listings, warehouse.STAGE_LISTINGS_SQL),
    "stage_reviews": (warehouse.stage_reviews, warehouse.STAGE_REVIEWS_SQL),
    "host_dimension": (warehouse.host_dimension, warehouse.HOST_DIMENSION_SQL),
    "listing_dimension": (warehouse.listing_dimension, warehouse.LISTING_DIMENSION_SQL),
    "review_facts": (warehouse.review_facts, warehouse.REVIEW_FACTS_SQL),
    "host_listing_metrics": (warehouse.host_listing_metrics, warehouse.HOST_LISTING_METRICS_SQL),
    "host_review_metrics": (warehouse.host_review_metrics, warehouse.HOST_REVIEW_METRICS_SQL),
    "host_summary": (warehouse.host_summary, warehouse.HOST_SUMMARY_SQL),
    "listing_review_stats": (warehouse.listing_review_stats, warehouse.LISTING_REVIEW_STATS_SQL),
    "listing_sentiment_summary": (warehouse.listing_sentiment_summary, warehouse.LISTING_SENTIMENT_SUMMARY_SQL),
    "monthly_review_sentiment": (warehouse.monthly_review_sentiment, warehouse.MONTHLY_REVIEW_SENTIMENT_SQL),
    "superhost_performance": (warehouse.superhost_performance, warehouse.SUPERHOST_PERFORMANCE_SQL),
    "room_type_price_stats": (warehouse.room_type_price_stats, warehouse.ROOM_TYPE_PRICE_STATS_SQL),
    "gold_refresh": (warehouse.gold_refresh, warehouse.GOLD_REFRESH_SQL),
    "listing_approval_new_york": (approval.listing_approval_new_york, approval.LISTING_APPROVAL_NEW_YORK_SQL),
    "listing_approval_san_francisco": (
        approval.listing_approval_san_francisco,
        approval.LISTING_APPROVAL_SAN_FRANCISCO_SQL,
    ),
    "listing_approval_tokyo": (approval.listing_approval_tokyo, approval.LISTING_APPROVAL_TOKYO_SQL),
    "listing_approval_london": (approval.listing_approval_london, approval.LISTING_APPROVAL_LONDON_SQL),
    "listing_approval_default": (approval.listing_approval_default, approval.LISTING_APPROVAL_DEFAULT_SQL),
    "listing_approval_all_markets": (approval.listing_approval_all_markets, approval.LISTING_APPROVAL_ALL_MARKETS_SQL),
    "listing_approval_review_proxy": (
        approval.listing_approval_review_proxy,
        approval.LISTING_APPROVAL_REVIEW_PROXY_SQL,
    ),
    "market_approval_rates": (approval.market_approval_rates, approval.MARKET_APPROVAL_RATES_SQL),
    "stage_availability": (calendar.stage_availability, calendar.STAGE_AVAILABILITY_SQL),
    "stage_availability_corporate_client": (
        calendar.stage_availability_corporate_client,
        calendar.STAGE_AVAILABILITY_CORPORATE_CLIENT_SQL,
    ),
    "stage_availability_managed_properties": (
        calendar.stage_availability_managed_properties,
        calendar.STAGE_AVAILABILITY_MANAGED_PROPERTIES_SQL,
    ),
    "stage_availability_boutique_hotels": (
        calendar.stage_availability_boutique_hotels,
        calendar.STAGE_AVAILABILITY_BOUTIQUE_HOTELS_SQL,
    ),
    "stage_availability_vacation_rentals": (
        calendar.stage_availability_vacation_rentals,
        calendar.STAGE_AVAILABILITY_VACATION_RENTALS_SQL,
    ),
    "stage_availability_special_events": (
        calendar.stage_availability_special_events,
        calendar.STAGE_AVAILABILITY_SPECIAL_EVENTS_SQL,
    ),
    "availability_reason_counts": (calendar.availability_reason_counts, calendar.AVAILABILITY_REASON_COUNTS_SQL),
    "monthly_unavailability_by_reason": (
        calendar.monthly_unavailability_by_reason,
        calendar.MONTHLY_UNAVAILABILITY_BY_REASON_SQL,
    ),
    "listing_occupancy": (calendar.listing_occupancy, calendar.LISTING_OCCUPANCY_SQL),
    "host_availability_summary": (calendar.host_availability_summary, calendar.HOST_AVAILABILITY_SUMMARY_SQL),
    "availability_conflicts": (calendar.availability_conflicts, calendar.AVAILABILITY_CONFLICTS_SQL),
    "profile_reason_shift": (calendar.profile_reason_shift, calendar.PROFILE_REASON_SHIFT_SQL),
    "duplicate_host_ids": (checks.duplicate_host_ids, checks.DUPLICATE_HOST_IDS_SQL),
    "duplicate_listing_ids": (checks.duplicate_listing_ids, checks.DUPLICATE_LISTING_IDS_SQL),
    "duplicate_review_ids": (checks.duplicate_review_ids, checks.DUPLICATE_REVIEW_IDS_SQL),
    "null_key_counts": (checks.null_key_counts, checks.NULL_KEY_COUNTS_SQL),
    "orphan_listings": (checks.orphan_listings, checks.ORPHAN_LISTINGS_SQL),
    "orphan_reviews": (checks.orphan_reviews, checks.ORPHAN_REVIEWS_SQL),
    "unexpected_sentiments": (checks.unexpected_sentiments, checks.UNEXPECTED_SENTIMENTS_SQL),
    "negative_prices": (checks.negative_prices, checks.NEGATIVE_PRICES_SQL),
    "review_dropout_audit": (checks.review_dropout_audit, checks.REVIEW_DROPOUT_AUDIT_SQL),
    "superhost_flag_disagreement": (checks.superhost_flag_disagreement, checks.SUPERHOST_FLAG_DISAGREEMENT_SQL),
    "keyword_label_agreement": (checks.keyword_label_agreement, checks.KEYWORD_LABEL_AGREEMENT_SQL),
    "source_freshness": (checks.source_freshness, checks.SOURCE_FRESHNESS_SQL),
    "quality_report": (checks.quality_report, checks.QUALITY_REPORT_SQL),
    "clean_hosts": (cleaning.clean_hosts, cleaning.CLEAN_HOSTS_SQL),
    "clean_listings": (cleaning.clean_listings, cleaning.CLEAN_LISTINGS_SQL),
    "clean_reviews": (cleaning.clean_reviews, cleaning.CLEAN_REVIEWS_SQL),
    "silver_refresh": (cleaning.silver_refresh, cleaning.SILVER_REFRESH_SQL),
    "adapt_hosts_to_source": (cleaning.adapt_hosts_to_source, cleaning.ADAPT_HOSTS_TO_SOURCE_SQL),
    "adapt_reviews_to_source": (cleaning.adapt_reviews_to_source, cleaning.ADAPT_REVIEWS_TO_SOURCE_SQL),
    "chained_host_summary": (cleaning.chained_host_summary, cleaning.CHAINED_HOST_SUMMARY_SQL),
    "hosts_upsert": (cleaning.hosts_upsert, cleaning.HOSTS_UPSERT_SQL),
    "listings_upsert": (cleaning.listings_upsert, cleaning.LISTINGS_UPSERT_SQL),
    "host_history_snapshot": (cleaning.host_history_snapshot, cleaning.HOST_HISTORY_SNAPSHOT_SQL),
    "listing_price_history": (cleaning.listing_price_history, cleaning.LISTING_PRICE_HISTORY_SQL),
    "scan_hosts": (landing.scan_hosts, landing.SCAN_HOSTS_SQL),
    "scan_listings": (landing.scan_listings, landing.SCAN_LISTINGS_SQL),
    "scan_reviews": (landing.scan_reviews, landing.SCAN_REVIEWS_SQL),
    "table_roundtrip": (landing.table_roundtrip, landing.TABLE_ROUNDTRIP_SQL),
    "view_roundtrip": (landing.view_roundtrip, landing.VIEW_ROUNDTRIP_SQL),
    "superhost_changes_by_month": (cleaning.superhost_changes_by_month, cleaning.SUPERHOST_CHANGES_BY_MONTH_SQL),
    "listing_monthly_review_trend": (
        warehouse.listing_monthly_review_trend,
        warehouse.LISTING_MONTHLY_REVIEW_TREND_SQL,
    ),
    "listing_blocked_runs": (calendar.listing_blocked_runs, calendar.LISTING_BLOCKED_RUNS_SQL),
    "connector_export": (cleaning.connector_export, cleaning.CLEAN_LISTINGS_SQL),
    "listing_quarantine": (cleaning.listing_quarantine, cleaning.LISTING_QUARANTINE_SQL),
    "review_date_quarantine": (cleaning.review_date_quarantine, cleaning.REVIEW_DATE_QUARANTINE_SQL),
    "review_stream_cleaning": (reviews_stream.review_stream_cleaning, reviews_stream.REVIEW_STREAM_CLEANING_SQL),
    "review_stream_dedup": (reviews_stream.review_stream_dedup, reviews_stream.REVIEW_STREAM_DEDUP_SQL),
    "availability_stream_classification": (
        availability_stream.availability_stream_classification,
        availability_stream.AVAILABILITY_STREAM_CLASSIFICATION_SQL,
    ),
    "availability_stream_reason_counts": (
        availability_stream.availability_stream_reason_counts,
        availability_stream.AVAILABILITY_STREAM_REASON_COUNTS_SQL,
    ),
    "listings_upsert_stream": (listings_stream.listings_upsert_stream, listings_stream.LISTINGS_UPSERT_STREAM_SQL),
    "closures_after_complaints_stream": (
        closures_stream.closures_after_complaints_stream,
        closures_stream.CLOSURES_AFTER_COMPLAINTS_STREAM_SQL,
    ),
    "delivery_refresh": (deliveries.delivery_refresh, deliveries.DELIVERY_REFRESH_SQL),
    "host_note_reasons": (calendar.host_note_reasons, calendar.HOST_NOTE_REASONS_SQL),
    "host_recent_reviews": (reviews.host_recent_reviews, reviews.HOST_RECENT_REVIEWS_SQL),
    "reference_discovery": (profiles.reference_discovery, profiles.REFERENCE_DISCOVERY_SQL),
    "clustered_review_facts": (reviews.clustered_review_facts, reviews.CLUSTERED_REVIEW_FACTS_SQL),
    "similar_host_names": (checks.similar_host_names, checks.SIMILAR_HOST_NAMES_SQL),
    "sentiment_terms": (reviews.sentiment_terms, reviews.SENTIMENT_TERMS_SQL),
    "host_summary_stream": (summary_stream.host_summary_stream, summary_stream.HOST_SUMMARY_STREAM_SQL),
}

ORDERED = {"host_summary", "gold_refresh", "chained_host_summary", "host_summary_stream"}
FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    result = job(spark, path)
    expected = duck_for(path).execute(sql)
    assert result.columns == [d[0] for d in expected.description]
    assert_same_rows(result.collect(), expected.fetchall(), ordered=name in ORDERED)
