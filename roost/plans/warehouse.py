"""Runnable warehouse jobs: staging, dimensions, facts and marts.

Each function takes a Spark session and the data folder holding the source
tables and returns the job's result.  Jobs whose output is a published model
store it as a catalog table (full replacement) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roost.operators import insights, marts
from roost.plans.models import WAREHOUSE_CTES_SQL, WarehouseModels, exact_decimal_mean_sql
from roost.plans.warehouse_build import build_warehouse
from roost.sources import publish_table


def _models(spark: SparkSession, data_dir: str) -> WarehouseModels:
    return WarehouseModels(spark, data_dir)


# -- staging ----------------------------------------------------------------


def stage_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source hosts renamed, names trimmed, superhost flag read strictly."""
    return _models(spark, data_dir).stage_hosts


def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source listings renamed and trimmed, nights and price parsed, no defaults."""
    return _models(spark, data_dir).stage_listings


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated source reviews, trimmed, label normalised, with a hashed key."""
    return _models(spark, data_dir).stage_reviews


# -- dimensions and facts -------------------------------------------------------


def host_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged hosts with tenure days, stored as the ``host_dimension`` table."""
    return publish_table(_models(spark, data_dir).host_dimension, "host_dimension")


def listing_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged listings with host name, flag and age, stored as ``listing_dimension``."""
    return publish_table(_models(spark, data_dir).listing_dimension, "listing_dimension")


def review_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reviews of known listings with host and score, stored as ``review_facts``."""
    return publish_table(_models(spark, data_dir).review_facts, "review_facts")


# -- marts ------------------------------------------------------------------------


def host_listing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: distinct listings, mean price, first and last listing."""
    return _models(spark, data_dir).host_listing_metrics


def host_review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: distinct reviews, mean sentiment score and label counts."""
    return _models(spark, data_dir).host_review_metrics


def host_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship per-host mart, stored sorted by host id as ``host_summary``."""
    stored = publish_table(_models(spark, data_dir).host_summary, "host_summary")
    return stored.orderBy(F.col("host_id").asc_nulls_last())


def listing_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: distinct reviews and a 1-5 score proxy from sentiment."""
    return _models(spark, data_dir).listing_review_stats


def listing_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: distinct reviews, mean score and label row counts."""
    m = _models(spark, data_dir)
    summary = marts.listing_sentiment_summary(m.scored_reviews)
    return marts.repeat_counts(summary, m.listing_rows, ["positive_rows", "negative_rows", "neutral_rows"])


def monthly_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly review volume and sentiment over the review facts."""
    return insights.monthly_review_sentiment(_models(spark, data_dir).review_facts)


def superhost_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Superhosts against other hosts, from the host summary."""
    m = _models(spark, data_dir)
    return insights.superhost_performance(
        marts.host_summary(m.host_dimension, m.host_listing_metrics, m.host_review_metrics, sort=False)
    )


def listing_monthly_review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows per listing and month with the change from the month before."""
    m = _models(spark, data_dir)
    trend = insights.listing_monthly_review_trend(m.stage_reviews)
    return marts.repeat_counts(trend, m.listing_rows, ["review_rows", "previous_month_rows", "change"])


def room_type_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price profile per staged room type."""
    return insights.room_type_price_stats(_models(spark, data_dir).stage_listings)


def gold_refresh(spark: SparkSession, data_dir: str, market: str = "new_york", profile: str = "base") -> DataFrame:
    """Whole warehouse build; returns the published host summary.

    ``market`` picks the approval policy and ``profile`` the calendar rules.
    """
    built = build_warehouse(spark, data_dir, market=market, profile=profile)
    return built["host_summary"].orderBy(F.col("host_id").asc_nulls_last())


# -- expected-result SQL (DuckDB) -----------------------------------------------------

_W = f"WITH {WAREHOUSE_CTES_SQL}\n"

STAGE_HOSTS_SQL = _W + "SELECT * FROM stage_hosts"
STAGE_LISTINGS_SQL = _W + "SELECT * FROM stage_listings"
STAGE_REVIEWS_SQL = _W + "SELECT * FROM stage_reviews"
HOST_DIMENSION_SQL = _W + "SELECT * FROM host_dimension"
LISTING_DIMENSION_SQL = _W + "SELECT * FROM listing_dimension"
REVIEW_FACTS_SQL = _W + "SELECT * FROM review_facts"
HOST_LISTING_METRICS_SQL = _W + "SELECT * FROM host_listing_metrics"
HOST_REVIEW_METRICS_SQL = _W + "SELECT * FROM host_review_metrics"
HOST_SUMMARY_SQL = _W + "SELECT * FROM host_summary ORDER BY host_id NULLS LAST"
LISTING_REVIEW_STATS_SQL = _W + """
SELECT listing_id, CAST(count(DISTINCT review_id) AS BIGINT) AS review_count,
       avg(3 + 2 * sentiment_score) AS review_score
FROM review_facts WHERE listing_id IS NOT NULL GROUP BY listing_id"""
LISTING_SENTIMENT_SUMMARY_SQL = _W + """
SELECT listing_id, CAST(count(DISTINCT review_id) AS BIGINT) AS total_reviews,
       avg(sentiment_score) AS avg_sentiment_score,
       CAST(count_if(coalesce(review_sentiment = 'positive', false)) AS BIGINT) AS positive_rows,
       CAST(count_if(coalesce(review_sentiment = 'negative', false)) AS BIGINT) AS negative_rows,
       CAST(count_if(coalesce(review_sentiment = 'neutral', false)) AS BIGINT) AS neutral_rows
FROM review_facts GROUP BY listing_id"""
MONTHLY_REVIEW_SENTIMENT_SQL = _W + """
SELECT CAST(date_trunc('month', review_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS review_rows,
       avg(sentiment_score) AS avg_sentiment_score,
       CAST(count_if(coalesce(review_sentiment = 'positive', false)) AS BIGINT) AS positive_rows,
       CAST(count_if(coalesce(review_sentiment = 'negative', false)) AS BIGINT) AS negative_rows,
       CAST(count_if(coalesce(review_sentiment = 'neutral', false)) AS BIGINT) AS neutral_rows
FROM review_facts GROUP BY 1"""
SUPERHOST_PERFORMANCE_SQL = _W + """
SELECT is_superhost, CAST(count(*) AS BIGINT) AS host_rows, CAST(sum(total_listings) AS BIGINT) AS total_listings,
       CAST(sum(total_reviews_on_listings) AS BIGINT) AS total_reviews,
       avg(avg_review_sentiment_score) AS avg_host_sentiment
FROM host_summary GROUP BY is_superhost"""
ROOM_TYPE_PRICE_STATS_SQL = _W + f"""
SELECT room_type, CAST(count(*) AS BIGINT) AS listing_rows, CAST(count(price_usd) AS BIGINT) AS priced_rows,
       {exact_decimal_mean_sql('price_usd')} AS avg_price_usd,
       min(price_usd) AS min_price_usd, max(price_usd) AS max_price_usd
FROM stage_listings GROUP BY room_type"""
GOLD_REFRESH_SQL = HOST_SUMMARY_SQL
LISTING_MONTHLY_REVIEW_TREND_SQL = _W + """,
monthly AS (
  SELECT listing_id, CAST(date_trunc('month', review_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS review_rows
  FROM review_facts WHERE listing_id IS NOT NULL GROUP BY 1, 2)
SELECT m.listing_id, m.month, m.review_rows, CAST(coalesce(p.review_rows, 0) AS BIGINT) AS previous_month_rows,
       m.review_rows - coalesce(p.review_rows, 0) AS change
FROM monthly m LEFT JOIN monthly p
  ON p.listing_id = m.listing_id AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = m.month"""
