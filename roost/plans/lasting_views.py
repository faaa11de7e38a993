"""The warehouse models as lasting views: SQL in the catalog, with no rows stored.

Any session that shares the catalog can query them, and they always show the source
tables as they are.  Lasting views must be SQL text, so the models are stated here once
more; the tests hold each view against the model of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roost.functions.keys import KEY_SEPARATOR, NULL_TOKEN
from roost.operators.rules import BASE_PROFILE
from roost.plans.calendar import reason_sql
from roost.plans.models import SNAPSHOT_AS_OF
from roost.schemas import SCHEMAS
from roost.sources import table_path

SOURCE_DATABASE, MODEL_DATABASE = "rental_sources", "rental_models"
SOURCE_TABLES = ("hosts", "listings", "rated_reviews", "availability")

_KEY_PARTS = ", ".join(
    f"coalesce(CAST({c} AS STRING), '{NULL_TOKEN}')" for c in ("listing_id", "reviewer_name", "`date`", "comments")
)


def _days_since(timestamp: str, as_of: str) -> str:
    return f"datediff(DATE '{as_of}', to_date(to_utc_timestamp({timestamp}, current_timezone())))"


def model_view_sql(as_of: str = SNAPSHOT_AS_OF) -> dict[str, str]:
    """The query of each view, in the order in which they build on each other."""
    source, model = SOURCE_DATABASE, MODEL_DATABASE
    return {
        "stage_hosts": f"""
SELECT id AS host_id, trim(name) AS host_name, coalesce(lower(trim(is_superhost)) = 't', false) AS is_superhost,
       created_at AS host_created_at, updated_at AS host_updated_at
FROM {source}.hosts""",
        "stage_listings": f"""
SELECT id AS listing_id, trim(listing_url) AS listing_url, trim(name) AS listing_name, trim(room_type) AS room_type,
       try_cast(try_cast(minimum_nights AS DECIMAL(38,0)) AS BIGINT) AS minimum_nights, host_id,
       try_cast(translate(price, '$,', '') AS DECIMAL(10,2)) AS price_usd,
       created_at AS listing_created_at, updated_at AS listing_updated_at
FROM {source}.listings""",
        "stage_reviews": f"""
SELECT listing_id, `date` AS review_date, trim(reviewer_name) AS reviewer_name, trim(comments) AS review_comment,
       lower(trim(sentiment)) AS review_sentiment, md5(concat_ws('{KEY_SEPARATOR}', {_KEY_PARTS})) AS review_id
FROM {source}.rated_reviews WHERE `date` IS NOT NULL""",
        "stage_availability": f"""
SELECT listing_id, available_date, is_available, notes AS listing_notes_column,
       {reason_sql(BASE_PROFILE)} AS unavailability_reason
FROM {source}.availability""",
        "host_dimension": f"""
SELECT *, {_days_since("host_created_at", as_of)} AS host_tenure_days FROM {model}.stage_hosts""",
        "listing_dimension": f"""
SELECT l.listing_id, l.listing_url, l.listing_name, l.room_type, l.minimum_nights, l.price_usd, l.listing_created_at,
       l.listing_updated_at, l.host_id, h.host_name, h.is_superhost AS host_is_superhost,
       {_days_since("l.listing_created_at", as_of)} AS listing_age_days
FROM {model}.stage_listings l LEFT JOIN {model}.host_dimension h ON l.host_id = h.host_id""",
        "review_facts": f"""
SELECT r.review_id, r.listing_id, l.host_id, r.review_date, r.reviewer_name, r.review_comment, r.review_sentiment,
       CASE r.review_sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 WHEN 'neutral' THEN 0 END AS sentiment_score
FROM {model}.stage_reviews r JOIN {model}.listing_dimension l ON r.listing_id = l.listing_id""",
        "host_summary": f"""
SELECT h.host_id, h.host_name, h.is_superhost, h.host_tenure_days, coalesce(l.total_listings, 0) AS total_listings,
       l.avg_listing_price, l.first_listing_date, l.last_listing_date,
       coalesce(r.total_reviews_on_listings, 0) AS total_reviews_on_listings, r.avg_review_sentiment_score,
       coalesce(r.total_positive_reviews, 0) AS total_positive_reviews,
       coalesce(r.total_negative_reviews, 0) AS total_negative_reviews,
       coalesce(r.total_neutral_reviews, 0) AS total_neutral_reviews
FROM {model}.host_dimension h
LEFT JOIN (SELECT host_id, count(DISTINCT listing_id) AS total_listings, avg(price_usd) AS avg_listing_price,
                  min(listing_created_at) AS first_listing_date, max(listing_created_at) AS last_listing_date
           FROM {model}.stage_listings GROUP BY host_id) l ON h.host_id = l.host_id
LEFT JOIN (SELECT host_id, count(DISTINCT review_id) AS total_reviews_on_listings,
                  avg(sentiment_score) AS avg_review_sentiment_score,
                  count_if(review_sentiment = 'positive') AS total_positive_reviews,
                  count_if(review_sentiment = 'negative') AS total_negative_reviews,
                  count_if(review_sentiment = 'neutral') AS total_neutral_reviews
           FROM {model}.review_facts GROUP BY host_id) r ON h.host_id = r.host_id""",
    }


def name_source_tables(spark: SparkSession, data_dir: str) -> None:
    """Give the tables of a data folder names in the catalog; their files stay where they are."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {SOURCE_DATABASE}")
    for table in SOURCE_TABLES:
        name = f"{SOURCE_DATABASE}.{table}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=table_path(data_dir, table), source="parquet", schema=SCHEMAS[table])


def publish_model_views(spark: SparkSession, as_of: str = SNAPSHOT_AS_OF) -> None:
    """Publish all model views over the named source tables, replacing earlier definitions."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {MODEL_DATABASE}")
    for name, query in model_view_sql(as_of).items():
        spark.sql(f"CREATE OR REPLACE VIEW {MODEL_DATABASE}.{name} AS {query}")


def lasting_model_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse models of a data folder as lasting views; return the host summary as another session sees it."""
    name_source_tables(spark, data_dir)
    publish_model_views(spark)
    return spark.newSession().table(f"{MODEL_DATABASE}.host_summary")
