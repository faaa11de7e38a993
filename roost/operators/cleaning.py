"""Cleaning of landing tables into the cleaned ("silver") layout.

Each function keeps exactly one output row per input row: no filter, join or
aggregate, so the plans are a single scan-and-project stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.functions import keyword_sentiment, lenient_flag, loose_date, money_to_double, truncated_int

# Defaults the cleaning job writes in place of missing values.
UNKNOWN_HOST_NAME = "Unknown"
UNKNOWN_ROOM_TYPE = "Unknown"
DEFAULT_MINIMUM_NIGHTS = 1
DEFAULT_PRICE = 0.0
ANONYMOUS_REVIEWER = "Anonymous"
NO_COMMENT = "No comment"


def clean_hosts(hosts: DataFrame) -> DataFrame:
    """Rename host columns, read the superhost flag leniently, default names.

    Names are not trimmed; a NULL name becomes 'Unknown' and an empty one stays.
    """
    return hosts.select(
        F.col("id").alias("host_id"),
        F.coalesce(F.col("name"), F.lit(UNKNOWN_HOST_NAME)).alias("host_name"),
        lenient_flag("is_superhost").alias("is_superhost"),
        F.col("created_at").alias("host_created_at"),
        F.col("updated_at").alias("host_updated_at"),
    )


def clean_listings(listings: DataFrame) -> DataFrame:
    """Rename listing columns, parse price and nights, default the gaps.

    Unreadable prices become 0.0, unreadable nights 1 and a missing room type
    'Unknown'; text columns are copied untrimmed and a NULL name stays NULL.
    """
    return listings.select(
        F.col("id").alias("listing_id"),
        F.col("listing_url"),
        F.col("name").alias("listing_name"),
        F.coalesce(F.col("room_type"), F.lit(UNKNOWN_ROOM_TYPE)).alias("room_type"),
        F.coalesce(truncated_int("minimum_nights"), F.lit(DEFAULT_MINIMUM_NIGHTS)).alias("minimum_nights"),
        F.coalesce(money_to_double("price"), F.lit(DEFAULT_PRICE)).alias("price_usd"),
        F.col("host_id"),
        F.col("created_at").alias("listing_created_at"),
        F.col("updated_at").alias("listing_updated_at"),
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Rename review columns, parse dates, label sentiment by keyword, fill gaps.

    Undated rows are kept with a NULL date.  ``review_comment_lower`` is the
    lower-cased original comment and stays NULL when the comment was missing.
    """
    return reviews.select(
        F.col("id").alias("review_id"),
        F.col("listing_id"),
        loose_date("date").alias("review_date"),
        F.coalesce(F.col("reviewer_name"), F.lit(ANONYMOUS_REVIEWER)).alias("reviewer_name"),
        F.coalesce(F.col("comments"), F.lit(NO_COMMENT)).alias("review_comment"),
        F.lower(F.col("comments")).alias("review_comment_lower"),
        keyword_sentiment("comments").alias("review_sentiment"),
    )
