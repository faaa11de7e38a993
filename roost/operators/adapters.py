"""Adapters from cleaned tables back to the warehouse source layout.

The cleaning job renames columns and types flags, prices and dates; the
warehouse models read the raw source names and text.  These projections let
the warehouse read the cleaning job's output without losing superhosts
(flags go back to 't'/'f') or prices (numbers go back to text that reads back
exactly).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def adapt_hosts(cleaned_hosts: DataFrame) -> DataFrame:
    """Cleaned hosts in the source hosts layout; the flag becomes 't' or 'f'."""
    return cleaned_hosts.select(
        F.col("host_id").alias("id"),
        F.col("host_name").alias("name"),
        F.when(F.col("is_superhost"), F.lit("t")).otherwise(F.lit("f")).alias("is_superhost"),
        F.col("host_created_at").alias("created_at"),
        F.col("host_updated_at").alias("updated_at"),
    )


def adapt_listings(cleaned_listings: DataFrame) -> DataFrame:
    """Cleaned listings in the source listings layout, nights and price as text.

    The price text is the shortest decimal that reads back as the same double.
    """
    return cleaned_listings.select(
        F.col("listing_id").alias("id"),
        F.col("listing_url"),
        F.col("listing_name").alias("name"),
        F.col("room_type"),
        F.col("minimum_nights").cast("string").alias("minimum_nights"),
        F.col("price_usd").cast("string").alias("price"),
        F.col("host_id"),
        F.col("listing_created_at").alias("created_at"),
        F.col("listing_updated_at").alias("updated_at"),
    )


def adapt_reviews(cleaned_reviews: DataFrame) -> DataFrame:
    """Cleaned reviews in the source reviews layout; the keyword label becomes the source label."""
    return cleaned_reviews.select(
        F.col("listing_id"),
        F.col("review_date").alias("date"),
        F.col("reviewer_name"),
        F.col("review_comment").alias("comments"),
        F.col("review_sentiment").alias("sentiment"),
    )
