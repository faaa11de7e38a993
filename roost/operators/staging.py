"""Staging of warehouse sources: renames, trims and typed parsing, no defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.functions import money_to_decimal, normalise_label, rounded_bigint, strict_flag, surrogate_key
from roost.operators.rules import BASE_PROFILE, UnavailabilityProfile, unavailability_reason


def stage_hosts(hosts: DataFrame) -> DataFrame:
    """Rename host columns, trim names and read the superhost flag strictly."""
    return hosts.select(
        F.col("id").alias("host_id"),
        F.trim(F.col("name")).alias("host_name"),
        strict_flag("is_superhost").alias("is_superhost"),
        F.col("created_at").alias("host_created_at"),
        F.col("updated_at").alias("host_updated_at"),
    )


def stage_listings(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename listing columns, trim text, parse nights to bigint and price to decimal(10,2).

    Nights round half away from zero ('2.5' -> 3); unreadable values stay NULL.
    ``keep`` names further columns to carry through.
    """
    return listings.select(
        F.col("id").alias("listing_id"),
        F.trim(F.col("listing_url")).alias("listing_url"),
        F.trim(F.col("name")).alias("listing_name"),
        F.trim(F.col("room_type")).alias("room_type"),
        rounded_bigint("minimum_nights").alias("minimum_nights"),
        F.col("host_id"),
        money_to_decimal("price").alias("price_usd"),
        F.col("created_at").alias("listing_created_at"),
        F.col("updated_at").alias("listing_updated_at"),
        *keep,
    )


def stage_reviews(reviews: DataFrame) -> DataFrame:
    """Drop undated source reviews, trim text, normalise the label, add a key.

    The key hashes the untrimmed listing id, reviewer, date and comment, so
    exact repeats share a key; nothing is deduplicated.
    """
    return reviews.where(F.col("date").isNotNull()).select(
        F.col("listing_id"),
        F.col("date").alias("review_date"),
        F.trim(F.col("reviewer_name")).alias("reviewer_name"),
        F.trim(F.col("comments")).alias("review_comment"),
        normalise_label("sentiment").alias("review_sentiment"),
        surrogate_key("listing_id", "reviewer_name", "date", "comments").alias("review_id"),
    )


def stage_availability(availability: DataFrame, profile: UnavailabilityProfile = BASE_PROFILE) -> DataFrame:
    """Copy the calendar and classify every row's note with a rule profile.

    Available days and NULL notes are classified too; callers filter.
    """
    return availability.select(
        F.col("listing_id"),
        F.col("available_date"),
        F.col("is_available"),
        F.col("notes").alias("listing_notes_column"),
        unavailability_reason(F.col("notes"), profile).alias("unavailability_reason"),
    )
