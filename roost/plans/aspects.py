"""Runnable jobs over reviews with a label per aspect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roost.operators import aspects
from roost.sources import read_listings, read_table


def host_response_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each host's reviews that speak negatively about the host."""
    return aspects.host_response_quality(read_table(spark, data_dir, "review_aspects"), read_listings(spark, data_dir))


def listing_aspect_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often guests praise or criticise each aspect of a listing, and how they rate those stays."""
    return aspects.listing_aspect_quality(read_table(spark, data_dir, "review_aspects"))
