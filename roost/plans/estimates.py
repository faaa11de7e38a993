"""Runnable approximate-aggregate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roost.operators import estimates
from roost.plans.models import WarehouseModels
from roost.sources import read_reviews


def approx_distinct_reviewers_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewer names per host over the review facts."""
    return estimates.approx_distinct_reviewers_per_host(WarehouseModels(spark, data_dir).review_facts)


def approx_price_quantiles_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile staged price per room type."""
    return estimates.approx_price_quantiles_by_room_type(WarehouseModels(spark, data_dir).stage_listings)


def approx_top_reviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most reviewed listings of the landing reviews."""
    return estimates.top_reviewed_listings(read_reviews(spark, data_dir))
