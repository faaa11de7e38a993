"""Star schema and per-host marts built from staged tables.

Aggregates are computed per host *before* they are joined to hosts, so reviews
never multiply listings.  Joins are plain equi-joins: Spark's adaptive
execution picks broadcast or sort-merge at run time from measured sizes and
splits skewed partitions, so nothing here forces a broadcast of a table that grows
with the data.  Only the short list of hot listings is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.functions import days_since, sentiment_score
from roost.functions.dates import AsOf
from roost.functions.text import NEGATIVE, NEUTRAL, POSITIVE

HOST_LISTING_METRICS = ("total_listings", "avg_listing_price", "first_listing_date", "last_listing_date")
HOST_REVIEW_METRICS = (
    "total_reviews_on_listings",
    "avg_review_sentiment_score",
    "total_positive_reviews",
    "total_negative_reviews",
    "total_neutral_reviews",
)
# Reviews of one listing that meet it in one place; a listing with more is joined in several.
REVIEWS_PER_SHARE = 100_000
# Metrics that read as zero, not NULL, for a host without activity.
ZERO_FILLED = (
    "total_listings",
    "total_reviews_on_listings",
    "total_positive_reviews",
    "total_negative_reviews",
    "total_neutral_reviews",
)


def host_dimension(staged_hosts: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Staged hosts plus ``host_tenure_days`` at the run date."""
    return staged_hosts.select("*", days_since("host_created_at", as_of).alias("host_tenure_days"))


def listing_dimension(staged_listings: DataFrame, hosts_dim: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Staged listings with their host's name and flag, and the listing's age.

    Left join: a listing with no known host keeps NULL host columns; a host id
    that repeats in the host table multiplies its listings' rows.
    """
    hosts = hosts_dim.select(
        F.col("host_id").alias("_dim_host_id"),
        F.col("host_name"),
        F.col("is_superhost").alias("host_is_superhost"),
    )
    joined = staged_listings.join(hosts, F.col("host_id") == F.col("_dim_host_id"), "left")
    return joined.select(
        "listing_id",
        "listing_url",
        "listing_name",
        "room_type",
        "minimum_nights",
        "price_usd",
        "listing_created_at",
        "listing_updated_at",
        "host_id",
        "host_name",
        "host_is_superhost",
        days_since("listing_created_at", as_of).alias("listing_age_days"),
    )


def review_facts(staged_reviews: DataFrame, listings_dim: DataFrame) -> DataFrame:
    """Staged reviews of known listings with the listing's host and a numeric score.

    Inner join on listing id: reviews of unknown listings drop out, and a
    listing with several dimension rows repeats its reviews.  The reviews of a hot
    listing are dealt into shares, each of which meets its own copy of the listing, so
    that no task has to read them all.
    """
    hot = F.broadcast(
        staged_reviews.groupBy("listing_id")
        .agg(F.ceil(F.count("*") / REVIEWS_PER_SHARE).alias("_shares"))
        .where("_shares > 1")
        .withColumnRenamed("listing_id", "_hot_listing_id")
    )
    reviews = staged_reviews.join(hot, F.col("listing_id") == F.col("_hot_listing_id"), "left").withColumn(
        "_share", F.coalesce(F.pmod(F.xxhash64("review_id"), "_shares"), F.lit(0))
    )
    every_share = F.sequence(F.lit(0), F.coalesce("_shares", F.lit(1)) - 1)
    listings = (
        listings_dim.select(F.col("listing_id").alias("_dim_listing_id"), F.col("host_id"))
        .join(hot, F.col("_dim_listing_id") == F.col("_hot_listing_id"), "left")
        .select("_dim_listing_id", "host_id", F.explode(every_share).alias("_dim_share"))
    )
    same_listing = (F.col("listing_id") == F.col("_dim_listing_id")) & (F.col("_share") == F.col("_dim_share"))
    joined = reviews.join(listings, same_listing, "inner")
    return joined.select(
        "review_id",
        "listing_id",
        "host_id",
        "review_date",
        "reviewer_name",
        "review_comment",
        "review_sentiment",
        sentiment_score("review_sentiment").alias("sentiment_score"),
    )


def label_counts(prefix: str = "total_", suffix: str = "_reviews") -> list:
    """Row counts of the three sentiment labels, named ``{prefix}{label}{suffix}``."""
    return [
        F.count_if(F.col("review_sentiment") == F.lit(label)).alias(f"{prefix}{label}{suffix}")
        for label in (POSITIVE, NEGATIVE, NEUTRAL)
    ]


def host_listing_metrics(listings_dim: DataFrame) -> DataFrame:
    """Per host: distinct listings, mean price, first and last listing creation."""
    return listings_dim.groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("total_listings"),
        F.avg("price_usd").alias("avg_listing_price"),
        F.min("listing_created_at").alias("first_listing_date"),
        F.max("listing_created_at").alias("last_listing_date"),
    )


def host_review_metrics(facts: DataFrame) -> DataFrame:
    """Per host: distinct review keys, mean score and label row counts.

    Repeated reviews count once in the total but every time in the mean and
    the label counts, so the counts need not add up to the total.
    """
    return facts.groupBy("host_id").agg(
        F.count_distinct("review_id").alias("total_reviews_on_listings"),
        F.avg("sentiment_score").alias("avg_review_sentiment_score"),
        *label_counts(),
    )


def host_summary(
    hosts_dim: DataFrame,
    listing_metrics: DataFrame,
    review_metrics: DataFrame,
    *,
    sort: bool = True,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per host dimension row with its listing and review metrics.

    Hosts without activity get zero counts and NULL means and dates.  Rows are
    sorted by host id (string order, NULL last) unless ``sort`` is false;
    ``keep`` names extra host columns to carry through.
    """
    lm = listing_metrics.withColumnRenamed("host_id", "_lm_host_id")
    rm = review_metrics.withColumnRenamed("host_id", "_rm_host_id")
    joined = hosts_dim.join(lm, F.col("host_id") == F.col("_lm_host_id"), "left").join(
        rm, F.col("host_id") == F.col("_rm_host_id"), "left"
    )
    metric_cols = [
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in ZERO_FILLED else F.col(c)
        for c in HOST_LISTING_METRICS + HOST_REVIEW_METRICS
    ]
    out = joined.select("host_id", "host_name", "is_superhost", "host_tenure_days", *metric_cols, *(keep or []))
    return out.orderBy(F.col("host_id").asc_nulls_last()) if sort else out


def listing_review_stats(facts: DataFrame) -> DataFrame:
    """Per listing: distinct review keys and a 1-5 score proxy from sentiment.

    The proxy is the mean of ``3 + 2 * sentiment_score``, so all-positive gives
    5.0 and all-negative 1.0.
    """
    return (
        facts.where(F.col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(
            F.count_distinct("review_id").alias("review_count"),
            F.avg(F.lit(3) + F.lit(2) * F.col("sentiment_score")).alias("review_score"),
        )
    )


def listing_sentiment_summary(facts: DataFrame) -> DataFrame:
    """Per listing: distinct reviews, mean score and label row counts."""
    return facts.groupBy("listing_id").agg(
        F.count_distinct("review_id").alias("total_reviews"),
        F.avg("sentiment_score").alias("avg_sentiment_score"),
        *label_counts(prefix="", suffix="_rows"),
    )


def repeat_counts(per_listing: DataFrame, listing_rows: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Turn counts of reviews into counts of review facts, and drop unknown listings.

    A listing with several dimension rows repeats its reviews in the facts.  Counting first
    and multiplying by ``listing_rows`` (``listing_id``, ``dimension_rows``) gives the same as
    counting the facts, without joining single reviews.
    """
    repeated = {c: F.col(c) * F.col("dimension_rows") for c in counts}
    return per_listing.join(listing_rows, "listing_id").withColumns(repeated).select(*per_listing.columns)
