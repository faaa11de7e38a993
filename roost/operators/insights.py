"""Reporting operators over staged tables, facts and the host summary.

All are single grouped aggregations with map-side partial aggregation, so a
hot key (a management company, an aparthotel) is combined inside each task
before the shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.functions import keyword_sentiment, lenient_flag, month_start, normalise_label, strict_flag
from roost.functions.dates import utc_date
from roost.operators.marts import label_counts
from roost.operators.versions import version_intervals


def monthly_review_sentiment(facts: DataFrame) -> DataFrame:
    """Per calendar month of review date: rows, mean score and label row counts."""
    return facts.groupBy(month_start("review_date").alias("month")).agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.avg("sentiment_score").alias("avg_sentiment_score"),
        *label_counts(prefix="", suffix="_rows"),
    )


def superhost_performance(summary: DataFrame) -> DataFrame:
    """Per superhost flag: host rows, listings, reviews and mean host sentiment."""
    return summary.groupBy("is_superhost").agg(
        F.count(F.lit(1)).alias("host_rows"),
        F.sum("total_listings").cast("bigint").alias("total_listings"),
        F.sum("total_reviews_on_listings").cast("bigint").alias("total_reviews"),
        F.avg("avg_review_sentiment_score").alias("avg_host_sentiment"),
    )


def room_type_price_stats(staged_listings: DataFrame) -> DataFrame:
    """Per staged room type (NULL its own group): rows, priced rows and price statistics."""
    return staged_listings.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.count("price_usd").alias("priced_rows"),
        F.avg("price_usd").alias("avg_price_usd"),
        F.min("price_usd").alias("min_price_usd"),
        F.max("price_usd").alias("max_price_usd"),
    )


def keyword_label_agreement(rated_reviews: DataFrame) -> DataFrame:
    """Confusion counts of the keyword rule against the upstream label."""
    return rated_reviews.groupBy(
        keyword_sentiment("comments").alias("keyword_label"),
        normalise_label("sentiment").alias("source_label"),
    ).agg(F.count(F.lit(1)).alias("row_count"))


def superhost_flag_disagreement(hosts: DataFrame) -> DataFrame:
    """Raw superhost values that the lenient and strict readings disagree on."""
    counted = hosts.groupBy("is_superhost").agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(
        "is_superhost",
        lenient_flag("is_superhost").alias("lenient"),
        strict_flag("is_superhost").alias("strict"),
        "row_count",
    ).where(F.col("lenient") != F.col("strict"))


DROPOUT_STAGES = ("no_date", "unknown_listing", "unknown_host", "kept")


def review_dropout_audit(rated_reviews: DataFrame, listings: DataFrame, hosts: DataFrame) -> DataFrame:
    """Where each source review leaves the warehouse: no date, unknown listing, unknown host, or kept.

    Listings are first reduced to one row per id with a "has a known host"
    flag, so the review join never multiplies review rows.
    """
    host_ids = hosts.where(F.col("id").isNotNull()).select(F.col("id").alias("_host_id")).distinct()
    owned = listings.where(F.col("id").isNotNull()).join(
        host_ids, F.col("host_id") == F.col("_host_id"), "left"
    )
    listing_flags = owned.groupBy(F.col("id").alias("_listing_id")).agg(
        F.max(F.col("_host_id").isNotNull()).alias("_has_host")
    )
    joined = rated_reviews.select("listing_id", "date").join(
        listing_flags, F.col("listing_id") == F.col("_listing_id"), "left"
    )
    stage = (
        F.when(F.col("date").isNull(), F.lit("no_date"))
        .when(F.col("_listing_id").isNull(), F.lit("unknown_listing"))
        .when(~F.col("_has_host"), F.lit("unknown_host"))
        .otherwise(F.lit("kept"))
    )
    counts = joined.agg(*[F.count_if(stage == F.lit(s)).alias(s) for s in DROPOUT_STAGES])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("review_rows")) for s in DROPOUT_STAGES])
        ).alias("r")
    ).select("r.stage", "r.review_rows")


def listing_monthly_review_trend(facts: DataFrame) -> DataFrame:
    """Per listing and month: review rows, the previous calendar month's rows and the change.

    Rows are first counted per (listing, month) with map-side combination, so
    even a listing holding a large share of reviews becomes one row per month;
    the previous month is then attached by an equi-join on (listing, month - 1)
    rather than a window, so no task ever holds a whole listing's history.  A
    month with no reviews before it gets 0 as the previous count.
    """
    monthly = (
        facts.where(F.col("listing_id").isNotNull())
        .groupBy("listing_id", month_start("review_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("review_rows"))
    )
    previous = monthly.select(
        F.col("listing_id").alias("_p_listing"),
        F.add_months("month", 1).alias("_p_next_month"),
        F.col("review_rows").alias("_p_rows"),
    )
    joined = monthly.join(
        previous,
        (F.col("listing_id") == F.col("_p_listing")) & (F.col("month") == F.col("_p_next_month")),
        "left",
    )
    prev_rows = F.coalesce(F.col("_p_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "listing_id",
        "month",
        "review_rows",
        prev_rows.alias("previous_month_rows"),
        (F.col("review_rows") - prev_rows).alias("change"),
    )


def superhost_changes_by_month(hosts: DataFrame) -> DataFrame:
    """Per month: hosts whose new version gained or lost superhost status.

    ``hosts`` holds all versions of each host.  Each version is read together with the
    flag of the one that replaced it; flags are read as the cleaning job reads them ('t'
    or 'true').  A change counts in the month its new version starts.
    """
    versions = version_intervals(hosts, following={"_next_flag": "is_superhost"}).where(~F.col("is_current"))
    before, after = lenient_flag("is_superhost"), lenient_flag("_next_flag")
    return versions.where(before != after).groupBy(month_start(utc_date("valid_to")).alias("month")).agg(
        F.count_if(after).alias("became_superhost"), F.count_if(before).alias("lost_superhost")
    )
