"""Keeping the host summary current from changes of hosts, listings and reviews.

A delivery of source rows becomes signed change rows: the current rows it replaces count
-1, the ones it brings count +1.  Signed reviews add up to changes of the counts per
listing, and only hosts that a change reaches through their listings are summarised anew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.functions import sentiment_score
from roost.functions.dates import utc_date
from roost.operators import marts
from roost.operators.staging import stage_hosts, stage_listings, stage_reviews

SIGN = "_sign"
LABEL_COUNTS = ("total_positive_reviews", "total_negative_reviews", "total_neutral_reviews")
REVIEW_COUNTS = ("review_keys", "score_sum", "score_rows", *LABEL_COUNTS)


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that only ``before`` (sign -1) or only ``after`` (sign 1) holds, repeats counted; equal rows cancel out."""
    rows = before.withColumn(SIGN, F.lit(-1)).unionByName(after.withColumn(SIGN, F.lit(1)))
    return rows.groupBy(*before.columns).agg(F.sum(SIGN).alias(SIGN)).where(F.col(SIGN) != 0)


def current_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review key: the one with the greatest label by code point (NULL lowest)."""
    chosen = F.max(F.struct("review_sentiment", "listing_id")).alias("_v")
    return reviews.groupBy("review_id").agg(chosen).select("review_id", "_v.listing_id", "_v.review_sentiment")


def staged_review_keys(rated_reviews: DataFrame) -> DataFrame:
    """The current review keys of source rows."""
    return current_reviews(stage_reviews(rated_reviews))


def review_count_changes(changes: DataFrame) -> DataFrame:
    """Per listing, what signed reviews add to its counts."""
    sign, score = F.col(SIGN), sentiment_score("review_sentiment")
    labels = zip(LABEL_COUNTS, (1, -1, 0), strict=True)
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).alias(name)
    return changes.groupBy("listing_id").agg(
        total(sign, "review_keys"),
        total(sign * score, "score_sum"),
        total(F.when(score.isNotNull(), sign), "score_rows"),
        *[total(F.when(score == value, sign), name) for name, value in labels],
    )


def add_review_counts(counts: DataFrame) -> DataFrame:
    """Changes of counts, summed per listing."""
    return counts.groupBy("listing_id").agg(*[F.sum(c).alias(c) for c in REVIEW_COUNTS])


@dataclass(frozen=True)
class CurrentRows:
    """The newest source row of every host and listing, and review counts per listing."""

    hosts: DataFrame
    listings: DataFrame
    review_counts: DataFrame


def touched_hosts(host_changes: DataFrame, listing_changes: DataFrame, count_changes: DataFrame, listings: DataFrame) -> DataFrame:
    """Ids of all hosts whose summary a change may reach; a listing that moves reaches both its hosts."""
    reviewed = listings.join(count_changes, F.col("id") == F.col("listing_id"), "left_semi")
    ids = host_changes.select(F.col("id").alias("host_id")).union(listing_changes.select("host_id")).union(reviewed.select("host_id"))
    return ids.where("host_id IS NOT NULL").distinct()


def summarise(current: CurrentRows, hosts: DataFrame | None = None) -> DataFrame:
    """The host summary with ``host_created_on`` in place of the tenure, of all hosts or of those in ``hosts``.

    Without tenure, rows do not change from one run date to the next.
    """
    host_rows, listing_rows = stage_hosts(current.hosts), stage_listings(current.listings)
    if hosts is not None:
        host_rows, listing_rows = (rows.join(hosts, "host_id", "left_semi") for rows in (host_rows, listing_rows))
    sums = [F.sum(c).alias(c) for c in REVIEW_COUNTS]
    metrics = listing_rows.select("host_id", "listing_id").join(current.review_counts, "listing_id").groupBy("host_id").agg(*sums)
    metrics = metrics.where("review_keys > 0").select(
        "host_id",
        F.col("review_keys").alias("total_reviews_on_listings"),
        F.try_divide(F.col("score_sum").cast("double"), "score_rows").alias("avg_review_sentiment_score"),
        *LABEL_COUNTS,
    )
    hosts_dim = host_rows.withColumns(
        {"host_tenure_days": F.lit(None).cast("int"), "host_created_on": utc_date("host_created_at")}
    )
    listing_metrics = marts.host_listing_metrics(listing_rows)
    return marts.host_summary(hosts_dim, listing_metrics, metrics, sort=False, keep=["host_created_on"]).drop("host_tenure_days")
