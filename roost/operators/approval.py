"""Listing approval against market policies.

The listing dimension is left-joined once to per-listing review statistics
(one row per listing, so the join never multiplies listings); every market's
flag is then one native expression over the joined row.  Several markets side
by side cost no extra scan or shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roost.operators.as_of import as_of_join
from roost.operators.rules import MARKETS, ApprovalPolicy, approval_criteria, approval_flag, policy_for
from roost.operators.staging import stage_listings
from roost.operators.versions import distinct_versions


def scores_as_review_stats(listing_scores: DataFrame) -> DataFrame:
    """Platform scores in the review-statistics layout the approval rules read."""
    return listing_scores.select(
        "listing_id",
        F.col("number_of_reviews").alias("review_count"),
        F.col("review_scores_rating").alias("review_score"),
    )


def with_review_stats(listings_dim: DataFrame, review_stats: DataFrame) -> DataFrame:
    """Attach review count ``_n`` and score ``_s``; a listing without statistics has n = 0, s NULL.

    ``review_stats`` must hold at most one row per listing id.
    """
    stats = review_stats.select(
        F.col("listing_id").alias("_stats_listing_id"),
        F.col("review_count").alias("_count"),
        F.col("review_score").alias("_s"),
    )
    joined = listings_dim.join(stats, F.col("listing_id") == F.col("_stats_listing_id"), "left")
    return joined.withColumn(
        "_n", F.when(F.col("_stats_listing_id").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("_count"))
    )


# Columns that the policies read, in the order of ``approval_criteria``: the listing's own, then its statistics.
_OF_LISTING = ("listing_name", "room_type", "price_usd", "minimum_nights")
_JUDGED = (*_OF_LISTING, "_n", "_s")


def _flag(policy: ApprovalPolicy) -> F.Column:
    return approval_flag(policy, *map(F.col, _JUDGED))


def listing_approval(
    listings_dim: DataFrame, review_stats: DataFrame, market: str | ApprovalPolicy = "new_york"
) -> DataFrame:
    """One row per listing dimension row: id, name and a never-NULL approval flag.

    An unknown market gets the default policy.
    """
    policy = policy_for(market)
    return with_review_stats(listings_dim, review_stats).select(
        "listing_id", "listing_name", _flag(policy).alias("is_quality_approved")
    )


def listing_approval_markets(
    listings_dim: DataFrame, review_stats: DataFrame, markets: Iterable[str] = MARKETS
) -> DataFrame:
    """One row per listing dimension row with an ``approved_<market>`` flag per market."""
    flags = [_flag(policy_for(m)).alias(f"approved_{m}") for m in markets]
    return with_review_stats(listings_dim, review_stats).select("listing_id", "listing_name", *flags)


def market_approval_rates(
    listings_dim: DataFrame, review_stats: DataFrame, markets: Iterable[str] = MARKETS
) -> DataFrame:
    """Per market: listing rows, approved rows and the approval rate.

    One pass computes every market's count; the five result rows come from
    unpivoting a single aggregate row.
    """
    markets = tuple(markets)
    flagged = listing_approval_markets(listings_dim, review_stats, markets)
    totals = flagged.agg(
        F.count(F.lit(1)).alias("listing_rows"),
        *[F.count_if(F.col(f"approved_{m}")).alias(f"approved_{m}") for m in markets],
    )
    rows = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("market"),
                        F.col("listing_rows").alias("listing_rows"),
                        F.col(f"approved_{m}").alias("approved_rows"),
                    )
                    for m in markets
                ]
            )
        ).alias("r")
    ).select("r.market", "r.listing_rows", "r.approved_rows")
    return rows.withColumn(
        "approval_rate",
        F.when(F.col("listing_rows") > 0, F.col("approved_rows").cast("double") / F.col("listing_rows")),
    )


def approval_blockers(listings_dim: DataFrame, review_stats: DataFrame, markets: Iterable[str] = MARKETS) -> DataFrame:
    """Per market and criterion: listing rows that fail it, and those that fail nothing else.

    All counts come from one pass over the listings, and the result from one aggregate row.
    """
    criteria = {m: approval_criteria(policy_for(m), *map(F.col, _JUDGED)) for m in markets}
    failures = with_review_stats(listings_dim, review_stats).select(
        *[
            F.filter(F.array(*[F.when(~met, F.lit(name)) for name, met in of.items()]), lambda c: c.isNotNull()).alias(m)
            for m, of in criteria.items()
        ]
    )
    counts = [
        F.struct(
            F.lit(m).alias("market"),
            F.lit(name).alias("criterion"),
            F.count_if(F.array_contains(m, name)).alias("failing_rows"),
            F.count_if(F.array_contains(m, name) & (F.size(m) == 1)).alias("sole_failing_rows"),
        )
        for m, of in criteria.items()
        for name in of
    ]
    return failures.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def approval_replay(snapshots: DataFrame, listings: DataFrame, market: str | ApprovalPolicy = "new_york") -> DataFrame:
    """A market's approval of every listing at each of its score snapshots, and how it changed since the last one.

    ``snapshots`` are score rows of any time; of those sharing listing and time, the one with
    the most reviews and then the best rating counts.  A snapshot is judged with the
    listing's version in force at its time and dropped if there was none.  An unknown
    market gets the default policy.
    """
    totals = F.max(F.struct(F.col("number_of_reviews").alias("_n"), F.col("review_scores_rating").alias("_s")))
    taken = snapshots.dropna(subset=["listing_id", "scraped_at"]).groupBy("listing_id", "scraped_at")
    taken = taken.agg(totals.alias("totals")).select("listing_id", "scraped_at", "totals.*")
    versions = stage_listings(distinct_versions(listings)).select("listing_id", "listing_updated_at", *_OF_LISTING)
    in_force = as_of_join(taken, versions, "listing_id", "scraped_at", "listing_updated_at")
    judged = in_force.select("listing_id", "scraped_at", _flag(policy_for(market)).alias("is_quality_approved"))
    # A listing has a few snapshots a year, so its window is small.
    earlier = F.lag("is_quality_approved").over(Window.partitionBy("listing_id").orderBy("scraped_at"))
    now = F.col("is_quality_approved")
    change = F.when(earlier.isNull(), "first").when(earlier == now, "same").when(now, "gained").otherwise("lost")
    return judged.withColumn("approval_change", change)
