"""Approximate aggregates for large catalogues.

Each estimate is a mergeable sketch that Spark combines map-side, so a hot
group (a management company, a popular room type) is summarised inside each
task and only fixed-size sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log2 of the distinct-count sketch's buckets: about 1% relative error for large
# groups and near-exact counts for small ones, in at most a few kilobytes per group.
SKETCH_LOG2_BUCKETS = 13
# Quantile sketch accuracy: a relative rank error of 1 / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
TOP_LISTINGS = 100


def approx_distinct_reviewers_per_host(facts: DataFrame, log2_buckets: int = SKETCH_LOG2_BUCKETS) -> DataFrame:
    """Per host: exact fact rows and an estimate of distinct non-NULL reviewer names."""
    return facts.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("reviewer_name", F.lit(log2_buckets))).alias("approx_reviewers"),
    )


def approx_price_quantiles_by_room_type(
    staged_listings: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per room type: priced rows and approximate p50, p90 and p99 of the staged price.

    The returned quantiles are prices present in the group.
    """
    priced = staged_listings.where(F.col("price_usd").isNotNull()).select(
        "room_type", F.col("price_usd").cast("double").alias("_price")
    )
    q = F.percentile_approx("_price", list(QUANTILES), accuracy)
    return priced.groupBy("room_type").agg(F.count(F.lit(1)).alias("priced_rows"), q.alias("_q")).select(
        "room_type",
        "priced_rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def top_reviewed_listings(reviews: DataFrame, k: int = TOP_LISTINGS) -> DataFrame:
    """The ``k`` listings with the most landing review rows, with their row counts.

    Counting is a grouped count with map-side combination (each task ships
    one partial count per listing it saw), and the top ``k`` is taken per
    partition before the final merge, so no full sort happens.  The counts
    are exact, which is within any error bound.  Ties break by listing id.
    """
    counts = reviews.where(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("approx_rows")
    )
    return counts.orderBy(F.col("approx_rows").desc(), F.col("listing_id").asc()).limit(k)
