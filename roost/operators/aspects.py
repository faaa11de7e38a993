"""Reading what guests say about single aspects of a stay.

A review names any number of aspects, each with a label.  Repeated rows and entries are
reduced to one row per review first, map-side, so a listing or host with a large share of
all reviews is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roost.functions.text import NEGATIVE, POSITIVE, normalise_label

HOST_ASPECT = "host"


def _entry_exists(aspect: str, label: str | None = None) -> Column:
    """True if the row has an entry for the aspect (with the label, if one is given)."""

    def matches(entry: Column) -> Column:
        named = normalise_label(entry.aspect) == aspect
        return F.coalesce(named if label is None else named & (normalise_label(entry.sentiment) == label), F.lit(False))

    return F.coalesce(F.exists("aspects", matches), F.lit(False))


def host_response_quality(review_aspects: DataFrame, listings: DataFrame) -> DataFrame:
    """Per host: reviews of its listings, those that speak of the host, and those that do so negatively.

    Rows sharing a review id are one review of each host they reach.  A listing that names
    several hosts over time counts for each.
    """
    owners = listings.select(F.col("id").alias("listing_id"), "host_id").dropna().distinct()
    rows = review_aspects.where("review_id IS NOT NULL").groupBy("listing_id", "review_id").agg(
        F.bool_or(_entry_exists(HOST_ASPECT)).alias("mention"),
        F.bool_or(_entry_exists(HOST_ASPECT, NEGATIVE)).alias("negative"),
    )
    reviews = rows.join(owners, "listing_id").groupBy("host_id", "review_id").agg(
        F.bool_or("mention").alias("mention"), F.bool_or("negative").alias("negative")
    )
    return reviews.groupBy("host_id").agg(
        F.count("*").alias("total_reviews"),
        F.count_if("mention").alias("host_mentions"),
        F.count_if("negative").alias("negative_mentions"),
        (F.count_if("negative") / F.count("*")).alias("negative_share"),
    )


def listing_aspect_quality(review_aspects: DataFrame) -> DataFrame:
    """Per listing and aspect: reviews that name it, praise it and criticise it, and their mean rating.

    Rows sharing review and listing are one review with its greatest rating.  A review that
    praises and criticises the same aspect counts in both.
    """
    review = ["listing_id", "review_id"]
    known = review_aspects.dropna(subset=review)
    ratings = known.groupBy(*review).agg(F.max("rating").alias("rating"))
    entries = known.select(*review, F.explode("aspects").alias("entry")).select(
        *review, normalise_label("entry.aspect").alias("aspect"), normalise_label("entry.sentiment").alias("label")
    )
    named = entries.where("aspect != ''").groupBy(*review, "aspect").agg(
        F.count_if(F.col("label") == POSITIVE).alias("praise"), F.count_if(F.col("label") == NEGATIVE).alias("criticism")
    )
    return named.join(ratings, review).groupBy("listing_id", "aspect").agg(
        F.count("*").alias("mentions"),
        F.count_if(F.col("praise") > 0).alias("positive_mentions"),
        F.count_if(F.col("criticism") > 0).alias("negative_mentions"),
        F.avg("rating").alias("avg_rating"),
    )
