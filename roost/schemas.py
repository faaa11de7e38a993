"""Fixed schemas of the landing and source layouts.

Landing tables are read under these schemas, never inferred: a missing column
reads as NULL and a physical type mismatch fails fast instead of silently
changing meaning.
"""

from pyspark.sql import types as T

LANDING_HOSTS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_superhost", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

LANDING_LISTINGS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("listing_url", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("minimum_nights", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("host_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

LANDING_REVIEWS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("listing_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("comments", T.StringType()),
    ]
)

# Source (warehouse) layouts.  Hosts and listings share the landing layout.
SOURCE_HOSTS = LANDING_HOSTS
SOURCE_LISTINGS = LANDING_LISTINGS

SOURCE_REVIEWS = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("comments", T.StringType()),
        T.StructField("sentiment", T.StringType()),
    ]
)

AVAILABILITY = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("available_date", T.DateType()),
        T.StructField("is_available", T.BooleanType()),
        T.StructField("notes", T.StringType()),
    ]
)

LISTING_SCORES = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("number_of_reviews", T.LongType()),
        T.StructField("review_scores_rating", T.DoubleType()),
        T.StructField("scraped_at", T.TimestampType()),
    ]
)

# Earlier platform snapshots have the layout of the current one.
SCORE_HISTORY = LISTING_SCORES

REVIEW_ASPECTS = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("listing_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("rating", T.LongType()),
        T.StructField(
            "aspects",
            T.ArrayType(
                T.StructType([T.StructField("aspect", T.StringType()), T.StructField("sentiment", T.StringType())])
            ),
        ),
    ]
)

NOTE_RULES = T.StructType(
    [
        T.StructField("host_id", T.StringType()),
        T.StructField("priority", T.LongType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Review statistics consumed by the approval rules: one row per listing.
REVIEW_STATS = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("review_score", T.DoubleType()),
    ]
)

SCHEMAS = {
    "hosts": LANDING_HOSTS,
    "listings": LANDING_LISTINGS,
    "reviews": LANDING_REVIEWS,
    "rated_reviews": SOURCE_REVIEWS,
    "availability": AVAILABILITY,
    "listing_scores": LISTING_SCORES,
    "score_history": SCORE_HISTORY,
    "review_aspects": REVIEW_ASPECTS,
    "note_rules": NOTE_RULES,
    # Later deliveries have the layout of the first one.
    "next_hosts": SOURCE_HOSTS,
    "next_listings": SOURCE_LISTINGS,
    "next_rated_reviews": SOURCE_REVIEWS,
}
