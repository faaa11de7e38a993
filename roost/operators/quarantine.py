"""Quarantine of rows that cannot be read or trusted, instead of silently defaulting or keeping them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roost.functions import is_blank, loose_date, money_to_decimal, rounded_bigint
from roost.operators.quality import ACCEPTED_VALUES, AT_LEAST_ZERO, NOT_NULL, RELATIONSHIPS, UNIQUE
from roost.operators.staging import stage_hosts, stage_listings, stage_reviews
from roost.operators.versions import CHOSEN, COPIES, marked_versions

REASON = "reason"

# Writes rows under a name and returns them read back.
Store = Callable[[DataFrame, str], DataFrame]

_KNOWN, _CHECK, _PASSES = "_known", "_check", "_passes"
_MARKS = (CHOSEN, COPIES, _CHECK, _PASSES)


def listing_quarantine_reason(listings: DataFrame) -> F.Column:
    """First reason that applies: missing id, unreadable price, unreadable nights; else NULL."""
    return (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("price").isNotNull() & money_to_decimal("price").isNull(), F.lit("bad_price"))
        .when(F.col("minimum_nights").isNotNull() & rounded_bigint("minimum_nights").isNull(), F.lit("bad_nights"))
    )


def split_listings(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, quarantined rows with id, raw price, raw nights and reason)."""
    marked = listings.withColumn(REASON, listing_quarantine_reason(listings))
    passing = marked.where(F.col(REASON).isNull()).drop(REASON)
    quarantined = marked.where(F.col(REASON).isNotNull()).select("id", "price", "minimum_nights", REASON)
    return passing, quarantined


def review_date_reason(reviews: DataFrame) -> F.Column:
    """'missing_date' for NULL or blank text, 'bad_date' for unreadable text; else NULL."""
    return F.when(loose_date("date").isNull(), F.when(is_blank("date"), F.lit("missing_date")).otherwise(F.lit("bad_date")))


def split_reviews_by_date(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dated landing rows, quarantined rows with id, listing, raw date and reason)."""
    marked = reviews.withColumn(REASON, review_date_reason(reviews))
    dated = marked.where(F.col(REASON).isNull()).drop(REASON)
    quarantined = marked.where(F.col(REASON).isNotNull()).select("id", "listing_id", "date", REASON)
    return dated, quarantined


def _failed(rows: DataFrame, table: str, check: Column, copies: Column) -> DataFrame:
    """Rows of any table with the check that they fail and how many copies of them do, in one layout."""
    return rows.select(
        F.lit(table).alias("table_name"),
        check.alias("failed_check"),
        F.to_json(F.struct(*[c for c in rows.columns if c not in _MARKS])).alias("row"),
        copies.cast("bigint").alias("copies"),
    )


def _other_versions(marked: DataFrame, table: str, key: str) -> DataFrame:
    """What ``marked_versions`` did not choose: rows without a key, older versions and repeats of the newest one."""
    left = F.col(COPIES) - F.col(CHOSEN).cast("int")
    return _failed(marked.where(left > 0), table, F.when(F.col(key).isNull(), NOT_NULL).otherwise(UNIQUE), left)


def _newest(marked: DataFrame) -> DataFrame:
    return marked.where(CHOSEN).drop(CHOSEN, COPIES)


def trusted_hosts(hosts: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """The newest version of each host, staged, and all other rows with the check they fail.

    Every row is marked once; ``store`` writes the marked rows, and both results read them there.
    """
    marked = store(marked_versions(hosts), "marked-hosts")
    return stage_hosts(_newest(marked)), _other_versions(marked, "hosts", "id")


def trusted_listings(listings: DataFrame, hosts: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """The newest version of each listing, staged, if it has a trusted host and no negative price; and all other rows.

    An older version never takes the place of a rejected one.
    """
    marked = store(marked_versions(listings), "marked-listings")
    known = hosts.select(F.col("host_id").alias(_KNOWN))
    staged = stage_listings(_newest(marked))
    check = (
        F.when(F.col("host_id").isNull(), NOT_NULL)
        .when(F.col(_KNOWN).isNull(), RELATIONSHIPS)
        .when(F.col("price_usd") < 0, AT_LEAST_ZERO)
    )
    judged = staged.join(known, F.col("host_id") == F.col(_KNOWN), "left").select(*staged.columns, check.alias(_CHECK))
    judged = store(judged, "judged-listings")
    rejected = _failed(judged.where(F.col(_CHECK).isNotNull()), "stage_listings", F.col(_CHECK), F.lit(1))
    return judged.where(F.col(_CHECK).isNull()).drop(_CHECK), _other_versions(marked, "listings", "id").unionAll(rejected)


def trusted_reviews(
    rated_reviews: DataFrame, listings: DataFrame, labels: Sequence[str], store: Store
) -> tuple[DataFrame, DataFrame]:
    """Staged reviews of trusted listings with an accepted label or none, one per review key; and all other rows."""
    known = listings.select(F.col("listing_id").alias(_KNOWN))
    staged = stage_reviews(rated_reviews)
    check = (
        F.when(F.col("listing_id").isNull(), NOT_NULL)
        .when(F.col(_KNOWN).isNull(), RELATIONSHIPS)
        .when(~F.col("review_sentiment").isin(*labels), ACCEPTED_VALUES)
    )
    judged = staged.join(known, F.col("listing_id") == F.col(_KNOWN), "left").select(
        *staged.columns, check.alias(_CHECK), check.isNull().alias(_PASSES)
    )
    # Of a key's rows, those that pass come first, so a rejected row never takes the place of a good one.
    marked = store(marked_versions(judged, "review_id", (_PASSES, "review_sentiment")), "marked-reviews")
    kept = F.col(CHOSEN) & F.col(_PASSES)
    left = F.col(COPIES) - kept.cast("int")
    failed = _failed(marked.where(left > 0), "stage_reviews", F.coalesce(_CHECK, F.lit(UNIQUE)), left)
    undated = _failed(rated_reviews.where("date IS NULL"), "rated_reviews", F.lit(NOT_NULL), F.lit(1))
    return marked.where(kept).select(*staged.columns), undated.unionAll(failed)
