"""Calendar analytics over classified availability rows.

A listing's calendar holds at most one row per day plus a few repeats, so no
(listing, day) group can grow with the data; per-listing work is bounded by
the calendar length.  Every aggregation combines map-side before shuffling.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roost.functions import month_start
from roost.operators.rules import (
    BASE_PROFILE,
    CLIENT_PROFILES,
    UnavailabilityProfile,
    reason_from_matches,
    shared_rule_matches,
)


def _blocked(staged: DataFrame) -> DataFrame:
    # NULL availability is unknown, not blocked.
    return staged.where(F.col("is_available") == F.lit(False))


def availability_reason_counts(staged: DataFrame) -> DataFrame:
    """Per listing and reason: distinct blocked days (repeats count once)."""
    return (
        _blocked(staged)
        .groupBy("listing_id", "unavailability_reason")
        .agg(F.count_distinct("available_date").alias("blocked_days"))
    )


def monthly_unavailability_by_reason(staged: DataFrame) -> DataFrame:
    """Per month and reason: distinct blocked (listing, day) pairs."""
    return (
        _blocked(staged)
        .groupBy(month_start("available_date").alias("month"), "unavailability_reason")
        .agg(F.count_distinct("listing_id", "available_date").alias("listing_days"))
    )


def _share(blocked: F.Column, open_: F.Column) -> F.Column:
    total = blocked + open_
    return F.when(total > 0, blocked.cast("double") / total)


def listing_occupancy(availability: DataFrame) -> DataFrame:
    """Per listing: calendar, open, blocked and unknown days and the blocked share.

    A day is blocked if any of its rows says unavailable, else open if one
    says available, else unknown; repeated and conflicting rows resolve so.
    """
    days = availability.groupBy("listing_id", "available_date").agg(
        F.bool_or(F.col("is_available") == F.lit(False)).alias("_any_false"),
        F.bool_or(F.col("is_available") == F.lit(True)).alias("_any_true"),
    )
    blocked = F.coalesce(F.col("_any_false"), F.lit(False))
    open_ = ~blocked & F.coalesce(F.col("_any_true"), F.lit(False))
    per_listing = days.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("calendar_days"),
        F.count_if(open_).alias("open_days"),
        F.count_if(blocked).alias("blocked_days"),
        F.count_if(~blocked & ~open_).alias("unknown_days"),
    )
    return per_listing.withColumn("blocked_share", _share(F.col("blocked_days"), F.col("open_days")))


def host_availability_summary(occupancy: DataFrame, listings: DataFrame) -> DataFrame:
    """Per host: listings with a calendar, open and blocked days and the blocked share.

    Ownership is the distinct (listing id, host id) pairs of the listings
    table; a listing owned by two hosts counts for each.
    """
    owners = (
        listings.where(F.col("id").isNotNull() & F.col("host_id").isNotNull())
        .select(F.col("id").alias("_owned_id"), "host_id")
        .distinct()
    )
    joined = occupancy.join(owners, F.col("listing_id") == F.col("_owned_id"), "inner")
    per_host = joined.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings_with_calendar"),
        F.sum("open_days").cast("bigint").alias("open_days"),
        F.sum("blocked_days").cast("bigint").alias("blocked_days"),
    )
    return per_host.withColumn("blocked_share", _share(F.col("blocked_days"), F.col("open_days")))


def availability_conflicts(availability: DataFrame) -> DataFrame:
    """Days reported both available and unavailable, with the rows of each value."""
    counted = availability.groupBy("listing_id", "available_date").agg(
        F.count_if(F.col("is_available") == F.lit(True)).alias("true_rows"),
        F.count_if(F.col("is_available") == F.lit(False)).alias("false_rows"),
        F.count_if(F.col("is_available").isNull()).alias("null_rows"),
    )
    return counted.where((F.col("true_rows") > 0) & (F.col("false_rows") > 0))


def profile_reason_shift(availability: DataFrame, profiles: Iterable[str] = CLIENT_PROFILES) -> DataFrame:
    """How each client profile changes reasons against the base rules, per reason pair.

    Each distinct rule is matched once per row (profiles share most rules),
    every profile's reason is derived from those matches in one projection of
    one scan, then unpivoted; only rows whose reasons differ are grouped and
    counted.
    """
    profiles = tuple(profiles)
    match_columns, names = shared_rule_matches(F.col("notes"), (BASE_PROFILE, *profiles))
    matched = availability.select(*match_columns)
    reasons = matched.select(
        reason_from_matches(BASE_PROFILE, names).alias("base_reason"),
        *[reason_from_matches(p, names).alias(f"_r_{p}") for p in profiles],
    )
    pairs = reasons.select(
        "base_reason",
        F.explode(
            F.array(*[F.struct(F.lit(p).alias("profile"), F.col(f"_r_{p}").alias("profile_reason")) for p in profiles])
        ).alias("p"),
    ).select("p.profile", "base_reason", "p.profile_reason")
    return (
        pairs.where(F.col("base_reason") != F.col("profile_reason"))
        .groupBy("profile", "base_reason", "profile_reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def listing_blocked_runs(availability: DataFrame) -> DataFrame:
    """Each listing's unbroken runs of blocked days: first and last day and length.

    A day is blocked if any of its rows says unavailable, so repeated rows do not
    matter.  Within a run, the date minus its place among the blocked days is constant.
    """
    days = _blocked(availability).select("listing_id", "available_date").distinct()
    place = F.row_number().over(Window.partitionBy("listing_id").orderBy("available_date"))
    runs = days.withColumn("_run", F.date_sub("available_date", place))
    return runs.groupBy("listing_id", "_run").agg(
        F.min("available_date").alias("start_date"),
        F.max("available_date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
    ).drop("_run")


def unavailability_cost(staged: DataFrame, listings: DataFrame, profile: UnavailabilityProfile = BASE_PROFILE) -> DataFrame:
    """Per host, month and reason: blocked days, those with a known price, and their value at list price.

    ``staged`` is the calendar classified with ``profile``; ``listings`` has one staged row
    per listing.  A blocked day counts once; if its rows give several reasons, the one whose
    rule comes first.  Days are counted per listing before prices are joined, so a listing
    with many rows is reduced map-side.  Days without a known host have a NULL host.
    """
    reasons = F.array(*[F.lit(r) for r in dict.fromkeys([*(rule.reason for rule in profile.rules), profile.fallback])])
    days = _blocked(staged).groupBy("listing_id", "available_date").agg(
        F.min(F.array_position(reasons, F.col("unavailability_reason"))).cast("int").alias("place")
    )
    month = month_start("available_date").alias("month")
    counted = days.groupBy("listing_id", month, F.element_at(reasons, F.col("place")).alias("unavailability_reason"))
    counted = counted.agg(F.count("*").alias("days"))
    prices = listings.select("listing_id", "host_id", F.when(F.col("price_usd") >= 0, F.col("price_usd")).alias("price"))
    return counted.join(prices, "listing_id", "left").groupBy("host_id", "month", "unavailability_reason").agg(
        F.sum("days").alias("blocked_days"),
        F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("days"))), F.lit(0)).alias("priced_days"),
        F.sum(F.col("price") * F.col("days")).cast("decimal(20,2)").alias("list_value"),
    )
