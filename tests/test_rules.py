"""Approval policies and note profiles against hand-derived expectations."""

from __future__ import annotations

from decimal import Decimal

import pytest

from roost.operators.approval import listing_approval_markets
from roost.operators.rules import CLIENT_PROFILES, MARKETS, unavailability_reason
from pyspark.sql import functions as F

# name, room type, price, nights, review count, score, then the expected flag per
# market in the order new_york, san_francisco, tokyo, london, default.
APPROVAL_CASES = [
    ("Loft", "Private room", "100", 2, 5, 4.0, "TTFFT"),
    ("Loft", "Private room", "100", 2, 0, None, "TFFTT"),
    ("Loft", "Private room", "100", 2, 4, 5.0, "FTFTT"),
    ("Loft", "Private room", "50", 30, 5, 4.2, "TFFTT"),
    ("Loft", "Private room", "49.99", 2, 5, 5.0, "FFFTT"),
    ("Loft", "Shared room", "75", 14, 1, 3.8, "FTFFT"),
    ("Loft", "Hotel room", "2000", 365, 1, 3.5, "FFFFT"),
    ("Loft", "Entire home/apt", "3000", 7, 3, None, "FFTFF"),
    ("違法 room", "Entire home/apt", "3000", 7, 3, 5.0, "FFFFF"),
    ("Greatest view", "Private room", "100", 2, 5, 5.0, "FTFTF"),
    ("Please stay", "Private room", "100", 2, 5, 5.0, "TFFTT"),
    ("Summer sublet", "Private room", "100", 2, 5, 5.0, "TTFFT"),
    (None, "Private room", "100", 2, 5, 5.0, "FFFFF"),
    ("Loft", "Private room", None, 2, 5, 5.0, "FFFFF"),
    ("Loft", "Private room", "100", 2, None, 5.0, "FTFFF"),
    ("Loft", "private room", "100", 2, 5, 5.0, "FFFFF"),
]


def test_market_policies_match_hand_table(spark):
    rows = [
        (str(i), name, room, Decimal(price) if price else None, nights, n, s)
        for i, (name, room, price, nights, n, s, _) in enumerate(APPROVAL_CASES)
    ]
    dim = spark.createDataFrame(
        rows,
        "listing_id string, listing_name string, room_type string, price_usd decimal(10,2), "
        "minimum_nights bigint, n bigint, s double",
    )
    stats = dim.select("listing_id", F.col("n").alias("review_count"), F.col("s").alias("review_score"))
    flags = listing_approval_markets(dim.drop("n", "s"), stats).orderBy(F.col("listing_id").cast("int")).collect()
    for row, case in zip(flags, APPROVAL_CASES):
        got = "".join("T" if row[f"approved_{m}"] else "F" for m in MARKETS)
        assert got == case[-1], (case, got)


def test_listing_without_statistics_counts_as_unreviewed(spark):
    dim = spark.createDataFrame(
        [("1", "Loft", "Private room", Decimal("100"), 2)],
        "listing_id string, listing_name string, room_type string, price_usd decimal(10,2), minimum_nights bigint",
    )
    stats = spark.createDataFrame([], "listing_id string, review_count bigint, review_score double")
    row = listing_approval_markets(dim, stats).collect()[0]
    assert [row[f"approved_{m}"] for m in MARKETS] == [True, False, False, True, True]


# note, base reason, and the profiles whose result differs with that result
NOTE_CASES = [
    ("Christmas break", "HOLIDAY_CLOSURE", {}),
    ("Closed for Christmas", "HOLIDAY_CLOSURE", {"corporate_client": "LISTING_SUSPENDED"}),
    ("bank holiday", "HOLIDAY_CLOSURE", {"corporate_client": "OTHER_UNAVAILABILITY"}),
    ("Blocked by owner", "HOST_PERSONAL_USE", {"managed_properties": "OTHER_UNAVAILABILITY"}),
    ("family visit", "OTHER_UNAVAILABILITY", {"managed_properties": "HOST_PERSONAL_USE"}),
    ("Closed for repair", "MAINTENANCE_OR_REPAIR", {}),
    ("Repair needed", "OTHER_UNAVAILABILITY", {}),
    ("calendar update", "MAINTENANCE_OR_REPAIR", {}),
    ("Setting up", "CLEANING_OR_TURNOVER", {}),
    ("deep clean", "CLEANING_OR_TURNOVER", {}),
    ("Clean sheets", "OTHER_UNAVAILABILITY", {}),
    ("CLOISED", "LISTING_SUSPENDED", {}),
    ("new closet", "LISTING_SUSPENDED", {}),
    ("no more bookings", "OTHER_UNAVAILABILITY", {"boutique_hotels": "LISTING_SUSPENDED"}),
    ("owner out of town", "OTHER_UNAVAILABILITY", {"vacation_rentals": "HOST_PERSONAL_USE"}),
    ("jazz festival", "OTHER_UNAVAILABILITY", {"special_events": "EVENT_BLOCK"}),
    ("closed for festival", "LISTING_SUSPENDED", {}),
    ("", "OTHER_UNAVAILABILITY", {}),
    (None, "OTHER_UNAVAILABILITY", {}),
]


@pytest.mark.parametrize("profile", ("base", *CLIENT_PROFILES))
def test_note_profiles_match_hand_table(spark, profile):
    df = spark.createDataFrame([(i, note) for i, (note, _, _) in enumerate(NOTE_CASES)], "i int, notes string")
    got = [r[0] for r in df.orderBy("i").select(unavailability_reason(F.col("notes"), profile)).collect()]
    expected = [changes.get(profile, base) for _, base, changes in NOTE_CASES]
    assert got == expected


def test_unknown_profile_uses_base_rules(spark):
    df = spark.createDataFrame([("family visit",), ("bank holiday",)], "notes string")
    got = [r[0] for r in df.select(unavailability_reason(F.col("notes"), "no_such_profile")).collect()]
    assert got == ["OTHER_UNAVAILABILITY", "HOLIDAY_CLOSURE"]
