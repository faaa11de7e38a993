"""Properties over generated rows: classification and approval never yield NULL."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roost.operators.approval import listing_approval_markets
from roost.operators.rules import MARKETS, PROFILES, unavailability_reason

REASONS = {rule.reason for p in PROFILES.values() for rule in p.rules} | {"OTHER_UNAVAILABILITY"}
WORDS = ["closed", "CHRISTMAS", "owner use", "repair", " clean", "set up", "festival", "no more bookings",
         "違法", "tEsT", "lease", "\t", " ", "%", "_", "closet", ""]

notes = st.one_of(st.none(), st.text(max_size=30), st.lists(st.sampled_from(WORDS), max_size=4).map(" ".join))
names = st.one_of(st.none(), st.text(max_size=20), st.sampled_from(WORDS))
rooms = st.one_of(st.none(), st.sampled_from(["Entire home/apt", "Private room", "Shared room", "Hotel room",
                                              "private room", "", " Private room "]))
prices = st.one_of(st.none(), st.decimals(min_value=-100, max_value=100000, places=2, allow_nan=False))
counts = st.one_of(st.none(), st.integers(min_value=-1, max_value=50))
scores = st.one_of(st.none(), st.floats(min_value=0, max_value=100, allow_nan=False))
nights = st.one_of(st.none(), st.integers(min_value=-5, max_value=1000))

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(notes, min_size=1, max_size=40))
def test_every_note_gets_a_known_reason_under_every_profile(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, notes string")
    cols = [unavailability_reason(F.col("notes"), name).alias(name) for name in PROFILES]
    for row in df.select(*cols).collect():
        assert all(v in REASONS for v in row)


@SETTINGS
@given(st.lists(st.tuples(names, rooms, prices, nights, counts, scores), min_size=1, max_size=40))
def test_approval_flags_are_never_null(spark, rows):
    data = [
        (str(i), name, room, Decimal(price) if price is not None else None, n_nights, n, s)
        for i, (name, room, price, n_nights, n, s) in enumerate(rows)
    ]
    dim = spark.createDataFrame(
        data,
        "listing_id string, listing_name string, room_type string, price_usd decimal(10,2), "
        "minimum_nights bigint, n bigint, s double",
    )
    stats = dim.select("listing_id", F.col("n").alias("review_count"), F.col("s").alias("review_score"))
    flags = listing_approval_markets(dim.drop("n", "s"), stats).collect()
    assert len(flags) == len(data)
    for row in flags:
        assert all(row[f"approved_{m}"] in (True, False) for m in MARKETS)
        if row.listing_name is None:
            assert not any(row[f"approved_{m}"] for m in MARKETS)
