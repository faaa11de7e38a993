"""Drift, references, hosts' own note rules and closures after complaints on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from conftest import assert_same_rows, data_dir, duck_for
from roost.operators import drift, note_rules, references
from roost.plans import profiles
from roost.schemas import AVAILABILITY, NOTE_RULES, SOURCE_REVIEWS
from roost.streaming.closures import closures_after_complaints_stream

OTHER = "OTHER_UNAVAILABILITY"
CALENDAR = "listing_id string, available_date date, is_available boolean, listing_notes_column string, unavailability_reason string"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_drift_is_near_the_exact_one(spark, folder):
    path = data_dir(folder)
    exact = {r[:2]: r[2:] for r in duck_for(path).execute(profiles.DELIVERY_DRIFT_SQL).fetchall()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in profiles.delivery_drift(spark, path).collect()}
    assert set(found) == set(exact)
    for column, values in exact.items():
        assert found[column][:2] == values[:2]
        assert found[column][2] == pytest.approx(values[2], abs=0.01)


def test_drift_of_sketches_beyond_their_size_and_of_empty_columns(spark):
    compared = {"t": {"k": "id", "n": "number", "s": "label"}}
    profile = lambda rows: drift.delivery_profile({"t": rows}, compared)
    wide = lambda first, rows: spark.range(first, first + rows).selectExpr("id AS k", "id % 1000 AS n", "'a' AS s")
    found = drift.compare_profiles(profile(wide(0, 2_000_000)), profile(wide(1_600_000, 1_000_000))).collect()
    assert {r.column_name: round(r["shift"], 2) for r in found} == {"k": 0.6, "n": 0.0, "s": 0.0}
    nothing = wide(0, 3).selectExpr("CAST(NULL AS bigint) AS k", "CAST(NULL AS bigint) AS n", "CAST(NULL AS string) AS s")
    for earlier, later, shares in ((nothing, wide(0, 3), (1.0, 0.0)), (wide(0, 3), wide(0, 3).limit(0), (0.0, None))):
        found = drift.compare_profiles(profile(earlier), profile(later)).collect()
        assert {tuple(r)[2:] for r in found} == {(*shares, None)}


def test_references_need_a_key_and_enough_known_rows(spark):
    numbers = lambda *values: spark.createDataFrame([(v, "same") for v in values], "id string, word string")
    tables = {
        "parent": numbers(*map(str, range(100)), None),
        "child": numbers(*["7"] * 95, *["x"] * 5, None),
        "stranger": numbers(*["7"] * 94, *["x"] * 6),
        "empty": numbers(None, None),
    }
    found = references.discover_references(references.column_values(tables))
    assert found.collect() == [("child", "id", "parent", "id", 100, 5)]
    assert references.discover_references(references.column_values(tables), least_found=0.5).count() == 2


def test_own_rules_cover_whole_notes_of_their_host_only(spark):
    rules = [
        ("h", 5, "%Festival%", "EVENT"), ("h", None, "%", "ANY"), ("h", 5, "%VAL%", "EARLIER"), ("h", 1, "late_keys", "SCORE"),
        ("h", 2, "a%b", "ENDS"), ("h", 2, "%ß\\%", "SLASH"), ("h", 2, "é", "LETTER"), ("h", 2, "", "EMPTY"), ("h", 9, "a%b", "LATER"),
        ("g", 1, "%festival%", "OTHER_HOST"), (None, 1, "%", "NOBODY"), ("g", 1, None, "X"), ("g", 1, "%", None), ("k", 3, "%x%yz%", "TWO"),
    ]
    notes = {
        ("1", "big FESTIVAL here"): "EARLIER", ("1", "late_keys"): "SCORE", ("1", "late keys"): "ANY", ("1", "A\nand\nB"): "ENDS",
        ("1", "ß\\"): "SLASH", ("1", "É"): "LETTER", ("1", ""): "EMPTY", ("1", None): OTHER, ("2", "festival"): "OTHER_HOST",
        ("2", "quiet"): OTHER, ("3", "festival"): OTHER, (None, "festival"): OTHER, ("4", "festival"): OTHER, ("5", "1x2yz"): "TWO", ("5", "yzx"): OTHER,
    }
    day = dt.date(2024, 1, 1)
    rows = [(listing, day, False, note, OTHER) for listing, note in notes] + [("1", day, True, "festival", "HOLIDAY")] * 2
    owners = spark.createDataFrame([("1", "h"), ("2", "g"), ("3", None), ("5", "k")], "listing_id string, host_id string")
    calendar, table = spark.createDataFrame(rows, CALENDAR), spark.createDataFrame(rules * 2, NOTE_RULES)
    found = note_rules.classify_with_host_rules(calendar, owners, table)
    expected = [(listing, day, False, note, reason) for (listing, note), reason in notes.items()] + rows[-2:]
    assert_same_rows(found.collect(), expected)
    assert_same_rows(note_rules.classify_with_host_rules(calendar, owners, table.limit(0)).collect(), rows)


def test_rules_are_filed_under_their_rarest_piece(spark):
    rules = [("h", 1, f"%{word}ing%", "R") for word in ("paint", "clean", "build")]
    filed = note_rules.file_rules(spark.createDataFrame(rules, NOTE_RULES)).collect()
    assert {r.pattern: r.piece for r in filed} == {"%painting%": "ain", "%cleaning%": "ani", "%building%": "bui"}


def test_closures_meet_complaints_in_any_order_and_across_restarts(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)

    def arrive(table, schema, *rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))

    def stored():
        found = closures_after_complaints_stream(spark, folder, max_files_per_trigger=1).collect()
        return sorted((r.listing_id, r.review_date, r.available_date, r.days_after) for r in found)

    complaint = lambda listing, n, label="negative": (listing, day(n), "guest", "text", label)
    closed = lambda listing, n, free=False: (listing, day(n), free, None)
    arrive("rated_reviews", SOURCE_REVIEWS, complaint("a", 0), complaint("a", 0), complaint(None, 0), complaint("b", 0, "positive"))
    arrive("availability", AVAILABILITY, closed("a", 0), closed("a", 1), closed("a", 30), closed("a", 31), closed("a", 2, True), closed("b", 1), closed(None, 1))
    first = [("a", day(0), day(1), 1), ("a", day(0), day(30), 30)]
    assert stored() == first
    assert stored() == first
    # Rows that come late, again, or before their other side.
    arrive("availability", AVAILABILITY, closed("a", 1), closed("c", -399), closed("a", 29))
    assert stored() == sorted([*first, ("a", day(0), day(29), 29)])
    arrive("rated_reviews", SOURCE_REVIEWS, complaint("c", -400), complaint("a", 0))
    assert stored() == sorted([*first, ("a", day(0), day(29), 29), ("c", day(-400), day(-399), 1)])
