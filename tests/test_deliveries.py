"""Deliveries merged into a standing warehouse: equal to one build, written only where something changed."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from conftest import assert_same_rows
from roost.operators import deltas
from roost.operators.versions import latest_versions
from roost.plans.deliveries import DELIVERY, DeliveredWarehouse
from roost.schemas import SOURCE_HOSTS, SOURCE_LISTINGS, SOURCE_REVIEWS
from roost.sources import fresh_work_path

START = dt.datetime(2024, 1, 1)


def _day(n):
    return START + dt.timedelta(days=n)


def _rows(seed):
    """Made-up source rows in which hosts change, listings move and labels are corrected."""
    draw = random.Random(seed)
    pick = lambda prefix, n: draw.choice([None, *[f"{prefix}{i}" for i in range(n)]])
    hosts = [(pick("h", 8), draw.choice(["Ana", " Bo", None]), draw.choice("tf"), START, _day(draw.randrange(9))) for _ in range(12)]
    listings = [
        (pick("l", 20), "u", "n", "Private room", "2", str(draw.randrange(50, 55)), pick("h", 10), _day(draw.randrange(5)), _day(draw.randrange(9)))
        for _ in range(25)
    ]
    reviews = [
        (pick("l", 22), draw.choice([None, START.date(), _day(3).date()]), draw.choice("xyz"), "c", draw.choice(["positive", " Negative", "neutral", "mixed", None]))
        for _ in range(80)
    ]
    return hosts, listings, reviews


@pytest.fixture
def warehouse(spark):
    return DeliveredWarehouse(spark, fresh_work_path(spark, "delivery-test"))


def _tables(spark, rows):
    return [spark.createDataFrame(r, s) for r, s in zip(rows, (SOURCE_HOSTS, SOURCE_LISTINGS, SOURCE_REVIEWS), strict=True)]


def test_deliveries_add_up_to_one_build(spark, warehouse):
    parts = [_rows(seed) for seed in range(3)]
    for part in parts:
        warehouse.merge(*_tables(spark, part))
    hosts, listings, reviews = _tables(spark, [sum(t, []) for t in zip(*parts, strict=True)])
    changes = deltas.signed_changes(deltas.staged_review_keys(reviews).limit(0), deltas.staged_review_keys(reviews))
    whole = deltas.CurrentRows(latest_versions(hosts), latest_versions(listings), deltas.review_count_changes(changes))
    assert_same_rows(warehouse.summary().drop(DELIVERY).collect(), deltas.summarise(whole).collect())


def test_only_changed_hosts_are_written_and_repeats_change_nothing(spark, warehouse):
    host = lambda i, name="n": (i, name, "t", START, START)
    listing = lambda i, owner, updated=START: (i, "u", "n", "Private room", "1", "50", owner, START, updated)
    review = lambda i, label="positive": (i, START.date(), "x", "c", label)
    first = [host(i) for i in "abcd"], [listing("1", "a"), listing("2", "b"), listing("3", "c")], [review("1"), review("2")]
    # Listing 1 moves from a to b, listing 9 belongs to nobody known; c's host row comes again.
    second = [host("c"), host("e")], [listing("1", "b", _day(1)), listing("9", "z")], [review("2"), review("9")]
    warehouse.merge(*_tables(spark, first))
    for _ in range(2):
        warehouse.merge(*_tables(spark, second))
        written = spark.read.parquet(f"{warehouse.path}/summary/{warehouse.deliveries()[1]}")
        assert {r.host_id for r in written.collect()} == {"a", "b", "e"}
    changes = {r.host_id: (r.change, r.total_listings, r.total_reviews_on_listings) for r in warehouse.compared_summary("2024-02-01").collect()}
    assert changes == {"a": ("same", 0, 0), "b": ("same", 2, 2), "c": ("same", 1, 0), "d": ("same", 0, 0), "e": ("same", 0, 0)}
    assert spark.read.parquet(f"{warehouse.path}/summary/{warehouse.deliveries()[2]}").count() == 0


def test_a_delivery_that_failed_half_way_is_merged_again(spark, warehouse, monkeypatch):
    tables = _tables(spark, _rows(7))
    with monkeypatch.context() as patch:
        patch.setattr(deltas, "summarise", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.merge(*tables)
    assert warehouse.summary().count() == 0
    warehouse.merge(*tables)
    assert warehouse.summary().count() == len({r[0] for r in _rows(7)[0]} - {None})
