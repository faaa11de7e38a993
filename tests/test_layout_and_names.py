"""Files that filters can skip, and names one letter apart, against plain versions."""

from __future__ import annotations

import datetime as dt
import glob
import random
import tempfile

import pyarrow.parquet as pq

from conftest import assert_same_rows
from roost.operators.similar_names import similar_names
from roost.sources.layout import along_curve


def _files_to_read(path, column, value):
    """The share of files whose statistics allow the value in a column."""
    groups = [pq.ParquetFile(f).metadata.row_group(0) for f in glob.glob(f"{path}/*.parquet")]
    ranges = [next(g.column(i).statistics for i in range(g.num_columns) if g.column(i).path_in_schema == column) for g in groups]
    return sum(r.min is not None and r.min <= value <= r.max for r in ranges) / len(ranges)


def test_filters_on_either_column_skip_most_files(spark):
    draw = random.Random(2)
    start = dt.date(2020, 1, 1)
    # One host holds a third of all rows.
    host = lambda: "h500" if draw.random() < 0.33 else f"h{draw.randrange(1000):03d}"
    rows = [(host(), start + dt.timedelta(days=draw.randrange(1500)), i) for i in range(40_000)] + [(None, None, -1), ("h1", None, -2)]
    facts = spark.createDataFrame(rows, "host string, day date, n int")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/facts"
    along_curve(facts, ["host", "day"], 64).write.parquet(path)
    assert_same_rows(spark.read.parquet(path).collect(), rows)
    assert len(glob.glob(f"{path}/*.parquet")) > 40
    for value in ("h100", "h900"):
        assert _files_to_read(path, "host", value) < 0.3
    for days in (100, 750, 1400):
        assert _files_to_read(path, "day", start + dt.timedelta(days=days)) < 0.3
    assert along_curve(facts.limit(0), ["host", "day"], 4).count() == 0


def _one_apart(a, b):
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))}
    return b in edits or a in {b[:i] + b[i + 1 :] for i in range(len(b))} or (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def test_names_one_letter_apart_match_all_pairs(spark):
    draw = random.Random(4)
    names = ["".join(draw.choices("ab ", k=draw.randint(3, 7))) for _ in range(150)] + [None, "", "Éloïse", "eloïse", "éloise", "x" * 700, "x" * 701]
    rows = [(f"k{i % 90}" if i % 11 else None, n) for i, n in enumerate(names)]
    plain = {}
    for key, name in rows:
        name = " ".join((name or "").lower().split())
        if key and len(name) >= 4:
            plain.setdefault(name, set()).add(key)
    expected = [(a, b, len(plain[a]), len(plain[b])) for a in plain for b in plain if a < b and _one_apart(a, b)]
    found = similar_names(spark.createDataFrame(rows, "id string, name string"), "id", "name", least_length=4)
    assert_same_rows(found.collect(), expected)
