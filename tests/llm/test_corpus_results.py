"""Whole corpus jobs on small tables, compared column by column with plain versions.

All texts, pages and labels are made up for these tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import sys
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roost.llm import decontamination, inner_product, language, mixing, queries, samples, shingle_join, site_lines, web_archive

sys.path.append(os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
import corpus_pipeline


def _text(draw, words, n):
    return " ".join(draw.choices(words, k=n))


@pytest.fixture(scope="module")
def corpus(spark):
    """A folder with documents in two invented languages, near copies, and leaked benchmark passages."""
    draw = random.Random(11)
    tongues = {"xx": ["tolo", "mari", "pendu", "olaso", "rimo"], "yy": ["krzt", "wschd", "pfrkt", "tszk", "grbd"]}
    items = [(i, " ".join(f"item{i}word{j}" for j in range(14))) for i in range(5)] + [(5, "Yes")]
    texts = []
    for i in range(240):
        lang = "xx" if i % 3 else "yy"
        own = [w + draw.choice("aeiou") for w in tongues[lang]] + tongues[lang]
        texts.append((_text(draw, [a + b for a in own for b in ("", "n", "s")], draw.randint(20, 90)), lang))
    texts[7] = (texts[6][0] + " extra", "xx")
    texts[9] = (texts[8][0] + " " + items[2][1], "yy")
    texts[10] = ("yes " + texts[10][0], "xx")
    texts += [(None, None), ("", None), ("Yes", "xx")]
    rows = [(i, t, lang, None if i % 9 == 0 else f"s{i % 4}") for i, (t, lang) in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, items


def test_shards_follow_byte_sums(spark, corpus):
    folder, rows, _ = corpus
    found = {r.doc_id: r for r in queries.balanced_shards(spark, folder).collect()}
    size = {i: 16 + len((t or "").encode()) for i, t, *_ in rows}
    assert {i: (r["size"], r.text_crc32) for i, r in found.items()} == {i: (size[i], zlib.crc32((t or "").encode())) for i, t, *_ in rows}
    by_shard = [[i for i in sorted(found) if found[i].shard == s] for s in range(40)]
    assert sum(by_shard, []) == sorted(found)
    assert all(sorted(found[i].slot for i in part) == list(range(len(part))) for part in by_shard)
    assert all(abs(sum(size[i] for i in part) - sum(size.values()) / 40) <= max(size.values()) for part in by_shard)


def test_benchmark_hits_are_those_of_all_windows(spark, corpus):
    folder, rows, items = corpus
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for r in queries.benchmark_leaks(spark, folder).collect():
        own, hit, met = words(rows[r.doc_id][1]), set(), set()
        for item, text in items:
            w = words(text)
            for window in {tuple(w[i : i + 10]) for i in range(max(1, len(w) - 9))}:
                for at in range(len(own) - len(window) + 1):
                    if tuple(own[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        met.add(str(item))
        digest = hashlib.sha256(",".join(sorted(met)).encode()).hexdigest()
        assert tuple(r)[1:] == (len(own), len(hit), len(met), digest, bool(hit))


def _sainte_lague(targets, seats):
    won = Counter()
    for _ in range(seats):
        won[max(targets, key=lambda s: (targets[s] / (2 * won[s] + 1), -s))] += 1
    return won


def test_shards_get_their_quotas_of_every_source(spark):
    targets = {1: 700.0, 2: 2100.0, 3: 64.0, 4: 5000.0}
    rows = spark.createDataFrame(list(targets.items()), "source_rank int, target double")
    found = {(r.shard, r.source_rank): r.blocks for r in mixing.block_quotas(rows, 6, 16).collect()}
    seats = round(sum(targets.values()) / 16)
    upto = [_sainte_lague(targets, seats * step // 6) for step in range(7)]
    assert found == {(s, t): upto[s + 1][t] - upto[s][t] for s in range(6) for t in targets}


def test_every_shard_holds_the_mix(spark):
    draw = random.Random(6)
    docs = [(i, f"s{min(3, i % 7)}", draw.randint(1, 30)) for i in range(4000)]
    table = spark.createDataFrame(docs, "doc_id long, source string, words long")
    mixed = mixing.mix_sources(table, "source", F.col("words"), "doc_id", shards=5).collect()
    assert all(len(r.shards) == r.copies for r in mixed)
    held, targets = Counter(), {r.source: r.target for r in mixed}
    for r in mixed:
        for shard in r.shards:
            held[shard, r.source] += r["size"]
    assert {shard for shard, _ in held} == set(range(5))
    for (shard, source), words in held.items():
        assert words == pytest.approx(targets[source] / 5, abs=150)


def test_pipeline_keeps_clean_documents_only(spark, corpus):
    folder, rows, items = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        kept[name] = {r.doc_id for r in docs.collect()}
    everything = {r[0] for r in rows}
    assert everything - kept["known languages"] >= {240, 241}
    # The near copy goes, the passage goes, a lone "yes" in a long text stays.
    assert 6 in kept["distinct texts"] and 7 not in kept["distinct texts"]
    assert kept["distinct texts"] - kept["without benchmark"] == {9} | ({242} & kept["distinct texts"])
    assert len(kept["without benchmark"]) >= 230
    shards = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in shards} <= kept["without benchmark"]


def test_texts_stay_if_no_language_is_known(spark):
    docs = spark.createDataFrame([(i, "some words", None) for i in range(5)] + [(None, "x", "en")], "id long, text string, lang string")
    assert language.in_known_language(docs, "id", "text", "lang").count() == 6


def test_short_items_count_only_in_short_documents(spark):
    docs = spark.createDataFrame([(1, "yes"), (2, "well yes"), (3, "yes we can do that"), (4, None)], "id long, text string")
    items = spark.createDataFrame([(1, "Yes")], "item_id long, text string")
    assert {r.id for r in decontamination.without_benchmark(docs, "text", items).collect()} == {3, 4}


def test_samples_are_bounded_in_rows_and_bytes(spark):
    docs = spark.range(3000).selectExpr("id % 2 AS id", "concat('text ', id) AS text")
    labels = docs.selectExpr("id", "id AS label")
    assert len(samples.labelled_texts(docs, labels, "id", "text", 100)) < 500
    few = spark.range(400).selectExpr("id", "repeat('x', 1000) AS text")
    sample = samples.labelled_texts(few, few.selectExpr("id", "0 AS label"), "id", "text", 1000, most_bytes=100_000)
    assert 50 < len(sample) < 160


def test_site_lines_are_judged_by_the_other_pages(spark):
    draw = random.Random(8)
    lines = [f"line {i}" for i in range(12)]
    hosts = ["one", "two", "two", *["many"] * 30]
    pages = [(i, h, draw.choices(lines, weights=range(1, 13), k=draw.randint(0, 8))) for i, h in enumerate(hosts)]
    found = site_lines.drop_site_boilerplate(
        spark.createDataFrame(pages, "id long, host string, lines array<string>"), "id", F.col("host"), F.col("lines"), ratio=0.4
    )
    texts = {r.id: r.text for r in found.collect()}
    for i, host, own in pages:
        others = [set(p[2]) for p in pages if p[1] == host and p[0] != i]
        assert texts[i] == "\n".join(x for x in own if not others or sum(x in o for o in others) <= 0.4 * len(others))


def test_records_of_other_archives(spark):
    record = lambda *lines: gzip.compress(("\r\n".join(["WARC/1.0", *lines]) + "\r\n\r\n").encode() + b"First\r\n\r\nsecond\r\n\r\n")
    members = [
        record("WARC-Type: conversion", "WARC-Record-ID: <a>", "Content-Type: text/plain", "Content-Length: 15"),
        record("warc-type:conversion", "warc-record-id:<b>", "content-type: text/plain"),
        record("WARC-Type: metadata", "WARC-Record-ID: <c>", "Content-Length: many"),
        record("WARC-Record-ID: <d>", "Content-Type: application/http; msgtype=response", "Content-Length: 15"),
        gzip.compress(b"no record"),
    ]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/other.warc.gz"
    with open(path, "wb") as file:
        file.write(b"".join(members))
    files = spark.createDataFrame([(f"file://{path}", sum(map(len, members)))], "path string, bytes long")
    found = {r.record_id: (r.record_type, bytes(r.payload)) for r in web_archive.read_archives(files, split_bytes=100).collect()}
    whole = b"First\r\n\r\nsecond"
    assert found == {"a": ("conversion", whole), "b": ("conversion", whole), "c": ("metadata", whole), "d": (None, b"second")}


def test_short_vectors_get_no_queries():
    longest, firsts = np.array([1.0, 5.0, 40.0]), np.array([0, 2, 3])
    reach = inner_product.first_reachable(np.array([1.0, 1.0, 2.0, 1.0, 0.0]), np.array([41, 6, 10, -3, 1]), longest, firsts, 4)
    assert reach.tolist() == [4, 3, 2, 0, 4]


@pytest.mark.parametrize("spread", [3, 60])
def test_large_groups_of_near_copies_match_all_pairs(spark, spread):
    """Copies of one text, each with changes of its own: some are linked through others only, some not at all."""
    draw = random.Random(spread)
    base = [f"w{i}" for i in range(80)]
    texts = []
    for i in range(150):
        words = list(base)
        for at in draw.sample(range(80), draw.choice([0, 1, 1, 2, spread % 7 + 1])):
            words[at] = f"x{draw.randrange(spread)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[j : j + 3]) for j in range(78)} for t in texts]
    component = list(range(150))
    for a in range(150):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and component[a] != component[b]:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    # Documents 0 to 2 have no key; they still link others.
    expected = {}
    for i in range(3, 150):
        expected[i] = min(j for j in range(3, 150) if component[j] == component[i])
    docs = spark.createDataFrame([(i if i > 2 else None, t) for i, t in enumerate(texts)], "id long, text string")
    found = shingle_join.similar_documents(docs, "id", "text", length=3, percent=90, block_sets=20).collect()
    assert len(found) == 150
    assert {r.id: r.component_id for r in found if r.id is not None} == expected
