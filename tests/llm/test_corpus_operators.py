"""Corpus operators against brute-force answers on small rows, odd ones included.

All texts are made up for these tests.
"""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roost.llm import (
    components, decontamination, inner_product, language, mixing, quality, sharding, shingle_join, site_lines, toxicity, web_archive
)

DOCS = "doc_id long, text string, source string, size long, shard int, _words long"


def _words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 6))) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    base, long = _words(1, 60), _words(2, 30_000)
    changed = [*base[:30], "changed", *base[31:]]
    texts = [" ".join(base), " ".join(base), " ".join(changed).upper(), " ".join(long), " ".join(long[:-1]), None, "", " \t\n", "one", "One", "two words", "é ü"]
    texts += [" ".join(_words(i, 40)) for i in range(3, 30)]
    return [(i, t, [None, "a", "b"][i % 3], -1, 7, 5) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def _shingles(text, length):
    words = (text or "").lower().split()
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


@pytest.mark.parametrize("length, percent, block", [(3, 90, 2000), (5, 80, 2)])
def test_similar_groups_match_all_pairs(docs, rows, length, percent, block):
    sets = {r[0]: _shingles(r[1], length) for r in rows}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {i: new if c == old else c for i, c in component.items()}
    found = shingle_join.similar_documents(docs, "doc_id", "text", length=length, percent=percent, block_sets=block)
    assert {tuple(r) for r in found.collect()} == {(i, len(sets[i]), component[i]) for i in sets}


def test_labels_of_components_take_no_further_round(spark, monkeypatch):
    draw = random.Random(5)
    chain, wheel = [(i, i + 1) for i in range(40)], [(100, i) for i in range(101, 140)]
    pairs = [*chain, *wheel, (7, 7), (3, 2), *((draw.randint(200, 300), draw.randint(200, 300)) for _ in range(70))]
    least = {i: i for pair in pairs for i in pair}
    for a, b in pairs:
        old, new = max(least[a], least[b]), min(least[a], least[b])
        least = {i: new if c == old else c for i, c in least.items()}
    label = lambda rows: sorted(tuple(r) for r in components.component_labels(spark.createDataFrame(rows, "a long, b long"), "a", "b").collect())
    found = label(pairs)
    assert found == sorted((i, c) for i, c in least.items() if i != c)

    written, store = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or store(df, name))
    assert label(found) == found and len(written) == 1


def test_one_document_of_each_group_stays(docs):
    kept = shingle_join.one_per_group(docs, "doc_id", "text")
    assert kept.columns == docs.columns
    assert {0, 3, 5, 6, 7, 8, 10} <= {r.doc_id for r in kept.collect()}
    assert not {1, 4, 9} & {r.doc_id for r in kept.collect()}


def test_shards_are_contiguous_gapless_and_balanced(docs):
    size = sharding.document_bytes("text")
    found = sharding.contiguous_shards(docs, "doc_id", size, shards=3, slices=5).withColumn("b", size).orderBy("doc_id").collect()
    assert len(found) == docs.count()
    shards = [r["shard"] for r in found]
    assert shards == sorted(shards)
    for shard in set(shards):
        assert [r.slot for r in found if r["shard"] == shard] == list(range(shards.count(shard)))


def test_mix_comes_near_capped_targets(spark):
    data = [(i, s, n) for s, docs, n in (("a", 3, 10), ("b", 100, 50), (None, 100, 70)) for i in range(docs)]
    docs = spark.createDataFrame(data, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(docs, "source", F.col("size"), "doc_id", block_words=4)
    found = mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum("taken").alias("n"), F.max(F.col("taken") / F.col("size")).alias("most"))
    found = {r.source: r for r in found.collect()}
    total = 30 + 5000 + 7000
    # The first source stops at three times its size; weights 2 and 3 share the rest.
    for source, target in (("a", 90), ("b", (total - 90) * 2 / 5), (None, (total - 90) * 3 / 5)):
        assert found[source].t == pytest.approx(target)
        assert abs(found[source].n - target) <= 8
        assert found[source].most <= 3


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_hits_match_all_windows(spark, docs, rows, block_bytes):
    long = rows[3][1].split()
    items = [(1, " ".join(long[500:515])), (2, " ".join(long[510:530])), (3, "ONE!"), (4, ""), (None, None), (5, "two, words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found, count, matches = decontamination.benchmark_matches(docs, "text", benchmark, block_bytes=block_bytes)
    hits = {r.doc_id: (r[0], r.hit) for r in found.select(count, "doc_id", decontamination.hit_words(matches).alias("hit")).collect()}
    assert {i: h for i, (_, h) in hits.items() if h} == {3: 30, 4: 30, 8: 1, 9: 1, 10: 2}
    assert hits[3][0] == len(long) and hits[5][0] == hits[7][0] == 0
    kept = decontamination.without_benchmark(docs, "text", benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 5


def test_largest_products_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(120, 8)) * draw.choice([1, 5, 40], size=(120, 1))).tolist()
    vectors[50:60] = [vectors[0]] * 10
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [0.0] * 8)]
    data = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, v array<double>")
    grid = data.select("vec_id", inner_product.whole_components("v", 16).alias("vector"))
    found = inner_product.largest_products(grid, F.col("vec_id") % 10 == 0, 4, bucket_vectors=16).collect()
    usable = {i: np.floor(np.array(v) * 16).astype(int) for i, v in [*enumerate(vectors), odd[-1]]}
    want = set()
    for q in (i for i in usable if i % 10 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:4]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want


def test_site_lines_on_many_pages_go(spark):
    pages = [(i, f"https://Site.example:80/{i}", f"<p>menu</p><p>own {i}</p><script>x</script>") for i in range(10)]
    pages += [(20, None, "<li>menu"), (21, "https://small.example/", "menu<br>menu"), (22, "https://site.example", None)]
    data = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = site_lines.drop_site_boilerplate(data, "page_id", site_lines.site("url"), site_lines.page_lines("html"), ratio=0.3)
    texts = {r.page_id: (r.text, r.n_dropped) for r in found.collect()}
    assert texts[3] == ("own 3", 1) and texts[20] == ("menu", 0) and texts[21] == ("menu\nmenu", 0) and texts[22] == ("", 0)


def test_archives_read_back_from_any_range(spark):
    noise = random.Random(5).randbytes(3000).hex()
    pages = [(i, f"http://h/{i}", noise + str(i)) for i in range(20)] + [(30, None, None), (31, "u\r\nX: y", ""), (32, "u", noise + "7")]
    data = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = web_archive.write_archives(data, "page_id", "url", "html")
    found = {r.record_id: r for r in web_archive.read_archives(files, split_bytes=700).collect()}
    assert len(found) == len(pages)
    for i, _, html in pages:
        record, payload = found[f"urn:page:{i}"], (html or "").encode()
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert record.payload_bytes == len(payload)
        assert bytes(record.payload) == (b"" if i == 32 else payload)
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {
        "urn:page:31": "urn:page:30", "urn:page:32": "urn:page:7"
    }


def _labelled(spark):
    english, german = "the cat and this dog with that thing ", "der hund und die katze nicht ein schönes "
    rows = []
    for i in range(120):
        words = _words(100 + i, 20)
        text = (english if i % 2 else german) * 3 + " ".join(words)
        # Even thirds are shouted noise, every fourth text has invented insults.
        rows.append((i, text + " $$$ !! $$$ !!" * 5 if i % 3 == 0 else text, "en" if i % 2 else "de", int(i % 3 > 0), 0))
        if i % 4 == 0:
            rows[-1] = (*rows[-1][:1], rows[-1][1] + " you zorgblat and frumplewick", *rows[-1][2:4], 1)
    rows += [(900, None, None, None, None), (901, "", None, None, None), (902, "123 !!", "en", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, good int, toxic int")


def test_classifiers_learn_and_score_odd_texts(spark):
    docs = _labelled(spark)
    truth = {r.doc_id: r for r in docs.collect()}
    held = F.col("doc_id") % 5 == 0
    for score, label in ((quality.score_quality, "good"), (toxicity.score_toxicity, "toxic")):
        labels = docs.where(~held).select("doc_id", F.col(label).alias("label"))
        found = {r.doc_id: r.score for r in score(docs, "doc_id", "text", labels).collect()}
        assert found.keys() == truth.keys() and all(0 <= s <= 1 for s in found.values())
        right = [(found[i] >= 0.5) == bool(r[label]) for i, r in truth.items() if i < 900 and i % 5 == 0]
        assert sum(right) >= 0.9 * len(right), label
        assert len(score(docs, "doc_id", "text", labels.limit(0)).collect()) == len(truth)
    found, name, _ = language.identify_languages(docs, "doc_id", "text", "lang", ~held)
    named = {r.doc_id: r[name] for r in found.collect()}
    assert all(named[i] == r.lang for i, r in truth.items() if i < 900)
    assert {named[i] for i in (900, 901, 902)} == {"und"}


def test_texts_in_no_learnt_language_are_dropped(spark):
    """The last two texts are Finnish and made-up gibberish."""
    docs = _labelled(spark).where("doc_id < 900").select("doc_id", "text", "lang")
    finnish = "kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan"
    other = spark.createDataFrame([(950, finnish, None), (951, "xkq zvbw qpfj wxzk vvkq jjzx qwpk " * 3, None)], docs.schema)
    kept = language.in_known_language(docs.union(other), "doc_id", "text", "lang")
    assert _keys(kept) == _keys(docs)


def test_letter_triples_are_counted_for_every_text():
    texts = ["", None, "ab", "the cat, the hat " * 30, "日本語"] * 130 + ["z" * (3 << 20), "end"]
    weights = np.random.default_rng(1).normal(size=(language.FEATURES, 3)).astype(np.float32)
    found = language._mean_weights(pa.array(texts), weights)
    for text, row in zip(texts[-7:] + texts[:5], np.vstack([found[-7:], found[:5]]), strict=True):
        data = np.frombuffer((text or "").encode(), np.uint8)
        triples = language.letter_triples(data, np.array([0, len(data)]))
        assert np.allclose(row, weights[triples].astype(float).mean(0) if text else 0, atol=1e-5)


def _toxicity_of(texts, labels, new):
    model = toxicity.train_toxicity(pa.array(texts), np.array(labels))
    return model.evidence(pa.array(new)) / model.half


def test_rare_and_short_insults_are_toxic():
    """Eighty invented insults, a third of three letters, each in one toxic text of forty."""
    draw = random.Random(8)
    insults = ["".join(draw.choices("qvwxyz", k=3 if i % 3 == 0 else 7)) for i in range(80)]
    texts, labels = [], []
    for i in range(1600):
        words = _words(1000 + i, 40)
        if i % 2:
            words = [*words[:20], insults[(i - 1) % 80], *words[20:], insults[i % 80]]
        texts.append(" ".join(words))
        labels.append(i % 2)
    held = [" ".join([*_words(5000 + i, 20), insults[i], *_words(6000 + i, 20)]) for i in range(80)]
    clean = [" ".join(_words(7000 + i, 40)) for i in range(80)]
    found = _toxicity_of(texts, labels, held + clean)
    assert (found[:80] >= 1).mean() >= 0.8 and (found[80:] < 1).mean() >= 0.9


def test_unbroken_text_is_read_to_its_end():
    """Invented insults far behind the start of texts without spaces, as in Chinese or Thai."""
    draw = random.Random(9)
    run = lambda: "".join(draw.choices("天地玄黃宇宙洪荒日月盈昃辰宿列張", k=150))
    texts = [run() + ("惡罵醜詛" if i % 2 else "") + run()[:40] for i in range(200)]
    new = [run() + "惡罵醜詛" + run()[:i] for i in range(20)] + [run() for _ in range(20)]
    found = _toxicity_of(texts, [i % 2 for i in range(200)], new)
    assert (found[:20] >= 1).all() and (found[20:] < 1).all()


def test_toxicity_does_not_depend_on_the_text_before():
    """The first word of a text, an invented insult, follows a text that ends in a letter."""
    texts = [("zorgblat " if i % 2 else "") + " ".join(_words(300 + i, 20)) for i in range(200)]
    found = _toxicity_of(texts, [i % 2 for i in range(200)], ["some words that end in a letter", "zorgblat abc", "zorgblat abc"])
    assert found[0] < 1 <= found[1] == found[2]


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert shingle_join.one_per_group(none, "doc_id", "text").count() == 0
    assert sharding.contiguous_shards(none, "doc_id", sharding.document_bytes("text")).count() == 0
    assert mixing.mixed_documents(none, "source", "text", "doc_id").count() == 0
    assert decontamination.without_benchmark(docs, "text", benchmark).count() == docs.count()
    assert language.in_known_language(none.withColumn("lang", F.lit("en")), "doc_id", "text", "lang").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert inner_product.largest_products(vectors, F.lit(True), 3).count() == 0


def _keys(df, key="doc_id"):
    return sorted((r[0] for r in df.select(key).collect()), key=lambda k: (k is None, k))


def test_filters_keep_repeated_and_unnamed_rows_whole(spark):
    """Columns named like the operators' own, keys that are NULL or repeat, and equal rows."""
    english = "the cat sat on the warm mat and the dog lay by the door "
    first, second = english + " ".join(_words(50, 30)), english + " ".join(_words(51, 30))
    rows = [(1, first, "en", "a"), (1, first, "en", "a"), (1, second, "en", None), (2, first, "en", "a"), (None, second, "en", "b"), (None, None, None, None)]
    rows = [(*r, 1, 2, 3.0, 4) for r in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long, target long, score double, key long")
    # The copy under key 2 goes; rows of one key stay together, and rows without a key stay.
    kept = shingle_join.one_per_group(docs, "doc_id", "text")
    assert kept.columns == docs.columns and _keys(kept) == [1, 1, 1, None, None]
    known = language.in_known_language(docs, "doc_id", "text", "lang")
    assert known.columns == docs.columns and _keys(known) == [1, 1, 1, 2, None]
    mixed = mixing.mixed_documents(docs, "source", "text", "doc_id")
    assert mixed.columns == docs.columns and mixed.where("size != 1 OR target != 2 OR text IS NULL").count() == 0
    placed = sharding.contiguous_shards(docs, "doc_id", sharding.document_bytes("text"), shards=2)
    assert placed.columns == [*docs.columns, "shard", "slot"] and placed.count() == len(rows)
    benchmark = spark.createDataFrame([("q", " ".join(first.split()[-12:]), 1)], "item_id string, text string, size long")
    clean = decontamination.without_benchmark(docs, "text", benchmark)
    assert clean.columns == docs.columns and _keys(clean) == [1, None, None]


def test_empty_pages_and_unlabelled_texts(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    files = web_archive.write_archives(pages, "page_id", "url", "html")
    assert web_archive.read_archives(files).count() == 0
    lines, host = site_lines.page_lines("html"), site_lines.site("url")
    assert site_lines.drop_site_boilerplate(pages, "page_id", host, lines).count() == 0
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, label int")
    for score in (quality.score_quality, toxicity.score_toxicity):
        assert score(docs, "doc_id", "text", labels).count() == 0
        one = spark.createDataFrame([(1, "only text"), (2, None)], "doc_id long, text string")
        assert all(0 <= r.score <= 1 for r in score(one, "doc_id", "text", labels).collect())


def test_payloads_repeat_within_and_across_keys(spark):
    rows = [(5, None, "same"), (3, None, "same"), (3, None, "same"), (None, None, "same"), (9, None, "other")]
    files = web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "url", "html")
    found = sorted((r.record_type, r.refers_to or "") for r in web_archive.read_archives(files).collect())
    assert found == [("response", "")] * 3 + [("revisit", "urn:page:3")] * 2
