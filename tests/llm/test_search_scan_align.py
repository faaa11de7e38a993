"""Lexical search, secret scan and token alignment against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import json
import math
import os
import random
import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from roost.llm import lexical_search, secret_scan, token_alignment

DOCS = "doc_id long, text string, score long, key string, _words long"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def _rows(texts):
    return [(i, t, -1, "x", 5) for i, t in enumerate(texts)]


# Lexical search


def _terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def _ranked(rows, items, k):
    """Every document scored against every item."""
    docs = [(i, Counter(_terms(text))) for i, text, *_ in rows if _terms(text)]
    total, words = len(docs), sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    out = []
    for name, text in items:
        scored = []
        for i, counts in docs:
            part = 75 + 25 * sum(counts.values()) * total // words
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * part))
                for t in _terms(text)
            )
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def prose():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 4))) for _ in range(300)]
    pick = lambda n: " ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(300)], k=n))
    texts = [pick(draw.randint(1, 60)) for _ in range(400)]
    return [*texts, *texts[:30], None, "", " ,. ", "É été ÉTÉ Ab aB", pick(30_000)], [pick(12) for _ in range(20)]


@pytest.mark.parametrize("block_bytes, tree_terms, cells", [(8 << 20, 8192, 1 << 22), (200, 20, 4000)])
def test_search_matches_scoring_every_document(spark, prose, monkeypatch, block_bytes, tree_terms, cells):
    monkeypatch.setattr(lexical_search, "TREE_TERMS", tree_terms)
    monkeypatch.setattr(lexical_search, "MATRIX_CELLS", cells)
    texts, asked = prose
    rows = [*_rows(texts), (None, texts[0], -1, "x", 5)]
    items = [*enumerate(asked), (20, "été nowhere"), (21, "nowhere"), (22, None), (23, " ")]
    docs = spark.createDataFrame(rows, DOCS)
    found = lexical_search.best_documents(
        docs, "doc_id", "text", spark.createDataFrame(items, "item_id long, text string"), "item_id", "text", 7, block_bytes=block_bytes
    )
    assert sorted(tuple(r) for r in found.collect()) == _ranked(rows, items, 7)


def test_pairs_of_nodes_out_of_reach_are_passed_over(monkeypatch):
    """Documents that share no term with an item are never multiplied with it."""
    weights = np.kron(np.eye(2), np.ones((8, 4)))
    impacts = np.kron(np.eye(2), np.ones((64, 4))) * 3
    compared = []
    original = lexical_search.BestScores.add
    monkeypatch.setattr(lexical_search.BestScores, "add", lambda self, item, s, keys: (compared.append((item, set(keys // 64))), original(self, item, s, keys)))
    best = lexical_search.BestScores(16, 5)
    items, docs = lexical_search.hierarchy(weights, 8), lexical_search.hierarchy(impacts, 32)
    lexical_search.search_pairs(weights, items, impacts, docs, np.arange(128), best, 0)
    assert {(item // 8, *groups) for item, groups in compared} == {(0, 0), (1, 1)}
    assert [list(k) for k in best.keys] == [[0, 1, 2, 3, 4]] * 8 + [[64, 65, 66, 67, 68]] * 8


def test_search_of_empty_tables(spark, prose):
    docs, items = spark.createDataFrame(_rows(prose[0][:5]), DOCS), spark.createDataFrame([(1, prose[1][0])], "item_id long, text string")
    search = lambda d, i: lexical_search.best_documents(d, "doc_id", "text", i, "item_id", "text", 3).count()
    assert search(docs.limit(0), items) == 0
    assert search(docs, items.limit(0)) == 0


# Secrets: all credentials below are made up or random bytes in the layout of a key.


def _tlv(tag, *parts):
    content = b"".join(parts)
    size = bytes([len(content)]) if len(content) < 128 else b"\x82" + len(content).to_bytes(2, "big")
    return bytes([tag]) + size + content


def _bytes(n):
    return random.Random(n).randbytes(n)


RSA_KEY = _tlv(0x30, _tlv(2, b"\0"), *(_tlv(2, b"\1" + _bytes(n)) for n in (128, 3, 127, 64, 64, 63, 62, 61)))
EC_KEY = _tlv(0x30, _tlv(2, b"\1"), _tlv(4, _bytes(32)), _tlv(0xA0, _tlv(6, _bytes(8))))
WRAPPED_KEY = _tlv(0x30, _tlv(2, b"\0"), _tlv(0x30, _tlv(6, _bytes(9)), _tlv(5)), _tlv(4, RSA_KEY))
PUBLIC_KEY = _tlv(0x30, _tlv(0x30, _tlv(6, _bytes(9)), _tlv(5)), _tlv(3, b"\0", _bytes(140)))
_field = lambda b: len(b).to_bytes(4, "big") + b
OPENSSH_KEY = b"openssh-key-v1\0" + _field(b"none") + _field(b"none") + _field(b"") + (1).to_bytes(4, "big") + _field(_bytes(51)) + _field(_bytes(136))


def _b64(data, url=False):
    return (base64.urlsafe_b64encode(data).rstrip(b"=") if url else base64.b64encode(data)).decode()


def _kinds(text):
    return [(secret_scan.KINDS[kind], text.encode()[start:end].decode()) for start, kind, end in secret_scan.secret_spans(text.encode())]


def _token(header, claims):
    return ".".join([_b64(json.dumps(header).encode(), True), _b64(json.dumps(claims).encode(), True), _b64(_bytes(32), True)])


@pytest.mark.parametrize("key", [RSA_KEY, EC_KEY, WRAPPED_KEY, OPENSSH_KEY])
def test_encoded_private_keys_are_found(key):
    text = _b64(key)
    assert _kinds(f"see {text} there") == [("key", text)]
    lines = "\n".join(re.findall(".{1,64}", text))
    assert _kinds(f"-----BEGIN PRIVATE KEY-----\n{lines}\n-----END PRIVATE KEY-----\n") == [("key", lines)]
    assert ("key", key.hex().upper()) in _kinds(f"é {key.hex().upper()}.")
    # A length that does not fit, at either end, is no key.
    assert _kinds(_b64(key[:-3])) == _kinds(_b64(key + b"\0\0\0")) == []


def test_look_alikes_are_no_secrets():
    assert _kinds(_b64(PUBLIC_KEY)) == _kinds(_b64(_bytes(300))) == []
    assert _kinds("a" * 20_000 + " /usr/share/local/lib/python/site-packages/module/file and-a-long-hyphenated-name-of-a-web-page") == [("hex", "a" * 20_000)]


def test_signed_tokens_need_a_header_and_claims():
    good = _token({"alg": "HS256", "typ": "JWT"}, {"sub": "1"})
    assert _kinds(f"cookie {good}, then") == [("signed", good)]
    assert _kinds(_token({"typ": "JWT"}, {"sub": "1"})) == _kinds(_token({"alg": "none"}, [1])) == []


def test_secrets_wrapped_in_base64():
    text = _b64(b"[profile]\nid = AKIA" + b"ABCD2345" * 2)
    assert _kinds(text) == [("wrapped", text)]


def test_secrets_told_by_form(spark):
    texts = [
        'é API_key = "abc.123" Token:short1 token: tok token=abcdef', "AKIA" + "Z" * 15, "xAKIA" + "Z" * 16 + "a", "0" * 23 + " " + "0" * 24,
        "ſecret=abcdef K", None, "", "password: token: secret=values", "token: token:abcdefgh",
    ]
    found = secret_scan.find_secrets(spark.createDataFrame(_rows(texts), DOCS), "text")
    assert found.columns == [*("doc_id", "text", "score", "key", "_words"), "secrets"]
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.secrets] for r in found.collect()}
    assert got == {
        0: [("assign", 'API_key = "abc.123'), ("assign", "Token:short1"), ("assign", "token=abcdef")],
        1: [], 2: [("access", "AKIA" + "Z" * 16)], 3: [("hex", "0" * 24)], 4: [], 5: [], 6: [], 7: [("assign", "secret=values")], 8: [],
    }
    assert secret_scan.find_secrets(found.limit(0).drop("secrets"), "text").count() == 0


# Token alignment


def test_galloping_finds_what_binary_search_finds():
    draw = np.random.default_rng(5)
    for size in (1, 2, 50, 3000):
        ends = np.unique(draw.integers(0, 4 * size, size))
        wanted = np.sort(draw.integers(0, ends[-1] + 1, 2 * size))
        start = draw.integers(0, len(ends), len(wanted))
        assert (token_alignment.gallop(wanted, ends, start) == np.searchsorted(ends, wanted)).all()


def _aligned(texts):
    """All pairs of tokens compared byte range by byte range, with the tokenizers' own files."""
    first = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    letters = token_alignment.byte_letters()
    piece = lambda i: bytes.fromhex(second.id_to_piece(i)[3:5]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    out, counts = [], Counter()
    for text in texts:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        spelled = [bytes(letters[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not text or {b"".join(s) for s in spelled} != {(" " + text).encode()}:
            a, b, spelled = [], [], ([], [])
        ranges = [[(sum(map(len, s[:i])), sum(map(len, s[: i + 1]))) for i in range(len(s))] for s in spelled]
        links = [(x, y) for x, (s, e) in zip(a, ranges[0]) for y, (t, f) in zip(b, ranges[1]) if s < f and t < e]
        cuts = sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]})
        group = lambda ids, spans, low, high: ",".join(str(i) for i, (s, _) in zip(ids, spans) if low <= s < high)
        groups = [f"{group(a, ranges[0], low, high)}|{group(b, ranges[1], low, high)}" for low, high in zip([0, *cuts], cuts)]
        counts.update(links)
        out.append((len(a), len(b), groups, links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [
        (i, a, b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest(groups))
        for i, (a, b, groups, links) in enumerate(out)
    ]


@pytest.mark.parametrize("shared_pairs", [1 << 20, 40, 0])
def test_alignment_matches_all_token_pairs(spark, prose, shared_pairs):
    texts = [*prose[0][:40], None, "", " ", "\n\n  a  b\t", "naïve 北京 🙂🙂 ﬁ x\u0000y", "<|endoftext|> <s> <0x41> <unk>", "Ordinary sentences, isn't it? " * 5, "▁ low", "a" * 300]
    docs = spark.createDataFrame(_rows(texts), "doc_id long, text string, n_a long, row string, pair long")
    pair = token_alignment.TokenizerPair(*(os.path.join(TOKENIZERS, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")))
    found = token_alignment.align_documents(docs, "doc_id", "text", pair, shared_pairs=shared_pairs)
    assert sorted(tuple(r) for r in found.collect()) == _aligned(texts)
    assert token_alignment.align_documents(docs.limit(0), "doc_id", "text", pair).count() == 0


# Workers


def test_jobs_run_where_workers_cannot_import_the_package(tmp_path):
    code = f"""
import sys
sys.path.insert(0, {os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))!r})
from roost.session import build_session
from roost.llm import quality
spark = build_session("local[2]", shuffle_partitions=2, extra_conf={{"spark.sql.warehouse.dir": {str(tmp_path)!r}}})
docs = spark.createDataFrame([(i, "good plain words" if i % 2 else "buy now cheap") for i in range(40)], "id long, text string")
labels = docs.selectExpr("id", "id % 2 as label")
print("rows", quality.score_quality(docs, "id", "text", labels).where("score >= 0").count())
"""
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=clean, capture_output=True, text=True, timeout=300)
    assert "rows 40" in done.stdout, done.stderr[-2000:]
