"""Aligning the tokens of two tokenizers over the same texts.

Both cut a text's bytes into tokens.  Wherever tokens of both end at the same byte, the
text is cut into groups; within a group, tokens are linked if their bytes overlap.  The
shorter of the two lists of token ends is looked up in the longer one by galloping:
steps that double until they pass the wanted end, then a binary search between the last two.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.llm.samples import column
from roost.llm.tables import add_columns, stored
from roost.llm.words import chunks, utf8_bytes

# How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The most frequent id pairs go to every task, about 24 bytes each; the others are joined.
SHARED_PAIRS = 1 << 20
# Links that a task counts before it passes its counts on.
COUNTED_LINKS = 1 << 20
# Tokens of the first tokenizer that are aligned at once.
ALIGNED_TOKENS = 1 << 18
_B_BITS = 32


def byte_letters() -> dict[str, int]:
    """The printable letters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level BPE vocabulary (a JSON file) and a piece vocabulary (a sentencepiece model).

    Every executor must be able to read both paths.
    """

    byte_level: str
    pieces: str

    def first(self) -> tuple[tiktoken.Encoding, list[bytes]]:
        """The byte-level encoder, and the bytes of each of its ids."""
        with open(self.byte_level, encoding="utf-8") as file:
            settings = json.load(file)
        special = {t["id"] for t in settings["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in settings["model"]["vocab"].items() if i not in special}
        merged = [bytes(letters[c] for c in "".join(m.split(" ") if isinstance(m, str) else m)) for m in settings["model"]["merges"]]
        # The encoder merges the pair with the lowest id first, so ids must follow the order of the merges.
        if [ranks[m] for m in merged] != sorted(ranks[m] for m in merged):
            raise ValueError(f"token ids of {self.byte_level} do not follow its merges")
        encoder = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        spelled = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            spelled[i] = token
        return encoder, spelled

    def second(self) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
        """The piece encoder, and the bytes of each of its ids."""
        encoder = sentencepiece.SentencePieceProcessor(model_file=self.pieces)
        spelled = []
        for i in range(encoder.get_piece_size()):
            piece = encoder.id_to_piece(i)
            byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
            spelled.append(bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode())
        return encoder, spelled


def gallop(wanted: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For every wanted value the place of the first end that is not below it, searched from ``start`` on.

    Both lists rise, and the last end is not below any wanted value.  Steps double,
    forwards or backwards, until they pass the value; a binary search follows.
    All values advance together.
    """
    last = len(ends) - 1
    low, high = np.full(len(wanted), -1), np.full(len(wanted), last)
    forward = ends[start] < wanted
    low[forward], high[~forward] = start[forward], start[~forward]
    for direction, active in ((1, np.flatnonzero(forward)), (-1, np.flatnonzero(~forward))):
        step = 1
        while len(active):
            place = np.clip(start[active] + direction * step, 0, last)
            below = ends[place] < wanted[active]
            low[active[below]], high[active[~below]] = place[below], place[~below]
            going = (below if direction > 0 else ~below) & (place > 0) & (place < last)
            low[active[(place == 0) & ~below]] = -1
            active, step = active[going], 2 * step
    active = np.flatnonzero(high - low > 1)
    while len(active):
        middle = (low[active] + high[active]) // 2
        below = ends[middle] < wanted[active]
        low[active[below]], high[active[~below]] = middle[below], middle[~below]
        active = active[high[active] - low[active] > 1]
    return high


@dataclass(frozen=True)
class Alignment:
    """How two lists of tokens over the same bytes overlap.  Tokens are numbered over all texts."""

    a_group: np.ndarray  # the group of each first token
    b_group: np.ndarray  # the group of each second token
    link_a: np.ndarray  # the first token of each link
    link_b: np.ndarray  # the second token of each link


def align(a_ends: np.ndarray, a_rows: np.ndarray, b_ends: np.ndarray, b_rows: np.ndarray) -> Alignment:
    """Groups and links of tokens that end at the given, rising byte offsets.

    ``a_rows`` and ``b_rows`` hold the first token of each text (one more at the end).
    Both lists end every text at the same offset.
    """
    if not len(a_ends):
        return Alignment(*[np.zeros(0, np.int64)] * 4)
    if len(a_ends) > len(b_ends):
        # Links in order rise in both tokens, so they stay in order when the lists change places.
        turned = align(b_ends, b_rows, a_ends, a_rows)
        return Alignment(turned.b_group, turned.a_group, turned.link_b, turned.link_a)
    # Within a text, an end lies near the same share of the longer list.
    guess = np.interp(np.arange(len(a_ends)), a_rows, b_rows).astype(np.int64)
    rank = gallop(a_ends, b_ends, np.minimum(guess, len(b_ends) - 1))
    common = b_ends[rank] == a_ends
    a_group = np.cumsum(common) - common
    # A second token belongs to the group that ends at the next common end.
    closes = np.zeros(len(b_ends), np.int64)
    closes[rank[common]] = 1
    b_group = np.cumsum(closes) - closes
    # A token's links run from where the one before it ended to where it ends itself.
    begins = np.concatenate([[0], rank[:-1] + common[:-1]])
    counts = rank - begins + 1
    link_a = np.repeat(np.arange(len(a_ends)), counts)
    link_b = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - begins, counts)
    return Alignment(a_group, b_group, link_a, link_b)


def _id_type(names: int) -> np.dtype:
    """The smallest type for the ids of a vocabulary; ids are stored as the bytes of such numbers."""
    return np.dtype("<u2" if names <= 1 << 16 else "<u4")


def _lists(ids: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows end to end, and where each row starts (one more at the end)."""
    _, offsets, data = ids.buffers()
    offsets = np.frombuffer(offsets, np.int32)[ids.offset : ids.offset + len(ids) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return np.frombuffer(data.tobytes(), kind).astype(np.int64), (offsets - offsets[0]) // kind.itemsize


def _encode(pair: TokenizerPair) -> Callable[[], Callable[[pa.Array], Sequence[pa.Array]]]:
    """Token ids of both tokenizers, and the digest of each text's groups."""

    def start():
        (first, first_bytes), (second, second_bytes) = pair.first(), pair.second()
        a_lengths, b_lengths = (np.array([len(t) for t in s]) for s in (first_bytes, second_bytes))
        kinds = _id_type(len(first_bytes)), _id_type(len(second_bytes))
        # Ids as decimal text, with each of the signs that may follow: within a group, or at its end.
        a_names = pa.array([f"{i}{sign}" for sign in ",|" for i in range(len(first_bytes))])
        b_names = pa.array([f"{i}{sign}" for sign in ",;" for i in range(len(second_bytes))])
        names = pa.concat_arrays([a_names, b_names])
        pieces = pa.array(second_bytes, pa.binary())

        def digests(a: np.ndarray, a_rows: np.ndarray, b: np.ndarray, b_rows: np.ndarray) -> tuple[np.ndarray, list[str]]:
            links = align(np.cumsum(a_lengths[a]), a_rows, np.cumsum(b_lengths[b]), b_rows)
            groups = int(links.a_group[-1]) + 1 if len(a) else 0
            a_until = np.searchsorted(links.a_group, np.arange(groups), "right")
            b_until = np.searchsorted(links.b_group, np.arange(groups), "right")
            a_last, b_last = np.zeros(len(a), bool), np.zeros(len(b), bool)
            a_last[a_until - 1], b_last[b_until - 1] = True, True
            # A group's first tokens stand before its second tokens.
            b_before = np.concatenate([[0], b_until])[links.a_group]
            written = np.empty(len(a) + len(b), np.int64)
            written[np.arange(len(a)) + b_before] = a + a_last * len(first_bytes)
            written[np.arange(len(b)) + a_until[links.b_group]] = len(a_names) + b + b_last * len(second_bytes)
            text, places = utf8_bytes(names.take(pa.array(written)))
            text, ends = memoryview(text), places[a_rows + b_rows]
            found = [
                hashlib.sha256(text[low : high - 1]).hexdigest() if high > low else ""
                for low, high in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)
            ]
            return np.diff(np.concatenate([[0], np.cumsum(a_last)])[a_rows]), found

        def encoded(texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
            """Both lists of ids per text; empty ones if the tokens do not spell the text."""
            a_ids = [first.encode_ordinary(" " + text) if text else [] for text in texts]
            b_ids = second.encode([text or "" for text in texts], num_threads=1)
            ends = np.cumsum([0, *map(len, b_ids)])
            spelled = pieces.take(pa.array(np.concatenate([np.zeros(0, np.int32), *(np.array(i, np.int32) for i in b_ids)])))
            _, offsets, data = spelled.cast(pa.large_binary()).buffers()
            places = np.frombuffer(offsets, np.int64)[ends]
            for row, text in enumerate(texts):
                # Byte-level tokens spell any text; pieces may not.
                if text and data[places[row] : places[row + 1]].to_pybytes() != (" " + text).encode():
                    a_ids[row], b_ids[row] = [], []
            return a_ids, b_ids

        def compute(texts: pa.Array) -> Sequence[pa.Array]:
            stored_ids, counts, hashes = ([], []), [np.zeros(0, np.int64)], []
            for _, part in chunks(texts):
                flat, rows = [], []
                for ids, kept, kind in zip(encoded(part.to_pylist()), stored_ids, kinds, strict=True):
                    arrays = [np.array(i, kind) for i in ids]
                    kept += [i.tobytes() for i in arrays]
                    flat.append(np.concatenate(arrays).astype(np.int64))
                    rows.append(np.cumsum([0, *map(len, ids)]))
                groups, found = digests(flat[0], rows[0], flat[1], rows[1])
                counts.append(groups)
                hashes += found
            return [*(pa.array(i, pa.binary()) for i in stored_ids), pa.array(np.concatenate(counts)), pa.array(hashes, pa.string())]

        return compute

    return start


def _pairs(batch: pa.RecordBatch, lengths: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The id pair of every link in a batch of stored tokens, as one number, and the row that it belongs to."""
    (a, a_rows), (b, b_rows) = (_lists(batch.column(c), _id_type(len(l))) for c, l in zip(("a_ids", "b_ids"), lengths, strict=True))
    links = align(np.cumsum(lengths[0][a]), a_rows, np.cumsum(lengths[1][b]), b_rows)
    return (a[links.link_a] << _B_BITS) | b[links.link_b], np.searchsorted(a_rows, links.link_a, "right") - 1


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts of about ``ALIGNED_TOKENS`` tokens; a longer text is a part of its own."""
    ends, first = np.cumsum(batch.column("n_a").to_numpy()), 0
    while first < len(batch):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + ALIGNED_TOKENS, "right")))
        yield batch.slice(first, last - first)
        first = last


def _counter(lengths: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> pa.RecordBatch:
            pairs, links = np.unique(np.concatenate([np.zeros(0, np.int64), *waiting]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], ["pair", "links"])

        for batch in batches:
            for part in _slices(batch):
                waiting.append(_pairs(part, lengths.value)[0])
                size += len(waiting[-1])
                if size > COUNTED_LINKS:
                    yield counted()
                    waiting, size = [], 0
        yield counted()

    return run


def _scorer(lengths: Broadcast, shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text the sums over links whose pair is shared, and one row per other pair, for the join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, links, best = shared.value
        for batch in batches:
            for part in _slices(batch):
                pairs, rows = _pairs(part, lengths.value)
                place = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
                found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
                place, own = place[found], rows[found]
                # Sums of whole numbers stay exact: running totals, not weighted floating-point counts.
                ends = np.searchsorted(own, np.arange(len(part) + 1))
                sums = np.diff(np.concatenate([[0], np.cumsum(links[place])])[ends])
                bests = np.diff(np.concatenate([[0], np.cumsum(best[place])])[ends])
                number = part.column("row")
                none = pa.nulls(len(part), pa.int64())
                yield pa.RecordBatch.from_arrays([number, none, none, pa.array(bests), pa.array(sums)], names=_SCORE_NAMES)
                rest = np.stack([rows[~found], pairs[~found]])
                if rest.shape[1]:
                    order = np.lexsort(rest[::-1])
                    rest = rest[:, order]
                    begins = np.flatnonzero(np.concatenate([[True], (np.diff(rest) != 0).any(axis=0)]))
                    times = np.diff(np.append(begins, rest.shape[1]))
                    none = pa.nulls(len(begins), pa.int64())
                    row = number.take(pa.array(rest[0, begins]))
                    yield pa.RecordBatch.from_arrays([row, pa.array(rest[1, begins]), pa.array(times), none, none], names=_SCORE_NAMES)

    return run


_SCORE_NAMES = ["row", "pair", "times", "n_best", "count_sum"]


def align_documents(docs: DataFrame, key: str, text: str, pair: TokenizerPair, *, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers overlap in every whole text.

    Both encode the text with a space in front.  Returns the key, the numbers of tokens
    (``n_a``, ``n_b``), ``n_groups`` between common ends and ``n_links``; ``count_sum``, the
    sum over links of how often their two ids are linked in all texts; ``n_best``, the links
    whose ids are linked as often as any with the same second id; and ``groups_sha256``, the
    digest of the groups written as ``a1,a2|b1;a3|b2``.

    NULL and empty texts have no tokens, nor do texts that a tokenizer does not give back
    byte for byte.  Repeated rows count each time.

    Texts are encoded once; their ids are stored.  The ``shared_pairs`` most frequent id
    pairs are sent to all tasks, the long tail of rare pairs is joined by pair.
    """
    spark = docs.sparkSession
    fields = "a_ids binary, b_ids binary, n_groups long, groups_sha256 string"
    named = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    tokens = add_columns(named, "text", fields, _encode(pair), keep=["key"])
    spelled = pair.first()[1], pair.second()[1]
    sizes = [F.expr(f"octet_length({c}_ids) div {_id_type(len(s)).itemsize}").alias(f"n_{c}") for c, s in zip("ab", spelled, strict=True)]
    tokens = tokens.select("*", *sizes, F.monotonically_increasing_id().alias("row"))
    tokens = stored(tokens, "token-ids")
    lengths = spark.sparkContext.broadcast(tuple(np.array([len(t) for t in s]) for s in spelled))

    ids = tokens.select("row", "a_ids", "b_ids", "n_a").where("n_a > 0")
    counts = ids.mapInArrow(_counter(lengths), "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))
    counts = stored(counts.withColumn("b_id", F.col("pair").bitwiseAND((1 << _B_BITS) - 1)), "token-pairs")
    highest = counts.groupBy("b_id").agg(F.max("links").alias("most"))
    counts = counts.join(highest, "b_id").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))
    frequent = counts.orderBy(F.desc("links"), "pair").limit(shared_pairs).toArrow().sort_by("pair")
    known = tuple(column(frequent, c).to_numpy(zero_copy_only=False) for c in ("pair", "links", "best"))

    parts = stored(ids.mapInArrow(_scorer(lengths, spark.sparkContext.broadcast(known)), ", ".join(f"{n} long" for n in _SCORE_NAMES)), "token-links")
    rare = parts.where("pair IS NOT NULL").join(counts, "pair").select(
        "row", (F.col("best").cast("long") * F.col("times")).alias("n_best"), (F.col("links") * F.col("times")).alias("count_sum")
    )
    sums = parts.where("pair IS NULL").select("row", "n_best", "count_sum").union(rare)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return tokens.join(sums, "row", "left").select(
        F.col("key").alias(key),
        "n_a",
        "n_b",
        "n_groups",
        # Within a group of a and b tokens, a + b - 1 pairs overlap.
        (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
        F.coalesce("n_best", F.lit(0).cast("long")).alias("n_best"),
        F.coalesce("count_sum", F.lit(0).cast("long")).alias("count_sum"),
        "groups_sha256",
    )
