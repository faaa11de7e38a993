"""Finding benchmark passages in training texts by suffix arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roost.llm.tables import add_columns, stored, unused_name
from roost.llm.words import LETTERS_AND_DIGITS, WordHasher, chunks

WINDOW_WORDS = 10
# Bytes of benchmark texts that one pass over the documents searches for.
BLOCK_BYTES = 32 << 20

MATCH_FIELDS = "item_id string, first_word int, item_word int, n_words int"


@dataclass(frozen=True)
class Suffixes:
    """The windows of a benchmark block: one key per suffix, as numbers of the block's words."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place plus one
    keys: np.ndarray  # big-endian word numbers, padded with zeros
    lengths: np.ndarray  # words in the key
    items: np.ndarray  # place of the item in ``names``
    places: np.ndarray  # the suffix's first word in its item
    names: list[str]


def _keys(numbers: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Fixed-width byte strings that sort like the sequences of word numbers."""
    padded = np.concatenate([numbers, np.zeros(width, numbers.dtype)])
    rows = padded[starts[:, None] + np.arange(width)].astype(">u4")
    return np.ascontiguousarray(rows).view(f"S{4 * width}").ravel()


def benchmark_suffixes(names: Sequence[str], texts: pa.Array, window: int) -> Suffixes:
    """All suffixes of benchmark items that begin a window; an item shorter than a window is one."""
    words, first = WordHasher(LETTERS_AND_DIGITS)(texts)
    vocabulary = np.unique(words)
    numbers = (np.searchsorted(vocabulary, words) + 1).astype(np.uint32)
    counts = np.diff(first)
    windows = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
    items = np.repeat(np.arange(len(counts)), windows)
    places = np.arange(len(items)) - np.repeat(np.cumsum(windows) - windows, windows)
    lengths = np.minimum(counts, window)[items]
    keys = _keys(numbers, first[:-1][items] + places, window)
    # A short item's key must not run on into the next item.
    grid = keys.view(np.uint8).reshape(len(items), 4 * window).copy() if len(items) else np.zeros((0, 4 * window), np.uint8)
    grid[np.arange(4 * window)[None, :] >= 4 * lengths[:, None]] = 0
    return Suffixes(vocabulary, grid.view(f"S{4 * window}").ravel(), lengths, items, places, list(names))


def _known_runs(numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
    """From each word on, how many words in a row stand in the benchmark's vocabulary, within its text."""
    stops = np.union1d(np.flatnonzero(numbers == 0), first[1:])
    places = np.arange(len(numbers))
    # A text's first word is where the text before it stops, so only later stops count.
    return stops[np.searchsorted(stops, places, "right")] - places


def search(numbers: np.ndarray, first: np.ndarray, suffixes: Suffixes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word of the texts, suffix) at which a window occurs.

    The suffix array holds the places of the texts from which a window could follow,
    sorted by their next words.  Every benchmark suffix finds its occurrences as one
    range of that array, by two binary searches.
    """
    shortest = int(suffixes.lengths.min(initial=window))
    runs = _known_runs(numbers, first)
    starts = np.flatnonzero((runs >= shortest) & (numbers > 0))
    if not len(starts) or not len(suffixes.keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = _keys(numbers, starts, window)
    grid = keys.view(np.uint8).reshape(len(starts), 4 * window).copy()
    grid[np.arange(4 * window)[None, :] >= 4 * np.minimum(runs[starts], window)[:, None]] = 0
    keys = grid.view(keys.dtype).ravel()
    order = np.argsort(keys, kind="stable")
    array = keys[order]
    # Behind a short item's words, any further word sorts below the highest number.
    ends = suffixes.keys.view(np.uint8).reshape(-1, 4 * window).copy()
    ends[np.arange(4 * window)[None, :] >= 4 * suffixes.lengths[:, None]] = 255
    low = np.searchsorted(array, suffixes.keys, "left")
    high = np.searchsorted(array, ends.view(keys.dtype).ravel(), "right")
    found = np.flatnonzero(high > low)
    counts = (high - low)[found]
    which = np.repeat(found, counts)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return starts[order[low[which] + inside]], which


def longest_matches(
    at: np.ndarray, which: np.ndarray, first: np.ndarray, suffixes: Suffixes
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Join windows that follow each other in both texts: (text, item, first word, item word, words)."""
    texts = np.searchsorted(first, at, "right") - 1
    items, places = suffixes.items[which], suffixes.places[which]
    order = np.lexsort((at, at - places, items, texts))
    at, texts, items, places, lengths = (x[order] for x in (at, texts, items, places, suffixes.lengths[which]))
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(places) != 1) | (np.diff(items) != 0) | (np.diff(texts) != 0)
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(at)) - 1
    words = at[ends] + lengths[ends] - at[begins] if len(at) else at
    return texts[begins], items[begins], at[begins] - first[texts[begins]], places[begins], words


def _matcher(shared, window: int):
    def start():
        suffixes: Suffixes = shared.value
        hasher = WordHasher(LETTERS_AND_DIGITS)
        # Most words are unknown; a small table of hash ends rules them out at once.
        ends = np.zeros(1 << 20, bool)
        ends[suffixes.vocabulary & np.uint64((1 << 20) - 1)] = True

        def compute(texts: pa.Array) -> list[pa.Array]:
            counts, offsets, columns = [], [0], [[], [], [], []]
            for _, part in chunks(texts):
                words, first = hasher(part)
                numbers = np.zeros(len(words), np.uint32)
                maybe = np.flatnonzero(ends[words & np.uint64((1 << 20) - 1)])
                place = np.searchsorted(suffixes.vocabulary, words[maybe])
                known = suffixes.vocabulary[np.minimum(place, len(suffixes.vocabulary) - 1)] == words[maybe] if len(maybe) else []
                numbers[maybe[known]] = place[known] + 1
                text, item, *rest = longest_matches(*search(numbers, first, suffixes, window), first, suffixes)
                counts.append(np.diff(first))
                offsets.extend(offsets[-1] + np.cumsum(np.bincount(text, minlength=len(part))))
                for column, values in zip(columns, [item, *rest], strict=True):
                    column.append(values)
            item, *rest = (np.concatenate([*c, np.zeros(0, np.int64)]).astype(np.int32) for c in columns)
            fields = [pa.array([suffixes.names[i] for i in item], pa.string()), *(pa.array(r) for r in rest)]
            matches = pa.StructArray.from_arrays(fields, names=["item_id", "first_word", "item_word", "n_words"])
            total = np.concatenate([*counts, np.zeros(0, np.int64)])
            return [pa.array(total, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matches)]

        return compute

    return start


def benchmark_matches(
    docs: DataFrame, text: str, benchmark: DataFrame, *, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, str, str]:
    """Add every document's word count and its longest verbatim matches with benchmark items.

    ``benchmark`` has ``item_id`` and ``text``.  Words are runs of ASCII letters, digits
    and characters beyond ASCII, with A-Z in lower case.  A match is a run of ``window``
    or more words that both texts share, or a whole item shorter than that; items and
    documents without words match nothing.  NULL item ids are named by an empty text.

    Returns the documents and the names of the two new columns: a count, and an array of
    structs ``item_id``, ``first_word`` (in the document), ``item_word`` and ``n_words``.

    The benchmark is searched in blocks of about ``block_bytes``, each broadcast to one
    pass over the documents.  Passes are parted by a written table, as passes of one stage
    would hold all blocks in memory at once.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    count, found = unused_name(docs, "_words"), unused_name(docs, "_matches")
    kept = docs.columns
    passes: list[str] = []
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = part.orderBy("item_id", "text").toArrow()
        texts = pa.concat_arrays(items.column("text").chunks) if len(items) else pa.array([], pa.string())
        suffixes = benchmark_suffixes(items.column("item_id").to_pylist(), texts, window)
        passes.append(f"{found}_{block}")
        fields = f"{count} long, {passes[-1]} array<struct<{MATCH_FIELDS.replace(' string', ':string').replace(' int', ':int')}>>"
        if block:
            docs = stored(docs.drop(count), "benchmark-matches")
        docs = add_columns(docs, text, fields, _matcher(spark.sparkContext.broadcast(suffixes), window))
    return docs.select(*kept, count, F.concat(*passes).alias(found)), count, found


def hit_words(matches: str) -> Column:
    """Number of document words inside any match: the size of the union of their ranges."""
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m.first_word, (m.first_word + m.n_words).alias("end"))))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("hit"))

    def add(so_far: Column, m: Column) -> Column:
        new = F.greatest(F.lit(0), m.end - F.greatest(m.first_word, so_far.end))
        return F.struct(F.greatest(so_far.end, m.end).alias("end"), (so_far.hit + new).alias("hit"))

    return F.aggregate(ordered, start, add, lambda s: s.hit)


def contamination(docs: DataFrame, key: str, text: str, benchmark: DataFrame, *, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: its words, those inside benchmark passages, and the items they come from.

    ``items_sha256`` digests the sorted, comma-joined ids of the matched items.
    """
    found, count, matches = benchmark_matches(docs.select(key, text), text, benchmark, window=window)
    items = F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.item_id)))
    hit = hit_words(matches)
    return found.select(
        key,
        F.col(count).alias("n_words"),
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, text: str, benchmark: DataFrame, *, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents that share no benchmark passage, with their columns as they are.

    An item shorter than ``window`` words, such as "yes", stands in many texts by chance.  It
    counts only where it makes up at least half of the document.
    """
    found, count, matches = benchmark_matches(docs, text, benchmark, window=window)
    leaked = F.exists(matches, lambda m: (m["n_words"] >= window) | (2 * m["n_words"] >= F.col(count)))
    return found.where(~leaked).select(*docs.columns)
