"""Joining documents whose word shingles overlap: Jaccard similarity through prefix trees.

Two sets of shingles with similarity t or more share one of their first
n - ceil(t n) + 1 elements in any order that is the same for all sets.  The order used
here puts rare shingles first.  Most documents have enough shingles of their own to
fill that prefix, and then cannot be similar to another.  Only the rest meet in groups,
where a prefix tree of their sets finds the links.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roost.llm.components import component_labels
from roost.llm.tables import add_columns, stored
from roost.llm.words import NOT_SPACE, WordHasher, chunks, mix, window_hashes

# Shingles with the lowest hashes come first in the common order and are counted over the
# corpus.  Their share is the prefix's share of a set plus this margin, so that the prefix
# of all but short sets lies among them.
COUNTED_MARGIN = 0.1
# Sets compared in one task; larger groups are compared in blocks.
BLOCK_SETS = 2000
# Sets of a large group that stand in each of its blocks and so join what the blocks find.
SHARED_SETS = 8


def shingle_sets(texts: pa.Array, hasher: WordHasher, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, no words give none."""
    for _, part in chunks(texts):
        words, first = hasher(part)
        shingles = window_hashes(words, length)
        for low, high in zip(first[:-1], first[1:], strict=True):
            if high - low >= length:
                yield np.unique(shingles[low : high - length + 1])
            else:
                yield window_hashes(words[low:high], high - low) if high > low else shingles[:0]


def _lists(arrays: Sequence[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum().view(np.int64))


def trie_links(sets: Sequence[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it is linked with, directly or through others.

    Two sets are linked if they share ``percent`` of their union.  The sets, frequent
    elements first, are the paths of a prefix tree.  Walking it once keeps, for every
    set that can still match, how many elements of the path it holds: one count for
    all paths below.  A set is dropped from a subtree as soon as even the longest rest
    of a path could not bring the overlap it needs.
    """
    count = len(sets)
    labels = np.arange(count)
    sizes = np.array([len(s) for s in sets])
    elements, codes, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(elements), np.int64)
    rank[np.argsort(-holders, kind="stable")] = np.arange(len(elements))
    common = int((holders > 1).sum())
    codes, owners = rank[codes], np.repeat(np.arange(count), sizes)
    codes, owners = codes[codes < common], owners[codes < common]
    by_code = np.argsort(codes, kind="stable")
    holding = owners[by_code]
    begins = np.searchsorted(codes[by_code], np.arange(common + 1))
    paths = [np.sort(p) for p in np.split(codes, np.searchsorted(owners, np.arange(1, count)))]
    order = sorted(range(count), key=lambda i: paths[i].astype(">u4").tobytes())
    lengths = np.array([len(paths[i]) for i in order])

    stack = [(0, count, 0, np.arange(count), np.zeros(count, np.int64))]
    while stack:
        low, high, depth, others, shared = stack.pop()
        if high - low == 1 and len(others) <= 1:
            continue
        first, last = paths[order[low]], paths[order[high - 1]]
        reach = min(len(first), len(last))
        apart = np.flatnonzero(first[depth:reach] != last[depth:reach])
        end = depth + int(apart[0]) if len(apart) else reach
        if end > depth:
            met = np.concatenate([holding[begins[c] : begins[c + 1]] for c in first[depth:end]])
            shared = shared + np.bincount(met, minlength=count)[others]
        below = sizes[order[low:high]]
        most = shared + (lengths[low:high].max() - end)
        can = most * (100 + percent) >= percent * (sizes[others] + below.min())
        others, shared = others[can], shared[can]
        while low < high and lengths[low] == end:
            own = order[low]
            linked = others[shared * (100 + percent) >= percent * (sizes[others] + sizes[own])]
            met = np.unique(labels[np.append(linked, own)])
            if len(met) > 1:
                labels[np.isin(labels, met)] = met[0]
            low += 1
        if low < high:
            turns = np.array([paths[order[i]][end] for i in range(low, high)])
            cuts = low + np.concatenate([[0], np.flatnonzero(np.diff(turns)) + 1, [high - low]])
            stack += [(a, b, end, others, shared) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return labels


def _summarise(length: int, bound: np.uint64):
    """Per text: the size of its set, an id of its content, and the shingles to count."""
    def start():
        hasher = WordHasher(NOT_SPACE)

        def compute(texts: pa.Array) -> list[pa.Array]:
            sizes, ids, counted = [], [], []
            for s in shingle_sets(texts, hasher, length):
                sizes.append(len(s))
                ids.append(_set_id(s) if len(s) else None)
                counted.append(s[: np.searchsorted(s, bound)])
            return [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), _lists(counted)]

        return compute

    return start


def _full_sets(length: int, bound: np.uint64):
    """Per text: the id of its set, its counted shingles and its others, each in order of hashes."""
    def start():
        hasher = WordHasher(NOT_SPACE)

        def compute(texts: pa.Array) -> list[pa.Array]:
            sets = list(shingle_sets(texts, hasher, length))
            at = [np.searchsorted(s, bound) for s in sets]
            ids = pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())
            return [ids, _lists([s[:i] for s, i in zip(sets, at)]), _lists([s[i:] for s, i in zip(sets, at)])]

        return compute

    return start


def _group_links(percent: int):
    def run(group: pa.Table) -> pa.Table:
        rows = group.column("shingles").combine_chunks()
        rows = rows.chunk(0) if isinstance(rows, pa.ChunkedArray) else rows
        sets = np.split(rows.flatten().to_numpy().view(np.uint64), np.cumsum(rows.value_lengths().to_numpy())[:-1])
        ids = group.column("set_id").to_numpy()
        labels = trie_links(sets, percent)
        moved = labels != np.arange(len(labels))
        return pa.table({"a": ids[moved], "b": ids[labels[moved]]})

    return run


def _block_links(members: DataFrame, sets: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Links that connect all similar sets of each group (``leader``, ``set_id``).

    A group above ``block_sets`` is first compared block by block, with a few of its sets in
    all blocks.  That connects most near copies of one text, however many there are.  Only
    sets outside the group's largest component so far are then compared with all others.
    """
    compare = lambda placed, *place: placed.join(sets.select("set_id", "shingles"), "set_id").groupBy("leader", *place).applyInArrow(
        _group_links(percent), "a long, b long"
    )
    blocks = members.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / block_sets).alias("blocks"))
    placed = stored(members.join(blocks, "leader").withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks")), "shingle-groups")
    large = placed.where("blocks > 1")
    drawn = Window.partitionBy("leader").orderBy(F.xxhash64("set_id", F.lit(1)), "set_id")
    shared = large.withColumn("turn", F.row_number().over(drawn)).where(F.col("turn") <= SHARED_SETS)
    shared = shared.select("leader", "set_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("own"))
    links = stored(compare(placed.select("leader", "set_id", "own").union(shared), "own"), "shingle-links")
    if not large.head(1):
        return links

    stars = component_labels(links, "a", "b")
    labels = stars.select(F.col("node").alias("set_id"), F.col("smaller").alias("label"))
    known = large.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    counted = known.groupBy("leader", "label").agg(F.count(F.lit(1)).alias("sets"))
    largest = counted.groupBy("leader").agg(F.max_by("label", F.struct("sets", "label")).alias("largest"))
    apart = stored(known.join(largest, "leader").where("label <> largest").select("leader", "set_id", "blocks"), "shingle-sets-apart")
    turns = apart.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / block_sets).alias("turns"))
    moving = apart.join(turns, "leader").select(
        "leader", "set_id", F.pmod(F.xxhash64("set_id"), "turns").alias("turn"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("own")
    )
    waiting = large.join(turns, "leader").select(
        "leader", "set_id", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), "own"
    )
    # The stars connect what the links did, so labelling need not start anew.
    return stars.union(compare(moving.union(waiting), "turn", "own")).toDF("a", "b")


def similar_documents(
    docs: DataFrame, key: str, text: str, *, length: int = 5, percent: int = 80, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Group documents that are linked by similar sets of word shingles.

    Words are runs of characters other than ASCII white space, with A-Z in lower case;
    a shingle is ``length`` words in a row.  Documents are linked if they share
    ``percent`` of the union of their sets.  Returns one row per document: its ``key``,
    ``n_shingles`` and ``component_id``, the smallest key it reaches through links.  A
    text without words, or NULL, has no shingles and stands alone.  A NULL key is
    returned as it is and never names a group that has another.

    Equal sets are one node.  The sets that may have a partner go to the groups of
    their leaders: a leader is the smallest set that holds some prefix shingle, so two
    linked sets always meet in a group and a set is copied once per leader, not once per
    shingle.  Groups above ``block_sets`` are compared block by block.
    """
    # A text is found again by its key and its hash, so those without a key are compared too.
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    bound = np.uint64(int(min(0.99, 1 - percent / 100 + COUNTED_MARGIN) * 2**64))
    fields = "n_shingles long, set_id long, counted array<long>"
    summary = stored(add_columns(docs, "text", fields, _summarise(length, bound), keep=["key", "text_hash"]), "shingle-summary")

    # One table of two kinds of rows: how many counted shingles a set has to itself, and
    # how often each counted shingle of several sets occurs.
    counted = summary.where("n_shingles > 0").select("set_id", F.explode("counted").alias("shingle"))
    seen = counted.groupBy("shingle").agg(
        F.min("set_id").alias("first"), F.max("set_id").alias("last"), F.count(F.lit(1)).alias("uses")
    )
    seen = seen.select(
        F.expr("CASE WHEN first = last THEN first END").alias("set_id"),
        F.expr("CASE WHEN first < last THEN shingle END").alias("shingle"),
        "uses",
    )
    seen = seen.groupBy("set_id", "shingle").agg(F.count(F.lit(1)).alias("own"), F.max("uses").alias("uses"))
    seen = stored(seen, "shingle-uses")
    own = seen.where("set_id IS NOT NULL").select("set_id", "own")
    uses = seen.where("shingle IS NOT NULL").select("shingle", "uses")

    nodes = summary.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "text_hash")).alias("row"), F.first("n_shingles").alias("n")
    )
    nodes = nodes.select("set_id", "row.key", "row.text_hash", "n")
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    own_count = F.coalesce("own", F.lit(0))
    waiting = nodes.join(own, "set_id", "left").select(
        F.col("key").alias("node_key"), F.col("text_hash").alias("node_hash"), F.col("set_id").alias("node"), own_count.alias("own"), (prefix - own_count).cast("int").alias("missing")
    )
    same_row = (F.col("text_hash") == F.col("node_hash")) & F.col("key").eqNullSafe(F.col("node_key"))
    texts = docs.join(waiting.where("missing > 0"), same_row)
    fields = "set_id long, low array<long>, high array<long>"
    sets = add_columns(texts, "text", fields, _full_sets(length, bound), ["node", "own", "missing"])
    sets = sets.where("set_id = node").dropDuplicates(["set_id"])
    # Behind all counted shingles, which only short sets exhaust, the order is that of hashes.
    beyond = F.greatest(F.lit(0), F.col("missing") - F.size("low") + F.col("own")).cast("int")
    sets = sets.select("set_id", "missing", "low", F.slice("high", F.lit(1), beyond).alias("beyond"), F.concat("low", "high").alias("shingles"))
    sets = stored(sets, "shingle-sets")

    rarest = Window.partitionBy("set_id").orderBy("uses", "shingle")
    probes = sets.select("set_id", "missing", F.explode("low").alias("shingle")).join(uses, "shingle")
    probes = probes.withColumn("place", F.row_number().over(rarest)).where("place <= missing")
    probes = probes.select("set_id", "shingle").union(sets.select("set_id", F.explode("beyond")))
    probes = stored(probes, "shingle-probes")

    leaders = probes.groupBy("shingle").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last"))
    met = probes.join(leaders.where("leader < last"), "shingle").select("leader", "set_id").distinct()
    links = _block_links(met, sets, percent, block_sets)

    labels = component_labels(links, "a", "b").select(F.col("node").alias("set_id"), F.col("smaller").alias("label"))
    labelled = nodes.join(labels, "set_id", "left").select("set_id", "key", F.coalesce("label", "set_id").alias("label"))
    named = labelled.groupBy("label").agg(F.min("key").alias("component_id"))
    named = labelled.join(named, "label").select("set_id", "component_id")
    return summary.join(named, "set_id", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")
    )


def one_per_group(docs: DataFrame, key: str, text: str, *, length: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of similar ones, the one with the smallest key, with its columns as they are.

    Rows that share a key are one document and stay or go together; rows without a key
    stay.
    """
    found = similar_documents(docs, key, text, length=length, percent=percent)
    # Stored, so that its size is known: if it is small, the texts need not be shuffled.
    dropped = stored(found.where(F.col(key) != F.col("component_id")).select(key).distinct(), "similar-documents")
    return docs.join(dropped, key, "left_anti").select(*docs.columns)
