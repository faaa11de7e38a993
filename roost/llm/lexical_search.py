"""Ranked search of documents by words, exact, through two hierarchies searched in pairs.

Items and documents each form a binary tree whose nodes hold the largest value of every
coordinate (term) below them.  The product of two nodes' largest values bounds every
score between their members; a pair of nodes is passed over as a whole once that bound
lies under the weakest k-th score of its items.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roost.llm.samples import column
from roost.llm.tables import add_columns, stored
from roost.llm.words import LETTERS_AND_DIGITS, WordHasher, chunks

# Bytes of item texts that one pass over the documents searches for.
BLOCK_BYTES = 8 << 20
# Items are grouped into trees of about this many terms, counted per item.
TREE_TERMS = 8192
# Cells of a matrix of documents by terms that a task holds at once.
MATRIX_CELLS = 1 << 22
LEAF_ROWS = 32


@dataclass(frozen=True, slots=True)
class Node:
    """Rows of a matrix with their largest value in every column, and the node's two halves unless it is a leaf."""

    rows: np.ndarray
    peak: np.ndarray
    halves: tuple[Node, ...] = ()


def hierarchy(matrix: np.ndarray, leaf: int = LEAF_ROWS, rows: np.ndarray | None = None) -> Node:
    """A tree over the rows: each node is cut in the middle of the column in which its rows differ most."""
    rows = np.arange(len(matrix)) if rows is None else rows
    part = matrix[rows]
    if len(rows) <= leaf:
        return Node(rows, part.max(axis=0))
    order = rows[np.argsort(part[:, part.var(axis=0).argmax()], kind="stable")]
    del part
    halves = tuple(hierarchy(matrix, leaf, half) for half in np.array_split(order, 2))
    return Node(rows, np.maximum(halves[0].peak, halves[1].peak), halves)


class BestScores:
    """The ``k`` best (score, key) pairs met so far for each item; equal scores rank by smaller key."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * items
        self.keys = [np.zeros(0, np.int64)] * items
        # The score a document needs to enter an item's list.
        self.floors = np.ones(items)

    def add(self, item: int, scores: np.ndarray, keys: np.ndarray) -> None:
        scores = np.concatenate([self.scores[item], scores.astype(np.int64)])
        keys = np.concatenate([self.keys[item], keys])
        best = np.lexsort((keys, -scores))[: self.k]
        self.scores[item], self.keys[item] = scores[best], keys[best]
        if len(best) == self.k:
            self.floors[item] = self.scores[item][-1]


def search_pairs(weights: np.ndarray, items: Node, impacts: np.ndarray, docs: Node, keys: np.ndarray, best: BestScores, first: int) -> None:
    """Bring every document into the lists of the items under which it scores high enough.

    ``weights`` is items by terms and ``impacts`` documents by terms, ``first`` the number
    of the first item in ``best``.
    """

    def floors(node: Node) -> np.ndarray:
        return best.floors[first + node.rows]

    # The most promising pair comes last and is searched first, which raises the floors early.
    waiting = [(items.peak @ docs.peak, items, docs)]
    while waiting:
        bound, left, right = waiting.pop()
        if bound < floors(left).min():
            continue
        if left.halves or right.halves:
            pairs = [(a.peak @ b.peak, a, b) for a in left.halves or (left,) for b in right.halves or (right,)]
            waiting += sorted(pairs, key=lambda pair: pair[0])
            continue
        scores = weights[left.rows] @ impacts[right.rows].T
        for row in np.flatnonzero((scores >= floors(left)[:, None]).any(axis=1)):
            enter = scores[row] >= best.floors[first + left.rows[row]]
            best.add(first + left.rows[row], scores[row][enter], keys[right.rows[enter]])


def term_counts(texts: pa.Array, vocabulary: np.ndarray, hasher: WordHasher) -> Iterator[tuple[np.ndarray, ...]]:
    """For slices of a text column: words per text, then text, term and count of each distinct term of the vocabulary."""
    for _, part in chunks(texts):
        words, first = hasher(part)
        place = np.searchsorted(vocabulary, words)
        known = np.flatnonzero(vocabulary[np.minimum(place, len(vocabulary) - 1)] == words) if len(vocabulary) else np.zeros(0, int)
        text = np.repeat(np.arange(len(part)), np.diff(first))[known]
        code, count = np.unique(text * max(1, len(vocabulary)) + place[known], return_counts=True)
        yield np.diff(first), code // max(1, len(vocabulary)), code % max(1, len(vocabulary)), count


def _indexer(vocabulary: Broadcast) -> Callable[[], Callable[[pa.Array], Sequence[pa.Array]]]:
    def start():
        hasher, terms = WordHasher(LETTERS_AND_DIGITS), vocabulary.value

        def compute(texts: pa.Array) -> Sequence[pa.Array]:
            lengths, rows, found, counts = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [np.zeros(0, int)], [np.zeros(0, int)]
            for n_words, text, term, count in term_counts(texts, terms, hasher):
                lengths.append(n_words)
                rows.append(rows[-1][-1] + np.cumsum(np.bincount(text, minlength=len(n_words))))
                found.append(term)
                counts.append(count)
            offsets = pa.array(np.concatenate(rows), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(v), pa.int32())) for v in (found, counts)]
            return [pa.array(np.concatenate(lengths), pa.int64()), *lists]

        return compute

    return start


@dataclass(frozen=True)
class ItemTree:
    """Items with their weights over the terms that occur in them."""

    first: int  # number of the first item
    terms: np.ndarray  # sorted numbers of the columns' terms
    weights: np.ndarray
    root: Node


def item_trees(items: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> list[ItemTree]:
    """Trees over items, given as sorted (item, term, count) triples; ``weights`` holds each term's weight."""
    trees = []
    group = np.searchsorted(items, items, "left") // TREE_TERMS
    for part in np.split(np.arange(len(items)), np.flatnonzero(np.diff(group)) + 1) if len(items) else []:
        own, columns = np.unique(terms[part], return_inverse=True)
        first = int(items[part[0]])
        worth = counts[part] * weights[terms[part]]
        # Doubles add whole numbers exactly up to 2^53; an item that could exceed that is summed in slower long arithmetic.
        exact = np.bincount(items[part] - first, worth).max() * 1_000_000 < 2**53
        matrix = np.zeros((int(items[part[-1]]) - first + 1, len(own)), np.float64 if exact else np.int64)
        matrix[items[part] - first, columns] = worth
        trees.append(ItemTree(first, own, matrix, hierarchy(matrix, leaf=8)))
    return trees


def impact(count: np.ndarray, length_part: np.ndarray) -> np.ndarray:
    """What an occurrence count is worth in a document, in millionths: it saturates, later in longer documents."""
    return (1_000_000_000 * count) // (1000 * count + 12 * length_part)


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """List values end to end, and the row that each belongs to."""
    lengths = np.diff(lists.offsets.to_numpy())
    return lists.flatten().to_numpy().astype(np.int64), np.repeat(np.arange(len(lists)), lengths)


def _searcher(shared: Broadcast, k: int, n_items: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, best = shared.value, BestScores(n_items, k)
        for batch in batches:
            for tree in trees:
                step = max(LEAF_ROWS, MATRIX_CELLS // len(tree.terms))
                for start in range(0, len(batch), step):
                    part = batch.slice(start, step)
                    terms, rows = _flat(part.column("terms"))
                    counts, _ = _flat(part.column("counts"))
                    place = np.searchsorted(tree.terms, terms)
                    own = tree.terms[np.minimum(place, len(tree.terms) - 1)] == terms
                    length_part = part.column("length_part").to_numpy()[rows]
                    matrix = np.zeros((len(part), len(tree.terms)), tree.weights.dtype)
                    matrix[rows[own], place[own]] = impact(counts[own], length_part[own])
                    keys = part.column("key").to_numpy()
                    search_pairs(tree.weights, tree.root, matrix, hierarchy(matrix), keys, best, tree.first)
        sizes = [len(s) for s in best.scores]
        columns = np.repeat(np.arange(n_items), sizes), np.concatenate(best.keys), np.concatenate(best.scores)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "key", "score"])

    return run


def _search_block(docs: DataFrame, key: str, text: str, block: pa.Table, k: int) -> DataFrame:
    """The best documents of one block of items, whose texts fit in memory."""
    spark = docs.sparkSession
    texts = column(block, "text")
    hasher = WordHasher(LETTERS_AND_DIGITS)
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(hasher(part)[0] for _, part in chunks(texts))]))

    index = add_columns(
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")),
        "text",
        "words long, terms array<int>, counts array<int>",
        _indexer(spark.sparkContext.broadcast(vocabulary)),
        keep=["key"],
    )
    index = stored(index.where("words > 0"), "search-index")
    total, words = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("words"), F.lit(0))).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("docs")).toArrow()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[held.column("term").to_numpy()] = held.column("docs").to_numpy()
    weights = np.floor(1000 * np.log((2 * total + 2) / (2 * frequency + 1))).astype(np.int64)

    items, terms, counts, first = [], [], [], 0
    for lengths, item, term, count in term_counts(texts, vocabulary, hasher):
        items.append(first + item)
        terms.append(term)
        counts.append(count)
        first += len(lengths)
    trees = item_trees(*(np.concatenate([np.zeros(0, np.int64), *v]) for v in (items, terms, counts)), weights)

    length_part = F.lit(75) + F.expr(f"(25 * words * {total}L) div {max(1, words)}L")
    known = index.where("key IS NOT NULL AND size(terms) > 0").select("key", length_part.alias("length_part"), "terms", "counts")
    search = _searcher(spark.sparkContext.broadcast(trees), k, len(texts))
    found = known.mapInArrow(search, "item long, key long, score long")
    names = spark.createDataFrame(pa.table({"item": pa.array(range(len(texts)), pa.int64()), "name": block.column("name")}))
    return stored(found.join(F.broadcast(names), "item").select("name", "key", "score"), "search-matches")


def best_documents(
    docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, k: int, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """For every item the ``k`` documents that share its rarest words most, by a whole-number BM25 score.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; only scores above 0
    count, ties go to the smaller ``doc_id``.  Words are runs of letters, digits and
    characters beyond ASCII, upper-case A-Z folded.  ``key`` must hold whole numbers.

    Texts without words take no part in any count.  Documents without a key are counted
    but not returned; repeated documents are ranked one by one.  Rows of ``items`` that
    share an id are one item with the words of all its different texts; items without
    words have no result.

    Every block of items takes one pass over the documents, which keeps only the words of
    the block, and one search of what it kept.  Each task returns its ``k`` best.
    """
    texts = items.groupBy(F.col(item_key).alias("name")).agg(F.array_join(F.array_sort(F.collect_set(item_text)), " ").alias("text"))
    texts = stored(texts, "search-items")
    blocks = math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes)
    number: Column = F.pmod(F.xxhash64("name"), F.lit(blocks))
    found = None
    for block in range(blocks):
        part = _search_block(docs, key, text, texts.where(number == block).orderBy("name").toArrow(), k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("name").orderBy(F.desc("score"), "key")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("name").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")
