"""Exact search for the largest inner products, over buckets of vectors of similar length."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roost.llm.tables import add_columns, stored

# Vectors in a bucket and queries in a block: what one task compares at once.
BUCKET_VECTORS = 4096
# From this local cosine threshold on, coordinates rule out more than lengths do.
COORDINATE_COSINE = 0.6
# A query's largest coordinates, used to rule out vectors.
FOCUS_COORDINATES = 6
_SLACK = 1e-9


def whole_components(vector: Column | str, factor: int = 256) -> Column:
    """Each component times ``factor``, rounded down; NULL if the vector or any component is NULL or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def _matrix(lists: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], lists.type)
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width)[None, :] < lengths[:, None]] = flat
    return out


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; doubles are exact, and fast, while all sums stay below 2 to the 53."""
    most = np.sqrt((queries.astype(float) ** 2).sum(1).max(initial=0) * (vectors.astype(float) ** 2).sum(1).max(initial=0))
    if most < 2**53:
        return np.rint(queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _widest(*columns: pa.ChunkedArray) -> int:
    return max((int(n) for c in columns for chunk in c.chunks for n in chunk.value_lengths().to_numpy(zero_copy_only=False)), default=0)


def bucket_matches(
    queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    """The up to ``k`` best vectors of a bucket for every query, if their products reach the query's floor.

    ``floors`` are products that ``k`` vectors are known to reach.  Divided by the
    lengths of the query and of the bucket's longest vector, a floor is the least cosine
    that can matter here: above 1 the bucket is skipped; if it is high, vectors whose
    largest coordinates cannot belong to such an angle are dropped; else those too short.
    """
    lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    norms = np.sqrt((queries.astype(float) ** 2).sum(1))
    longest = lengths[0]
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(norms * longest > 0, floors / (norms * longest), np.where(floors > 0, np.inf, -1.0))
        units = vectors / np.maximum(lengths, 1e-300)[:, None]
    found = []

    def keep(query: int, rows: np.ndarray, scores: np.ndarray) -> None:
        good = (scores >= floors[query]) & (ids[rows] != query_ids[query])
        rows, scores = rows[good], scores[good]
        for i in np.lexsort((ids[rows], -scores))[:k]:
            found.append((int(query_ids[query]), int(ids[rows[i]]), int(scores[i])))

    steep = (cosine >= COORDINATE_COSINE) & (cosine <= 1 + _SLACK)
    for query in np.flatnonzero(steep):
        least = min(1.0, cosine[query])
        direction = queries[query] / norms[query]
        rows = np.arange(len(ids))
        for f in np.argsort(-np.abs(direction))[:FOCUS_COORDINATES]:
            spread = math.sqrt(max(0.0, (1 - direction[f] ** 2) * (1 - least**2))) + _SLACK
            values = units[rows, f]
            # A coordinate beyond the query's own may be as large as the angle allows.
            low = -1.0 if direction[f] < -least else direction[f] * least - spread
            high = 1.0 if direction[f] > least else direction[f] * least + spread
            rows = rows[(values >= low) & (values <= high)]
        if len(rows):
            keep(query, rows, _products(queries[query : query + 1], vectors[rows])[0])
    flat = np.flatnonzero(cosine < COORDINATE_COSINE)
    if len(flat):
        needed = np.where(norms[flat] > 0, floors[flat] / np.maximum(norms[flat], 1e-300), 0) * (1 - _SLACK)
        reach = np.searchsorted(-lengths, -needed, "right")
        scores = _products(queries[flat], vectors[: reach.max(initial=0)])
        for row, query in enumerate(flat):
            keep(query, np.arange(reach[row]), scores[row, : reach[row]])
    return found


def first_reachable(norms: np.ndarray, floors: np.ndarray, longest: np.ndarray, firsts: np.ndarray, groups: int) -> np.ndarray:
    """The first group in which a vector may reach each query's floor; ``groups`` if there is none.

    ``longest`` holds the greatest length in each bucket, in rising order, and ``firsts`` the
    bucket's first group.  A product is at most the product of both lengths.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(floors > 0, floors / norms, 0.0) * (1 - _SLACK)
    bucket = np.searchsorted(longest, needed, "left")
    return np.append(firsts, groups)[bucket]


def _floors(shared, k: int):
    """Per query vector: the k-th best product with the longest vectors of all, itself excluded, and the first group worth a look.

    If fewer than ``k`` others are known, the floor is the lowest number.
    """

    def start():
        ids, vectors, *buckets = shared.value

        def compute(rows: pa.Array) -> list[pa.Array]:
            lists = rows.field("vector")
            width = max(vectors.shape[1], _widest(pa.chunked_array([lists])))
            queries = _matrix(lists, width)
            wide = np.zeros((len(vectors), width), np.int64)
            wide[:, : vectors.shape[1]] = vectors
            scores = _products(queries, wide)
            lowest = np.iinfo(np.int64).min
            scores[rows.field("vec_id").to_numpy()[:, None] == ids[None, :]] = lowest
            best = np.sort(scores, axis=1)[:, -k] if len(ids) >= k else np.full(len(queries), lowest)
            norms = np.sqrt((queries.astype(float) ** 2).sum(1))
            return [pa.array(best, pa.int64()), pa.array(first_reachable(norms, best, *buckets), pa.int64())]

        return compute

    return start


def _compare(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(vectors):
            width = _widest(queries.column("vector"), vectors.column("vector"))
            found = bucket_matches(
                _matrix(queries.column("vector"), width), queries.column("vec_id").to_numpy(), queries.column("floor").to_numpy(),
                _matrix(vectors.column("vector"), width), vectors.column("vec_id").to_numpy(), k,
            )
        columns = zip(*found, strict=True) if found else ([], [], [])
        names = ("query_id", "vec_id", "score")
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns, strict=True)})

    return run


def largest_products(
    vectors: DataFrame, queries: Column, k: int, *, bucket_vectors: int = BUCKET_VECTORS
) -> DataFrame:
    """For every query vector the ``k`` other vectors with the largest inner products, exactly.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long); rows with a NULL in
    either take no part.  ``queries`` is the condition that marks query rows.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``.  Vectors of different dimensions are compared as if filled up with zeros.
    Products must fit a long.

    Vectors are grouped by length, equally long ones at random, in buckets of about
    ``bucket_vectors``.  A bucket meets a block of queries, in a task of its own, only if its
    longest vector is long enough for one of them; other buckets are not even copied.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    vectors = stored(vectors.select("vec_id", "vector", square.alias("square"), queries.alias("asks")), "vectors")

    total = vectors.count()
    count = max(1, math.ceil(total / bucket_vectors))
    steps = [i / count for i in range(1, count)] or [0.5]
    cuts = vectors.agg(F.percentile_approx("square", steps, 20 * count)).first()[0] or [0.0]
    bounds = [-float("inf"), *sorted(set(cuts)), float("inf")]
    by_length = Bucketizer(splits=bounds, inputCol="square", outputCol="bucket").transform(vectors)
    # Many vectors of one length overfill a bucket, which is then dealt out by id.
    parts = by_length.groupBy("bucket").agg(
        F.ceil(F.count(F.lit(1)) / (2 * bucket_vectors)).alias("parts"), F.sqrt(F.max("square")).alias("longest")
    )
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.withColumn("first", F.coalesce(F.sum("parts").over(before), F.lit(0))), "vector-buckets")
    # One row per ``bucket_vectors`` vectors.
    lengths = parts.orderBy("bucket").select("longest", "first", "parts").toArrow()
    longest, firsts, sizes = (c.to_numpy() for c in lengths.columns)
    groups = int(sizes.sum())
    number = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    buckets = by_length.join(F.broadcast(parts), "bucket").select("vec_id", "vector", number.alias("group"))

    top = vectors.orderBy(F.desc("square"), "vec_id").select("vec_id", "vector").limit(bucket_vectors // 4).toArrow()
    seeds = top.column("vec_id").to_numpy(), _matrix(top.column("vector"), _widest(top.column("vector"))), longest, firsts, groups
    asked = vectors.where("asks").select(F.struct("vec_id", "vector").alias("row"))
    asked = add_columns(asked, "row", "floor long, first_group long", _floors(spark.sparkContext.broadcast(seeds), k))
    asked = stored(asked.select("row.*", "floor", "first_group"), "query-vectors")
    blocks = math.ceil(asked.count() / bucket_vectors) or 1

    # A stated set of queries against all vectors: each pair of a block and a bucket is a group.
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    asked = asked.where(F.col("first_group") < groups)
    # One row per block of queries.
    reach = F.broadcast(asked.groupBy("block").agg(F.min("first_group").alias("first_group")))
    asked = asked.withColumn("group", F.explode(F.sequence("first_group", F.lit(max(groups, 1) - 1).cast("long")))).drop("first_group")
    buckets = buckets.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(reach, "block")
    buckets = buckets.where(F.col("group") >= F.col("first_group")).select("vec_id", "vector", "group", "block")
    pair = ["block", "group"]
    found = asked.groupBy(*pair).cogroup(buckets.groupBy(*pair)).applyInArrow(_compare(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
