"""Bounded, reproducible samples of labelled texts for training classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column | str, parts: int = 5) -> Column:
    """True for the part of the keys, about one in ``parts``, that no model learns from."""
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == 0, F.lit(False))


# Bytes of texts per label that a sample may hold.
MOST_BYTES = 64 << 20


def _bounded(texts: DataFrame, most: int, most_bytes: int) -> pa.Table:
    """Thin out the texts of a label that has far more than ``most`` of them or more than ``most_bytes``, by a hash of the text."""
    texts = texts.withColumn("_bytes", F.octet_length("text"))
    sizes = texts.groupBy("label").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_bytes").alias("_all"))
    by_rows = F.when(F.col("_rows") > 2 * most, F.lit(most) / F.col("_rows")).otherwise(1.0)
    share = F.least(by_rows, F.lit(most_bytes) / F.greatest("_all", F.lit(1)))
    # One row per label.
    shares = F.broadcast(sizes.select("label", share.alias("_share")))
    # The row's place tells repeats of one text apart.
    drawn = F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1 << 30)) < F.col("_share") * F.lit(1 << 30)
    table = texts.join(shares, "label").where((F.col("_share") >= 1) | drawn).select("key", "text", "label").toArrow()
    # Rows in a fixed order, so that training gives the same model again.
    return table.sort_by([("key", "ascending"), ("text", "ascending")]).select(["text", "label"]).combine_chunks()


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, most: int, *, most_bytes: int = MOST_BYTES) -> pa.Table:
    """About ``most`` texts per label, chosen by a hash of their key, as columns ``text`` and ``label``.

    ``labels`` has the key and ``label``; NULL labels and texts are left out.  Every labelled row has the
    same chance within its label, whatever the size of the tables.  A key counts once, with its greatest
    label.  However many rows share a key and however long they are, a label has at most about twice
    ``most`` texts and ``most_bytes``.
    """
    labels = labels.where("label IS NOT NULL").select(F.col(key).alias("key"), "label")
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    drawn = F.pmod(F.xxhash64("key", F.lit(7)), F.lit(1 << 30)) < F.lit(most) / F.col("rows") * F.lit(1 << 30)
    # A few thousand ids: safe to broadcast at any scale.
    chosen = F.broadcast(labels.join(F.broadcast(counts), "label").where(drawn).groupBy("key").agg(F.max("label").alias("label")))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text IS NOT NULL")
    return _bounded(texts.join(chosen, "key"), most, most_bytes)


def column(table: pa.Table, name: str) -> pa.Array:
    """A column of a table as one array."""
    chunks = table.column(name).chunks
    return pa.concat_arrays(chunks) if chunks else pa.array([], table.schema.field(name).type)
