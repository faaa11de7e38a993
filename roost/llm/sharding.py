"""Contiguous shards of nearly equal byte size, from global prefix sums."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roost.llm.tables import unused_name

DEFAULT_SHARDS = 40
# Bytes a document takes in a shard besides its text.
RECORD_OVERHEAD = 16


def document_bytes(text: Column | str, overhead: int = RECORD_OVERHEAD) -> Column:
    """UTF-8 bytes of a text (none for NULL) plus a fixed overhead per record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(overhead)


def _sliced(docs: DataFrame, key: str, length: str, name: str, slices: int) -> DataFrame:
    """Number the parts of the key's range that hold about equally many rows; NULL keys, dealt out by length, come last."""
    as_number = unused_name(docs, "_key")
    docs = docs.withColumn(as_number, F.col(key).cast("double"))
    steps = [i / slices for i in range(1, slices)] or [0.5]
    cuts = docs.agg(F.percentile_approx(as_number, steps, 20 * slices)).first()[0] or [0.0]
    bounds = [-float("inf"), *sorted(set(cuts)), float("inf")]
    cutter = Bucketizer(splits=bounds, inputCol=as_number, outputCol=name, handleInvalid="keep")
    unnamed = slices + 1 + F.pmod(F.xxhash64(length), F.lit(slices))
    return cutter.transform(docs).withColumn(name, F.coalesce(name, unnamed)).drop(as_number)


def contiguous_shards(
    docs: DataFrame, key: str, size: Column, shards: int = DEFAULT_SHARDS, slices: int | None = None
) -> DataFrame:
    """Cut documents, in order of a numeric ``key``, into shards of nearly equal size.

    The key's range is cut into slices at approximate quantiles.  The slices' totals
    give the bytes in front of each slice, so a running sum within a slice is a global
    prefix sum and no task holds more than a slice.  A document goes to the shard in
    whose equal share of all bytes its middle lies, so a shard's size differs from the
    mean by one document at most.

    Adds ``shard`` (int, from 0) and ``slot`` (long, place in the shard, gapless from
    0); columns of these names are replaced.  NULL keys come last; rows with equal keys
    are ordered by size and may be cut apart.  An empty table gives no rows.  ``slices``
    defaults to the session's shuffle partitions.
    """
    docs = docs.drop("shard", "slot")
    slices = slices or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part, length, end, row = (unused_name(docs, c) for c in ("_slice", "_bytes", "_end", "_row"))
    sliced = _sliced(docs.withColumn(length, size), key, length, part, slices)

    # One row per slice, so these small tables fit one task and a broadcast at any scale.
    totals = sliced.groupBy(part).agg(F.sum(length).alias("_in_slice"), F.count(F.lit(1)).alias("_rows_in_slice"))
    ahead = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        part,
        F.coalesce(F.sum("_in_slice").over(ahead), F.lit(0)).alias("_bytes_ahead"),
        F.coalesce(F.sum("_rows_in_slice").over(ahead), F.lit(0)).alias("_rows_ahead"),
        F.sum("_in_slice").over(Window.partitionBy()).alias("_bytes_in_all"),
    )
    so_far = Window.partitionBy(part).orderBy(F.col(key).asc_nulls_last(), length)
    running = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sliced.withColumns({end: F.sum(length).over(running), row: F.row_number().over(so_far)})
    placed = placed.join(F.broadcast(totals), part)
    # Twice the middle byte, in whole numbers: exact beyond the 53 bits of a double.
    middle = 2 * (F.col("_bytes_ahead") + F.col(end)) - F.col(length)
    share = F.greatest(2 * F.col("_bytes_in_all"), F.lit(1)).cast("decimal(38,0)")
    shard = F.floor(middle.cast("decimal(20,0)") * F.lit(shards) / share).cast("int")
    placed = placed.select(
        *docs.columns, F.least(shard, F.lit(shards - 1)).alias("shard"), (F.col("_rows_ahead") + F.col(row)).alias(row)
    )
    firsts = placed.groupBy("shard").agg(F.min(row).alias("_first_row"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *docs.columns, "shard", (F.col(row) - F.col("_first_row")).alias("slot")
    )
