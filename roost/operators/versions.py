"""Change feeds: newest version per key and validity-interval history.

Choosing the newest version is a grouped ``max`` over a struct whose fields
are the ordering columns followed by every other column.  Spark orders
structs field by field with NULL lowest and strings by code point, which is
exactly the tie rule of the merge; the aggregate combines map-side, is
idempotent and does not depend on how the input was split into batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roost.functions import money_to_decimal

COPIES, CHOSEN = "_copies", "_chosen"


def version_order(df: DataFrame, key: str, order: Sequence[str]) -> list[str]:
    """Ordering columns then every further column in table order (key excluded)."""
    rest = [c for c in df.columns if c not in order and c != key]
    return [*order, *rest]


def latest_versions(df: DataFrame, key: str = "id", order: Sequence[str] = ("updated_at", "created_at")) -> DataFrame:
    """One row per non-NULL key: the greatest row by ``order``, then the other columns.

    NULL keys are not merged; exact repeats count once.  Output columns keep
    the input's order.
    """
    ranked = version_order(df, key, order)
    chosen = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*[F.col(c) for c in ranked])).alias("_v"))
    )
    return chosen.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in df.columns])


def marked_versions(df: DataFrame, key: str = "id", order: Sequence[str] = ("updated_at", "created_at")) -> DataFrame:
    """Every distinct row once, with its number of ``_copies`` and whether it is the ``_chosen`` version of its key.

    Chosen are the rows of ``latest_versions``; none has a NULL key.  They meet the other rows in
    one grouping by all columns, which counts repeats before the shuffle and has no hot key.
    """
    chosen = latest_versions(df, key, order).withColumns({COPIES: F.lit(0), CHOSEN: F.lit(True)})
    rows = df.withColumns({COPIES: F.lit(1), CHOSEN: F.lit(False)})
    return rows.unionByName(chosen).groupBy(*df.columns).agg(F.sum(COPIES).alias(COPIES), F.bool_or(CHOSEN).alias(CHOSEN))


def next_in_key(
    df: DataFrame, key: str, order: str, following: Mapping[str, str], slice_unit: str = "day"
) -> DataFrame:
    """Add values of the row with the next greater ``order`` of the same key (NULL for the last).

    ``following`` gives the new columns and the columns they are taken from.  ``order``
    must be unique within a key.  A plain window partitioned by key would send every row
    of a hot key to one task, so the rows are sliced by ``slice_unit`` of the timestamp: the
    next row is looked up inside each (key, slice) window, and the last row of a slice
    takes the first row of the key's next non-empty slice from a small per-slice table (one
    row per key and slice).
    """
    wanted = F.struct(*[F.col(source).alias(out) for out, source in following.items()])
    sliced = df.withColumn("_slice", F.date_trunc(slice_unit, F.col(order)))
    inside = Window.partitionBy(key, "_slice").orderBy(F.col(order))
    local = sliced.withColumn("_local_next", F.lead(wanted).over(inside))
    slices = sliced.groupBy(key, "_slice").agg(F.min_by(wanted, F.col(order)).alias("_slice_first"))
    across = Window.partitionBy(key).orderBy(F.col("_slice"))
    later = slices.select(
        F.col(key).alias("_s_key"),
        F.col("_slice").alias("_s_slice"),
        F.lead("_slice_first").over(across).alias("_next_slice_first"),
    )
    joined = local.join(later, (F.col(key) == F.col("_s_key")) & (F.col("_slice") == F.col("_s_slice")), "left")
    found = joined.withColumn("_next", F.coalesce(F.col("_local_next"), F.col("_next_slice_first")))
    return found.select(*df.columns, "_next.*")


def distinct_versions(rows: DataFrame, key: str = "id", valid_from: str = "updated_at", tie_order: Sequence[str] = ("created_at",)) -> DataFrame:
    """One row per non-NULL (key, valid_from).

    Of rows sharing both, the greatest by ``tie_order`` and then by the other columns in
    table order counts (NULL lowest), as the newest-version merge chooses.
    """
    usable = rows.where(F.col(key).isNotNull() & F.col(valid_from).isNotNull())
    ranked = [c for c in version_order(usable, key, (valid_from, *tie_order)) if c != valid_from]
    chosen = usable.groupBy(key, valid_from).agg(F.max(F.struct(*ranked)).alias("_v"))
    return chosen.select(*[F.col(c) if c in (key, valid_from) else F.col(f"_v.{c}").alias(c) for c in rows.columns])


def version_intervals(
    rows: DataFrame,
    key: str = "id",
    valid_from: str = "updated_at",
    tie_order: Sequence[str] = ("created_at",),
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per (key, valid_from) version with ``valid_to`` and ``is_current``.

    Versions are those of ``distinct_versions``.  ``valid_to`` is the next later
    version's start (NULL for the latest).  Output columns:
    the input's columns with ``valid_from`` kept under its own name, then
    ``valid_to``, further columns of the next version named by ``following``, and
    ``is_current``.
    """
    collapsed = distinct_versions(rows, key, valid_from, tie_order)
    with_next = next_in_key(collapsed, key, valid_from, {"valid_to": valid_from, **(following or {})})
    return with_next.withColumn("is_current", F.col("valid_to").isNull())


def version_history(
    hosts: DataFrame,
    key: str = "id",
    valid_from: str = "updated_at",
    tie_order: Sequence[str] = ("created_at",),
) -> DataFrame:
    """Host versions with validity intervals: raw name and flag, creation time, valid_from/valid_to."""
    intervals = version_intervals(hosts, key, valid_from, tie_order)
    return intervals.select(
        F.col(key).alias("host_id"),
        "name",
        "is_superhost",
        "created_at",
        F.col(valid_from).alias("valid_from"),
        "valid_to",
        "is_current",
    )


def listing_price_history(listings: DataFrame) -> DataFrame:
    """Listing price versions with validity intervals.

    One row per listing id and ``updated_at``: the raw price text, the staged
    two-place price, the version's start and end and whether it is current,
    so "what did this listing cost on a date" is a range lookup.
    """
    intervals = version_intervals(listings, "id", "updated_at", ("created_at",))
    return intervals.select(
        F.col("id").alias("listing_id"),
        "price",
        money_to_decimal("price").alias("price_usd"),
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        "is_current",
    )


def history_as_rows(history: DataFrame) -> DataFrame:
    """Stored history back in the source host layout, to merge with new rows."""
    return history.select(
        F.col("host_id").alias("id"),
        "name",
        "is_superhost",
        "created_at",
        F.col("valid_from").alias("updated_at"),
    )


def rows_as_history(hosts: DataFrame) -> DataFrame:
    """Raw host rows in the history layout, with open validity, ready to merge."""
    return hosts.select(
        F.col("id").alias("host_id"),
        "name",
        "is_superhost",
        "created_at",
        F.col("updated_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(None).cast("boolean").alias("is_current"),
    )
