"""As-of join: every row meets the last version of its key that began by then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Rows and versions of one key that stay in one stream; a key with more is cut into slices.
ROWS_PER_STREAM = 100_000


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    since: str,
    *,
    how: str = "inner",
    slice_unit: str = "day",
    rows_per_stream: int = ROWS_PER_STREAM,
) -> DataFrame:
    """Add to each row the version of its ``key`` in force at its time.

    That is the version with the greatest ``since`` not after ``at``; of versions that share
    key and ``since``, the one greatest by its other columns in order (NULL lowest).
    ``versions`` must name its key ``key`` too; all its other columns are added and must
    have names of their own.  ``how="left"`` keeps rows without a version.  NULL keys and
    times match nothing.

    No row is compared with all versions of its key: rows and versions form one stream in
    order of time, in which the last version is carried on.  The stream of a key with over
    ``rows_per_stream`` rows and versions is cut into slices of ``slice_unit``, so a hot key
    does not end up in one task; what a slice inherits comes from a small table with one row
    per hot key and slice.  The list of hot keys is broadcast.
    """
    added = [c for c in versions.columns if c != key]
    kept = [c for c in rows.columns if c not in (key, at)]
    version = F.struct(since, *[c for c in added if c != since])
    kind = versions.select(version.alias("v")).schema["v"].dataType
    usable = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull())
    asking = rows.select(
        F.col(key).alias("_key"), F.col(at).alias("_time"), F.struct(F.lit(True).alias("_asks"), *kept).alias("_row"), F.lit(None).cast(kind).alias("_version")
    )
    began = usable.select(
        F.col(key).alias("_key"), F.col(since).alias("_time"), F.lit(None).cast(asking.schema["_row"].dataType).alias("_row"),
        version.alias("_version"),
    )
    unmatched = F.col("_key").isNull() | F.col("_time").isNull()
    stream = asking.where(~unmatched).union(began)
    hot = stream.groupBy(F.col("_key").alias("_hot_key")).agg(F.count("*").alias("_rows")).where(F.col("_rows") > rows_per_stream)
    stream = stream.join(F.broadcast(hot.select("_hot_key")), F.col("_key") == F.col("_hot_key"), "left")
    stream = stream.withColumn("_slice", F.when(F.col("_hot_key").isNotNull(), F.date_trunc(slice_unit, "_time")))

    # A version that begins at the very time of a row is in force for it, so versions come first.
    in_slice = Window.partitionBy("_key", "_slice").orderBy("_time", F.col("_row").isNotNull(), "_version")
    carried = stream.withColumn("_met", F.last("_version", ignorenulls=True).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = stream.where("_slice IS NOT NULL").groupBy("_key", "_slice").agg(F.max("_version").alias("_last"))
    inherited = slices.select("_key", "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_inherited"))
    found = carried.where("_row IS NOT NULL").join(inherited, ["_key", "_slice"], "left")
    found = found.select("_key", "_time", "_row", F.coalesce("_met", "_inherited").alias("_version"))
    if how == "left":
        found = found.union(asking.where(unmatched))
    else:
        found = found.where("_version IS NOT NULL")
    own = {key: F.col("_key").cast(rows.schema[key].dataType), at: F.col("_time").cast(rows.schema[at].dataType)}
    own |= {c: F.col(f"_row.{c}") for c in kept}
    return found.select(*[own[c].alias(c) for c in rows.columns], *[F.col(f"_version.{c}").alias(c) for c in added])
