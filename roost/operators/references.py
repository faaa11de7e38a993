"""Finding keys and references between tables from the values alone."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DISTINCT = 0.9
LEAST_FOUND = 0.95


def column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The distinct values of all string columns of the tables: ``table``, ``column``, a digest ``value`` and its ``rows``."""

    def unpivoted(name: str, df: DataFrame) -> DataFrame:
        texts = [c for c, kind in df.dtypes if kind == "string"]
        cells = [F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in texts]
        return df.select(F.lit(name).alias("table"), F.inline(F.array(*cells))) if texts else None

    cells = [part for name, df in tables.items() if (part := unpivoted(name, df)) is not None]
    # Long texts are compared, shuffled and stored as 16 bytes.
    digest = F.unhex(F.md5("text")).alias("value")
    found = reduce(DataFrame.unionByName, cells).where("text IS NOT NULL").groupBy("table", "column", digest)
    return found.agg(F.count(F.lit(1)).alias("rows"))


def discover_references(values: DataFrame, *, least_distinct: float = LEAST_DISTINCT, least_found: float = LEAST_FOUND) -> DataFrame:
    """Pairs of columns of different tables in which one refers to the other's key.

    ``values`` comes from ``column_values``; it is read several times, so store it first.  A
    column is a key if its distinct values number at least ``least_distinct`` of its rows,
    and another column refers to it if at least ``least_found`` of that one's rows hold
    one of its values.  NULLs do not count.

    Every value is looked at once, together with the columns that hold it; so the work
    grows with the number of distinct values, not with the pairs of columns.
    """
    columns = values.groupBy("table", "column").agg(F.sum("rows").alias("child_rows"), F.count(F.lit(1)).alias("distinct"))
    keys = columns.where(F.col("distinct") >= least_distinct * F.col("child_rows"))
    # There is one row per column, so both tables are as small as the schemas.
    is_key = keys.select("table", "column", F.lit(True).alias("is_key"))
    holders = values.join(F.broadcast(is_key), ["table", "column"], "left").groupBy("value").agg(
        F.collect_list(F.struct("table", "column", "rows")).alias("children"),
        F.collect_list(F.when(F.col("is_key"), F.struct(F.col("table").alias("parent_table"), F.col("column").alias("parent_column")))).alias("parents"),
    )
    met = holders.where(F.size("parents") > 0).select(F.explode("parents").alias("parent"), "children")
    met = met.select("parent.*", F.inline("children")).where("table <> parent_table")
    found = met.groupBy("table", "column", "parent_table", "parent_column").agg(F.sum("rows").alias("found_rows"))
    compared = found.join(F.broadcast(columns), ["table", "column"]).where(F.col("found_rows") >= least_found * F.col("child_rows"))
    return compared.select(
        F.col("table").alias("child_table"),
        F.col("column").alias("child_column"),
        "parent_table",
        "parent_column",
        "child_rows",
        (F.col("child_rows") - F.col("found_rows")).alias("orphan_rows"),
    )
