"""Declarative data checks and the quality report.

The row-level checks return violations (an empty result is a pass).  The
report evaluates a list of declared checks in one run: per table, every
not-null, range and accepted-values check is one aggregate over one scan;
uniqueness and relationship checks are one grouped count or anti join each.
A failing check never stops the others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roost.functions import utc_epoch_seconds

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIPS = "relationships"
ACCEPTED_VALUES = "accepted_values"
AT_LEAST_ZERO = "at-least-zero"
CHECK_KINDS = (UNIQUE, NOT_NULL, RELATIONSHIPS, ACCEPTED_VALUES, AT_LEAST_ZERO)


# -- row-level checks ---------------------------------------------------------


def check_unique(df: DataFrame, column: str, count_name: str = "row_count") -> DataFrame:
    """Every non-NULL value occurring in more than one row, with its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key names no parent row (repeats kept)."""
    keys = parent.select(F.col(parent_column).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent_key"), "left_anti")


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence, count_name: str = "row_count"
) -> DataFrame:
    """Each non-NULL value outside the list (case- and space-sensitive), with its row count."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def check_between(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Rows outside inclusive optional bounds; NULL passes."""
    c = F.col(column)
    outside = F.lit(False)
    if low is not None:
        outside = outside | (c < F.lit(low))
    if high is not None:
        outside = outside | (c > F.lit(high))
    return df.where(outside)


def null_counts(tables: Mapping[str, DataFrame], checks: Iterable[tuple[str, str]]) -> DataFrame:
    """Per (table, column): NULL rows and pass/fail status; one aggregate per table."""
    checks = list(checks)
    frames = []
    for table in dict.fromkeys(t for t, _ in checks):
        cols = [c for t, c in checks if t == table]
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(
            agg.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(table).alias("table_name"),
                                F.lit(c).alias("column_name"),
                                F.col(c).alias("null_rows"),
                            )
                            for c in cols
                        ]
                    )
                ).alias("r")
            ).select("r.*")
        )
    out = reduce(DataFrame.unionAll, frames)
    return out.withColumn("status", _status(F.col("null_rows")))


def _status(failures: F.Column) -> F.Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


# -- source freshness -----------------------------------------------------------


def source_freshness(
    tables: Mapping[str, DataFrame], loaded_at: Mapping[str, str], as_of: dt.datetime | str
) -> DataFrame:
    """Latest load time per table and its age in whole seconds at ``as_of`` (UTC).

    The age truncates toward zero and is negative when the latest load lies
    after ``as_of``; no threshold is applied.
    """
    as_of_seconds = utc_epoch_seconds(as_of)
    frames = [
        tables[name].agg(F.max(column).alias("max_loaded_at")).select(F.lit(name).alias("table_name"), "max_loaded_at")
        for name, column in loaded_at.items()
    ]
    out = reduce(DataFrame.unionAll, frames)
    micros = F.unix_micros(F.col("max_loaded_at"))
    age = F.lit(as_of_seconds * 1_000_000) - micros
    # Whole seconds, truncated toward zero.
    whole = F.when(age >= 0, F.floor(age / 1_000_000)).otherwise(-F.floor(-age / 1_000_000))
    return out.withColumn("age_seconds", whole.cast("bigint"))


# -- the report --------------------------------------------------------------------


@dataclass(frozen=True)
class Check:
    """One declared check on a table column."""

    table: str
    column: str
    kind: str
    values: tuple = field(default=())
    parent: str | None = None
    parent_column: str | None = None


def _single_scan_failures(table: str, df: DataFrame, checks: list[Check]) -> DataFrame | None:
    named = []
    for chk in checks:
        c = F.col(chk.column)
        if chk.kind == NOT_NULL:
            e = F.count_if(c.isNull())
        elif chk.kind == AT_LEAST_ZERO:
            e = F.count_if(c < F.lit(0))
        elif chk.kind == ACCEPTED_VALUES:
            e = F.count_distinct(F.when(~c.isin(*chk.values), c))
        else:
            continue
        named.append((chk, f"_c{len(named)}", e))
    if not named:
        return None
    agg = df.agg(*[e.cast("bigint").alias(alias) for _, alias, e in named])
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(chk.column).alias("column_name"),
            F.lit(chk.kind).alias("check_kind"),
            F.col(alias).alias("failures"),
        )
        for chk, alias, _ in named
    ]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _keyed_failures(table: str, df: DataFrame, chk: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    if chk.kind == UNIQUE:
        count = check_unique(df, chk.column).agg(F.count(F.lit(1)).alias("failures"))
    else:
        # Rows are counted per key first, so only distinct keys meet the parent.
        keys = df.groupBy(chk.column).agg(F.count(F.lit(1)).alias("_rows"))
        orphans = check_relationships(keys, chk.column, tables[chk.parent], chk.parent_column)
        count = orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures"))
    return count.select(
        F.lit(table).alias("table_name"),
        F.lit(chk.column).alias("column_name"),
        F.lit(chk.kind).alias("check_kind"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def quality_report(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per declared check: table, column, kind, failure count and status.

    Failures: unique = distinct non-NULL values occurring more than once;
    not_null = NULL rows; relationships = child rows whose non-NULL key has no
    parent; accepted_values = distinct non-NULL values outside the list;
    at-least-zero = rows below 0 (NULL passes).
    """
    frames = []
    for table in dict.fromkeys(c.table for c in checks):
        df = tables[table]
        table_checks = [c for c in checks if c.table == table]
        scan = _single_scan_failures(table, df, table_checks)
        if scan is not None:
            frames.append(scan)
        frames.extend(_keyed_failures(table, df, c, tables) for c in table_checks if c.kind in (UNIQUE, RELATIONSHIPS))
    out = reduce(DataFrame.unionAll, frames)
    return out.withColumn("status", _status(F.col("failures")))


# -- starter models ------------------------------------------------------------------


def literal_union(spark: SparkSession) -> DataFrame:
    """Starter model: the rows ``id = 1`` and ``id = NULL`` (positional UNION ALL)."""
    one = spark.range(1).select(F.lit(1).cast("int").alias("id"))
    null = spark.range(1).select(F.lit(None).cast("int").alias("id"))
    return one.unionAll(null)


def literal_filter(union: DataFrame) -> DataFrame:
    """Starter model: the union's rows where ``id = 1`` (NULL is dropped)."""
    return union.where(F.col("id") == F.lit(1))
