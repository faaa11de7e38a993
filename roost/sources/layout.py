"""Storing rows so that filters on any of several columns skip most files.

Sorting by one column helps filters on that column only.  Here each column's range is cut
into equally filled parts, and rows are ordered by the numbers of their parts with the bits
interleaved: neighbours along this curve are near each other in all columns, so every file
covers a small range of each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Each column is cut into 2^6 parts.
PART_BITS = 6
# Rows that the cuts are estimated from.  They only shape files; every row is stored.
SAMPLED_ROWS = 50_000


def _cuts(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Values at which each column is cut, so that its parts hold about equally many rows."""
    rows = df.count()
    sample = df.select(*columns).sample(min(1.0, SAMPLED_ROWS / max(1, rows)), seed=1).toArrow()
    cuts = {}
    for name in columns:
        values = sorted(v for v in sample.column(name).to_pylist() if v is not None)
        steps = range(1, 2**PART_BITS)
        cuts[name] = sorted({values[len(values) * i // 2**PART_BITS] for i in steps}) if values else []
    return cuts


def curve_position(parts: Sequence[Column]) -> Column:
    """The bits of several part numbers interleaved into one number, highest bits first."""
    bits = [
        F.shiftleft(F.shiftright(part, bit).bitwiseAND(1), bit * len(parts) + place)
        for bit in range(PART_BITS) for place, part in enumerate(parts)
    ]
    return sum(bits[1:], bits[0])


def along_curve(df: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """The same rows in about ``files`` partitions, ready to write, each with a small range of every column.

    NULLs come first.  ``df`` is read three times, so store it first if it is costly.
    """

    def part(name: str, cuts: list) -> Column:
        values = F.array(*[F.lit(v) for v in cuts]).cast(ArrayType(df.schema[name].dataType))
        return F.when(F.col(name).isNull(), 0).otherwise(F.size(F.filter(values, lambda cut: cut <= F.col(name)))).cast("bigint")

    ordered = df.withColumn("_position", curve_position([part(name, cuts) for name, cuts in _cuts(df, columns).items()]))
    return ordered.repartitionByRange(files, "_position", *columns).sortWithinPartitions("_position", *columns).drop("_position")
