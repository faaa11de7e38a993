"""How far the values of a new delivery have shifted, told from small profiles of both.

A profile keeps, per column, row and NULL counts and one summary of the other values: a
set sketch of ids, the counts of labels, or a quantile sketch of numbers.  So an old
delivery is read once, when it arrives, and never again.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns to compare in each staged table, by the kind of their values.
COMPARED = {
    "hosts": {"host_id": "id", "is_superhost": "label"},
    "listings": {"listing_id": "id", "host_id": "id", "room_type": "label", "minimum_nights": "number", "price_usd": "number"},
    "reviews": {"listing_id": "id", "review_sentiment": "label"},
}
# Up to 2^19 distinct ids are counted exactly.  Beyond, a share of new ids is off by 0.002
# or less in two of three cases if the earlier delivery has up to ten times as many ids.
ID_SKETCH_LOG = 19
# Ranks in a quantile sketch of this size are off by about 0.001.
QUANTILE_SKETCH = 4096
# Steps at which two distributions of numbers are compared, as shares of the rows.
STEPS = 500



def _summaries(name: str, kind: str) -> dict[str, Column]:
    column = F.col(name)
    none = F.lit(None).cast("binary")
    return {
        # Some sketches skip empty texts, so ids are hashed first.
        "ids": F.theta_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), ID_SKETCH_LOG) if kind == "id" else none,
        "numbers": F.kll_sketch_agg_double(column.cast("double"), QUANTILE_SKETCH) if kind == "number" else none,
    }


def delivery_profile(tables: Mapping[str, DataFrame], compared: Mapping[str, Mapping[str, str]] = COMPARED) -> DataFrame:
    """One row per compared column of the staged tables, with its counts and the summary of its values."""
    parts = []
    for table, columns in compared.items():
        rows = tables[table]
        facts = [
            F.struct(
                F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(name).isNull()).alias("nulls"), *[value.alias(c) for c, value in _summaries(name, kind).items()],
            )
            for name, kind in columns.items()
        ]
        parts.append(rows.agg(F.array(*facts).alias("facts")).select(F.inline("facts")))
    labels = [
        tables[table].where(F.col(name).isNotNull()).groupBy(F.col(name).cast("string").alias("label")).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.collect_list(F.struct("label", F.col("n").alias("rows"))).alias("labels"))
        .select(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"), "labels")
        for table, columns in compared.items() for name, kind in columns.items() if kind == "label"
    ]
    profile = reduce(DataFrame.unionByName, parts)
    return profile.join(reduce(DataFrame.unionByName, labels), ["table_name", "column_name"], "left") if labels else profile


def _new_share(earlier: Column, later: Column) -> Column:
    """The share of the later delivery's distinct ids that the earlier one lacks."""
    return F.try_divide(F.theta_sketch_estimate(F.theta_difference(later, earlier)), F.theta_sketch_estimate(later))


def _label_shift(earlier: Column, later: Column) -> Column:
    """Half the sum of the absolute differences between the shares of all labels."""
    total = lambda labels: F.aggregate(labels, F.lit(0.0), lambda s, x: s + x["rows"])
    share = lambda labels, label: total(F.filter(labels, lambda x: x["label"] == label)) / total(labels)
    names = F.array_union(F.transform(earlier, lambda x: x["label"]), F.transform(later, lambda x: x["label"]))
    return F.aggregate(names, F.lit(0.0), lambda s, name: s + F.abs(share(earlier, name) - share(later, name))) / 2


def _number_shift(earlier: Column, later: Column) -> Column:
    """The greatest difference between the shares of values up to any point."""
    ranks = F.lit([i / STEPS for i in range(1, STEPS + 1)])
    quantiles = [F.kll_sketch_get_quantile_double(sketch, ranks) for sketch in (earlier, later)]
    # As many quantiles lie at or below a point as there are steps in the share of values up to it.
    up_to = lambda values, point: F.size(F.filter(values, lambda x: x <= point))
    gaps = F.transform(F.array_union(*quantiles), lambda point: F.abs(up_to(quantiles[0], point) - up_to(quantiles[1], point)))
    return F.array_max(gaps) / STEPS


def compare_profiles(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per column the shares of NULLs in both deliveries and the ``shift`` of the other values, from 0 to 1.

    For ids the shift is the share of new ones, for labels the share of rows that would have
    to change their label, for numbers the greatest difference between the shares of
    values up to any point.  It is NULL if either delivery has no value.
    """
    both = earlier.alias("e").join(later.alias("l"), ["table_name", "column_name"])
    pair = lambda name: (F.col(f"e.{name}"), F.col(f"l.{name}"))
    filled = (F.col("e.rows") > F.col("e.nulls")) & (F.col("l.rows") > F.col("l.nulls"))
    shift = F.when(filled & F.col("l.ids").isNotNull(), _new_share(*pair("ids")))
    shift = shift.when(filled & F.col("l.numbers").isNotNull(), _number_shift(*pair("numbers")))
    shift = shift.when(filled, _label_shift(*pair("labels")))
    nulls = [F.try_divide(F.col(f"{side}.nulls"), F.col(f"{side}.rows")) for side in "el"]
    return both.select("table_name", "column_name", nulls[0].alias("earlier_null_share"), nulls[1].alias("later_null_share"), shift.alias("shift"))
