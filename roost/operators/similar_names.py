"""Finding names that differ by a single letter, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 5


def _one_letter_less(name: Column) -> Column:
    """Hashes of a name and of all texts that arise when one of its letters is left out."""
    without = lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), F.transform(F.sequence(F.lit(1), F.length(name)), without)))


def similar_names(named: DataFrame, key: str, name: str, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Pairs of names at most one letter apart: ``name``, ``similar_name``, and how many keys bear each.

    Names are compared in lower case with single spaces; equal ones are one name.  One letter
    apart means added, left out or replaced.  Names under ``least_length`` letters are
    left out, as many of them differ by one letter.  NULL names and keys do not count.

    Two such names share a text that arises from either by leaving out at most one letter,
    so they meet in an equi-join; the few that meet but lie further apart are dropped.
    """
    plain = F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))
    names = named.select(F.col(key).alias("key"), plain.alias("name")).where(F.length("name") >= least_length)
    names = names.groupBy("name").agg(F.count_distinct("key").alias("keys")).where("keys > 0")
    filed = names.select("name", "keys", F.explode(_one_letter_less(F.col("name"))).alias("piece"))
    others = filed.select(F.col("name").alias("similar_name"), F.col("keys").alias("similar_keys"), "piece")
    met = filed.join(others, "piece").where((F.col("name") < F.col("similar_name")) & (F.levenshtein("name", "similar_name") <= 1))
    return met.select("name", "similar_name", "keys", "similar_keys").distinct()
