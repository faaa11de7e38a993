"""Classifying calendar notes with rules kept in a table, thousands per host if need be.

Trying every rule of a host on every note would grow with both.  So each pattern is filed
under a piece of up to three letters that any matching note must contain, the rarest
one it has; a note looks up its own pieces and is tested against the rules found there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roost.operators.rules import OTHER_UNAVAILABILITY

PIECE = 3


def _pieces(text: Column, length: int | Column) -> Column:
    """All runs of ``length`` characters in a text, repeats included; none if it is shorter."""
    length = F.lit(length)
    starts = F.when(F.length(text) >= length, F.sequence(F.lit(1), F.length(text) - length + 1))
    return F.coalesce(F.transform(starts, lambda i: F.substring(text, i, length)), F.array().cast("array<string>"))


def file_rules(rules: DataFrame) -> DataFrame:
    """Each distinct rule of a host with the ``piece`` it is filed under.

    Among rules with the same pattern, the one that comes first in order counts.
    Patterns are lower-cased; one without letters of its own is filed under the empty piece.
    """
    usable = rules.dropna(subset=["host_id", "pattern", "reason"])
    rank = F.struct(F.col("priority").isNull().alias("last"), "priority", "reason").alias("rank")
    distinct = usable.select("host_id", F.lower("pattern").alias("pattern"), rank).groupBy("host_id", "pattern").agg(F.min("rank").alias("rank"))
    literals = F.split("pattern", "%", -1)
    longest = F.least(F.lit(PIECE), F.array_max(F.transform(literals, F.length)))
    own = F.array_distinct(F.flatten(F.transform(literals, lambda part: _pieces(part, longest))))
    filed = distinct.select("*", F.explode(F.when(longest == 0, F.array(F.lit(""))).otherwise(own)).alias("piece"))
    # How many patterns of all hosts hold a piece: common endings and words make poor entries.
    common = filed.groupBy("piece").agg(F.count(F.lit(1)).alias("patterns"))
    best = F.min_by("piece", F.struct("patterns", "piece")).alias("piece")
    return filed.join(common, "piece").groupBy("host_id", "pattern").agg(F.first("rank").alias("rank"), best)


def matching_reasons(notes: DataFrame, rules: DataFrame) -> DataFrame:
    """The reason of the first rule that each note of a host matches; notes without a match are left out.

    ``notes`` has distinct rows of ``host_id`` and lower-cased ``note``.  A pattern must
    cover the whole note; '%' stands for any text and every other character for itself.
    """
    filed = file_rules(rules)
    asked = notes.join(filed.select("host_id").distinct(), "host_id", "left_semi")
    pieces = F.concat(F.array(F.lit("")), *[_pieces(F.col("note"), n) for n in range(1, PIECE + 1)])
    candidates = asked.select("*", F.explode(F.array_distinct(pieces)).alias("piece")).join(filed, ["host_id", "piece"])
    # LIKE reads '_' and '\' as signs of its own.
    literal = F.regexp_replace("pattern", r"([\\_])", r"\\$1")
    found = candidates.withColumn("like", literal).where(F.expr("note LIKE like"))
    return found.groupBy("host_id", "note").agg(F.min("rank").alias("rank")).select("host_id", "note", F.col("rank.reason").alias("own_reason"))


def classify_with_host_rules(calendar: DataFrame, listing_hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Staged calendar rows, in which the rules of a listing's host decide where the base rules found no reason.

    ``listing_hosts`` has one row per ``listing_id`` with its ``host_id``.  Rules have
    ``host_id``, ``priority`` (the lowest wins, NULL last, then the first reason by code
    point), ``pattern`` and ``reason``.  Letter case does not matter.
    """
    undecided = (F.col("unavailability_reason") == OTHER_UNAVAILABILITY) & F.col("listing_notes_column").isNotNull() & F.col("listing_id").isNotNull()
    owned = calendar.where(undecided).join(listing_hosts.dropna(), "listing_id", "left").withColumn("note", F.lower("listing_notes_column"))
    notes = owned.select("host_id", "note").where("host_id IS NOT NULL").distinct()
    decided = owned.join(matching_reasons(notes, rules), ["host_id", "note"], "left").withColumn(
        "unavailability_reason", F.coalesce("own_reason", "unavailability_reason")
    )
    return calendar.where(~F.coalesce(undecided, F.lit(False))).unionByName(decided.select(*calendar.columns))
