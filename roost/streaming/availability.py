"""Streaming calendar jobs: note classification and maintained blocked-day counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roost.operators.rules import profile_for
from roost.operators.staging import stage_availability
from roost.sources.keyed import KeyedTable
from roost.streaming.runner import landing_stream, run_available_now, stream_location
from roost.plans.calendar import AVAILABILITY_REASON_COUNTS_SQL, STAGE_AVAILABILITY_SQL

REASON_COUNT_KEY = ["listing_id", "unavailability_reason"]
REASON_COUNT_SCHEMA = "listing_id string, unavailability_reason string, blocked_days bigint"


def availability_stream_classification(
    spark: SparkSession, data_dir: str, profile: str = "base", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Classify calendar rows as they arrive and append them to the classified table.

    The rule profile is a start parameter; each profile keeps its own table
    and progress.
    """
    rules = profile_for(profile)
    source, stream = landing_stream(spark, data_dir, "availability", max_files_per_trigger)
    location = stream_location(spark, f"availability_stream_classification_{rules.name}", source)
    writer = (
        stage_availability(stream, rules).writeStream.format("parquet").outputMode("append").option("path", location.table)
    )
    run_available_now(writer, location.checkpoint)
    return spark.read.parquet(location.table)


def blocked_day_counts(stream: DataFrame, profile: str = "base") -> DataFrame:
    """Streaming distinct blocked days per listing and reason.

    Each (listing, reason, day) is kept once in the state store, so repeated
    and redelivered rows count once; the running count per (listing, reason)
    is emitted whenever it changes.
    """
    blocked = stage_availability(stream, profile_for(profile)).where(F.col("is_available") == F.lit(False))
    days = blocked.select("listing_id", "unavailability_reason", "available_date").dropDuplicates()
    return days.groupBy(*REASON_COUNT_KEY).agg(F.count(F.lit(1)).alias("blocked_days"))


def availability_stream_reason_counts(
    spark: SparkSession, data_dir: str, profile: str = "base", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain blocked-day counts per listing and reason as calendar rows stream in.

    Counts only grow, so merging a batch keeps the largest count per key and
    a replayed batch changes nothing.
    """
    source, stream = landing_stream(spark, data_dir, "availability", max_files_per_trigger)
    location = stream_location(spark, f"availability_stream_reason_counts_{profile_for(profile).name}", source)

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*REASON_COUNT_KEY).agg(F.max("blocked_days").alias("blocked_days"))

    table = KeyedTable(spark, location.table, REASON_COUNT_SCHEMA, combine)
    writer = blocked_day_counts(stream, profile).writeStream.outputMode("update").foreachBatch(table.merge)
    run_available_now(writer, location.checkpoint)
    return table.current()


# -- expected-result SQL (DuckDB): a stream's final table equals the batch result -------

AVAILABILITY_STREAM_CLASSIFICATION_SQL = STAGE_AVAILABILITY_SQL
AVAILABILITY_STREAM_REASON_COUNTS_SQL = AVAILABILITY_REASON_COUNTS_SQL
