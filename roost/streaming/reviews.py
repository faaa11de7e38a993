"""Streaming jobs over landing reviews: cleaning, exact deduplication and daily sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roost.operators.cleaning import clean_reviews
from roost.sources.keyed import KeyedTable
from roost.streaming.runner import StreamLocation, landing_stream, run_available_now, stream_location
from roost.plans.cleaning import CLEAN_REVIEWS_SQL

DEFAULT_LATENESS = "30 days"
DAILY_SCHEMA = "review_day date, review_sentiment string, review_rows bigint"


def clean_review_stream(stream: DataFrame, location: StreamLocation) -> None:
    """Append cleaned rows of a landing-review stream to the Parquet table at the location.

    The file sink commits each micro-batch once against the checkpoint, so
    restarts and redelivery never duplicate or lose rows; late rows are
    cleaned like any other.
    """
    writer = clean_reviews(stream).writeStream.format("parquet").outputMode("append").option("path", location.table)
    run_available_now(writer, location.checkpoint)


def review_stream_cleaning(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean landing review files as they arrive into the streamed cleaned-reviews table."""
    source, stream = landing_stream(spark, data_dir, "reviews", max_files_per_trigger)
    location = stream_location(spark, "review_stream_cleaning", source)
    clean_review_stream(stream, location)
    return spark.read.parquet(location.table)


def dedup_review_stream(stream: DataFrame, location: StreamLocation) -> None:
    """Append each distinct landing-review row once (all five columns equal, NULL equal NULL).

    The digests of the rows seen are kept in the checkpointed state store with no
    time limit, so a repeat is dropped however late it arrives.
    """
    # JSON leaves NULL fields out, so NULL and any text give different digests.
    digest = F.sha2(F.to_json(F.struct(*stream.columns)), 256)
    distinct = stream.withColumn("_row_digest", digest).dropDuplicates(["_row_digest"]).drop("_row_digest")
    writer = distinct.writeStream.format("parquet").outputMode("append").option("path", location.table)
    run_available_now(writer, location.checkpoint)


def review_stream_dedup(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land streamed landing reviews once each, dropping exact repeats."""
    source, stream = landing_stream(spark, data_dir, "reviews", max_files_per_trigger)
    location = stream_location(spark, "review_stream_dedup", source)
    dedup_review_stream(stream, location)
    return spark.read.parquet(location.table)


SECONDS_PER_DAY = 86_400


def daily_sentiment_counts(stream: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming counts per review day and keyword label, with a lateness limit.

    The event time is the review date; reviews without a readable date have
    no event time and are not counted.  Once the watermark (latest date seen
    minus ``lateness``) passes a day, later reviews of that day are dropped.
    """
    cleaned = clean_reviews(stream).where(F.col("review_date").isNotNull())
    # Days are counted from the epoch on the way in and out, so the session's zone plays no part.
    midnight = F.timestamp_seconds(F.unix_date("review_date") * F.lit(SECONDS_PER_DAY))
    timed = cleaned.withColumn("_event_time", midnight).withWatermark("_event_time", lateness)
    return timed.groupBy(F.window("_event_time", "1 day"), "review_sentiment").agg(
        F.count(F.lit(1)).alias("review_rows")
    ).select(
        F.date_from_unix_date((F.unix_seconds("window.start") / SECONDS_PER_DAY).cast("int")).alias("review_day"),
        "review_sentiment",
        "review_rows",
    )


def daily_sentiment_stream_watermark(
    spark: SparkSession,
    data_dir: str,
    lateness: str = DEFAULT_LATENESS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily keyword-sentiment counts over streamed reviews with a lateness limit.

    Counts are emitted in update mode and merged into a keyed table after
    each micro-batch; a day's count only grows, so keeping the largest value
    makes a redelivered batch harmless.
    """
    source, stream = landing_stream(spark, data_dir, "reviews", max_files_per_trigger)
    location = stream_location(spark, f"daily_sentiment_{lateness.replace(' ', '_')}", source)

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("review_day", "review_sentiment").agg(F.max("review_rows").alias("review_rows"))

    table = KeyedTable(spark, location.table, DAILY_SCHEMA, combine)
    writer = daily_sentiment_counts(stream, lateness).writeStream.outputMode("update").foreachBatch(table.merge)
    run_available_now(writer, location.checkpoint)
    return table.current()


# -- expected-result SQL (DuckDB): a stream's final table equals the batch result -------

REVIEW_STREAM_CLEANING_SQL = CLEAN_REVIEWS_SQL
REVIEW_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM reviews"
