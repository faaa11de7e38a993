"""Closures soon after complaints, matched while reviews and calendar rows stream in.

The state store keeps every distinct complaint and closed day, so matches come out whichever
side arrives first and however late.  State therefore grows with both tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roost.functions.text import NEGATIVE
from roost.operators.staging import stage_availability, stage_reviews
from roost.plans.calendar import STAGE_AVAILABILITY_SQL
from roost.plans.models import WAREHOUSE_CTES_SQL
from roost.streaming.runner import landing_stream, run_available_now, stream_location

WITHIN_DAYS = 30


def closures_after_complaints(complaints: DataFrame, closures: DataFrame, within_days: int = WITHIN_DAYS) -> DataFrame:
    """Each complaint with the days on which its listing was closed 1 to ``within_days`` days later.

    Days are cut into spans of ``within_days``; a complaint looks into the two spans that
    its following days touch.  So rows meet by listing and span, and the state of a
    listing with very many reviews is spread over all tasks.
    """
    span = lambda day: F.floor(F.unix_date(day) / within_days)
    first, last = span(F.date_add("review_date", 1)), span(F.date_add("review_date", within_days))
    asked = complaints.withColumn("span", F.explode(F.array_distinct(F.array(first, last))))
    closed = closures.select(F.col("listing_id").alias("_listing"), "available_date", "unavailability_reason", span("available_date").alias("_span"))
    days_after = F.datediff("available_date", "review_date")
    met = (F.col("listing_id") == F.col("_listing")) & (F.col("span") == F.col("_span")) & days_after.between(1, within_days)
    return asked.join(closed, met).select(
        "review_id", "listing_id", "review_date", "available_date", "unavailability_reason", days_after.alias("days_after")
    )


def closures_after_complaints_stream(
    spark: SparkSession, data_dir: str, within_days: int = WITHIN_DAYS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Match everything that has arrived since the last run; return all stored matches.

    Both tables are read as streams.  Each match is appended once, also across restarts.
    """
    source, reviews = landing_stream(spark, data_dir, "rated_reviews", max_files_per_trigger)
    _, calendar = landing_stream(spark, data_dir, "availability", max_files_per_trigger)
    location = stream_location(spark, f"closures_within_{within_days}_days", source)
    complaints = stage_reviews(reviews).where(F.col("review_sentiment") == NEGATIVE).select("review_id", "listing_id", "review_date")
    closed = stage_availability(calendar).where(F.col("is_available") == F.lit(False))
    closed = closed.select("listing_id", "available_date", "unavailability_reason")
    known = "listing_id IS NOT NULL"
    matches = closures_after_complaints(
        complaints.where(known).dropDuplicates(["review_id"]), closed.where(known).dropDuplicates(), within_days
    )
    writer = matches.writeStream.format("parquet").outputMode("append").option("path", location.table)
    run_available_now(writer, location.checkpoint)
    return spark.read.schema(matches.schema).parquet(location.table)


# -- expected-result SQL (DuckDB): the stored matches equal those of the whole tables ----

CLOSURES_AFTER_COMPLAINTS_STREAM_SQL = f"""
WITH {WAREHOUSE_CTES_SQL},
complaints AS (SELECT DISTINCT review_id, listing_id, review_date FROM stage_reviews WHERE review_sentiment = 'negative'),
closed AS (SELECT DISTINCT listing_id, available_date, unavailability_reason FROM ({STAGE_AVAILABILITY_SQL}) WHERE is_available = false)
SELECT review_id, listing_id, review_date, available_date, unavailability_reason,
       CAST(available_date - review_date AS INTEGER) AS days_after
FROM complaints JOIN closed USING (listing_id) WHERE available_date - review_date BETWEEN 1 AND {WITHIN_DAYS}"""
