"""The warehouse models of one run, built lazily from a data folder.

``WarehouseModels`` wires staging, dimensions and facts together the way the
warehouse build does (each model reads the models before it).  Every property
returns a lazy DataFrame; a plan that uses several of them is still one
Catalyst plan, and Spark reuses identical exchanges across its branches.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roost.functions import sentiment_score
from roost.functions.dates import AsOf
from roost.operators import marts, staging
from roost.operators.rules import UnavailabilityProfile, profile_for
from roost.sources import landing

# Run date that ages and tenures are measured at: the day after the landing
# snapshot was taken, so repeated runs over the same data give the same rows.
SNAPSHOT_AS_OF = "2026-07-01"


@dataclass
class WarehouseModels:
    """Models over the tables of ``data_dir``, or over given source DataFrames."""

    spark: SparkSession
    data_dir: str
    as_of: AsOf = SNAPSHOT_AS_OF
    profile: str | UnavailabilityProfile = "base"
    sources: dict[str, DataFrame] = field(default_factory=dict)

    def _source(self, table: str) -> DataFrame:
        given = self.sources.get(table)
        return given if given is not None else landing.read_table(self.spark, self.data_dir, table)

    # -- sources -----------------------------------------------------------
    @cached_property
    def hosts(self) -> DataFrame:
        return self._source("hosts")

    @cached_property
    def listings(self) -> DataFrame:
        return self._source("listings")

    @cached_property
    def rated_reviews(self) -> DataFrame:
        return self._source("rated_reviews")

    @cached_property
    def availability(self) -> DataFrame:
        return self._source("availability")

    @cached_property
    def listing_scores(self) -> DataFrame:
        return self._source("listing_scores")

    # -- staging -----------------------------------------------------------
    @cached_property
    def stage_hosts(self) -> DataFrame:
        return staging.stage_hosts(self.hosts)

    @cached_property
    def stage_listings(self) -> DataFrame:
        return staging.stage_listings(self.listings)

    @cached_property
    def stage_reviews(self) -> DataFrame:
        return staging.stage_reviews(self.rated_reviews)

    @cached_property
    def stage_availability(self) -> DataFrame:
        return staging.stage_availability(self.availability, profile_for(self.profile))

    # -- marts -------------------------------------------------------------
    @cached_property
    def host_dimension(self) -> DataFrame:
        return marts.host_dimension(self.stage_hosts, self.as_of)

    @cached_property
    def listing_dimension(self) -> DataFrame:
        return marts.listing_dimension(self.stage_listings, self.host_dimension, self.as_of)

    @cached_property
    def review_facts(self) -> DataFrame:
        return marts.review_facts(self.stage_reviews, self.listing_dimension)

    @cached_property
    def host_listing_metrics(self) -> DataFrame:
        # Joining the hosts repeats all listings of a host equally and changes no metric.
        # Without that join, a hot host's listings are summed map-side before any shuffle.
        return marts.host_listing_metrics(self.stage_listings)

    @cached_property
    def host_review_metrics(self) -> DataFrame:
        return marts.host_review_metrics(self.review_facts)

    @cached_property
    def host_summary(self) -> DataFrame:
        return marts.host_summary(self.host_dimension, self.host_listing_metrics, self.host_review_metrics)

    @cached_property
    def listing_rows(self) -> DataFrame:
        """How many dimension rows each listing has."""
        return self.listing_dimension.groupBy("listing_id").agg(F.count("*").alias("dimension_rows"))

    @cached_property
    def scored_reviews(self) -> DataFrame:
        """Staged reviews with a numeric score, of unknown listings too."""
        return self.stage_reviews.withColumn("sentiment_score", sentiment_score("review_sentiment"))

    @cached_property
    def listing_review_stats(self) -> DataFrame:
        # As above: reviews are summed per listing first, then unknown listings drop out.
        known = self.stage_listings.select("listing_id").where("listing_id IS NOT NULL")
        return marts.listing_review_stats(self.scored_reviews).join(known, "listing_id", "left_semi")


def models_from_tables(
    spark: SparkSession,
    hosts: DataFrame,
    listings: DataFrame,
    rated_reviews: DataFrame,
    *,
    as_of: AsOf = SNAPSHOT_AS_OF,
) -> WarehouseModels:
    """Models over given source DataFrames instead of a data folder."""
    sources = {"hosts": hosts, "listings": listings, "rated_reviews": rated_reviews}
    return WarehouseModels(spark, "", as_of, sources=sources)


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the warehouse models, used by the tests as an
# independent statement of what each model returns.  Tables are views named
# after the source tables; timestamps are compared as UTC wall-clock times.
# ---------------------------------------------------------------------------


def exact_decimal_mean_sql(column: str) -> str:
    """SQL mean of a decimal(10,2) column as decimal(14,6), rounded half away from zero."""
    cents = f"CAST(sum({column}) * 100 AS HUGEINT)"
    n = f"count({column})"
    micros = f"sign({cents}) * ((2 * abs({cents}) * 10000 + {n}) // (2 * {n}))"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(CAST({micros} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) "
        f"AS DECIMAL(14,6)) END"
    )


def warehouse_ctes_sql(hosts: str = "hosts", listings: str = "listings", reviews: str = "rated_reviews") -> str:
    """CTEs from staging to the per-host metrics over the named source relations."""
    return f"""
stage_hosts AS (
  SELECT id AS host_id, trim(name, ' ') AS host_name,
         coalesce(lower(trim(is_superhost, ' ')) = 't', false) AS is_superhost,
         timezone('UTC', created_at) AS host_created_at, timezone('UTC', updated_at) AS host_updated_at
  FROM {hosts}),
stage_listings AS (
  SELECT id AS listing_id, trim(listing_url, ' ') AS listing_url, trim(name, ' ') AS listing_name,
         trim(room_type, ' ') AS room_type,
         TRY_CAST(round(TRY_CAST(trim(minimum_nights) AS DECIMAL(38,10))) AS BIGINT) AS minimum_nights,
         host_id,
         TRY_CAST(round(TRY_CAST(trim(replace(replace(price, '$', ''), ',', '')) AS DECIMAL(38,10)), 2)
                  AS DECIMAL(10,2)) AS price_usd,
         timezone('UTC', created_at) AS listing_created_at, timezone('UTC', updated_at) AS listing_updated_at
  FROM {listings}),
stage_reviews AS (
  SELECT listing_id, "date" AS review_date, trim(reviewer_name, ' ') AS reviewer_name,
         trim(comments, ' ') AS review_comment, lower(trim(sentiment, ' ')) AS review_sentiment,
         md5(concat_ws('-', coalesce(listing_id, '_null_'), coalesce(reviewer_name, '_null_'),
                       coalesce(CAST("date" AS VARCHAR), '_null_'), coalesce(comments, '_null_'))) AS review_id
  FROM {reviews} WHERE "date" IS NOT NULL),
host_dimension AS (
  SELECT *, CAST(date_diff('day', CAST(host_created_at AS DATE), DATE '{SNAPSHOT_AS_OF}') AS INTEGER)
         AS host_tenure_days
  FROM stage_hosts),
listing_dimension AS (
  SELECT l.listing_id, l.listing_url, l.listing_name, l.room_type, l.minimum_nights, l.price_usd,
         l.listing_created_at, l.listing_updated_at, l.host_id, h.host_name, h.is_superhost AS host_is_superhost,
         CAST(date_diff('day', CAST(l.listing_created_at AS DATE), DATE '{SNAPSHOT_AS_OF}') AS INTEGER)
         AS listing_age_days
  FROM stage_listings l LEFT JOIN host_dimension h ON l.host_id = h.host_id),
review_facts AS (
  SELECT r.review_id, r.listing_id, d.host_id, r.review_date, r.reviewer_name, r.review_comment,
         r.review_sentiment,
         CAST(CASE r.review_sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 WHEN 'neutral' THEN 0 END
              AS INTEGER) AS sentiment_score
  FROM stage_reviews r JOIN listing_dimension d ON r.listing_id = d.listing_id),
host_listing_metrics AS (
  SELECT host_id, CAST(count(DISTINCT listing_id) AS BIGINT) AS total_listings,
         {exact_decimal_mean_sql('price_usd')} AS avg_listing_price,
         min(listing_created_at) AS first_listing_date, max(listing_created_at) AS last_listing_date
  FROM listing_dimension GROUP BY host_id),
host_review_metrics AS (
  SELECT host_id, CAST(count(DISTINCT review_id) AS BIGINT) AS total_reviews_on_listings,
         avg(sentiment_score) AS avg_review_sentiment_score,
         CAST(count_if(coalesce(review_sentiment = 'positive', false)) AS BIGINT) AS total_positive_reviews,
         CAST(count_if(coalesce(review_sentiment = 'negative', false)) AS BIGINT) AS total_negative_reviews,
         CAST(count_if(coalesce(review_sentiment = 'neutral', false)) AS BIGINT) AS total_neutral_reviews
  FROM review_facts GROUP BY host_id),
host_summary AS (
  SELECT h.host_id, h.host_name, h.is_superhost, h.host_tenure_days,
         coalesce(lm.total_listings, 0) AS total_listings, lm.avg_listing_price,
         lm.first_listing_date, lm.last_listing_date,
         coalesce(rm.total_reviews_on_listings, 0) AS total_reviews_on_listings,
         rm.avg_review_sentiment_score,
         coalesce(rm.total_positive_reviews, 0) AS total_positive_reviews,
         coalesce(rm.total_negative_reviews, 0) AS total_negative_reviews,
         coalesce(rm.total_neutral_reviews, 0) AS total_neutral_reviews
  FROM host_dimension h
  LEFT JOIN host_listing_metrics lm ON h.host_id = lm.host_id
  LEFT JOIN host_review_metrics rm ON h.host_id = rm.host_id)"""


WAREHOUSE_CTES_SQL = warehouse_ctes_sql()
