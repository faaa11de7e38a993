"""Runnable reports on reviews: recent activity of hosts, and words that mark a sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roost.functions.dates import AsOf
from roost.operators import review_trends
from roost.plans.models import SNAPSHOT_AS_OF, WAREHOUSE_CTES_SQL, WarehouseModels
from roost.plans.warehouse import REVIEW_FACTS_SQL
from roost.sources import fresh_work_path, publish_table, write_parquet
from roost.sources.layout import along_curve


def host_recent_reviews(spark: SparkSession, data_dir: str, as_of: AsOf = SNAPSHOT_AS_OF) -> DataFrame:
    """How many reviews each host received over the last 30, 90 and 365 days, at every month's end."""
    return review_trends.host_recent_reviews(WarehouseModels(spark, data_dir, as_of).review_facts, as_of)


def sentiment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the labelled reviews, scored by the sentiment it marks."""
    return review_trends.sentiment_terms(WarehouseModels(spark, data_dir).stage_reviews)


def clustered_review_facts(spark: SparkSession, data_dir: str, files: int | None = None) -> DataFrame:
    """Publish the review facts for quick lookups by host and by date, as table ``clustered_review_facts``.

    ``files`` defaults to the session's number of shuffle partitions.
    """
    facts = write_parquet(WarehouseModels(spark, data_dir).review_facts, fresh_work_path(spark, "review-facts"))
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return publish_table(along_curve(facts, ["host_id", "review_date"], files), "clustered_review_facts")


# -- expected-result SQL (DuckDB) -----------------------------------------------------

HOST_RECENT_REVIEWS_SQL = f"""
WITH {WAREHOUSE_CTES_SQL},
month_ends AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM range((SELECT CAST(date_trunc('month', min("date")) AS TIMESTAMP) FROM rated_reviews), TIMESTAMP '{SNAPSHOT_AS_OF}', INTERVAL 1 MONTH) r(m))
SELECT host_id, month_end,
       count(DISTINCT review_id) FILTER (review_date > month_end - 30) AS reviews_30d,
       count(DISTINCT review_id) FILTER (review_date > month_end - 90) AS reviews_90d,
       count(DISTINCT review_id) AS reviews_365d
FROM review_facts JOIN month_ends ON review_date BETWEEN month_end - 364 AND month_end
WHERE host_id IS NOT NULL GROUP BY ALL"""

SENTIMENT_TERMS_SQL = rf"""
WITH {WAREHOUSE_CTES_SQL},
labelled AS (
  SELECT review_id, review_sentiment, max(review_comment) AS comment
  FROM stage_reviews WHERE review_sentiment IN ('positive', 'negative') GROUP BY ALL),
words AS (
  SELECT DISTINCT review_id, review_sentiment, unnest(list_transform(regexp_extract_all(comment, '[\p{{L}}\p{{M}}]+'), lambda w: lower(w))) AS word
  FROM labelled),
totals AS (SELECT count_if(review_sentiment = 'positive') AS p, count_if(review_sentiment = 'negative') AS n FROM labelled),
counted AS (
  SELECT word, CAST(count_if(review_sentiment = 'positive') AS BIGINT) AS positive_reviews,
         CAST(count_if(review_sentiment = 'negative') AS BIGINT) AS negative_reviews
  FROM words GROUP BY word)
SELECT word, positive_reviews, negative_reviews,
       ln((positive_reviews + 1) / (p + 2)) - ln((negative_reviews + 1) / (n + 2)) AS score
FROM counted, totals"""

CLUSTERED_REVIEW_FACTS_SQL = REVIEW_FACTS_SQL
