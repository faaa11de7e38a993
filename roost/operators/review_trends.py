"""Reports on reviews over time and on the words they use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.functions.dates import AsOf, as_of_date
from roost.functions.text import NEGATIVE, POSITIVE

RECENT_DAYS = (30, 90, 365)
# A word: letters with their combining marks; everything else separates words.
WORD = r"[\p{L}\p{M}]+"


def host_recent_reviews(facts: DataFrame, as_of: AsOf = None, days: Sequence[int] = RECENT_DAYS) -> DataFrame:
    """Per host and month end: distinct reviews of the last ``days`` days, the month's last day included.

    Covers the months that end before ``as_of`` and have a review in the longest of the
    spans.  A review key holds the review's date, so keys of different days are different
    reviews: they are counted once per host and day, and the days of a span are added up.
    """
    daily = facts.where("host_id IS NOT NULL").groupBy("host_id", "review_date").agg(F.count_distinct("review_id").alias("reviews"))
    last = F.date_add("review_date", max(days) - 1)
    # A day counts at a dozen month ends, but those lie in two years: so days are shuffled by host and year and
    # get their month ends after that.  Spark does not foresee that growth, so it must not merge partitions.
    partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    yearly = daily.withColumn("_year", F.explode(F.sequence(F.year("review_date"), F.year(last)))).repartition(partitions, "host_id", "_year")
    first_month = F.greatest(F.trunc("review_date", "month"), F.make_date("_year", F.lit(1), F.lit(1)))
    last_month = F.least(F.trunc(last, "month"), F.make_date("_year", F.lit(12), F.lit(1)))
    months = F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
    ends = yearly.withColumn("month_end", F.explode(F.transform(months, F.last_day))).where((F.col("month_end") <= last) & (F.col("month_end") < as_of_date(as_of)))
    age = F.datediff("month_end", "review_date")
    counts = [F.coalesce(F.sum(F.when(age < n, F.col("reviews"))), F.lit(0)).alias(f"reviews_{n}d") for n in days]
    return ends.groupBy("host_id", "_year", "month_end").agg(*counts).drop("_year")


def sentiment_terms(staged_reviews: DataFrame) -> DataFrame:
    """Per word: positive and negative reviews that use it, and how strongly it marks a positive one.

    The score is the difference of the logarithms of the word's shares in both labels, each
    share with one review added for and one against.  Rows that share review key and label
    count once.  Words are runs of letters in lower case.
    """
    labelled = staged_reviews.where(F.col("review_sentiment").isin(POSITIVE, NEGATIVE))
    reviews = labelled.groupBy("review_id", "review_sentiment").agg(F.max("review_comment").alias("comment"))
    positive = F.col("review_sentiment") == POSITIVE
    total = lambda label: reviews.agg(F.count_if(label)).scalar()
    words = F.array_distinct(F.transform(F.regexp_extract_all("comment", F.lit(WORD), F.lit(0)), F.lower))
    counted = reviews.select(F.explode(words).alias("word"), "review_sentiment").groupBy("word").agg(
        F.count_if(positive).alias("positive_reviews"), F.count_if(~positive).alias("negative_reviews")
    )
    share = lambda part, whole: F.log((F.col(part) + 1) / (whole + 2))
    score = share("positive_reviews", total(positive)) - share("negative_reviews", total(~positive))
    return counted.select("word", "positive_reviews", "negative_reviews", score.alias("score"))
