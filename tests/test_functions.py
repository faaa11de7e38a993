"""Column functions on small hand-made rows, dirty values included."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from roost.functions import (
    keyword_sentiment,
    lenient_flag,
    loose_date,
    money_to_decimal,
    money_to_double,
    rounded_bigint,
    sentiment_score,
    strict_flag,
    surrogate_key,
    truncated_int,
)


def _one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_superhost_flags_lenient_and_strict(spark):
    values = ["t", " T ", "true", "TRUE", "f", "false", "yes", "", None]
    assert _one_column(spark, values, lenient_flag) == [True, True, True, True, False, False, False, False, False]
    assert _one_column(spark, values, strict_flag) == [True, True, False, False, False, False, False, False, False]


def test_money_to_double_reads_numbers_and_rejects_words(spark):
    values = ["$1,200.50", "85", " $120.50 ", "€90", "call us", "-$5.00", "$0.00", "", None, "1e3", "1d", "Infinity"]
    assert _one_column(spark, values, money_to_double) == [
        1200.5, 85.0, 120.5, None, None, -5.0, 0.0, None, None, 1000.0, None, None
    ]


def test_money_to_decimal_rounds_half_away_and_overflows_to_null(spark):
    values = ["12.345", "-12.345", "$1,200.50", "-$5.00", "99999999.99", "100000000", "call us", None]
    assert _one_column(spark, values, money_to_decimal) == [
        Decimal("12.35"), Decimal("-12.35"), Decimal("1200.50"), Decimal("-5.00"), Decimal("99999999.99"),
        None, None, None,
    ]


def test_nights_truncate_when_cleaning_and_round_when_staging(spark):
    values = ["2.5", "-2.5", " 5 ", "1,000", "n/a", "", "12345678901", None, ".5"]
    assert _one_column(spark, values, truncated_int) == [2, -2, 5, None, None, None, None, None, 0]
    assert _one_column(spark, values, rounded_bigint) == [3, -3, 5, None, None, None, 12345678901, None, 1]


def test_loose_date_layouts(spark):
    values = ["2024-01-05", "2024-1-5", " 2024-02-03 ", "2024-01-05T10:00:00", "2024-01-05 10:00", "2024",
              "2024-03", "01/05/2024", "2024-02-30", "not a date", "", None, "12024-01-01"]
    assert _one_column(spark, values, loose_date) == [
        dt.date(2024, 1, 5), dt.date(2024, 1, 5), dt.date(2024, 2, 3), dt.date(2024, 1, 5), dt.date(2024, 1, 5),
        dt.date(2024, 1, 1), dt.date(2024, 3, 1), None, None, None, None, None, None,
    ]


def test_keyword_sentiment_is_a_plain_substring_rule(spark):
    values = ["Great stay", "not great, bad", "badminton court", " bad wifi ", "TOO BAD", "fine", "", None]
    assert _one_column(spark, values, keyword_sentiment) == [
        "positive", "positive", "negative", "negative", "negative", "neutral", "neutral", "neutral"
    ]


def test_sentiment_score_only_for_the_three_labels(spark):
    values = ["positive", "negative", "neutral", "", "mixed", "Positive", None]
    assert _one_column(spark, values, sentiment_score) == [1, -1, 0, None, None, None, None]


def test_surrogate_key_hashes_untrimmed_values_with_null_token(spark):
    df = spark.createDataFrame(
        [("10", "Bo", dt.date(2024, 1, 10), "Great stay"), ("10", None, dt.date(2024, 1, 11), " x ")],
        "l string, r string, d date, c string",
    )
    keys = [row[0] for row in df.select(surrogate_key("l", "r", "d", "c")).collect()]
    assert keys == [
        hashlib.md5(b"10-Bo-2024-01-10-Great stay").hexdigest(),
        hashlib.md5(b"10-_null_-2024-01-11- x ").hexdigest(),
    ]


def test_dates_allow_only_a_time_behind_the_day(spark):
    texts = ["2024-01-05 hello", "2024-01-05 10:30", "2024-01-05T10:30:00Z", "2024-1-5", "2024-01-05 10:30:00.5+02:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(loose_date("t").alias("d")).collect()
    assert [str(r.d) for r in rows] == ["None"] + ["2024-01-05"] * 4


def test_nights_are_truncated_however_long_the_fraction(spark):
    texts = ["2.9999999999999999999999", "-2.9", ".7", "3.", " 12 ", "99999999999", "1e3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(truncated_int("t").alias("n")).collect()
    assert [r.n for r in rows] == [2, -2, 0, 3, 12, None, None]
