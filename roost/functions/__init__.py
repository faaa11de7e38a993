"""Column expressions shared by the table operators."""

from roost.functions.dates import as_of_date, days_since, month_start, utc_date, utc_epoch_seconds
from roost.functions.keys import surrogate_key
from roost.functions.parsing import (
    is_blank,
    lenient_flag,
    loose_date,
    money_to_decimal,
    money_to_double,
    rounded_bigint,
    strict_flag,
    strip_currency,
    truncated_int,
)
from roost.functions.text import keyword_sentiment, matches_any, normalise_label, sentiment_score

__all__ = [
    "as_of_date",
    "days_since",
    "month_start",
    "utc_date",
    "utc_epoch_seconds",
    "surrogate_key",
    "is_blank",
    "lenient_flag",
    "loose_date",
    "money_to_decimal",
    "money_to_double",
    "rounded_bigint",
    "strict_flag",
    "strip_currency",
    "truncated_int",
    "keyword_sentiment",
    "matches_any",
    "normalise_label",
    "sentiment_score",
]
