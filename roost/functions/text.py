"""Text rules: keyword sentiment, pattern lists and label normalisation."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
SENTIMENT_LABELS = (POSITIVE, NEGATIVE, NEUTRAL)

# Keyword rule of the cleaning job: a lower-cased comment containing the first
# word is positive, else one containing the second is negative, else neutral.
POSITIVE_KEYWORD = "great"
NEGATIVE_KEYWORD = "bad"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyword_sentiment(c: Column | str) -> Column:
    """Label a comment by plain substring tests; NULL comments are neutral.

    There is no word boundary: 'not great' is positive, 'badminton' negative.
    """
    lowered = F.lower(_col(c))
    return (
        F.when(lowered.contains(POSITIVE_KEYWORD), F.lit(POSITIVE))
        .when(lowered.contains(NEGATIVE_KEYWORD), F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def normalise_label(c: Column | str) -> Column:
    """Trim outer spaces and lower-case a label; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def sentiment_score(c: Column | str) -> Column:
    """1 for positive, -1 for negative, 0 for neutral, NULL for anything else."""
    label = _col(c)
    return (
        F.when(label == POSITIVE, F.lit(1))
        .when(label == NEGATIVE, F.lit(-1))
        .when(label == NEUTRAL, F.lit(0))
        .cast("int")
    )


def matches_any(lowered: Column, patterns: Iterable[str]) -> Column:
    """Case-insensitive whole-string LIKE against any pattern.

    ``lowered`` must already be lower-cased; each pattern is lower-cased here,
    so the optimizer can turn '%x%' into a substring test and 'x%' into a
    prefix test.  NULL text gives NULL, which callers treat as no match.
    """
    tests = [lowered.like(p.lower()) for p in patterns]
    if not tests:
        return F.lit(False)
    return reduce(lambda a, b: a | b, tests)
