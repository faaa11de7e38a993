"""Parsing of the text-typed landing fields into typed values.

Every parser here is a native Spark expression (regular expressions plus
``try_cast``), so it runs inside whole-stage code generation and never throws
on dirty input, whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction, optional
# exponent, surrounded by optional white space.
_DECIMAL_WITH_EXPONENT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Plain decimal text without exponent or digit grouping.
_PLAIN_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"
# Year-month-day with a four-digit year and one- or two-digit month and day,
# optionally followed by a space or 'T' and a time with or without a zone; a bare
# year or year-month is accepted as well.
_TIME = r"\d{1,2}(:\d{1,2}(:\d{1,2}(\.\d+)?)?)?\s*(Z|UTC|[+-]\d{1,2}(:?\d{2})?)?"
_LOOSE_ISO_DATE = rf"^\s*\d{{4}}(-\d{{1,2}}(-\d{{1,2}}([ T]\s*({_TIME})?)?)?)?\s*$"

_CURRENCY_MARKS = "$,"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_currency(c: Column | str) -> Column:
    """Delete every '$' and ',' from a price text."""
    return F.translate(_col(c), _CURRENCY_MARKS, "")


def lenient_flag(c: Column | str) -> Column:
    """True for 't' or 'true' after trimming spaces and lower-casing; else false.

    Never NULL: NULL, empty and unknown words such as 'yes' are false.
    """
    return F.coalesce(F.lower(F.trim(_col(c))).isin("t", "true"), F.lit(False))


def strict_flag(c: Column | str) -> Column:
    """True only for 't' after trimming spaces and lower-casing; else false.

    'true' gives false on purpose: the warehouse layout stores flags as t/f.
    """
    return F.coalesce(F.lower(F.trim(_col(c))) == F.lit("t"), F.lit(False))


def money_to_double(c: Column | str) -> Column:
    """Price text to a double: strip '$' and ',', then read a decimal number.

    Words, other currencies and empty text give NULL.
    """
    stripped = strip_currency(c)
    return F.when(stripped.rlike(_DECIMAL_WITH_EXPONENT), stripped.try_cast("double"))


def money_to_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Price text to ``decimal(precision, scale)``, rounding half away from zero.

    Non-numbers and values that do not fit give NULL.
    """
    return strip_currency(c).try_cast(f"decimal({precision},{scale})")


def truncated_int(c: Column | str) -> Column:
    """Whole-number text to int, truncating a fraction toward zero ('2.5' -> 2).

    Only an optional sign, digits and an optional fraction are read; grouping,
    exponents, words and values outside the 32-bit range give NULL.
    """
    text = _col(c)
    whole = F.regexp_replace(text, r"(?s)^\s*([+-]?)(\d*).*$", "$10$2")
    return F.when(text.rlike(_PLAIN_DECIMAL), whole.try_cast("decimal(38,0)").try_cast("int"))


def rounded_bigint(c: Column | str) -> Column:
    """Decimal text to bigint, rounding half away from zero ('2.5' -> 3).

    Non-numbers and values outside the 64-bit range give NULL.
    """
    return _col(c).try_cast("decimal(38,0)").try_cast("bigint")


def loose_date(c: Column | str) -> Column:
    """Date text to a date; impossible dates, other layouts and words give NULL.

    Reads year-month-day with a four-digit year (one- or two-digit month and
    day), optionally followed by a time; a bare year or year-month reads as its
    first day.
    """
    text = _col(c)
    return F.when(text.rlike(_LOOSE_ISO_DATE), text.try_cast("date"))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL, empty or only white space."""
    text = _col(c)
    return text.isNull() | text.rlike(r"^\s*$")
