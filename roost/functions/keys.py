"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "_null_"
KEY_SEPARATOR = "-"


def surrogate_key(*cols: Column | str, null_token: str = NULL_TOKEN) -> Column:
    """Lower-case hex MD5 of the values joined by '-', NULLs replaced by a token.

    Values are cast to text first (dates as yyyy-MM-dd), untrimmed, so equal
    source rows always share a key.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_token))
        for c in cols
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))
