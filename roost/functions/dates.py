"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AsOf = dt.date | str | None


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(c) if isinstance(c, str) else c
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def as_of_date(as_of: AsOf) -> Column:
    """A run date as a literal date column; ``None`` means today."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def days_since(c: Column | str, as_of: AsOf) -> Column:
    """Calendar days from the UTC date of a timestamp to the run date.

    Negative when the timestamp lies after the run date; NULL when it is NULL.
    """
    return F.datediff(as_of_date(as_of), utc_date(c)).cast("int")


def utc_epoch_seconds(moment: dt.datetime | dt.date | str) -> int:
    """Whole epoch seconds of a UTC moment given as a datetime, date or ISO text."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    if isinstance(moment, dt.date) and not isinstance(moment, dt.datetime):
        moment = dt.datetime(moment.year, moment.month, moment.day)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp())


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")
