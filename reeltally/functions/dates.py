"""Date bucketing in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 60 * 60


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date. Midnight belongs to the day it starts."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")
