"""Deduplication to one row per movie or reading.

Each task deduplicates its own rows before the shuffle, so heavily duplicated keys don't cause skew.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.schema import MOVIE_COLUMNS

RECENCY_COLUMNS = ("scraped_at", "record_id")


def get_most_voted_records(movies: DataFrame) -> DataFrame:
    """Return the row with the most votes per link, breaking ties by the greatest remaining values in column order."""
    tiebreak_cols = [
        name for name in MOVIE_COLUMNS if name not in ("movie_link", "num_voted_users")
    ]
    return _get_max_row_per_key(
        movies, ["movie_link"], ["num_voted_users", *tiebreak_cols]
    ).select(*MOVIE_COLUMNS)


def latest_readings(
    feed: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return ``columns`` of the latest reading for each link (and ``per``), by event time rather than arrival order.

    A reading with a null timestamp is treated as the earliest.
    """
    keys = ["movie_link", *per]
    return _get_max_row_per_key(
        feed, keys, [*RECENCY_COLUMNS, *(name for name in columns if name not in keys)]
    )


def get_newer_records(
    feed: DataFrame, existing: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each link's latest reading if newer than any existing row, with that row in the ``replaced`` struct."""
    recency = F.struct(*RECENCY_COLUMNS)
    previous = existing.select(
        "movie_link", recency.alias("replaced_order"), F.struct("*").alias("replaced")
    )
    joined = latest_readings(feed, columns).join(previous, "movie_link", "left")
    return joined.filter(
        F.isnull("replaced_order") | (recency > F.col("replaced_order"))
    ).drop("replaced_order")


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``record_id``.

    Each Arrow batch is deduplicated first, since streaming ``dropDuplicates`` alone would shuffle every duplicate.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["record_id"], return_index=True)[1])

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["record_id"]
    )


def _get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing ``columns`` in order with nulls lowest."""
    # The aggregation sorts by its keys. Links share a common prefix, so leading with their hash sorts much faster.
    grouped = df.filter("movie_link IS NOT NULL").groupBy(
        F.xxhash64(*keys).alias("hash"), *keys
    )
    return grouped.agg(F.max(F.struct(*columns)).alias("chosen")).select(
        *keys, "chosen.*"
    )
