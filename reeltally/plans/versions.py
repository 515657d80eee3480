"""Version history (SCD Type 2) of each movie's credits, description and rating, with validity intervals."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from reeltally.operators.current_rows import RECENCY_COLUMNS, latest_readings
from reeltally.operators.joins import join_lookup
from reeltally.operators.reuse import computed_once
from reeltally.operators.sliced_window import SLICE_COLUMN, SlicedWindow
from reeltally.schema import FEED_SCHEMA, MOVIE_COLUMNS
from reeltally.sources.inputs import read_feed
from reeltally.sources.keyed_table import KeyedTable
from reeltally.sources.outputs import Output
from reeltally.sources.reading_log import ReadingLog
from reeltally.sources.scratch import checkpoint

# Gross and the vote, review and like counts change with nearly every reading, so they don't trigger a new version.
TRACKED = tuple(
    name
    for name in MOVIE_COLUMNS
    if not (name == "gross" or name.startswith("num_") or name.endswith("_likes"))
)
READING_SCHEMA = StructType(
    [FEED_SCHEMA[name] for name in (*RECENCY_COLUMNS, *TRACKED)]
)
VERSION_SCHEMA = StructType(
    [
        FEED_SCHEMA["record_id"],
        StructField("version_no", LongType()),
        StructField("valid_from", TimestampType()),
        StructField("valid_to", TimestampType()),
        StructField("readings", LongType()),
        *(FEED_SCHEMA[name] for name in TRACKED),
    ]
)


class VersionHistory:
    """Stored versions and their deduplicated source readings. Tolerates out-of-order and replayed batches."""

    def __init__(self, output: Output):
        self._readings = ReadingLog(output.folder / "readings", READING_SCHEMA)
        self._versions = KeyedTable(output / "versions", "movie_link", VERSION_SCHEMA)

    def merge(self, feed: DataFrame) -> None:
        """Merge a batch, rebuilding each movie from the version valid just before its earliest incoming reading."""
        keys = ["movie_link"]
        batch = feed.filter("movie_link IS NOT NULL AND scraped_at IS NOT NULL").select(
            READING_SCHEMA.names
        )
        affected = checkpoint(
            batch.groupBy(keys).agg(F.min("scraped_at").alias("earliest"))
        )
        prior = join_lookup(
            self._versions.read_around(affected), affected, keys
        ).filter("valid_from < earliest")
        reopened = prior.groupBy(keys).agg(
            F.max("valid_from").alias("start"), F.max("version_no").alias("first_no")
        )
        starts = affected.join(reopened, keys, "left").fillna({"first_no": 1})
        starts = checkpoint(
            starts.select(
                *keys, F.coalesce("start", "earliest").alias("start"), "first_no"
            )
        )

        # Deduplication prefers the already logged copy of a reading (True > False), so nothing is logged twice.
        existing = self._readings.since(starts).withColumn("logged", F.lit(True))
        deduped = deduplicate_readings(
            existing.unionByName(batch.withColumn("logged", F.lit(False)))
        )
        version_offsets = starts.filter("first_no > 1").drop("start")
        rebuilt = join_lookup(
            build_versions(deduped), version_offsets, keys, "left"
        ).fillna({"first_no": 1})
        rebuilt = rebuilt.withColumn(
            "version_no", F.expr("first_no + version_no - 1")
        ).select(VERSION_SCHEMA.names)
        self._versions.replace(
            prior.filter("valid_to < earliest").drop("earliest").unionByName(rebuilt),
            affected,
        )
        self._readings.append(deduped.filter("NOT logged"))

    def read(self) -> DataFrame:
        return self._versions.read()

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the version of each movie valid at ``timestamp``. Naive datetimes are treated as UTC."""
        ts = F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))
        return self.read().filter(
            (F.col("valid_from") <= ts)
            & (F.isnull("valid_to") | (ts < F.col("valid_to")))
        )


def movie_version_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Store every version of each movie's credits, description and rating for point-in-time queries.

    Rerun with the same output directory to merge new readings. Returns all versions or, if ``as_of`` is set to
    a timestamp such as 2025-01-20T12:00, only those valid at that time.
    """
    history = VersionHistory(Output(spark, output_dir))
    history.merge(read_feed(spark, input_dir))
    return history.as_of(datetime.fromisoformat(as_of)) if as_of else history.read()


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the reading with the highest record_id per movie and scrape time, materialized in sorted slices."""
    columns = [name for name in readings.columns if name not in RECENCY_COLUMNS]
    deduped = latest_readings(
        readings.withColumn("moment", F.col("scraped_at")), columns, per=["moment"]
    )
    return _movie_time_window().slice(deduped.drop("moment"))


def build_versions(readings: DataFrame) -> DataFrame:
    """Build a version for each movie's first reading and for every reading that changes a tracked column.

    Expects the output of ``deduplicate_readings``. ``valid_to`` is exclusive, and null for the current version.
    To handle skew, a movie with many readings is spread across tasks. Validity intervals are computed without
    the tracked columns, which are joined back at the end.
    """
    lagged = _movie_time_window().lag(
        readings.withColumn("state", F.struct(*TRACKED)), "state", "state_before"
    )
    changed_state = F.expr("if(state <=> state_before, NULL, state) AS opened")
    marked = checkpoint(
        lagged.select("movie_link", SLICE_COLUMN, *RECENCY_COLUMNS, changed_state)
    )
    change_flags = marked.selectExpr(
        "movie_link", SLICE_COLUMN, "scraped_at", "int(opened IS NOT NULL) AS opens"
    )
    numbered = _movie_time_window().running_sum(
        change_flags, F.col("opens"), "version_no"
    )
    intervals = numbered.groupBy("movie_link", "version_no").agg(
        F.min("scraped_at").alias("valid_from"), F.count("*").alias("readings")
    )
    intervals = computed_once(intervals)
    end_times = intervals.selectExpr(
        "movie_link", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    intervals = intervals.join(end_times, ["movie_link", "version_no"], "left")
    changes = marked.filter("opened IS NOT NULL").selectExpr(
        "record_id", "scraped_at AS valid_from", "opened.*"
    )
    return changes.join(intervals, ["movie_link", "valid_from"]).select(
        VERSION_SCHEMA.names
    )


def _movie_time_window() -> SlicedWindow:
    return SlicedWindow(["movie_link"], ["scraped_at"])
