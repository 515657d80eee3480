"""Persisted tables that are updated incrementally, without reprocessing earlier input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reeltally.operators.cohort import COHORT_COLUMNS, DEFAULT_COHORT, Cohort
from reeltally.operators.current_rows import (
    RECENCY_COLUMNS,
    get_most_voted_records,
    get_newer_records,
)
from reeltally.operators.mean_states import finalize_mean_states, merge_mean_states
from reeltally.operators.records import validate_lines, strict_fields
from reeltally.operators.scoring import LIKES
from reeltally.schema import FEED_SCHEMA, MOVIE_COLUMNS, MOVIE_SCHEMA
from reeltally.session import meanwhile
from reeltally.sources.inputs import MOVIES, read_feed, read_movie_lines, read_movies
from reeltally.sources.keyed_table import KeyedTable
from reeltally.sources.outputs import Output

STORED_MOVIE_SCHEMA = StructType(
    [
        *MOVIE_SCHEMA,
        FEED_SCHEMA["scraped_at"],
        FEED_SCHEMA["record_id"],
        StructField("change_kind", StringType()),
    ]
)
LIKE_SUM_SCHEMA = "file_name string, director_name string, measure string, value_sum double, value_count bigint"


class MovieStore:
    """Store one current row per movie_link, maintained by upserting feed batches.

    Each row tracks its source feed record and is only replaced by a newer one, so merges are idempotent
    and batches can arrive out of order. Rows with a null movie_link are stored separately.
    """

    def __init__(self, output: Output):
        self._movies = KeyedTable(output / MOVIES, "movie_link", STORED_MOVIE_SCHEMA)
        self._unlinked_movies = output / "unlinked_movies"
        self._unlinked_readings = KeyedTable(
            output / "unlinked_readings", "record_id", FEED_SCHEMA
        )

    def exists(self) -> bool:
        return self._movies.output.current() is not None

    def load(self, movies: DataFrame) -> None:
        """Run the initial load from the typed table, keeping the row with the most votes for each movie."""
        self._unlinked_movies.publish_table("rows", movies.filter("movie_link IS NULL"))
        null_recency = {
            name: F.lit(None).cast(FEED_SCHEMA[name].dataType)
            for name in RECENCY_COLUMNS
        }
        self._movies.replace_all(
            get_most_voted_records(movies).withColumns(
                {**null_recency, "change_kind": F.lit("kept")}
            )
        )

    def merge(self, feed: DataFrame) -> None:
        """Upsert a feed batch, reading only the buckets for its keys and rewriting only those that change."""
        with meanwhile(
            feed.sparkSession,
            lambda: self._set_aside(feed.filter("movie_link IS NULL").distinct()),
        ):
            existing = self._movies.read_around(feed.filter("movie_link IS NOT NULL"))
            in_initial_load = F.col("replaced.change_kind").isin("kept", "updated")
            change_kind = F.when(in_initial_load, "updated").otherwise("inserted")
            self._movies.replace(
                get_newer_records(feed, existing, MOVIE_COLUMNS).withColumn(
                    "change_kind", change_kind
                )
            )

    def read(self) -> DataFrame:
        """Return the 28 movie columns, the source feed record_id (if any) and change_kind."""
        return self._movies.read().drop("scraped_at")

    def read_unlinked(self) -> DataFrame:
        """Return the rows with a null movie_link. Those from the typed table have a null record_id."""
        initial_rows = self._unlinked_movies.read_table("rows", MOVIE_SCHEMA)
        return self._unlinked_readings.read().unionByName(
            initial_rows, allowMissingColumns=True
        )

    def _set_aside(self, unlinked: DataFrame) -> None:
        existing = self._unlinked_readings.read_around(unlinked)
        self._unlinked_readings.replace(unlinked.join(existing, "record_id", "anti"))


class LikeMeansStore:
    """Store partial aggregates (sum and count) of likes per file, director and measure."""

    def __init__(self, output: Output, cohort: Cohort = DEFAULT_COHORT):
        self._sums = KeyedTable(output, "file_name", LIKE_SUM_SCHEMA)
        self._cohort = cohort

    def add_files(self, lines: DataFrame) -> None:
        """Ingest complete files, overwriting the aggregates of any file that was ingested before.

        Invalid and out-of-cohort lines are aggregated under a null director, so a file containing only
        such lines still overwrites its previous aggregates.
        """
        records = validate_lines(
            lines, strict_fields(*COHORT_COLUMNS, "director_name", *LIKES), header=None
        )
        is_eligible = F.isnull("problem") & self._cohort.contains()
        aggregates = (
            records.groupBy(
                "file_name",
                F.when(is_eligible, F.col("director_name")).alias("director_name"),
            )
            .agg(
                F.count("*").alias("value_count"),
                *[F.expr(f"sum(double({name})) AS {name}") for name in LIKES],
            )
            .unpivot(
                ["file_name", "director_name", "value_count"],
                LIKES,
                "measure",
                "value_sum",
            )
        )
        self._sums.replace(aggregates)

    def read(self) -> DataFrame:
        """Return the means across all files, computed from sums and counts rather than per-file means."""
        aggregates = self._sums.read().filter("director_name IS NOT NULL")
        return finalize_mean_states(
            merge_mean_states(aggregates, "director_name", "measure")
        ).selectExpr(
            "director_name",
            "measure",
            "value_sum AS like_sum",
            "value_count AS record_count",
            "mean AS avg_likes",
            "parts AS file_count",
        )


def upsert_movies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored table and return one current row per movie.

    The first run for an output directory loads the typed table. Later runs only need a feed batch.
    The output directory can be used as input to any batch job that reads the typed table.
    """
    store = MovieStore(Output(spark, output_dir))
    if not store.exists():
        store.load(read_movies(spark, input_dir))
    store.merge(read_feed(spark, input_dir))
    return store.read()


def incremental_like_means(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest all input files, or only ``files``, into the store and return each director's mean likes."""
    lines = read_movie_lines(spark, input_dir)
    store = LikeMeansStore(Output(spark, output_dir), cohort)
    store.add_files(
        lines if files is None else lines.filter(F.col("file_name").isin(*files))
    )
    return store.read()
