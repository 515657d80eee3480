"""Data quality audits for the typed movie table and the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.dates import utc_date
from reeltally.functions.text import strip_padding
from reeltally.operators.joins import join_lookup
from reeltally.operators.reuse import union_all
from reeltally.schema import (
    DECIMAL_COLUMNS,
    MOVIE_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
)
from reeltally.sources.inputs import read_feed, read_movies
from reeltally.sources.scratch import checkpoint

LATE_SECONDS = 60 * 60


def column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile all 28 columns: null and distinct counts, numeric zero counts and ranges, and text padding."""
    movies = read_movies(spark, input_dir)
    value = F.col("value")
    numeric_aggs = [
        F.expr("sum(if(value = 0, count, 0)) AS zero_count"),
        F.expr("double(min(value)) AS min_value"),
        F.expr("double(max(value)) AS max_value"),
        F.expr("bigint(NULL) AS padded_count"),
        F.expr("int(NULL) AS max_length"),
    ]
    text_aggs = [
        F.expr("bigint(NULL) AS zero_count"),
        F.expr("double(NULL) AS min_value"),
        F.expr("double(NULL) AS max_value"),
        F.sum(F.when(strip_padding(value) != value, F.col("count")).otherwise(0)).alias(
            "padded_count"
        ),
        F.expr("max(length(value)) AS max_length"),
    ]
    integer_columns = tuple(
        name for name in NUMERIC_COLUMNS if name not in DECIMAL_COLUMNS
    )
    aggs_by_columns = {
        integer_columns: numeric_aggs,
        DECIMAL_COLUMNS: numeric_aggs,
        TEXT_COLUMNS: text_aggs,
    }
    common_aggs = [
        F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        F.expr("count(value) AS distinct_values"),
    ]
    return union_all(
        _value_counts(movies, columns)
        .groupBy("column_name")
        .agg(*common_aggs, *type_aggs)
        for columns, type_aggs in aggs_by_columns.items()
    )


def director_name_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find director names that differ only in padding, which the table-mode reports group separately."""
    variants = checkpoint(
        read_movies(spark, input_dir)
        .filter("director_name IS NOT NULL")
        .groupBy("director_name")
        .agg(
            strip_padding("director_name").alias("trimmed_name"),
            F.count("*").alias("spelling_rows"),
        )
    )
    inconsistent_names = (
        variants.groupBy("trimmed_name")
        .agg(F.sum("spelling_rows").alias("name_rows"), F.count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    return join_lookup(variants, inconsistent_names, ["trimmed_name"])


def movie_field_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find columns with conflicting values across a movie's rows, where it matters which row deduplication keeps.

    A null conflicts with a non-null value. ``least_value`` and ``greatest_value`` are the
    minimum and maximum non-null values, cast to strings.
    """
    columns = [name for name in MOVIE_COLUMNS if name != "movie_link"]
    summary_aggs = [
        F.expr(
            f"struct(count_if({name} IS NULL) AS missing_rows, string(min({name})) AS least_value,"
            f" string(max({name})) AS greatest_value) AS {name}"
        )
        for name in columns
    ]
    movies = read_movies(spark, input_dir).filter("movie_link IS NOT NULL")
    # Most links have only identical rows, so prefilter on min/max row hash. Add null flags, as xxhash64 skips nulls.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    conflicts = (
        movies.groupBy("movie_link")
        .agg((F.min(row_hash) < F.max(row_hash)).alias("differ"))
        .filter("differ")
    )
    return (
        join_lookup(movies, conflicts.drop("differ"), ["movie_link"])
        .groupBy("movie_link")
        .agg(F.count("*").alias("row_count"), *summary_aggs)
        .unpivot(["movie_link", "row_count"], columns, "column_name", "summary")
        .select("movie_link", "column_name", "row_count", "summary.*")
        .filter(
            "least_value != greatest_value OR missing_rows BETWEEN 1 AND row_count - 1"
        )
    )


def feed_delivery_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count readings, duplicate deliveries, and late or invalid readings per UTC arrival date.

    A reading is late if received an hour or more after its scrape time, and early if received before it.
    """
    readings = (
        read_feed(spark, input_dir)
        .groupBy(
            "record_id",
            utc_date("received_at").alias("received_day"),
            (F.unix_seconds("received_at") - F.unix_seconds("scraped_at")).alias(
                "delay"
            ),
            F.isnull("movie_link").alias("unlinked"),
        )
        .count()
    )
    return readings.groupBy("received_day").agg(
        F.expr("count(*) AS readings"),
        F.expr("sum(count - 1) AS redeliveries"),
        F.expr(f"count_if(delay >= {LATE_SECONDS}) AS late_readings"),
        F.expr("count_if(delay < 0) AS early_readings"),
        F.expr("count_if(delay IS NULL) AS undated_readings"),
        F.expr("count_if(unlinked) AS unlinked_readings"),
        F.expr("max(delay) AS max_delay_seconds"),
    )


def _value_counts(movies: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return ``(column_name, value, count)`` for same-typed columns. Each column appears even if the table is empty."""
    unpivoted = movies.unpivot([], list(columns), "column_name", "value")
    placeholders = movies.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("count")
    )
    return (
        unpivoted.groupBy("column_name", "value")
        .count()
        .unionByName(placeholders, allowMissingColumns=True)
    )
