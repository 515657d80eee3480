"""Streaming reports, updated incrementally as input arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.dates import utc_date
from reeltally.functions.measures import zero_if_null
from reeltally.operators.cohort import DEFAULT_COHORT, Cohort
from reeltally.operators.current_rows import (
    RECENCY_COLUMNS,
    first_deliveries,
    get_newer_records,
)
from reeltally.operators.ranking import LEADERBOARD_LENGTH, rank_top_n
from reeltally.operators.records import field, split_records, strict_faces
from reeltally.operators.scoring import (
    DIRECTOR_COLUMNS,
    get_cohort_measures,
    merge_aggregates,
    score,
    aggregate_measures,
)
from reeltally.plans.reports import mean_score_by_language
from reeltally.sources.inputs import HEADERLESS_LINES
from reeltally.sources.keyed_table import BUCKET, KeyedTable
from reeltally.sources.outputs import Output
from reeltally.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_feed_stream,
    read_lines_stream,
    read_movies_stream,
    publish_streaming_aggregate,
    publish_result,
    run_stream,
    use_rocksdb_state_store,
)


def stream_avg_score_by_language(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the cohort's average rating per language from a stream of movies."""
    avg_scores_df = mean_score_by_language(
        read_movies_stream(spark, input_dir, pace), cohort
    )
    return publish_streaming_aggregate(
        avg_scores_df, "avg_score_by_language", Output(spark, output_dir), pace
    )


def stream_faces_by_color(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain poster face totals and invalid value counts per color from a stream of headerless lines."""
    totals_df = (
        split_records(read_lines_stream(spark, input_dir, pace, HEADERLESS_LINES))
        .select(field("color").alias("color"), strict_faces().alias("faces"))
        .groupBy("color")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.isnull("faces")).alias("rejected_count"),
            F.sum(zero_if_null("faces")).alias("num_faces"),
        )
    )
    return publish_streaming_aggregate(
        totals_df, "faces_by_color", Output(spark, output_dir), pace
    )


def stream_top_directors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
    length: int = LEADERBOARD_LENGTH,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the director leaderboard as newer readings replace older ones.

    The scoring columns of each movie's latest reading are bucketed by link, with per-director partial aggregates
    for each bucket. A micro-batch re-aggregates only the affected buckets from their rows, so a replaced reading
    no longer contributes to any aggregate, even a maximum. Ranking reads only the partial aggregates. Replays are
    idempotent: a replayed batch finds no newer readings and publishes the same leaderboard.
    """
    output = Output(spark, output_dir)
    readings_df = read_feed_stream(spark, input_dir, pace).filter(
        "movie_link IS NOT NULL"
    )
    readings_df = readings_df.select("movie_link", *RECENCY_COLUMNS, *DIRECTOR_COLUMNS)
    movies_table = KeyedTable(
        output / "latest_readings",
        "movie_link",
        readings_df.schema,
        summarise=lambda df: aggregate_measures(
            get_cohort_measures(df, cohort), BUCKET, "director_name"
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        movies_table.replace(
            get_newer_records(
                batch_df, movies_table.read_around(batch_df), DIRECTOR_COLUMNS
            )
        )
        leaderboard_df = rank_top_n(
            score(merge_aggregates(movies_table.read_summaries(), "director_name")),
            length=length,
        )
        publish_result(output, "top_directors", leaderboard_df, batch_id)

    run_stream(readings_df.writeStream.foreachBatch(process_batch), output, pace)
    return output.read_table(
        "top_directors", "place int, director_name string, total_score double"
    )


def stream_daily_language_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the reading count and average rating per scrape date and language.

    There is no watermark, so readings update their own scrape date and duplicates are dropped no matter how
    late they arrive. The trade-off is unbounded state: one record_id per counted reading.
    """
    daily_scores_df = (
        cohort.of(read_feed_stream(spark, input_dir, pace))
        .filter("scraped_at IS NOT NULL")
        .select(
            "record_id",
            "language",
            zero_if_null("imdb_score").alias("score"),
            utc_date("scraped_at").alias("scrape_day"),
            utc_date("received_at").alias("received_day"),
        )
        .transform(first_deliveries)
        .groupBy("scrape_day", "language")
        .agg(
            F.count("*").alias("readings"),
            F.avg("score").alias("avg_score"),
            F.count_if(F.expr("received_day > scrape_day")).alias("late_readings"),
        )
    )
    with use_rocksdb_state_store(spark):
        return publish_streaming_aggregate(
            daily_scores_df, "daily_language_scores", Output(spark, output_dir), pace
        )
