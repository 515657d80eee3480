"""Leaderboard changes over time, derived from the feed records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.dates import utc_date, utc_week_start
from reeltally.operators.cohort import DEFAULT_COHORT, Cohort
from reeltally.operators.current_rows import latest_readings
from reeltally.operators.joins import join_lookup, with_statistics
from reeltally.operators.ranking import (
    LEADERBOARD_LENGTH,
    first_n_per_group,
    rank_top_n,
)
from reeltally.operators.reuse import computed_once
from reeltally.operators.scoring import (
    DIRECTOR_COLUMNS,
    get_cohort_measures,
    merge_aggregates,
    score,
    score_within_groups,
    aggregate_measures,
    with_measures,
)
from reeltally.sources.inputs import read_feed, read_movies
from reeltally.sources.scratch import checkpoint, stage


def leaderboard_movement(
    spark: SparkSession,
    input_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    length: int = 100,
) -> DataFrame:
    """Compare the top directors' ranks before and after applying the feed, including entries and exits.

    A movie's latest feed record replaces each of its stored rows, so it is weighted by their count.
    The record for a new movie counts once.
    """
    latest_records = stage(
        latest_readings(read_feed(spark, input_dir), DIRECTOR_COLUMNS)
    )
    feed_links = latest_records.selectExpr("movie_link", "movie_link AS replaced_link")
    movies = join_lookup(
        with_measures(read_movies(spark, input_dir)), feed_links, ["movie_link"], "left"
    )
    stored = checkpoint(
        aggregate_measures(
            movies, "director_name", "replaced_link", cohort.contains().alias("inside")
        )
    )

    row_counts = stored.groupBy(F.col("replaced_link").alias("movie_link")).agg(
        F.sum("row_count").alias("copies")
    )
    updates = get_cohort_measures(latest_records, cohort).join(
        row_counts, "movie_link", "left"
    )
    updates = aggregate_measures(updates, "director_name", copies="coalesce(copies, 1)")
    unchanged = stored.filter("inside AND replaced_link IS NULL").select(
        updates.columns
    )

    def rank_directors(aggregates: DataFrame, rank_column: str) -> DataFrame:
        top_directors = rank_top_n(
            score(merge_aggregates(aggregates, "director_name")), length=length
        )
        return top_directors.select("director_name", F.col("place").alias(rank_column))

    return (
        rank_directors(stored.filter("inside"), "place_before")
        .unionByName(
            rank_directors(unchanged.unionByName(updates), "place_after"),
            allowMissingColumns=True,
        )
        .groupBy("director_name")
        .agg(
            F.max("place_before").alias("place_before"),
            F.max("place_after").alias("place_after"),
        )
    )


def weekly_leaderboard_history(
    spark: SparkSession,
    input_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    length: int = LEADERBOARD_LENGTH,
) -> DataFrame:
    """Return a leaderboard snapshot as of the end of each UTC week in which a page was scraped.

    A movie's latest record in a week is valid until the week of its next record. Records are aggregated
    by validity interval, and only the aggregates are exploded into one row per week.
    """
    feed = read_feed(spark, input_dir).filter("scraped_at IS NOT NULL")
    feed = feed.withColumn("since", utc_week_start("scraped_at"))
    weekly = computed_once(latest_readings(feed, DIRECTOR_COLUMNS, per=["since"]))
    intervals = weekly.withColumn(
        "until", F.lead("since").over(Window.partitionBy("movie_link").orderBy("since"))
    )
    aggregates = aggregate_measures(
        get_cohort_measures(intervals, cohort), "director_name", "since", "until"
    )

    calendar = (
        weekly.select("since").distinct().selectExpr("collect_list(since) AS weeks")
    )
    weeks = F.expr(
        "explode(filter(calendar.weeks, week -> week >= since AND (until IS NULL OR week < until)))"
    )
    snapshots = with_statistics(aggregates, "calendar", calendar).withColumn(
        "week_start", weeks
    )
    scored = score_within_groups(
        merge_aggregates(snapshots, "week_start", "director_name"), "week_start"
    )
    return rank_top_n(scored, length=length, groups=["week_start"])


def trending_movies(
    spark: SparkSession, input_dir: str, days: int = 7, length: int = LEADERBOARD_LENGTH
) -> DataFrame:
    """Rank movies by likes gained over the trailing ``days`` days, for each UTC day on which likes were scraped.

    A movie's like count comes from its latest record, however old. A gain is only possible within ``days``
    days of a record, so each daily count is forward-filled no further than that.
    """
    valid = read_feed(spark, input_dir).filter(
        "scraped_at IS NOT NULL AND movie_facebook_likes IS NOT NULL"
    )
    dated = valid.withColumns(
        {
            "read_on": F.unix_date(utc_date("scraped_at")),
            "likes": F.col("movie_facebook_likes"),
        }
    )
    daily = computed_once(latest_readings(dated, ["likes"], per=["read_on"]))

    movie_window = Window.partitionBy("movie_link")
    valid_until = F.least(
        F.lead("read_on").over(movie_window.orderBy("read_on")), F.col("read_on") + days
    )
    filled = daily.withColumn("until", valid_until).withColumn(
        "day", F.expr("explode(sequence(read_on, until - 1))")
    )
    baseline_likes = F.last("likes").over(
        movie_window.orderBy("day").rangeBetween(Window.unboundedPreceding, -days)
    )
    gains = filled.withColumn("likes_gained", F.col("likes") - baseline_likes).filter(
        "likes_gained > 0"
    )
    top_movies = first_n_per_group(
        gains, ["day"], [F.desc("likes_gained"), "movie_link"], length
    )
    trending = top_movies.join(daily.selectExpr("read_on AS day").distinct(), "day")
    return trending.selectExpr(
        "date_from_unix_date(day) AS scrape_day",
        "place",
        "movie_link",
        "likes",
        "likes_gained",
    )
