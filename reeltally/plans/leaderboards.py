"""Leaderboards ranked by the five-component score, computed from the typed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.measures import sum_columns
from reeltally.functions.report_lines import format_leaderboard_line
from reeltally.functions.text import distinct_names, split_distinct_values
from reeltally.operators.cohort import DEFAULT_COHORT, Cohort
from reeltally.operators.current_rows import get_most_voted_records
from reeltally.operators.ranking import LEADERBOARD_LENGTH, rank_all, rank_top_n
from reeltally.operators.scoring import (
    COMPONENTS,
    SCORE_COLUMNS,
    maxima,
    get_cohort_measures,
    merge_aggregates,
    score,
    score_directors,
    score_members,
    score_movies,
    score_within_groups,
    aggregate_measures,
    with_measures,
)
from reeltally.schema import ACTOR_COLUMNS
from reeltally.sources.inputs import read_movies
from reeltally.sources.outputs import Output

COLORS = ("Color", " Black and White")
CRITIC_THRESHOLDS = (0, 50, 100, 200, 400)
ESTABLISHED_MOVIES = 5


def director_full_ranking(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Rank all directors and write the full leaderboard to ``report``, globally sorted across its files."""
    ranking = rank_all(score_directors(read_movies(spark, input_dir), cohort))
    with Output(spark, output_dir).publish() as version:
        version.write_lines(
            "report",
            ranking.select(
                format_leaderboard_line("director_name", F.col("total_score"))
            ),
        )
    return ranking


def top_directors_distinct_movies(
    spark: SparkSession,
    input_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    length: int = LEADERBOARD_LENGTH,
) -> DataFrame:
    """Return the top directors after deduplicating movies, so duplicate input rows don't bias the scores."""
    movies = get_most_voted_records(read_movies(spark, input_dir))
    return rank_top_n(score_directors(movies, cohort), length=length)


def top_directors_per_language(
    spark: SparkSession,
    input_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    length: int = LEADERBOARD_LENGTH,
) -> DataFrame:
    """Return the top directors per language, with scores scaled by that language's maxima."""
    aggregates = aggregate_measures(
        get_cohort_measures(read_movies(spark, input_dir), cohort),
        "language",
        "director_name",
    )
    return rank_top_n(
        score_within_groups(aggregates, "language"), length=length, groups=["language"]
    )


def top_directors_by_threshold(
    spark: SparkSession,
    input_dir: str,
    colors: Sequence[str] = COLORS,
    thresholds: Sequence[int] = CRITIC_THRESHOLDS,
    length: int = LEADERBOARD_LENGTH,
) -> DataFrame:
    """Return the top directors for each combination of cohort color and critic review threshold.

    Each row is aggregated once, grouped by the number of thresholds it exceeds. Only the aggregates
    are then exploded into one row per exceeded threshold.
    """
    thresholds = sorted(set(thresholds))
    conditions = [
        Cohort(critic_threshold=threshold).is_much_reviewed()
        for threshold in thresholds
    ]
    exceeded_count = sum_columns(*[condition.cast("int") for condition in conditions])
    movies = read_movies(spark, input_dir).filter(
        F.col("color").isin(*colors) & conditions[0]
    )
    measures = with_measures(movies.fillna(0, ["num_critic_for_reviews"]))
    partial_aggregates = aggregate_measures(
        measures, "color", "director_name", exceeded_count.alias("passed")
    )
    exploded = partial_aggregates.withColumn(
        "threshold", F.explode(F.slice(F.lit(thresholds), 1, F.col("passed")))
    )
    group_keys = ["color", "threshold"]
    aggregates = merge_aggregates(exploded, *group_keys, "director_name")
    return rank_top_n(
        score_within_groups(aggregates, *group_keys, few_groups=True),
        length=length,
        groups=group_keys,
    )


def top_directors_without_component(
    spark: SparkSession,
    input_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    length: int = LEADERBOARD_LENGTH,
) -> DataFrame:
    """Return five leave-one-out leaderboards to show which score components drive a director's rank."""
    partial_scores = [
        sum_columns(
            *[
                F.col(column)
                for measure, column in SCORE_COLUMNS.items()
                if measure != excluded
            ]
        ).alias(name)
        for excluded, name in COMPONENTS.items()
    ]
    scored = score_directors(read_movies(spark, input_dir), cohort)
    unpivoted = scored.unpivot(
        ["director_name", "total_score"], partial_scores, "left_out", "partial_score"
    )
    return rank_top_n(
        unpivoted,
        length=length,
        groups=["left_out"],
        score="partial_score",
        keep=["total_score"],
    )


def top_established_directors(
    spark: SparkSession,
    input_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    length: int = LEADERBOARD_LENGTH,
    min_movies: int = ESTABLISHED_MOVIES,
) -> DataFrame:
    """Return the top directors with at least ``min_movies`` distinct movies, so a single hit can't top the list."""
    measures = get_cohort_measures(read_movies(spark, input_dir), cohort)
    scored = _score_with_movie_count(measures, "director_name")
    return rank_top_n(
        scored.filter(F.col("movie_count") >= min_movies),
        length=length,
        keep=["movie_count"],
    )


def top_plot_keywords(
    spark: SparkSession,
    input_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    length: int = LEADERBOARD_LENGTH,
    min_movies: int = ESTABLISHED_MOVIES,
) -> DataFrame:
    """Return the top-scoring plot keywords that appear in at least ``min_movies`` distinct movies."""
    measures = get_cohort_measures(read_movies(spark, input_dir), cohort)
    exploded = measures.withColumn(
        "keyword", F.explode_outer(split_distinct_values("plot_keywords"))
    )
    scored = _score_with_movie_count(exploded, "keyword")
    eligible_keywords = scored.filter(
        F.col("keyword").isNotNull() & (F.col("movie_count") >= min_movies)
    )
    return rank_top_n(eligible_keywords, "keyword", length, keep=["movie_count"])


def top_actors(
    spark: SparkSession,
    input_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    length: int = LEADERBOARD_LENGTH,
) -> DataFrame:
    """Return the top actors, scored over all cohort movies in which they are credited."""
    measures = get_cohort_measures(read_movies(spark, input_dir), cohort)
    scored = score_members(measures, distinct_names(*ACTOR_COLUMNS), "actor_name")
    return rank_top_n(scored, "actor_name", length)


def top_movies_per_year(
    spark: SparkSession,
    input_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    length: int = LEADERBOARD_LENGTH,
) -> DataFrame:
    """Return the top movies per release year by highest-scoring row, scaled by the maxima across all years."""
    measures = get_cohort_measures(read_movies(spark, input_dir), cohort)
    movie_scores = (
        score_movies(measures, maxima(aggregate_measures(measures)))
        .filter("title_year IS NOT NULL AND movie_link IS NOT NULL")
        .groupBy("title_year", "movie_link")
        .agg(F.max("total_score").alias("total_score"))
    )
    return rank_top_n(movie_scores, "movie_link", length, groups=["title_year"])


def _score_with_movie_count(measures: DataFrame, key: str) -> DataFrame:
    """Score each ``key`` and count its distinct movies in two stages, to avoid collecting them in one partition."""
    movie_aggregates = aggregate_measures(measures, key, "movie_link")
    return score(
        merge_aggregates(
            movie_aggregates, key, extra=[F.count("movie_link").alias("movie_count")]
        )
    )
