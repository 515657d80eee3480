"""Scorecard jobs: the total score, its five components and their underlying measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.measures import sum_columns, weighted_mean
from reeltally.functions.text import split_distinct_values, name_key
from reeltally.operators.cohort import DEFAULT_COHORT, Cohort
from reeltally.operators.joins import join_lookup, with_statistics
from reeltally.operators.scoring import (
    COMPONENTS,
    LIKES,
    MEASURES,
    SCORE_COLUMNS,
    rounded_measure_means,
    unpivot_components,
    maxima,
    measure_means,
    unpivot_measures,
    get_cohort_measures,
    merge_aggregates,
    score,
    score_directors,
    score_members,
    score_movies,
    aggregate_measures,
    with_scores,
)
from reeltally.operators.sliced_window import SlicedWindow
from reeltally.sources.inputs import read_feed, read_movies
from reeltally.sources.outputs import Output
from reeltally.sources.scratch import stage


def director_measures(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return each director's unscaled review-weighted rating, mean profit ratio and mean like counts."""
    return (
        get_cohort_measures(read_movies(spark, input_dir), cohort)
        .groupBy("director_name")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("review_weight").alias("total_weight"),
            weighted_mean(F.col("imdb_score"), F.col("review_weight")).alias(
                "weighted_rating"
            ),
            F.avg("profit_ratio").alias("avg_profit_ratio"),
            *[F.avg(likes).alias(f"avg_{COMPONENTS[likes]}") for likes in LIKES],
        )
    )


def director_scorecard(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Publish the five scaled components and the total score for each director."""
    scored_df = score_directors(read_movies(spark, input_dir), cohort)
    scorecard = scored_df.select(
        "director_name", *SCORE_COLUMNS.values(), "total_score"
    )
    return Output(spark, output_dir).publish_table("director_scorecard", scorecard)


def director_component_rows(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return five rows per director, one for each component, grouping by trimmed name."""
    measures_df = get_cohort_measures(read_movies(spark, input_dir), cohort)
    scored_df = score(
        aggregate_measures(
            measures_df, name_key("director_name").alias("director_name")
        )
    )
    unpivoted_df = unpivot_components(scored_df, "director_name", "total_score")
    return unpivoted_df.select("director_name", "component", "score", "total_score")


def genre_scorecard(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return the five components and the total score per genre; a movie counts toward each of its genres."""
    measures_df = get_cohort_measures(read_movies(spark, input_dir), cohort)
    scored_df = score_members(measures_df, split_distinct_values("genres"), "genre")
    return scored_df.select(
        "genre", "row_count", *SCORE_COLUMNS.values(), "total_score"
    )


def movie_contributions(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute each movie's contribution to its director's total score.

    A contribution is the total score computed with only that movie in the numerators of the five means,
    so a director's contributions sum to their total.
    """
    measures_df = get_cohort_measures(read_movies(spark, input_dir), cohort)
    movie_aggregates = stage(
        aggregate_measures(measures_df, "director_name", "movie_link")
    )
    director_totals = score(
        merge_aggregates(movie_aggregates, "director_name")
    ).selectExpr(
        "director_name", "row_count", "total_weight", "total_score AS director_total"
    )
    numerators = movie_aggregates.withColumnRenamed("row_count", "movie_rows").drop(
        "total_weight"
    )
    joined_df = join_lookup(numerators, director_totals, ["director_name"])
    return with_scores(
        with_statistics(joined_df, "maxima", maxima(movie_aggregates)), measure_means()
    ).selectExpr(
        "director_name",
        "movie_link",
        "movie_rows AS row_count",
        "total_score AS contribution",
        "director_total AS total_score",
    )


def director_percentile_scores(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Score directors by exact percentile rank: the percentage of directors below them on each measure.

    Unlike scores scaled by the maximum, percentiles aren't compressed by a single outlier.
    """
    aggregates = aggregate_measures(
        get_cohort_measures(read_movies(spark, input_dir), cohort), "director_name"
    )
    window = SlicedWindow(["measure"], ["value"])
    unpivoted_df = unpivot_measures(
        aggregates.withColumns(rounded_measure_means()), "director_name"
    )
    unpivoted_df = window.slice(unpivoted_df, tie_breakers=["director_name"])
    director_count = unpivoted_df.count() // len(MEASURES)
    percentiles = {
        f"{component}_pct": F.expr(
            f"100D * max(below) FILTER (WHERE measure = '{measure}') / {director_count}"
        )
        for measure, component in COMPONENTS.items()
    }
    return (
        window.count_below(unpivoted_df, "below")
        .groupBy("director_name")
        .agg(*[percentile.alias(name) for name, percentile in percentiles.items()])
        .withColumn("total_pct", sum_columns(*map(F.col, percentiles)))
    )


def score_feed_on_fixed_scale(
    spark: SparkSession,
    input_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    scale: Sequence[float] | None = None,
) -> DataFrame:
    """Score feed records against the stored table's maxima, so that the scores of both are comparable.

    Alternatively, pass the five maxima in ``scale``: rating, profit ratio, and director, cast and movie
    likes. In that case the stored table is not read.
    """
    if scale is None:
        maxima_df = maxima(
            aggregate_measures(
                get_cohort_measures(read_movies(spark, input_dir), cohort)
            )
        )
    else:
        fixed_maxima = zip(MEASURES, scale, strict=True)
        maxima_df = spark.range(1).select(
            *[F.lit(value).cast("double").alias(name) for name, value in fixed_maxima]
        )
    exceeded_count = sum_columns(
        *[F.expr(f"if({measure} > maxima.{measure}, 1, 0)") for measure in MEASURES]
    )
    scored_df = score_movies(
        get_cohort_measures(read_feed(spark, input_dir), cohort), maxima_df
    )
    return scored_df.select(
        "record_id", "movie_link", "total_score", exceeded_count.alias("maxima_beaten")
    ).distinct()
