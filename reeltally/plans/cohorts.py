"""Cohort jobs: row-level export, filter funnel counts and summary statistics for the five measures."""

from itertools import accumulate, combinations
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.measures import sum_columns
from reeltally.operators.cohort import DEFAULT_COHORT, Cohort
from reeltally.operators.joins import with_statistics
from reeltally.operators.scoring import (
    LIKES,
    MEASURES,
    maxima,
    get_cohort_measures,
    aggregate_measures,
)
from reeltally.sources.inputs import read_movies
from reeltally.sources.outputs import Output


def cohort_movie_measures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Publish cohort rows with review weight and profit ratio, in a schema ``aggregate_measures`` accepts."""
    measures_df = get_cohort_measures(read_movies(spark, input_dir), cohort).selectExpr(
        "movie_link",
        "director_name",
        "language",
        "imdb_score",
        "review_weight",
        "imdb_score * review_weight AS weighted_score",
        "profit_ratio",
        *LIKES,
    )
    return Output(spark, output_dir).publish_table("cohort_movie_measures", measures_df)


def build_funnel_filters(cohort: Cohort) -> dict[str, Column]:
    """Return the cumulative filter for each funnel stage. Each stage is a subset of the previous one."""
    predicates = {
        "all_rows": F.lit(True),
        "color_rows": cohort.has_color(),
        "cohort_rows": cohort.is_much_reviewed(),
        "scored_rows": F.expr("imdb_score IS NOT NULL"),
        "complete_rows": F.expr("gross IS NOT NULL AND budget > 0"),
    }
    return dict(zip(predicates, accumulate(predicates.values(), and_)))


def create_funnel_views(movies: DataFrame, cohort: Cohort) -> None:
    """Register each funnel stage as a temporary view named after the stage."""
    for name, predicate in build_funnel_filters(cohort).items():
        movies.filter(predicate).createOrReplaceTempView(name)


def cohort_funnel_views(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Register a temporary view for each funnel stage and count its rows, movies and directors.

    Stages are nested, so the deepest stage a movie or director reaches determines every stage it
    belongs to. This allows all ten exact distinct counts to be computed in a single pass.
    """
    movies = read_movies(spark, input_dir)
    create_funnel_views(movies, cohort)
    stages = build_funnel_filters(cohort)
    depth = sum_columns(
        *[F.when(predicate, 1).otherwise(0) for predicate in stages.values()]
    )
    grouping_cols = ["row_depth", "movie_link", "director_name"]
    max_depths = (
        movies.withColumns({"row_depth": depth, "depth": depth})
        .groupingSets([[column] for column in grouping_cols], *grouping_cols)
        .agg(F.max("depth").alias("depth"), F.count("*").alias("count"))
    )
    stage_counts = [
        F.struct(
            F.lit(name).alias("stage"),
            F.expr(
                f"zeroifnull(sum(count) FILTER (WHERE row_depth > {level})) AS row_count"
            ),
            F.expr(f"count(movie_link) FILTER (WHERE depth > {level}) AS movie_count"),
            F.expr(
                f"count(director_name) FILTER (WHERE depth > {level}) AS director_count"
            ),
        )
        for level, name in enumerate(stages)
    ]
    return max_depths.agg(F.array(*stage_counts).alias("stages")).select(
        F.inline("stages")
    )


def cohort_maxima(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return the five maxima used to scale scores, each with the movie that sets it and the next-highest value."""
    measures_df = get_cohort_measures(read_movies(spark, input_dir), cohort)
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.expr(f"double(max({name})) AS max_value"),
            F.expr(f"count_if({name} = best.{name}) AS rows_at_max"),
            F.expr(
                f"min(movie_link) FILTER (WHERE {name} = best.{name}) AS movie_link"
            ),
            F.expr(
                f"double(max({name}) FILTER (WHERE {name} < best.{name})) AS next_value"
            ),
        )
        for name in MEASURES
    ]
    return (
        with_statistics(measures_df, "best", maxima(aggregate_measures(measures_df)))
        .agg(F.array(*summaries).alias("measures"))
        .select(F.inline("measures"))
        .filter("rows_at_max > 0")
    )


def measure_correlations(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute pairwise Pearson correlations of the five measures; null if either measure is constant."""
    pairs = [
        F.struct(
            F.lit(a).alias("measure_a"),
            F.lit(b).alias("measure_b"),
            F.expr("count(*) AS row_count"),
            # Merging partitions leaves floating-point error in a constant's stddev; corr() would also fail on constants.
            F.when(
                F.expr(f"min({a}) < max({a}) AND min({b}) < max({b})"),
                F.expr(
                    f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
                ),
            ).alias("correlation"),
        )
        for a, b in combinations(sorted(MEASURES), 2)
    ]
    return (
        get_cohort_measures(read_movies(spark, input_dir), cohort)
        .agg(F.array(*pairs).alias("pairs"))
        .select(F.inline("pairs"))
        .withColumn(
            "correlation", F.expr("correlation / greatest(abs(correlation), 1)")
        )
    )
