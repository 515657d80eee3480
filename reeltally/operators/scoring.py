"""Compute the five-component score for directors or any other grouping of movies.

1. ``with_measures`` adds the five measures and the review weight to each movie.
2. ``aggregate_measures`` computes each measure's sum and maximum per group. These aggregates are
   mergeable, so a finer grouping can be rolled up without rescanning the movies.
3. ``score`` scales each of a group's five means to a percentage of the single-movie maximum, and sums them.

The global maxima are derived from the aggregates, so the input is scanned, parsed and shuffled only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.measures import (
    sum_columns,
    profit_ratio,
    ratio_or_zero,
    review_weight,
    scale_to_100,
    zero_if_null,
)
from reeltally.operators.cohort import Cohort
from reeltally.operators.joins import join_lookup, null_safe_join, with_statistics
from reeltally.operators.reuse import computed_once
from reeltally.sources.scratch import checkpoint

# Maps each movie measure to its score component.
COMPONENTS = {
    "imdb_score": "rating",
    "profit_ratio": "profit",
    "director_facebook_likes": "director_likes",
    "cast_total_facebook_likes": "cast_likes",
    "movie_facebook_likes": "movie_likes",
}
MEASURES = tuple(COMPONENTS)
RATING, PROFIT, *LIKES = MEASURES
SCORE_COLUMNS = {
    measure: f"{component}_score" for measure, component in COMPONENTS.items()
}

# Numeric columns required to compute the score.
SCORING_INPUT_COLUMNS = (
    "num_critic_for_reviews",
    "num_voted_users",
    "num_user_for_reviews",
    "imdb_score",
    "gross",
    "budget",
    *LIKES,
)
DIRECTOR_COLUMNS = ("color", "director_name", *SCORING_INPUT_COLUMNS)


def with_measures(movies: DataFrame) -> DataFrame:
    """Add review_weight and profit_ratio, and fill null ratings and like counts with 0."""
    filled = {measure: zero_if_null(measure) for measure in (RATING, *LIKES)}
    return movies.withColumns(
        {"review_weight": review_weight(), PROFIT: profit_ratio(), **filled}
    )


def get_cohort_measures(movies: DataFrame, cohort: Cohort) -> DataFrame:
    return with_measures(cohort.of(movies))


def aggregate_measures(
    measures_df: DataFrame, *keys: Column | str, copies: str = "1"
) -> DataFrame:
    """Compute row_count, total_weight, and each measure's MEASURE_sum and MEASURE_max per group.

    ``copies`` is a SQL expression for the number of rows each input row represents (at least one).
    The sums use doubles because integers read from a text file can overflow a 64-bit sum.
    """
    weight = f"double(review_weight) * {copies}"
    return measures_df.groupBy(*keys).agg(
        F.expr(f"sum({copies}) AS row_count"),
        F.expr(f"sum({weight}) AS total_weight"),
        F.expr(f"sum({RATING} * {weight}) AS {RATING}_sum"),
        *[
            F.expr(f"sum(double({measure}) * {copies}) AS {measure}_sum")
            for measure in (PROFIT, *LIKES)
        ],
        *[F.expr(f"max({measure}) AS {measure}_max") for measure in MEASURES],
    )


def merge_aggregates(
    aggregates: DataFrame, *keys: Column | str, extra: Sequence[Column] = ()
) -> DataFrame:
    """Roll aggregates up into coarser groups, also computing any ``extra`` aggregate expressions."""
    additive_cols = (
        "row_count",
        "total_weight",
        *(f"{measure}_sum" for measure in MEASURES),
    )
    return aggregates.groupBy(*keys).agg(
        *[F.expr(f"sum({column}) AS {column}") for column in additive_cols],
        *[F.expr(f"max({measure}_max) AS {measure}_max") for measure in MEASURES],
        *extra,
    )


def measure_means() -> dict[str, Column]:
    """Return each measure's mean as an expression over the aggregates. Only the rating uses review weights."""
    return {
        measure: ratio_or_zero(
            f"{measure}_sum", "total_weight" if measure == RATING else "row_count"
        )
        for measure in MEASURES
    }


def rounded_measure_means() -> dict[str, Column]:
    """Round the means to nine decimals so that equal means compare equal despite floating-point error.

    Many profit ratios fall exactly on a rounding midpoint. A factor slightly above 1e9 rounds
    those away from zero, regardless of the direction of the floating-point error.
    """
    return {
        measure: F.rint(mean * (1e9 + 1e-5)) / 1e9
        for measure, mean in measure_means().items()
    }


def maxima(aggregates: DataFrame, *groups: str) -> DataFrame:
    """Return the single-movie maximum of each measure, in a column named after the measure."""
    return aggregates.groupBy(*groups).agg(
        *[F.expr(f"max({measure}_max) AS {measure}") for measure in MEASURES]
    )


def score(aggregates: DataFrame) -> DataFrame:
    """Add the five component scores and total_score, scaled by the global maxima."""
    aggregates = computed_once(aggregates)
    return with_scores(
        with_statistics(aggregates, "maxima", maxima(aggregates)), measure_means()
    )


def score_within_groups(
    aggregates: DataFrame, *groups: str, few_groups: bool = False
) -> DataFrame:
    """Like ``score``, but scale each group by its own maxima.

    Set ``few_groups`` when the job's parameters bound the group count, to broadcast the maxima without a size check.
    """
    if few_groups:
        aggregates = computed_once(aggregates)
        joined = null_safe_join(
            aggregates, F.broadcast(maxima(aggregates, *groups)), groups
        )
    else:
        aggregates = checkpoint(aggregates)
        joined = join_lookup(aggregates, maxima(aggregates, *groups), groups)
    return with_scores(
        joined.withColumn("maxima", F.struct(*MEASURES)).drop(*MEASURES),
        measure_means(),
    )


def score_movies(measures_df: DataFrame, maxima_df: DataFrame) -> DataFrame:
    """Score individual movies against the single row of ``maxima_df``."""
    values = {measure: F.col(measure) for measure in MEASURES}
    return with_scores(with_statistics(measures_df, "maxima", maxima_df), values)


def score_directors(movies: DataFrame, cohort: Cohort) -> DataFrame:
    """Aggregate and score the cohort by director_name. Names match exactly, and nulls form their own group."""
    return score(
        aggregate_measures(get_cohort_measures(movies, cohort), "director_name")
    )


def score_members(
    measures_df: DataFrame, members: Column, member_col: str
) -> DataFrame:
    """Explode the ``members`` array and score each element over the rows that contain it.

    A row without members still counts toward the maxima.
    """
    aggregates = aggregate_measures(
        measures_df.withColumn(member_col, F.explode_outer(members)), member_col
    )
    return score(aggregates).filter(F.col(member_col).isNotNull())


def with_scores(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Scale each measure's value by the ``maxima`` struct column, and sum the five components into total_score."""
    scores = {
        SCORE_COLUMNS[name]: scale_to_100(values[name], F.col(f"maxima.{name}"))
        for name in MEASURES
    }
    return df.withColumns(scores).withColumn(
        "total_score", sum_columns(*map(F.col, scores))
    )


def unpivot_measures(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the five measure columns into rows of ``(*id_cols, measure, value)``."""
    return df.unpivot(list(id_cols), list(MEASURES), "measure", "value")


def unpivot_components(scored: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the five component columns into rows of ``(*id_cols, component, score)``."""
    components = [
        F.col(SCORE_COLUMNS[measure]).alias(name)
        for measure, name in COMPONENTS.items()
    ]
    return scored.unpivot(list(id_cols), components, "component", "score")
