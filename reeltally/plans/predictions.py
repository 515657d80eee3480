"""Models that predict rating, profitability and gross revenue. Each is evaluated on rows held out from training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.measures import zero_if_null
from reeltally.functions.text import name_key
from reeltally.operators.joins import join_lookup
from reeltally.operators.models import Features
from reeltally.sources.inputs import read_movies

FIRST_PREDICTED_YEAR = 2018
LOWEST_SCORE, HIGHEST_SCORE = 1.0, 10.0
HELD_OUT_YEAR_STEP = 5
LARGEST_GROSS = 2.0**63

# Prior weight, in rows, that shrinks a director's mean residual toward zero when they have few training rows.
DIRECTOR_PRIOR_ROWS = 10

KNOWN_AFTER_RELEASE = (
    "gross",
    "imdb_score",
    "movie_facebook_likes",
    "num_voted_users",
    "num_critic_for_reviews",
    "num_user_for_reviews",
)


def predict_score(
    spark: SparkSession, input_dir: str, first_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Train on older movies and predict ratings for those from ``first_year`` onward, including unrated ones.

    The prediction is a regression on numeric and categorical features, adjusted by the director's
    smoothed mean residual on the training set.
    """
    movies = read_movies(spark, input_dir).withColumn(
        "director", name_key("director_name")
    )
    # Exclude the year because every predicted year is outside the training range.
    features = Features.without(("imdb_score", "title_year"))
    labeled_df = movies.filter("imdb_score IS NOT NULL")
    train_df = features.rows(
        labeled_df.filter(F.col("title_year") < first_year), "director", "imdb_score"
    )
    base_prediction = features.estimate(
        train_df, F.col("imdb_score"), default=(LOWEST_SCORE + HIGHEST_SCORE) / 2
    )
    director_biases = (
        train_df.withColumn("estimate", base_prediction)
        .filter("director != ''")
        .groupBy("director")
        .agg(
            F.expr(
                f"sum(imdb_score - estimate) / (count(*) + {DIRECTOR_PRIOR_ROWS}) AS habit"
            )
        )
    )
    test_df = join_lookup(
        movies.filter(F.col("title_year") >= first_year),
        director_biases,
        ["director"],
        "left",
    )
    output_columns = ("movie_link", "title_year", "imdb_score")
    prediction = base_prediction + zero_if_null("habit")
    prediction = F.greatest(
        F.least(prediction, F.lit(HIGHEST_SCORE)), F.lit(LOWEST_SCORE)
    )
    return features.rows(test_df, *output_columns, "habit").select(
        *output_columns, prediction.alias("predicted_score")
    )


def predict_profitable(
    spark: SparkSession, input_dir: str, first_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Predict the probability that a recent movie's gross exceeds its budget, using only pre-release features."""
    labeled_df = read_movies(spark, input_dir).filter(
        "gross IS NOT NULL AND budget > 0"
    )
    labeled_df = labeled_df.withColumn("profitable", F.expr("gross > budget"))
    features = Features.without((*KNOWN_AFTER_RELEASE, "title_year"))
    output_columns = ("movie_link", "title_year", "profitable")
    train_df = features.rows(
        labeled_df.filter(F.col("title_year") < first_year), "profitable"
    )
    test_df = features.rows(
        labeled_df.filter(F.col("title_year") >= first_year), *output_columns
    )
    probability = features.probability(train_df, F.col("profitable"))
    return test_df.select(*output_columns, probability.alias("probability"))


def with_imputed_gross(
    movies: DataFrame, keep: Sequence[str], holdout_condition: str = "false"
) -> DataFrame:
    """Return the ``keep`` columns, which must include gross, plus estimated_gross and filled_gross.

    filled_gross uses the estimate only where gross is null. The model is trained on all rows that have a
    non-negative gross and don't match the SQL predicate ``holdout_condition``.
    """
    features = Features.without(("gross",))
    train_df = features.rows(
        movies.filter(f"gross >= 0 AND NOT ({holdout_condition})"), "gross"
    )
    log_gross = features.estimate(train_df, F.log1p("gross"), default=0)
    estimated_gross = F.greatest(
        F.least(F.expm1(log_gross), F.lit(LARGEST_GROSS)), F.lit(0.0)
    )
    predictions = features.rows(movies, *keep).select(
        *keep, estimated_gross.alias("estimated_gross")
    )
    return predictions.withColumn(
        "filled_gross", F.coalesce(F.col("gross").cast("double"), "estimated_gross")
    )


def estimate_missing_gross(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate every movie's gross and impute missing values, which scoring would treat as a total loss.

    Every fifth release year is held out from training so that the estimates can be validated against it.
    """
    holdout_condition = f"title_year % {HELD_OUT_YEAR_STEP} <=> 0"
    return with_imputed_gross(
        read_movies(spark, input_dir),
        ("movie_link", "title_year", "gross"),
        holdout_condition,
    )
