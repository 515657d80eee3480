"""Rating, poster face count and profit aggregations by language, country, year and director-actor pair."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.functions.measures import (
    profit_ratio,
    ratio_or_zero,
    review_weight,
    weighted_mean,
    zero_if_null,
)
from reeltally.functions.text import distinct_names, name_key
from reeltally.operators.cohort import DEFAULT_COHORT, Cohort
from reeltally.operators.joins import KeySalter, join_lookup, get_shuffle_partitions
from reeltally.operators.quantiles import cumulative_counts, quartile
from reeltally.operators.scoring import (
    RATING,
    measure_means,
    get_cohort_measures,
    aggregate_measures,
)
from reeltally.schema import ACTOR_COLUMNS
from reeltally.sources.inputs import read_movies
from reeltally.sources.scratch import checkpoint

# Grain labels for the cube over color and language, indexed by grouping_id.
GRAINS = ("color_language", "color", "language", "all")


def language_score_bias(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute the mean rating per language three ways: nulls as 0, nulls excluded, and review-weighted."""
    rating = F.col("imdb_score")
    return (
        cohort.of(read_movies(spark, input_dir))
        .groupBy("language")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(rating.isNull()).alias("missing_scores"),
            F.avg(zero_if_null(rating)).alias("avg_zero_filled"),
            F.avg(rating).alias("avg_known"),
            weighted_mean(rating, review_weight()).alias("avg_weighted"),
        )
    )


def score_spread_by_language(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute the exact quartiles, min, max and standard deviation of non-null ratings per language."""
    rated = cohort.of(read_movies(spark, input_dir)).filter("imdb_score IS NOT NULL")
    variance = weighted_mean(
        F.expr("pow(imdb_score - group_mean, 2)"), F.col("value_count")
    )
    return (
        cumulative_counts(rated, ["language"], "imdb_score")
        .groupBy("language")
        .agg(
            F.sum("value_count").alias("score_count"),
            F.min("imdb_score").alias("min_score"),
            quartile("imdb_score", 1).alias("lower_quartile"),
            quartile("imdb_score", 2).alias("median_score"),
            quartile("imdb_score", 3).alias("upper_quartile"),
            F.max("imdb_score").alias("max_score"),
            F.when(F.count("*") > 1, F.sqrt(variance))
            .otherwise(0.0)
            .alias("std_score"),
        )
    )


def faces_by_color_and_language(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate poster face counts by color, language, both and overall; ``grain`` identifies the level."""
    return (
        read_movies(spark, input_dir)
        .groupBy("color", "language")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("facenumber_in_poster").alias("num_faces"),
            F.count("facenumber_in_poster").alias("posters"),
        )
        .cube("color", "language")
        .agg(
            F.get(F.lit(list(GRAINS)), F.grouping_id().cast("int")).alias("grain"),
            F.sum("row_count").alias("row_count"),
            F.sum("num_faces").alias("num_faces"),
            F.try_divide(F.sum("num_faces"), F.sum("posters")).alias("avg_faces"),
        )
        .select("grain", "color", "language", "row_count", "num_faces", "avg_faces")
    )


def profit_by_country_and_decade(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute the mean profit ratio and the pooled return on total budget per country and decade."""
    has_financials = F.expr("gross IS NOT NULL AND budget > 0")
    total_gross, total_budget = (
        F.sum(F.when(has_financials, F.col(column).cast("double")))
        for column in ("gross", "budget")
    )
    return (
        cohort.of(read_movies(spark, input_dir))
        .groupBy("country", F.expr("title_year - pmod(title_year, 10) AS decade_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(profit_ratio()).alias("avg_profit_ratio"),
            F.count_if(has_financials).alias("priced_rows"),
            F.count_if(has_financials & F.expr("gross > budget")).alias(
                "profitable_rows"
            ),
            ((total_gross - total_budget) / total_budget).alias("pooled_ratio"),
        )
    )


def director_career_trend(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute each director's review-weighted rating per year, career to date, and for the previous active year.

    The window runs over yearly aggregates, so each director's partition has at most one row per year.
    """
    dated = get_cohort_measures(read_movies(spark, input_dir), cohort).filter(
        "title_year IS NOT NULL"
    )
    career_window = Window.partitionBy("director_name").orderBy("title_year")
    year_rating = measure_means()[RATING]
    career_rating = ratio_or_zero(
        F.sum(f"{RATING}_sum").over(career_window),
        F.sum("total_weight").over(career_window),
    )
    return aggregate_measures(dated, "director_name", "title_year").select(
        "director_name",
        "title_year",
        "row_count",
        year_rating.alias("year_rating"),
        career_rating.alias("career_rating"),
        F.lag(year_rating).over(career_window).alias("previous_rating"),
    )


def director_actor_pairs(
    spark: SparkSession, input_dir: str, min_movies: int = 2
) -> DataFrame:
    """Return director-actor pairs sharing at least ``min_movies`` movies, with pair and director mean ratings."""
    rated = (
        read_movies(spark, input_dir)
        .filter("imdb_score IS NOT NULL AND movie_link IS NOT NULL")
        .withColumn("director_name", name_key("director_name"))
        .filter("director_name != ''")
    )
    is_hot_key = KeySalter.of(rated, ["director_name"]).is_hot
    skewed_pairs = _aggregate_skewed_pairs(rated.filter(is_hot_key), min_movies)
    return skewed_pairs.unionByName(
        _aggregate_colocated_pairs(rated.filter(~is_hot_key), min_movies)
    )


def _aggregate_skewed_pairs(rated: DataFrame, min_movies: int) -> DataFrame:
    """Aggregate pairs for directors with too many rows for one task. The sentinel actor '' holds the director's mean."""
    aggregates = checkpoint(
        rated.withColumn(
            "actor_name", F.explode(F.array_append(distinct_names(*ACTOR_COLUMNS), ""))
        )
        .groupBy("director_name", "actor_name")
        .agg(
            F.expr(
                "count(DISTINCT if(actor_name = '', NULL, movie_link)) AS movie_count"
            ),
            F.avg("imdb_score").alias("pair_score"),
        )
    )
    pairs = aggregates.filter("actor_name != ''").filter(
        F.col("movie_count") >= min_movies
    )
    directors = aggregates.filter("actor_name = ''").selectExpr(
        "director_name", "pair_score AS director_score"
    )
    return join_lookup(pairs, directors, ["director_name"])


def _aggregate_colocated_pairs(rated: DataFrame, min_movies: int) -> DataFrame:
    """Aggregate pairs in a single shuffle by repartitioning on director before exploding the actors."""
    num_partitions = len(ACTOR_COLUMNS) * get_shuffle_partitions(rated.sparkSession)
    roles = rated.repartition(num_partitions, "director_name")
    roles = roles.withColumn(
        "director_score", F.avg("imdb_score").over(Window.partitionBy("director_name"))
    )
    roles = roles.withColumn("actor_name", F.explode(distinct_names(*ACTOR_COLUMNS)))
    pair_window = Window.partitionBy("director_name", "actor_name").orderBy(
        "movie_link"
    )
    # The last row of each pair holds its final aggregates.
    running_stats = roles.select(
        "director_name",
        "actor_name",
        F.dense_rank().over(pair_window).cast("long").alias("movie_count"),
        F.avg("imdb_score")
        .over(pair_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("pair_score"),
        "director_score",
        F.lead("movie_link").over(pair_window).isNull().alias("is_last"),
    )
    return running_stats.filter(
        F.col("is_last") & (F.col("movie_count") >= min_movies)
    ).drop("is_last")
