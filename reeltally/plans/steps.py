"""Intermediate steps of the three reports, each exposed as a standalone query.

Use these to trace an unexpected report value to the step that produced it. They call the same functions
as the reports, on the same full input, and are listed in the order in which the reports apply them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions import measures, numbers
from reeltally.functions.report_lines import (
    key_value_line,
    format_leaderboard_line,
    pair_line,
    format_row_line,
)
from reeltally.functions.text import empty_to_null, name_key, truncate_text
from reeltally.operators.cohort import COHORT_COLUMNS, DEFAULT_COHORT, Cohort
from reeltally.operators.joins import with_statistics
from reeltally.operators.mean_states import (
    finalize_mean_states,
    merge_mean_states,
    init_mean_states,
)
from reeltally.operators.ranking import LEADERBOARD_LENGTH, rank_top_n
from reeltally.operators.records import (
    field,
    has_all_fields,
    lenient_faces,
    lenient_field,
    validate_lines,
    split_lines,
    split_records,
    strict_field,
    drop_headers,
)
from reeltally.operators.rejects import fail_on_invalid_line
from reeltally.operators.reuse import cached, computed_once, union_all
from reeltally.operators.scoring import (
    COMPONENTS,
    DIRECTOR_COLUMNS,
    MEASURES,
    PROFIT,
    RATING,
    SCORE_COLUMNS,
    maxima,
    measure_means,
    get_cohort_measures,
    score,
    aggregate_measures,
)
from reeltally.plans.cohorts import create_funnel_views
from reeltally.plans.reports import (
    PREVIEW_ROWS,
    PREVIEW_WIDTH,
    mean_score_by_language,
    total_faces_by_color,
)
from reeltally.schema import MOVIE_COLUMNS
from reeltally.sources.inputs import (
    HEADERLESS_LINES,
    read_first_lines,
    read_lines,
    read_movies,
)
from reeltally.sources.scratch import checkpoint

# Line parsing


def first_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first line of each file, which should be its header."""
    return read_first_lines(spark, input_dir)


def line_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each non-header line into the scoring input fields, which are null for malformed lines."""
    lines = split_lines(drop_headers(read_lines(spark, input_dir, numbered=True)))
    field_cols = [
        F.when(has_all_fields(), field(name)).alias(name) for name in DIRECTOR_COLUMNS
    ]
    return lines.select("line_id", (~has_all_fields()).alias("is_broken"), *field_cols)


def fields_by_position(
    spark: SparkSession, input_dir: str, key: int = 0, value: int = 15
) -> DataFrame:
    """Extract a key and a value from each headerless record by zero-based position."""
    field_cols = [
        empty_to_null(field(MOVIE_COLUMNS[position])) for position in (key, value)
    ]
    return (
        _read_headerless_records(spark, input_dir)
        .select("line_id", *field_cols)
        .toDF("line_id", "key", "value")
    )


def lenient_face_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each raw face count and its table-mode parsed value: null unless it is a 32-bit integer."""
    faces = _read_headerless_records(spark, input_dir).select(
        "line_id", field("facenumber_in_poster"), lenient_faces()
    )
    return faces.toDF("line_id", "written", "faces")


def strict_critic_counts(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Return each raw critic count and its text-mode parsed value: 0 if blank, null if malformed.

    With ``strict``, a malformed count fails the job instead.
    """
    name = "num_critic_for_reviews"
    critics = _read_records(spark, input_dir).withColumns(
        {"written": field(name), "critics": strict_field(name)}
    )
    if strict:
        critics = fail_on_invalid_line(
            critics.withColumn(
                "problem", F.when(F.isnull("critics"), f"invalid {name}")
            )
        )
    return critics.select("line_id", "written", "critics")


def required_scores(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Return each line's score (no default) or its validation error. With ``strict``, an error fails the job."""
    lines = read_lines(spark, input_dir, numbered=True)
    validated = validate_lines(lines, {RATING: lenient_field(RATING)})
    if strict:
        validated = fail_on_invalid_line(validated)
    return validated.select(
        "line_id", F.when(F.isnull("problem"), F.col(RATING)).alias(RATING), "problem"
    )


def field_as_double(
    spark: SparkSession, input_dir: str, column: str = "movie_facebook_likes"
) -> DataFrame:
    """Parse the given numeric field of each record as a double: 0 if blank, null if malformed."""
    return _read_records(spark, input_dir).select(
        "line_id", strict_field(column).cast("double").alias("value")
    )


# Filtering and cleaning


def report_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the thirteen columns used by the reports."""
    return read_movies(spark, input_dir).select(
        *DIRECTOR_COLUMNS, "language", "facenumber_in_poster"
    )


def color_movies(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return rows whose color exactly matches the cohort's."""
    return (
        read_movies(spark, input_dir)
        .filter(cohort.has_color())
        .select("movie_link", *COHORT_COLUMNS)
    )


def much_reviewed_movies(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return rows with strictly more critic reviews than the cohort's threshold."""
    movies = read_movies(spark, input_dir)
    return movies.filter(cohort.is_much_reviewed()).select(
        "movie_link", *COHORT_COLUMNS
    )


def cohort_movies(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return rows that pass both cohort filters."""
    return cohort.of(read_movies(spark, input_dir)).select(
        "movie_link", *COHORT_COLUMNS
    )


def zero_filled_movies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's rating and gross, with nulls replaced by 0."""
    filled_cols = [
        measures.zero_if_null(name).alias(name) for name in (RATING, "gross")
    ]
    return read_movies(spark, input_dir).select("movie_link", *filled_cols)


def director_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each director name variant with the normalized key that text mode groups it by."""
    variants = (
        read_movies(spark, input_dir)
        .groupBy("director_name")
        .agg(F.count("*").alias("row_count"))
    )
    return variants.withColumn("director_key", name_key("director_name"))


def review_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each row's review weight and its rating multiplied by that weight."""
    weight = measures.review_weight()
    weights = read_movies(spark, input_dir).select(
        "movie_link", weight, measures.zero_if_null(RATING) * weight
    )
    return weights.toDF("movie_link", "review_weight", "weighted_score")


def profit_ratios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each row's profit-to-budget ratio."""
    ratio = measures.profit_ratio().alias(PROFIT)
    return read_movies(spark, input_dir).select("movie_link", "gross", "budget", ratio)


# Aggregation


def face_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum poster face counts by color."""
    return total_faces_by_color(read_movies(spark, input_dir))


def language_means(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute the cohort's row count and mean rating per language."""
    return mean_score_by_language(read_movies(spark, input_dir), cohort)


def language_means_in_sql(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute the mean rating per language in Spark SQL, using chained temp views as an analyst would."""
    create_funnel_views(read_movies(spark, input_dir), cohort)
    ratings = spark.sql(
        "SELECT language, coalesce(imdb_score, 0) AS rating FROM cohort_rows"
    )
    ratings.createOrReplaceTempView("cohort_ratings")
    return spark.sql(
        "SELECT language, count(*) AS row_count, avg(rating) AS avg_score FROM cohort_ratings GROUP BY ALL"
    )


def rating_states(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Convert each cohort row's rating to a (sum, count) mean state, keyed by language and year."""
    movies = cohort.of(read_movies(spark, input_dir))
    return init_mean_states(
        movies, measures.zero_if_null(RATING), "language", "title_year"
    )


def language_means_from_years(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute the mean rating per language by merging partial sums and counts per release year."""
    yearly_states = merge_mean_states(
        rating_states(spark, input_dir, cohort), "language", "title_year"
    )
    return finalize_mean_states(merge_mean_states(yearly_states, "language"))


def like_states(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Convert each cohort row's movie likes to a (sum, count) mean state, keyed by normalized director name."""
    movies = cohort.of(read_movies(spark, input_dir))
    key = name_key("director_name").alias("director_name")
    return init_mean_states(movies, measures.zero_if_null("movie_facebook_likes"), key)


def merged_like_states(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Merge the partial sums and counts of movie likes per director."""
    return merge_mean_states(
        like_states(spark, input_dir, cohort), "director_name"
    ).drop("parts")


def like_means(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute each director's mean movie likes from the merged sum and count."""
    return finalize_mean_states(merged_like_states(spark, input_dir, cohort)).select(
        "director_name", "mean"
    )


def director_tallies(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Aggregate all sums and maxima needed for each director's score in a single pass."""
    return aggregate_measures(
        get_cohort_measures(read_movies(spark, input_dir), cohort), "director_name"
    )


def director_ratings(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute each director's review-weighted mean rating."""
    rating = measure_means()[RATING].alias("weighted_rating")
    return director_tallies(spark, input_dir, cohort).select("director_name", rating)


def director_profits(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute each director's mean profit ratio (a mean of ratios, not a ratio of sums)."""
    profit = measure_means()[PROFIT].alias("avg_profit_ratio")
    return director_tallies(spark, input_dir, cohort).select("director_name", profit)


def cohort_sizes(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Aggregate cohort row count and review weight by language, country and content rating from one cached read."""
    dimensions = ("language", "country", "content_rating")
    cohort_measures = get_cohort_measures(read_movies(spark, input_dir), cohort)
    aggs = [
        F.count("*").alias("row_count"),
        F.sum("review_weight").alias("total_weight"),
    ]
    with cached(cohort_measures.select(*dimensions, "review_weight")) as df:
        groups = (
            df.groupBy(F.lit(name).alias("dimension"), F.col(name).alias("value"))
            for name in dimensions
        )
        return checkpoint(union_all(group.agg(*aggs) for group in groups))


# Scaling


def overall_maxima(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return one row with the maximum of each measure across the cohort's individual movies."""
    return maxima(
        aggregate_measures(get_cohort_measures(read_movies(spark, input_dir), cohort))
    )


def means_beside_maxima(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return each director's five means with the five maxima used to scale them."""
    aggregates = computed_once(director_tallies(spark, input_dir, cohort))
    joined = with_statistics(aggregates, "maxima", maxima(aggregates)).withColumns(
        measure_means()
    )
    return joined.selectExpr(
        "director_name",
        *MEASURES,
        *[f"maxima.{name} AS max_{name}" for name in MEASURES],
    )


def ratings_on_fixed_scale(
    spark: SparkSession,
    input_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    maximum: float = 10.0,
) -> DataFrame:
    """Scale each director's rating to a percentage of ``maximum``."""
    scaled = measures.scale_to_100(measure_means()[RATING], F.lit(maximum)).alias(
        "rating_score"
    )
    return director_tallies(spark, input_dir, cohort).select("director_name", scaled)


def director_components(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Scale each director's five means to percentages of the cohort's maxima."""
    return score(director_tallies(spark, input_dir, cohort)).select(
        "director_name", *SCORE_COLUMNS.values()
    )


def stacked_components(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Unpivot the five score components into rows, without deduplicating equal scores."""
    components = checkpoint(director_components(spark, input_dir, cohort))
    return union_all(
        components.selectExpr(
            "director_name",
            f"'{name}' AS component",
            f"{SCORE_COLUMNS[measure]} AS score",
        )
        for measure, name in COMPONENTS.items()
    )


def summed_components(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute each director's total score by summing their five component rows."""
    components = stacked_components(spark, input_dir, cohort)
    return components.groupBy("director_name").agg(F.sum("score").alias("total_score"))


def director_totals(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute the equally weighted sum of each director's five score components."""
    return score(director_tallies(spark, input_dir, cohort)).select(
        "director_name", "total_score"
    )


# Ranking and formatting


def sorted_totals(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return all directors sorted by total score in descending order."""
    totals = director_totals(spark, input_dir, cohort).select(
        "total_score", "director_name"
    )
    return totals.orderBy(F.desc("total_score"), F.asc_nulls_last("director_name"))


def leading_totals(
    spark: SparkSession,
    input_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    length: int = LEADERBOARD_LENGTH,
) -> DataFrame:
    """Return the top ``length`` total scores with their ranks, avoiding a full sort."""
    return rank_top_n(director_totals(spark, input_dir, cohort), length=length)


def rounded_totals(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return each total score along with its leaderboard value, rounded to two decimal places."""
    rounded = numbers.round_score(F.col("total_score"))
    return director_totals(spark, input_dir, cohort).withColumn(
        "rounded_score", rounded
    )


def leaderboard_lines(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """The leaders as 'DIRECTOR NAME: n, TOTAL SCORE: s'."""
    line = format_leaderboard_line("director_name", F.col("total_score")).alias("line")
    return leading_totals(spark, input_dir, cohort).select("place", line)


def face_row_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format the face totals as '[color,n]'."""
    return face_totals(spark, input_dir).select(
        format_row_line("color", "num_faces").alias("line")
    )


def face_pair_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format the face totals as '(color,n)' and as 'Key is: color value is: n'."""
    lines = [
        formatter("color", "num_faces") for formatter in (pair_line, key_value_line)
    ]
    return (
        face_totals(spark, input_dir).select(*lines).toDF("pair_line", "key_value_line")
    )


def leaderboard_preview(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return the leaderboard's console preview: 20 rows, with names truncated to 20 characters."""
    top_directors = leading_totals(spark, input_dir, cohort, PREVIEW_ROWS)
    return top_directors.withColumn(
        "director_name", truncate_text(F.col("director_name"), PREVIEW_WIDTH)
    )


def _read_records(spark: SparkSession, input_dir: str) -> DataFrame:
    return split_records(read_lines(spark, input_dir, numbered=True))


def _read_headerless_records(spark: SparkSession, input_dir: str) -> DataFrame:
    return split_records(read_lines(spark, input_dir, HEADERLESS_LINES, numbered=True))
