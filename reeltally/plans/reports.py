"""The three reports over CSV files: rating by language, poster faces by color, and top directors.

Each has two variants. The *table* variant is lenient: it skips malformed lines, treats malformed
numbers as null and does not normalise names. The *text* variant quarantines every invalid line or,
with ``strict``, fails on the first one.

Columns are mapped by position, and a CSV file whose header has a different order is rejected. With
``infer_schema`` or ``by_header``, each file's layout comes from its own header instead; the validation
rules for lines and numbers stay the same.

A published version contains the result in a table named after the job, the formatted lines under
``report`` and, for the text variant, the ``rejected_lines`` table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.measures import zero_if_null
from reeltally.functions.numbers import decimal_number, round_score
from reeltally.functions.report_lines import (
    key_value_line,
    format_leaderboard_line,
    pair_line,
    format_row_line,
)
from reeltally.operators.cohort import COHORT_COLUMNS, DEFAULT_COHORT, Cohort
from reeltally.operators.ranking import LEADERBOARD_LENGTH, rank_top_n
from reeltally.operators.records import (
    field,
    has_all_fields,
    lenient_faces,
    lenient_field,
    parse_movies,
    validate_lines,
    split_lines,
    strict_faces,
    strict_fields,
)
from reeltally.operators.rejects import fail_on_invalid_line, summarise_valid_lines
from reeltally.operators.scoring import (
    DIRECTOR_COLUMNS,
    score,
    score_directors,
    aggregate_measures,
    with_measures,
)
from reeltally.schema import HEADER
from reeltally.sources.inputs import HEADERLESS_LINES, read_movie_lines
from reeltally.sources.outputs import Output
from reeltally.sources.scratch import checkpoint

PREVIEW_ROWS = 20
PREVIEW_WIDTH = 20


def mean_score_by_language(movies: DataFrame, cohort: Cohort) -> DataFrame:
    """Return ``(language, row_count, avg_score)`` for the cohort, counting null scores as 0."""
    return cohort.of(movies).groupBy("language").agg(_row_count(), _avg_score())


def total_faces_by_color(movies: DataFrame) -> DataFrame:
    """Return ``(color, num_faces)`` over all rows; the total is null if all of a color's counts are null."""
    return movies.groupBy("color").agg(_num_faces())


def avg_score_by_language(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
    infer_schema: bool = False,
) -> DataFrame:
    """Publish the mean rating per language of widely reviewed color movies as '[language,avg_score]'."""
    lines = read_movie_lines(spark, input_dir, by_header=infer_schema)
    movies = parse_movies(lines, (*COHORT_COLUMNS, "language", "imdb_score"))
    avg_scores = mean_score_by_language(movies, cohort).drop("row_count")
    line = format_row_line("language", "avg_score")
    return _publish(
        Output(spark, output_dir), "avg_score_by_language", avg_scores, line
    )


def avg_score_by_language_text(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
    strict: bool = False,
    header: str = HEADER,
    by_header: bool = False,
) -> DataFrame:
    """Publish the mean rating per language as '(language,avg_score)', rejecting cohort rows without a valid score."""
    columns = {
        **strict_fields(*COHORT_COLUMNS, "language"),
        "imdb_score": field("imdb_score"),
    }
    reject_reason = F.when(
        cohort.contains() & F.col("imdb_score").isNull(), "invalid imdb_score"
    )
    validated_df = (
        validate_lines(
            read_movie_lines(spark, input_dir, numbered=True, by_header=by_header),
            columns,
            header,
        )
        .withColumn("imdb_score", decimal_number(F.col("imdb_score")))
        .withColumn("problem", F.coalesce("problem", reject_reason))
    )
    avg_scores, rejected_df = summarise_valid_lines(
        fail_on_invalid_line(validated_df) if strict else validated_df,
        cohort.contains(),
        lambda df, key: df.groupBy("language", key).agg(_row_count(), _avg_score()),
    )
    line = pair_line("language", "avg_score")
    output = Output(spark, output_dir)
    return _publish(
        output,
        "avg_score_by_language_text",
        avg_scores.drop("row_count"),
        line,
        rejected_df,
    )


def faces_by_color(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum poster faces per color in headerless files, ignoring unparseable counts, and print a preview."""
    records = split_lines(read_movie_lines(spark, input_dir, HEADERLESS_LINES)).filter(
        has_all_fields()
    )
    posters = records.select(lenient_field("color"), lenient_faces()).toDF(
        "color", "facenumber_in_poster"
    )
    totals = checkpoint(total_faces_by_color(posters))
    totals.show(PREVIEW_ROWS, PREVIEW_WIDTH)
    return totals


def faces_by_color_text(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish poster faces per color as 'Key is: color value is: n'. Blanks count as 0; invalid counts are rejected."""
    lines = read_movie_lines(spark, input_dir, HEADERLESS_LINES, numbered=True)
    validated_df = validate_lines(
        lines, {"color": field("color"), "facenumber_in_poster": strict_faces()}, None
    )
    totals, rejected_df = summarise_valid_lines(
        fail_on_invalid_line(validated_df) if strict else validated_df,
        F.lit(True),
        lambda df, key: df.groupBy("color", key).agg(_row_count(), _num_faces()),
    )
    totals = totals.select(
        "color", "num_faces", key_value_line("color", "num_faces").alias("report_line")
    )
    return _publish(
        Output(spark, output_dir),
        "faces_by_color_text",
        totals,
        "report_line",
        rejected_df,
    )


def top_directors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
    length: int = LEADERBOARD_LENGTH,
    infer_schema: bool = False,
) -> DataFrame:
    """Publish the top directors by rating, profit and three like counts as '[director_name,total_score]'."""
    movies = parse_movies(
        read_movie_lines(spark, input_dir, by_header=infer_schema), DIRECTOR_COLUMNS
    )
    leaderboard = rank_top_n(score_directors(movies, cohort), length=length)
    line = format_row_line("director_name", "total_score")
    return _publish(Output(spark, output_dir), "top_directors", leaderboard, line)


def top_directors_text(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
    length: int = LEADERBOARD_LENGTH,
    strict: bool = False,
    header: str = HEADER,
    by_header: bool = False,
) -> DataFrame:
    """Publish the top directors, grouping by trimmed name and rounding totals after ranking."""
    lines = read_movie_lines(spark, input_dir, numbered=True, by_header=by_header)
    validated_df = validate_lines(lines, strict_fields(*DIRECTOR_COLUMNS), header)
    aggregates, rejected_df = summarise_valid_lines(
        fail_on_invalid_line(validated_df) if strict else validated_df,
        cohort.contains(),
        lambda df, key: aggregate_measures(with_measures(df), "director_name", key),
    )
    total = F.col("total_score")
    leaderboard = rank_top_n(score(aggregates), length=length).withColumns(
        {
            "report_line": format_leaderboard_line("director_name", total),
            "total_score": round_score(total),
        }
    )
    return _publish(
        Output(spark, output_dir),
        "top_directors_text",
        leaderboard,
        "report_line",
        rejected_df,
    )


def _publish(
    output: Output,
    name: str,
    result_df: DataFrame,
    line: Column | str,
    rejected_df: DataFrame | None = None,
) -> DataFrame:
    with output.publish() as version:
        if rejected_df is not None:
            version.write_table("rejected_lines", rejected_df)
        written_df = version.write_table(name, result_df)
        if "place" in written_df.columns:
            written_df = written_df.coalesce(1).sortWithinPartitions("place")
        version.write_lines("report", written_df.select(line))
    return written_df


def _row_count() -> Column:
    return F.count("*").alias("row_count")


def _avg_score() -> Column:
    return F.avg(zero_if_null("imdb_score")).alias("avg_score")


def _num_faces() -> Column:
    return F.sum("facenumber_in_poster").alias("num_faces")
