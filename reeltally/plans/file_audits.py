"""Data quality audits for validating and troubleshooting the CSV input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.csv_text import unescape
from reeltally.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, is_blank
from reeltally.functions.text import name_key
from reeltally.operators.cohort import COHORT_COLUMNS, DEFAULT_COHORT, Cohort
from reeltally.operators.records import (
    MALFORMED,
    field,
    has_all_fields,
    is_header,
    is_malformed,
    lenient_field,
    parse_movies,
    split_lines,
    split_records,
    strict_fields,
    drop_headers,
)
from reeltally.operators.reuse import computed_once, union_all
from reeltally.operators.scoring import (
    SCORING_INPUT_COLUMNS,
    get_cohort_measures,
    merge_aggregates,
    score,
    aggregate_measures,
)
from reeltally.schema import MOVIE_COLUMNS, NUMERIC_COLUMNS, COLUMN_POSITIONS
from reeltally.sources.inputs import (
    HEADERLESS_LINES,
    MOVIE_LINES,
    MOVIES,
    InputFolder,
    read_lines,
    read_movie_lines,
    read_movies,
)
from reeltally.sources.outputs import Output

# Value types, from narrowest to widest. A column's inferred type is the widest among its values.
BLANK, INT, BIGINT, DOUBLE, TEXT = range(5)
TYPE_OF_KIND = ("string", "int", "bigint", "double", "string")

# Numeric columns read by at least one text report.
REPORTED_NUMBERS = (*SCORING_INPUT_COLUMNS, "facenumber_in_poster")


def csv_schema_inference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each column's type from all records, and count its blank and non-numeric values."""
    value = F.col("value")
    fits_int = value.try_cast("bigint").between(-(2**31), 2**31 - 1)
    value_type = (
        F.when(value.rlike(INTEGER_PATTERN), F.when(fits_int, INT).otherwise(BIGINT))
        .when(value.rlike(DECIMAL_PATTERN), DOUBLE)
        .when(is_blank(value), BLANK)
        .otherwise(TEXT)
    )
    type_counts = (
        split_records(read_movie_lines(spark, input_dir))
        .select(F.posexplode("fields").alias("field_position", "value"))
        .groupBy("field_position", value_type.alias("kind"))
        .count()
    )
    default_counts = spark.range(len(MOVIE_COLUMNS), numPartitions=1).selectExpr(
        "int(id) AS field_position", f"{BLANK} AS kind", "0L AS count"
    )
    return (
        type_counts.unionByName(default_counts)
        .groupBy(
            "field_position",
            F.get(F.lit(list(MOVIE_COLUMNS)), "field_position").alias("column_name"),
        )
        .agg(
            F.get(F.lit(list(TYPE_OF_KIND)), F.max("kind")).alias("inferred_type"),
            F.expr(f"sum(if(kind = {BLANK}, count, 0)) AS blank_values"),
            F.expr(f"sum(if(kind = {TEXT}, count, 0)) AS text_values"),
        )
    )


def line_validation_errors(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Report every line and field that would fail a strict text report, with its file and line number.

    The error types are 'broken' (at position -1), 'malformed' and 'missing_score' (cohort rows only).
    """
    lines = split_lines(drop_headers(read_movie_lines(spark, input_dir, numbered=True)))
    lines = lines.withColumns({name: lenient_field(name) for name in COHORT_COLUMNS})
    error_conditions = {name: is_malformed(name) for name in REPORTED_NUMBERS}
    error_conditions["imdb_score"] |= is_blank(field("imdb_score")) & cohort.contains()
    positions = F.array(
        *[
            F.when(condition, COLUMN_POSITIONS[name])
            for name, condition in error_conditions.items()
        ]
    )
    position = F.explode(F.when(has_all_fields(), positions).otherwise(F.lit([-1])))

    value = F.col("field_value")
    error_type = (
        F.when(value.isNull(), MALFORMED)
        .when(is_blank(value), "missing_score")
        .otherwise("malformed")
    )
    errors = (
        lines.withColumn("field_position", position)
        .filter("field_position IS NOT NULL")
        .withColumn("field_value", unescape(F.get("fields", "field_position")))
        .select(
            "line_id",
            "field_position",
            "file_name",
            "line_no",
            error_type.alias("problem"),
            value,
        )
    )
    return Output(spark, output_dir).publish_table("line_validation_errors", errors)


def file_load_audit(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Count each file's headers, broken lines and records (total, distinct, malformed and in the cohort).

    A plain directory of CSV files is treated as a single source and reported as 'movie_lines'.

    Duplicates are detected by the SHA-256 digest of the whole line, so the raw text is never shuffled.
    """
    lines = union_all(
        read_lines(spark, input_dir, table).withColumn("source_table", F.lit(table))
        for table in InputFolder(spark, input_dir).line_sources()
    )
    file_keys = ["source_table", "file_name"]
    line_type = (
        F.when(is_header(), "header")
        .when(has_all_fields(), "record")
        .otherwise(MALFORMED)
    )
    has_malformed_number = F.greatest(*map(is_malformed, NUMERIC_COLUMNS))
    classified_lines = computed_once(
        split_lines(lines)
        .withColumns({name: lenient_field(name) for name in COHORT_COLUMNS})
        .select(
            *file_keys,
            F.unhex(F.sha2("line_text", 256)),
            line_type,
            has_malformed_number,
            cohort.contains(),
        )
        .toDF(*file_keys, "digest", "kind", "malformed", "in_cohort")
    )
    distinct_lines = classified_lines.groupBy(classified_lines.columns).agg(
        F.count("*").alias("copies")
    )
    return distinct_lines.groupBy(file_keys).agg(
        F.expr("sum(copies) AS line_count"),
        F.expr("sum(if(kind = 'header', copies, 0)) AS headers"),
        F.expr(f"sum(if(kind = '{MALFORMED}', copies, 0)) AS broken_lines"),
        F.expr("sum(if(kind = 'record', copies, 0)) AS records"),
        F.expr("count_if(kind = 'record') AS distinct_records"),
        F.expr(
            "sum(if(kind = 'record' AND malformed, copies, 0)) AS malformed_records"
        ),
        F.expr("sum(if(kind = 'record' AND in_cohort, copies, 0)) AS cohort_records"),
    )


def source_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count movies by the combination of sources containing them: the typed table and the two CSV sources."""
    if InputFolder(spark, input_dir).is_one_source:
        raise ValueError(
            f"{input_dir} is a single source; give each a table or a subfolder of its own"
        )
    sources = {MOVIES: read_movies(spark, input_dir)}
    for table in (MOVIE_LINES, HEADERLESS_LINES):
        sources[table] = parse_movies(
            read_movie_lines(spark, input_dir, table), ["movie_link"]
        )
    flags = [f"in_{table}" for table in sources]
    flagged_links = union_all(
        df.select(
            "movie_link",
            *[F.lit(table == source).alias(f"in_{table}") for table in sources],
        )
        for source, df in sources.items()
    )
    return (
        flagged_links.filter("movie_link != ''")
        .groupBy("movie_link")
        .agg(
            *[F.bool_or(flag).alias(flag) for flag in flags],
            F.count("*").alias("row_count"),
        )
        .groupBy(flags)
        .agg(F.count("*").alias("movie_count"), F.sum("row_count").alias("row_count"))
    )


def table_text_reconciliation(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compare each director's total score from the same files under table and text parsing rules.

    The files are parsed once. Both scores are rolled up from partial aggregates grouped by raw
    director name and by whether the record has a malformed number.
    """
    records = split_records(read_movie_lines(spark, input_dir)).withColumns(
        {
            "director_name": field("director_name"),
            **strict_fields("color", *SCORING_INPUT_COLUMNS),
        }
    )
    records = computed_once(
        records.select("director_name", "color", *SCORING_INPUT_COLUMNS)
    )
    records = records.withColumn(
        "malformed", F.greatest(*map(F.isnull, SCORING_INPUT_COLUMNS))
    )
    aggregates = computed_once(
        aggregate_measures(
            get_cohort_measures(records, cohort), "director_name", "malformed"
        )
    )

    table_rollup = merge_aggregates(aggregates, "director_name")
    text_rollup = merge_aggregates(
        aggregates.filter("NOT malformed"),
        name_key("director_name").alias("director_name"),
    )
    table_totals = score(table_rollup).selectExpr(
        "director_name", "total_score AS table_total"
    )
    text_totals = score(text_rollup).selectExpr(
        "director_name", "total_score AS text_total"
    )
    return (
        table_totals.unionByName(text_totals, allowMissingColumns=True)
        .groupBy("director_name")
        .agg(
            F.max("table_total").alias("table_total"),
            F.max("text_total").alias("text_total"),
        )
    )
