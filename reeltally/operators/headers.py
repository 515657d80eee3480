"""Parse each CSV file using the column layout defined by its header."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.csv_text import split_fields, unescape
from reeltally.operators.joins import join_lookup
from reeltally.operators.records import split_lines
from reeltally.schema import MOVIE_COLUMNS

MIN_NAMED_COLUMNS = 3


def file_layouts(first_lines: DataFrame) -> DataFrame:
    """Infer each file's column layout from its first line, replacing ``line_text`` with layout metadata.

    The line is a header if it contains at least three distinct movie column names. Matching ignores ASCII case
    but does not trim whitespace. Duplicate names resolve to their first occurrence. A file without a header is
    assumed to have all columns in schema order.

    ``places`` holds each movie column's index in the file, or -1 if it is missing. Unknown, duplicate and missing
    names are listed for reporting, and ``is_reordered`` flags files that cannot safely be read by position.
    """
    file_columns = [name for name in first_lines.columns if name != "line_text"]
    expected_names = F.lit(list(MOVIE_COLUMNS))
    names = F.col("names")
    parsed_names = F.transform(
        split_fields(F.col("line_text")), lambda name: _ascii_lower(unescape(name))
    )
    has_header = F.coalesce(
        F.array_size(F.array_intersect(names, expected_names)) >= MIN_NAMED_COLUMNS,
        F.lit(False),
    )
    layouts = (
        first_lines.withColumn("names", parsed_names)
        .withColumn("has_header", has_header)
        .withColumn(
            "names", F.when(F.col("has_header"), names).otherwise(expected_names)
        )
        .withColumn(
            "places",
            F.transform(
                expected_names,
                lambda name: (F.array_position(names, name) - 1).cast("int"),
            ),
        )
    )
    duplicate_names = F.filter(
        names, lambda name, index: F.array_position(names, name) <= index
    )
    return layouts.select(
        *file_columns,
        "has_header",
        F.when(F.col("has_header"), F.col("line_text")).alias("header"),
        F.size(names).alias("width"),
        "places",
        F.array_except(names, expected_names).alias("unknown_names"),
        F.array_distinct(duplicate_names).alias("repeated_names"),
        F.array_except(expected_names, names).alias("absent_names"),
        F.expr(
            "size(filter(places, (place, usual) -> place NOT IN (-1, usual))) > 0 AS is_reordered"
        ),
    )


def split_by_header(
    lines: DataFrame, layouts: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Drop all copies of each file's header, and add ``has_header`` and the ``fields`` array in schema order.

    Missing columns become empty strings. ``fields`` is null if a line's field count differs from its file's layout.
    """
    joined = join_lookup(
        lines,
        layouts.select(*file_keys, "has_header", "header", "width", "places"),
        file_keys,
    )
    split_df = split_lines(joined.filter("NOT line_text <=> header")).withColumnRenamed(
        "fields", "written"
    )
    elements_sql = ", ".join(
        f"coalesce(get(written, places[{index}]), '')"
        for index in range(len(MOVIE_COLUMNS))
    )
    fields_sql = f"explode(array(if(array_size(written) = width, array({elements_sql}), NULL))) AS fields"
    return split_df.selectExpr(*lines.columns, "has_header", fields_sql)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
