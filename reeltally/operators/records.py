"""Parse CSV lines into movie records.

A line is a *header*, a *record* (any other line with exactly 28 fields) or *malformed* (reported as
'broken'). A numeric field of a record is *blank*, valid or *malformed*.

Lenient parsing (``parse_movies``) converts a malformed number to null. Strict parsing
(``validate_lines``) rejects the whole line.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.csv_text import quote_field, split_fields, unescape
from reeltally.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    blank_as_zero,
    decimal_number,
    is_blank,
    plain_decimal,
    small_whole_number,
    whole_number,
)
from reeltally.functions.text import empty_to_null, name_key
from reeltally.operators.reuse import computed_once
from reeltally.schema import (
    DECIMAL_COLUMNS,
    HEADER,
    LINE_SCHEMA,
    MOVIE_COLUMNS,
    COLUMN_POSITIONS,
    TEXT_COLUMNS,
)

MALFORMED = "broken"


def is_header(header: str = HEADER) -> Column:
    return F.col("line_text") == header


def drop_headers(lines: DataFrame, header: str = HEADER) -> DataFrame:
    """Drop every copy of the header, since concatenated files contain several."""
    return lines.filter(~is_header(header))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add the ``fields`` array used by the expressions below, unless the lines were already split by header.

    The array is produced by a generator. As a plain column, it would be recomputed for each filter that uses it.
    """
    if "fields" in lines.columns:
        return lines
    return lines.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("line_text"))))
    )


def has_all_fields() -> Column:
    """Check the field count. Evaluates to false, never null, for a malformed line."""
    return F.array_size("fields").eqNullSafe(len(MOVIE_COLUMNS))


def split_records(lines: DataFrame) -> DataFrame:
    """Split lines into fields, dropping headers and malformed lines."""
    return split_lines(drop_headers(lines)).filter(has_all_fields())


def field(name: str) -> Column:
    """Return a field's unquoted, untrimmed text, or '' if it is empty."""
    return unescape(_escaped_field(name))


def lenient_field(name: str) -> Column:
    """Parse a field as its column's type, returning null for empty text and blank or malformed numbers."""
    if name in TEXT_COLUMNS:
        return empty_to_null(field(name))
    parse = decimal_number if name in DECIMAL_COLUMNS else whole_number
    return parse(_escaped_field(name))


def is_malformed(name: str) -> Column:
    """Check whether a numeric field is neither blank nor a valid number for its column's type."""
    text = _escaped_field(name)
    return ~(
        text.rlike(DECIMAL_PATTERN if name in DECIMAL_COLUMNS else INTEGER_PATTERN)
        | is_blank(text)
    )


def strict_field(name: str) -> Column:
    """Parse a field in strict mode, returning null only for a malformed number.

    Blank numbers become 0, empty text stays '', and the director's name is trimmed.
    """
    if name == "director_name":
        return name_key(field(name))
    return (
        field(name)
        if name in TEXT_COLUMNS
        else blank_as_zero(_escaped_field(name), lenient_field(name))
    )


def strict_fields(*names: str) -> dict[str, Column]:
    return {name: strict_field(name) for name in names}


def lenient_faces() -> Column:
    """Parse the poster's face count as a 32-bit integer, returning null if it is blank or invalid."""
    return small_whole_number(_escaped_field("facenumber_in_poster"))


def strict_faces() -> Column:
    """Parse the poster's face count, returning 0 if it is blank and null if it is invalid."""
    return blank_as_zero(_escaped_field("facenumber_in_poster"), lenient_faces())


def parse_movies(lines: DataFrame, columns: Sequence[str] = MOVIE_COLUMNS) -> DataFrame:
    """Parse lines in lenient mode, returning one typed row per record with the given columns."""
    return split_records(lines).select(*map(lenient_field, columns)).toDF(*columns)


def validate_lines(
    lines: DataFrame, field_exprs: Mapping[str, Column], header: str | None = HEADER
) -> DataFrame:
    """Parse all non-header lines in strict mode, adding the ``field_exprs`` columns and ``problem``.

    Each expression in ``field_exprs`` must return null for invalid input. ``problem`` is 'broken' for
    a malformed line, 'invalid NAME' for the first invalid value, or null for a valid line. If
    ``header`` is None, header lines are validated like any other line.
    """
    parsed = split_lines(drop_headers(lines, header) if header else lines).select(
        *LINE_SCHEMA.names,
        F.when(~has_all_fields(), MALFORMED).alias("problem"),
        *[expr.alias(name) for name, expr in field_exprs.items()],
    )
    field_errors = [
        F.expr(f"CASE WHEN {name} IS NULL THEN 'invalid {name}' END")
        for name in field_exprs
    ]
    return computed_once(parsed).withColumn(
        "problem", F.coalesce("problem", *field_errors)
    )


def format_field(name: str) -> Column:
    """Format a typed column as unquoted CSV text."""
    return (
        plain_decimal(F.col(name))
        if name in DECIMAL_COLUMNS
        else F.col(name).cast("string")
    )


def format_csv_record() -> Column:
    """Serialize a typed movie row as a CSV record."""
    fields = [
        quote_field(F.col(name)) if name in TEXT_COLUMNS else format_field(name)
        for name in MOVIE_COLUMNS
    ]
    return F.array_join(F.array(*fields), ",", null_replacement="")


def _escaped_field(name: str) -> Column:
    """Return a field without unescaping it. This is safe for numbers, where any quote makes the value malformed."""
    return F.expr(f"get(fields, {COLUMN_POSITIONS[name]})")
