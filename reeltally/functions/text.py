"""Normalization of names and other text keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character up to U+0020: control characters, tabs and the space, but not U+00A0.
PADDING_PATTERN = r"[\x00-\x20]"
TRIM_PATTERN = rf"\A{PADDING_PATTERN}++|(?<!{PADDING_PATTERN}){PADDING_PATTERN}++\z"


def strip_padding(text: Column | str) -> Column:
    """Trim leading and trailing padding, preserving nulls. Already trimmed text skips the regex."""
    text = F.col(text) if isinstance(text, str) else text
    is_trimmed = (text >= "!") & (F.substring(text, -1, 1) >= "!")
    return F.when(is_trimmed, text).otherwise(F.regexp_replace(text, TRIM_PATTERN, ""))


def name_key(name: Column | str) -> Column:
    """Normalize a name into a grouping key by trimming it. Null becomes ''."""
    return F.coalesce(strip_padding(name), F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def distinct_names(*names: Column | str) -> Column:
    """Return an array of the distinct trimmed names, excluding null and empty ones."""
    return F.array_remove(F.array_distinct(F.array(*map(name_key, names))), "")


def split_distinct_values(text: Column | str) -> Column:
    """Split a pipe-delimited string, such as the genres, into its distinct non-empty values."""
    return F.array_remove(F.array_distinct(F.split(text, r"\|")), "")


def truncate_text(text: Column, width: int) -> Column:
    """Limit text to ``width`` characters, ending in '...' if it was truncated."""
    return F.when(
        F.length(text) > width, F.concat(text.substr(1, width - 3), F.lit("..."))
    ).otherwise(text)
