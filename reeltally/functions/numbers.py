"""Number parsing and formatting.

Parsing is stricter than a cast, which would also accept '1e3', 'NaN' or
'7d'. No expression here depends on the session's ANSI setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[ \t]*+[+-]?[0-9]{1,18}+[ \t]*+\z"
DECIMAL_PATTERN = r"\A[ \t]*+[+-]?[0-9]{1,18}+(?:\.[0-9]++)?[ \t]*+\z"

# Decimals of up to 15 significant digits map to distinct doubles; 17 digits round-trip any double.
DOUBLE_PRECISION_DIGITS = 15
ROUND_TRIP_DIGITS = 17


def is_blank(text: Column) -> Column:
    """Return true if the text is empty or contains only spaces and tabs."""
    return F.btrim(text, F.lit(" \t")) == ""


def whole_number(text: Column) -> Column:
    """Parse text as a bigint. Return null if it is blank or not an integer."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def small_whole_number(text: Column) -> Column:
    """Parse text as an int. Return null if it is blank, not an integer or outside the 32-bit range."""
    return whole_number(text).try_cast("int")


def decimal_number(text: Column) -> Column:
    """Parse text as a double. Return null if it is blank or not a plain decimal."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def blank_as_zero(text: Column, parsed: Column) -> Column:
    """Return the value parsed from ``text``, or 0 if the text is blank. Malformed text still yields null."""
    return F.coalesce(parsed, F.when(is_blank(text), 0))


def round_score(score: Column) -> Column:
    """Round to two decimals, with ties toward positive infinity: -0.125 gives -0.12, unlike ``F.round``."""
    return F.floor(score * 100 + 0.5) / 100


def plain_decimal(value: Column) -> Column:
    """Format a double as the shortest decimal that round-trips, without an exponent, e.g. 6.0 or 2.35."""
    default_string = value.cast("string")
    is_plain = ~default_string.contains("E") & (
        F.length(default_string) <= DOUBLE_PRECISION_DIGITS + 1
    )
    magnitude = F.abs(value)
    candidates = F.transform(
        F.array(*[F.lit(f"%.{decimals}e") for decimals in range(ROUND_TRIP_DIGITS)]),
        lambda fmt: F.printf(fmt, magnitude),
    )
    lossless_candidates = F.filter(
        candidates, lambda candidate: candidate.cast("double") == magnitude
    )
    shortest = F.get(F.transform(lossless_candidates, _expand_scientific_notation), 0)
    sign = F.when(value < 0, "-").otherwise("")
    return F.when(is_plain, default_string).when(
        value.isNotNull(), F.concat(sign, shortest)
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert scientific notation to a plain decimal: '1.25e-03' to '0.00125', and '2e+02' to '200.0'."""
    digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    zero = F.lit("0")
    padded = F.concat(
        F.repeat(zero, -exponent),
        digits,
        F.repeat(zero, exponent + 2 - F.length(digits)),
    )
    return F.overlay(padded, F.lit("."), F.greatest(exponent, F.lit(0)) + 2, 0)
