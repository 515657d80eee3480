"""Parsing and quoting for the CSV dialect of the exports.

A field either contains no commas or double quotes, or is wrapped in double quotes with inner quotes
doubled. Spark's CSV reader silently repairs lines that break this rule, which can shift their
fields. These expressions let a job detect such malformed lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
VALID_QUOTING_PATTERN = r'\A(?:[^"]*+(?<![^,])(?:"[^"]*+")++(?![^,]))*+[^"]*+\z'
CSV_FIELD_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their outer quotes. Return null if a quote is misplaced.

    Most lines contain no quotes and take a fast path that skips regex matching.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(VALID_QUOTING_PATTERN), quoted_fields
    )


def unescape(field: Column | str) -> Column:
    """Unescape the doubled quotes in a field returned by ``split_fields``."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def quote_field(text: Column) -> Column:
    """Format text as a CSV field, quoting it only if it contains a comma, a double quote or a line break."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)
