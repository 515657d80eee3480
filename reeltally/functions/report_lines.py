"""Line formats for text reports. Null values are written as 'null'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.functions.numbers import round_score

# Format strings for a report line, each taking a key and a value.
ROW_FORMAT = "[%s,%s]"
PAIR_FORMAT = "(%s,%s)"
KEY_VALUE_FORMAT = "Key is: %s value is: %s"
LEADERBOARD_FORMAT = "DIRECTOR NAME: %s, TOTAL SCORE: %s"


def format_row_line(key: Column | str, value: Column | str) -> Column:
    return F.format_string(ROW_FORMAT, key, value)


def pair_line(key: Column | str, value: Column | str) -> Column:
    return F.format_string(PAIR_FORMAT, key, value)


def key_value_line(key: Column | str, value: Column | str) -> Column:
    return F.format_string(KEY_VALUE_FORMAT, key, value)


def format_leaderboard_line(name: Column | str, score: Column) -> Column:
    """Format a leaderboard line with the score rounded to two decimals, e.g. 87.25, 87.5 or 87.0."""
    formatted_score = F.format_string("%.2f", round_score(score))
    return F.format_string(
        LEADERBOARD_FORMAT, name, F.regexp_replace(formatted_score, r"0\z", "")
    )
