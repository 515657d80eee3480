import csv
import random
import re
import struct
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.functions import numbers
from reeltally.functions.csv_text import quote_field, split_fields, unescape
from reeltally.functions.dates import utc_date, utc_week_start
from reeltally.functions.report_lines import format_leaderboard_line
from reeltally.functions.text import name_key, truncate_text


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def field_values(line):
    return F.transform(split_fields(line), unescape)


def test_split_fields_follows_csv_grammar_for_all_short_lines(spark):
    field_pattern = '(?:"(?:[^"]|"")*"|[^,"]*)'
    lines = [
        "".join(chars)
        for length in range(1, 9)
        for chars in product('a,"', repeat=length)
    ]
    expected = [
        (
            next(csv.reader([line]))
            if re.fullmatch(f"{field_pattern}(?:,{field_pattern})*", line)
            else None
        )
        for line in lines
    ]
    assert apply(spark, field_values, lines) == expected


def test_parses_large_quoted_field_without_truncation(spark):
    text = 'word, "quoted" ' * 50_000
    line = 'a,"' + text.replace('"', '""') + '",'
    assert apply(spark, field_values, [line, line + '"']) == [["a", text, ""], None]


def test_fields_are_quoted_only_when_required(spark):
    cases = {
        " x\\ ": " x\\ ",
        "#": "#",
        "": "",
        "a,b": '"a,b"',
        'a"': '"a"""',
        "a\nb": '"a\nb"',
        "\r": '"\r"',
    }
    assert apply(spark, quote_field, cases) == list(cases.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsers_accept_only_supported_formats(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    cases = {
        " +7\t": (7, 7, 7.0),
        "-007": (-7, -7, -7.0),
        "2147483648": (2**31, None, 2.0**31),
        "9" * 18: (10**18 - 1, None, 1e18),
        "1.50": (None, None, 1.5),
        **dict.fromkeys(
            [
                "",
                " ",
                "1" * 19,
                "7.",
                ".5",
                "1e3",
                "NaN",
                "7d",
                "1 2",
                "٣",
                "7\n",
                "7\u00a0",
            ],
            (None,) * 3,
        ),
    }
    parsers = (numbers.whole_number, numbers.small_whole_number, numbers.decimal_number)
    assert apply(
        spark, lambda text: F.struct(*[parse(text) for parse in parsers]), cases
    ) == list(cases.values())


def test_doubles_are_formatted_in_shortest_positional_notation(spark):
    values = [
        0.0,
        -0.0,
        6.0,
        2.35,
        1e7,
        -12345678.9,
        1e-3,
        9.99e-4,
        2e23,
        1e23,
        0.1 + 0.2,
        5e-324,
        1.7e308,
    ]
    values.append(2.82879384806159e17)
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert apply(spark, numbers.plain_decimal, [*values, None], "double") == [
        *expected,
        None,
    ]


def test_random_doubles_round_trip_with_minimal_digits(spark):
    rng = random.Random(1)
    values = [
        value
        for _ in range(500)
        if np.isfinite(value := struct.unpack("d", rng.randbytes(8))[0])
    ]
    for value, text in zip(
        values, apply(spark, numbers.plain_decimal, values, "double")
    ):
        shortest = np.format_float_positional(value, trim="0")
        assert float(text) == value
        assert len(text.replace(".", "").strip("-0")) == len(
            shortest.replace(".", "").strip("-0")
        )


def test_scores_round_half_toward_positive_infinity(spark):
    cases = {
        -0.125: "-0.12",
        0.125: "0.13",
        1.005: "1.0",
        87.5: "87.5",
        -0.001: "0.0",
        2e7: "20000000.0",
    }
    lines = apply(
        spark,
        lambda score: format_leaderboard_line(F.lit(None), score),
        cases,
        "double",
    )
    assert lines == [
        f"DIRECTOR NAME: null, TOTAL SCORE: {text}" for text in cases.values()
    ]


def test_name_key_trims_tabs_but_not_non_breaking_spaces(spark):
    cases = {
        "\t\x00 Ann B\n": "Ann B",
        "Ann\u00a0": "Ann\u00a0",
        "Ann\x7f": "Ann\x7f",
        " ": "",
        None: "",
    }
    assert apply(spark, name_key, cases) == list(cases.values())


def test_truncated_text_ends_with_ellipsis(spark):
    assert apply(
        spark, lambda text: truncate_text(text, 5), ["abcde", "abcdef", None]
    ) == ["abcde", "ab...", None]


def test_dates_and_week_starts_use_utc(spark):
    timestamps = [
        "2025-01-12T23:59:59Z",
        "2025-01-13T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
    ]
    dates = apply(spark, lambda text: utc_date(F.to_timestamp(text)), timestamps)
    week_starts = apply(
        spark, lambda text: utc_week_start(F.to_timestamp(text)), timestamps
    )
    assert dates == [date(2025, 1, 12), date(2025, 1, 13), date(1969, 12, 31)]
    assert week_starts == [date(2025, 1, 6), date(2025, 1, 13), date(1969, 12, 29)]
