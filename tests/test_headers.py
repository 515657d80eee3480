"""Test loading directories of CSV files with varying headers. All movies and malformed lines are synthetic."""

from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from reeltally.plans import file_audits, loading, reports, steps
from reeltally.schema import HEADER, MOVIE_COLUMNS
from reeltally.sources.inputs import read_movies
from reeltally.sources.outputs import Output
from tests.builders import csv_line, movie, read_rows, write_files
from tests.comparison import assert_same_rows


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    mixed_header = 'Gross,"COLOR",note,gross,budget, duration'
    files = {
        "mixed.csv": [
            mixed_header,
            '5,"a,""b""",x,6,n/a,90',
            mixed_header,
            "too,short",
            csv_line(movie()),
        ],
        "bare.csv": ["color,gross", csv_line(movie(gross=7, duration=80))],
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = tmp_path / "out"
    for _ in range(2):
        loaded_df = loading.load_csv_by_header(spark, input_dir, output_dir)
    loaded_rows = loaded_df.select(
        "has_header", "color", "gross", "budget", "duration"
    ).collect()
    assert sorted(loaded_rows) == [
        (False, "Color", 7, None, 80),
        (True, 'a,"b"', 5, None, None),
    ]
    assert read_movies(spark, output_dir).count() == 2
    malformed_rows = (
        Output(spark, output_dir)
        .read_table("broken_lines")
        .select("file_name", "line_no")
        .collect()
    )
    assert sorted(malformed_rows) == [
        ("bare.csv", 1),
        ("mixed.csv", 4),
        ("mixed.csv", 5),
    ]
    headerless_layout, mixed_layout = (
        Output(spark, output_dir)
        .read_table("file_layouts")
        .orderBy("file_name")
        .collect()
    )
    assert (
        headerless_layout.unknown_names,
        headerless_layout.repeated_names,
        headerless_layout.absent_names,
    ) == ([], [], [])
    assert (mixed_layout.unknown_names, mixed_layout.repeated_names) == (
        ["note", " duration"],
        ["gross"],
    )
    assert mixed_layout.absent_names == [
        name for name in MOVIE_COLUMNS if name not in ("gross", "color", "budget")
    ]


@pytest.mark.parametrize(
    ("line", "problem"),
    [
        ("Color,1", "broken"),
        ("Color,12K,2", "invalid gross"),
        ("Color,1, ", "blank budget"),
    ],
)
def test_strict_load_raises_on_invalid_line_without_publishing(
    spark, tmp_path, line, problem
):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": ["color,gross,budget", ",,2", line]}
    )
    with pytest.raises(PySparkException, match=rf"a.csv \({problem}\), number 3"):
        loading.load_csv_by_header(
            spark, input_dir, tmp_path / "out", strict=True, required=["budget"]
        )
    assert Output(spark, tmp_path / "out").current() is None


@pytest.mark.parametrize(
    ("step", "column", "value"),
    [
        (steps.strict_critic_counts, "num_critic_for_reviews", "n/a"),
        (steps.required_scores, "imdb_score", " "),
    ],
)
def test_strict_step_raises_on_unparseable_value(spark, tmp_path, step, column, value):
    valid_movie = movie(num_critic_for_reviews=" ", imdb_score=7)
    input_dir = write_files(tmp_path, {"a.csv": [csv_line(valid_movie)]})
    assert step(spark, input_dir, strict=True).count() == 1
    write_files(tmp_path, {"b.csv": [csv_line(valid_movie | {column: value})]})
    with pytest.raises(PySparkException, match=f"invalid {column}"):
        step(spark, input_dir, strict=True).count()


def test_swapped_columns_are_rejected_or_resolved_by_name(spark, tmp_path):
    swapped_header = {name: name for name in MOVIE_COLUMNS} | {
        "language": "country",
        "country": "language",
    }
    input_dir = write_files(
        tmp_path,
        {
            "a.csv": map(
                csv_line, [swapped_header, movie(country="Welsh", imdb_score=7)]
            )
        },
    )
    with pytest.raises(ValueError, match="a.csv has the columns in another order"):
        reports.avg_score_by_language(spark, input_dir)
    assert reports.avg_score_by_language(
        spark, input_dir, infer_schema=True
    ).collect() == [("Welsh", 7.0)]
    assert reports.avg_score_by_language_text(
        spark, input_dir, strict=True, by_header=True
    ).collect() == [("Welsh", 7.0)]


def test_detects_header_with_renamed_column(spark, tmp_path):
    header = HEADER.replace("movie_link", "page")
    input_dir = write_files(tmp_path, {"a.csv": [header, csv_line(movie()), header]})
    assert loading.load_movies_csv(spark, input_dir, by_header=True).select(
        "color"
    ).collect() == [("Color",)]


@pytest.mark.parametrize(
    "report", [reports.avg_score_by_language, reports.top_directors]
)
def test_dirty_csv_input_matches_table_input_in_both_schema_modes(
    spark, data_dir, tmp_path, report
):
    files = defaultdict(list)
    for line in sorted(
        read_rows(data_dir / "sf0.01", "movie_lines"), key=lambda line: line["line_no"]
    ):
        files[line["file_name"]].append(line["line_text"])
    input_dir = write_files(tmp_path, files)
    expected = report(spark, data_dir / "sf0.01").collect()
    for infer_schema in (False, True):
        assert_same_rows(
            report(spark, input_dir, infer_schema=infer_schema).collect(), expected
        )


def test_rejected_lines_include_file_name_and_line_number(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": [HEADER, "cut", csv_line(movie()), "cut"]}
    )
    reports.top_directors_text(spark, input_dir, tmp_path / "out")
    rejected_df = (
        Output(spark, tmp_path / "out")
        .read_table("rejected_lines")
        .select("file_name", "line_no")
    )
    assert sorted(rejected_df.collect()) == [("a.csv", 2), ("a.csv", 4)]


def test_files_are_not_double_counted_across_sources(spark, tmp_path):
    links = {"movies": "ab", "movie_lines": "bc", "headerless_lines": "c"}
    files = {
        f"{source}/a.csv": [csv_line(movie(movie_link=link)) for link in links[source]]
        for source in links
    }
    input_dir = write_files(tmp_path, files)
    expected_overlap = [
        (False, True, True, 1, 2),
        (True, False, False, 1, 1),
        (True, True, False, 1, 2),
    ]
    assert (
        sorted(file_audits.source_overlap(spark, input_dir).collect())
        == expected_overlap
    )
    audit_rows = file_audits.file_load_audit(spark, input_dir).collect()
    assert sorted(row[:3] for row in audit_rows) == [
        ("headerless_lines", "a.csv", 1),
        ("movie_lines", "a.csv", 2),
    ]

    audit_rows = file_audits.file_load_audit(spark, tmp_path / "movies").collect()
    assert [row[:3] for row in audit_rows] == [("movie_lines", "a.csv", 2)]
    with pytest.raises(ValueError, match="single source"):
        file_audits.source_overlap(spark, tmp_path / "movies")
