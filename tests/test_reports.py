"""End-to-end tests for the six reports, using synthetic movie CSVs and hand-calculated expected results."""

import pytest
from pyspark.errors import PySparkException

from reeltally.operators.cohort import Cohort
from reeltally.plans import batch, reports
from reeltally.schema import HEADER
from reeltally.sources.outputs import Output
from tests.builders import (
    csv_line,
    movie,
    read_published_lines,
    write_files,
    write_tables,
)
from tests.comparison import assert_same_rows

COLUMNS = (
    *(
        "color",
        "director_name",
        "num_critic_for_reviews",
        "director_facebook_likes",
        "gross",
        "num_voted_users",
    ),
    *(
        "cast_total_facebook_likes",
        "facenumber_in_poster",
        "num_user_for_reviews",
        "language",
        "budget",
    ),
    *("imdb_score", "movie_facebook_likes"),
)
ROWS = [
    ("Color", "Ann", 200, 100, 300, 700, 1000, 2, 100, "English", 100, 8.0, 400),
    ("Color", "Ann ", 150, 100, 100, 2800, 500, 1, 50, "English", 200, 6.0, 0),
    ("Color", "Bo", 101, None, None, 399, 250, None, None, "French", 50, 7.0, 200),
    ("Color", "Bo", 300, 50, 500, 100, None, 0, 100, None, None, 5.0, 100),
    ("Color", "Cy", 100, 900, 900, 1, 9000, 3, 1, "English", 1, 9.9, 900),
    (" Black and White", "Di", 500, 10, 10, 10, 10, None, 10, "English", 10, 9.0, 10),
    (None, "Ed", 400, 10, 10, 10, 10, 4, 10, "English", 10, 9.0, 10),
    ("Color", "Cy", None, 10, 10, 10, 10, 1, 10, "English", 10, 1.0, 10),
    ("Color", None, 120, 0, 80, 80, 0, 0, 0, "French", 40, None, 0),
]
MOVIES = [movie(**dict(zip(COLUMNS, row)), movie_title='say "hi", ok') for row in ROWS]
LINES = [csv_line(record) for record in MOVIES]


@pytest.fixture
def with_header(tmp_path):
    return write_files(tmp_path / "in", {"movies.csv": [HEADER, *LINES]})


@pytest.fixture
def headerless(tmp_path):
    return write_files(tmp_path / "plain", {"movies.csv": LINES})


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def write_movies_csv(directory, movies):
    return write_files(directory, {"movies.csv": map(csv_line, movies)})


def test_missing_score_counts_as_zero(spark, with_header, out):
    reports.avg_score_by_language(spark, with_header, out)
    assert sorted(read_published_lines(spark, out)) == [
        "[English,7.0]",
        "[French,3.5]",
        "[null,5.0]",
    ]


def test_text_mode_rejects_line_with_missing_score(spark, with_header, out):
    reports.avg_score_by_language_text(spark, with_header, out)
    assert sorted(read_published_lines(spark, out)) == [
        "(,5.0)",
        "(English,7.0)",
        "(French,7.0)",
    ]
    rejected = (
        Output(spark, out)
        .read_table("rejected_lines")
        .select("file_name", "line_text", "problem")
    )
    assert rejected.collect() == [("movies.csv", LINES[8], "invalid imdb_score")]


def test_faces_by_color_prints_preview(spark, headerless, capsys):
    totals = reports.faces_by_color(spark, headerless)
    assert_same_rows(
        totals.collect(), [("Color", 7), (" Black and White", None), (None, 4)]
    )
    assert "| Black and White|     NULL|" in capsys.readouterr().out


def test_text_mode_treats_blank_face_count_as_zero(spark, headerless, out):
    reports.faces_by_color_text(spark, headerless, out, strict=True)
    expected = [
        "Key is:  Black and White value is: 0",
        "Key is:  value is: 4",
        "Key is: Color value is: 7",
    ]
    assert sorted(read_published_lines(spark, out)) == expected


def test_table_mode_does_not_trim_names(spark, with_header, out):
    reports.top_directors(spark, with_header, out)
    assert read_published_lines(spark, out) == [
        "[Ann,500.0]",
        "[Ann ,200.0]",
        "[Bo,125.0]",
        "[null,50.0]",
    ]


def test_text_mode_trims_names_and_duplicated_input_gives_same_scores(
    spark, tmp_path, out
):
    input_dir = write_files(tmp_path / "in", {"movies.csv": [HEADER, *LINES] * 2})
    reports.top_directors_text(spark, input_dir, out, strict=True)
    assert read_published_lines(spark, out) == [
        "DIRECTOR NAME: Ann, TOTAL SCORE: 343.75",
        "DIRECTOR NAME: Bo, TOTAL SCORE: 125.0",
        "DIRECTOR NAME: , TOTAL SCORE: 50.0",
    ]


def test_color_critic_threshold_and_length_are_configurable(spark, with_header):
    black_and_white = reports.top_directors(
        spark, with_header, cohort=Cohort(" Black and White")
    )
    assert black_and_white.collect() == [(1, "Di", 400.0)]
    assert reports.top_directors(spark, with_header, length=2).count() == 2
    with_null_reviews = reports.avg_score_by_language(
        spark, with_header, cohort=Cohort(critic_threshold=-1)
    )
    assert dict(with_null_reviews.collect())["English"] == pytest.approx(
        (8 + 6 + 9.9 + 1) / 4
    )


def test_inferred_schema_resolves_columns_by_name(spark, tmp_path):
    lines = [
        "imdb_score,num_critic_for_reviews,language,color",
        '8,101,"a,b",Color',
        '6,500,"a,b",Color',
    ]
    input_dir = write_files(tmp_path, {"narrow.csv": lines})
    assert reports.avg_score_by_language(
        spark, input_dir, infer_schema=True
    ).collect() == [("a,b", 7.0)]


def test_accepts_custom_header(spark, tmp_path):
    header = HEADER.replace("movie_link", "page")
    input_dir = write_files(tmp_path, {"movies.csv": [header, *LINES, header]})
    assert (
        reports.top_directors_text(spark, input_dir, strict=True, header=header).count()
        == 3
    )


@pytest.mark.parametrize(
    ("job", "line", "problem"),
    [
        (reports.avg_score_by_language_text, LINES[8], "invalid imdb_score"),
        (
            reports.faces_by_color_text,
            csv_line(movie(facenumber_in_poster="1.5")),
            "invalid facenumber_in_poster",
        ),
        (
            reports.top_directors_text,
            csv_line(movie(color="Tinted", gross="12K")),
            "invalid gross",
        ),
        (reports.top_directors_text, 'Color,"cut', "broken"),
    ],
)
def test_strict_mode_fails_on_invalid_line_without_publishing(
    spark, tmp_path, out, job, line, problem
):
    input_dir = write_files(tmp_path / "in", {"movies.csv": [*LINES[:8], line]})
    with pytest.raises(
        PySparkException, match=rf"Rejected line in movies.csv \({problem}\)"
    ):
        job(spark, input_dir, out, strict=True)
    assert Output(spark, out).folder.names() == []


def test_face_count_sum_can_exceed_int32(spark, tmp_path):
    counts = [2**31 - 1, 2**31 - 1, 2**31, "x", "1.5"]
    input_dir = write_movies_csv(
        tmp_path, [movie(facenumber_in_poster=count) for count in counts]
    )
    assert reports.faces_by_color(spark, input_dir).collect() == [("Color", 2**32 - 2)]


def test_normalization_divides_by_negative_max_and_returns_zero_for_zero_max(
    spark, tmp_path
):
    losses = [
        movie(director_name="Small", gross=75, budget=100),
        movie(director_name="Large", gross=50, budget=100),
    ]
    result = reports.top_directors(spark, write_movies_csv(tmp_path, losses))
    assert result.collect() == [(1, "Large", 200.0), (2, "Small", 100.0)]


def test_ties_are_broken_by_name_with_nulls_last(spark, tmp_path):
    names = [None, *"lkjihgfedcbA"]
    result = reports.top_directors(
        spark, write_movies_csv(tmp_path, [movie(director_name=name) for name in names])
    )
    assert "".join(row.director_name for row in result.collect()) == "Abcdefghij"


def test_restarted_batch_computes_only_missing_reports(
    spark, tmp_path, out, monkeypatch
):
    input_dir = write_tables(tmp_path / "in", movies=MOVIES)
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="stopped"
    ):
        patch.setitem(
            batch.REPORTS,
            "faces",
            lambda movies, _: movies.selectExpr("color", "raise_error('stopped')"),
        )
        batch.all_reports_batch(spark, input_dir, out, run_id="monday")
    output = Output(spark, out)
    assert [len((output / name).folder.names()) for name in batch.REPORTS] == [1, 0, 0]

    restarted = batch.all_reports_batch(
        spark, input_dir, out, run_id="monday"
    ).collect()
    assert [len((output / name).folder.names()) for name in batch.REPORTS] == [1, 1, 1]
    assert_same_rows(
        batch.all_reports_batch(spark, input_dir, out).collect(), restarted
    )


def test_new_run_replaces_selected_reports(spark, tmp_path, out):
    batch.all_reports_batch(
        spark, write_tables(tmp_path / "old", movies=MOVIES), out, reports=["faces"]
    )
    new_input_dir = write_tables(tmp_path / "new", movies=MOVIES[:1])
    assert batch.all_reports_batch(
        spark, new_input_dir, out, reports=["faces"]
    ).collect() == [("faces", "Color", 2.0)]
    with pytest.raises(ValueError, match="Choose reports"):
        batch.all_reports_batch(spark, new_input_dir, out, reports=["posters"])
