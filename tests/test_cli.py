import pytest

from reeltally import cli
from reeltally.sources.outputs import Output
from tests.builders import csv_line, movie, read_published_lines, write_files


@pytest.fixture
def folder(tmp_path):
    movies = [
        movie(
            director_name=name,
            color="Tinted",
            num_critic_for_reviews=60,
            imdb_score=score,
        )
        for name, score in {"Ann": 8.0, "Bo": 4.0}.items()
    ]
    return write_files(tmp_path / "in", {"movies.csv": map(csv_line, movies)})


def run_cli(spark, *args):
    cli.run_job(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_options_are_passed_to_job(spark, folder, tmp_path):
    run_cli(
        spark,
        "top_directors",
        folder,
        tmp_path / "out",
        "--color",
        "Tinted",
        "--critic-threshold",
        50,
        "--length",
        1,
    )
    assert read_published_lines(spark, tmp_path / "out") == ["[Ann,100.0]"]


def test_publishes_result_when_job_writes_no_output(spark, folder, tmp_path):
    run_cli(
        spark,
        "top_directors_by_threshold",
        folder,
        tmp_path / "out",
        "--colors",
        "Tinted",
        "--thresholds",
        70,
        -1,
        9,
    )
    published_df = Output(spark, tmp_path / "out").read_table(
        "top_directors_by_threshold"
    )
    assert sorted(row.threshold for row in published_df.collect()) == [-1, -1, 9, 9]


def test_prints_current_and_superseded_version_paths(spark, folder, tmp_path, capsys):
    for _ in range(2):
        run_cli(
            spark,
            "director_scorecard",
            folder,
            tmp_path / "out",
            "--color",
            "Tinted",
            "--critic-threshold",
            50,
        )
    run_cli(spark, "current", tmp_path / "out", "director_scorecard")
    run_cli(spark, "superseded", tmp_path / "out")
    current_path, superseded_path = capsys.readouterr().out.splitlines()[2:]
    assert spark.read.parquet(current_path).count() == 2
    assert "/v000002-" in current_path and "/v000001-" in superseded_path


def test_prints_result_when_output_dir_is_omitted(spark, folder, capsys):
    run_cli(spark, "face_totals", folder)
    assert "|Tinted|" in capsys.readouterr().out
