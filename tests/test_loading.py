"""Tests for file ingestion and export, using synthetic movies and malformed lines."""

import csv
import gzip
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from reeltally.plans import leaderboards, loading, loading_sql, reports, steps
from reeltally.schema import HEADER, MOVIE_COLUMNS
from reeltally.sources.inputs import read_feed, read_lines, read_movies
from reeltally.sources.outputs import Output
from reeltally.sources.scratch import get_app_checkpoint_folder
from tests import builders
from tests.builders import csv_line, movie, write_files, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows


def test_lines_are_numbered_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    files = {
        "long.csv": [f"line {n}" * (n % 3) for n in range(600)],
        "sub folder/a+b%20.csv": ["x", "x"],
    }
    input_dir = write_files(tmp_path / "my files", files)
    lines = read_lines(spark, input_dir, numbered=True).collect()
    assert len({line.line_id for line in lines}) == 602
    assert_same_rows(
        [line[1:] for line in lines],
        [tuple(row.values())[1:] for row in builders.build_line_rows(files)],
    )


def test_line_numbers_and_ids_are_stable_when_splits_change(spark, tmp_path, configure):
    input_dir = write_files(tmp_path, {"a.csv": map(str, range(1, 2001))})
    configure("spark.sql.files.maxPartitionBytes", "900")
    lines = read_lines(spark, input_dir, numbered=True)
    configure("spark.sql.files.maxPartitionBytes", "2500")
    assert lines.filter("string(line_no) = line_text").count() == 2000
    write_files(tmp_path, {"0 earlier.csv": ["x"]})
    assert set(lines.collect()) < set(
        read_lines(spark, input_dir, numbered=True).collect()
    )


def test_load_leaves_no_raw_text_in_checkpoint_dir(spark, tmp_path):
    def get_checkpoint_sizes():
        files = Path(urlparse(get_app_checkpoint_folder(spark).path).path).rglob(
            "*part-*"
        )
        return {file: file.stat().st_size for file in files if file.exists()}

    lines = [csv_line(movie(movie_title=str(7**i))) for i in range(2000)]
    before = get_checkpoint_sizes()
    loaded = loading.load_movies_csv(
        spark, write_files(tmp_path / "in", {"a.csv": lines}), tmp_path / "out"
    )
    assert loaded.count() == 2000
    assert (
        sum(size for file, size in get_checkpoint_sizes().items() if file not in before)
        < sum(map(len, lines)) / 100
    )


def test_first_lines_does_not_read_entire_file(spark, tmp_path):
    # The file is deliberately truncated, so a full read would fail.
    compressed = gzip.compress(b"top\n" + (b"y" * 99 + b"\n") * 200_000, 1)
    (tmp_path / "cut.csv.gz").write_bytes(compressed[:-1000])
    write_files(tmp_path, {"short.csv": ["only"], "empty.csv": []})
    assert sorted(steps.first_lines(spark, str(tmp_path)).collect()) == [
        ("cut.csv.gz", "top"),
        ("short.csv", "only"),
    ]


def test_first_lines_are_read_on_executors_regardless_of_split_size(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "50")
    files = {f"sub folder/{i}+%20.csv": [f"top {i}", *["below"] * 40] for i in range(9)}
    result = steps.first_lines(
        spark,
        write_files(
            tmp_path, files | {"blank.csv": ["", "x"], "late.csv": ["earlier"]}
        ),
    )
    # This change is only visible if the read is deferred until the tasks run.
    (tmp_path / "late.csv").write_bytes("\ufeffnew\r\n".encode())
    assert dict(result.collect()) == {name: files[name][0] for name in files} | {
        "blank.csv": "",
        "late.csv": "new",
    }
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "50"


def test_reads_single_gzip_file(spark, tmp_path):
    file = tmp_path / "movies.csv.gz"
    file.write_bytes(
        gzip.compress(
            f"{HEADER}\r\n{csv_line(movie(movie_facebook_likes=5))}\r\n".encode()
        )
    )
    assert read_lines(spark, str(file)).first().file_name == "movies.csv.gz"
    assert [
        row.movie_facebook_likes for row in read_movies(spark, str(file)).collect()
    ] == [5]


def test_missing_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no input at"):
        read_movies(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError, match="no table called movie_feed"):
        read_feed(spark, write_tables(tmp_path, movies=[]))


def test_load_skips_headers_and_quarantines_malformed_lines_idempotently(
    spark, tmp_path
):
    lines = [
        HEADER,
        csv_line(movie(gross="n/a")),
        "",
        'Color,"cut',
        HEADER,
        csv_line(movie(gross=" 5 ")),
    ]
    input_dir = write_files(tmp_path / "in", {"a.csv": lines})
    out = str(tmp_path / "out")
    for _ in range(2):
        loading.load_movies_csv(spark, input_dir, out)
    assert_same_rows(read_movies(spark, out).select("gross").collect(), [(None,), (5,)])
    assert Output(spark, out).read_table("movies").columns == [
        "line_id",
        "file_name",
        "line_no",
        *MOVIE_COLUMNS,
    ]
    malformed = Output(spark, out).read_table("broken_lines").drop("line_id")
    assert_same_rows(
        malformed.collect(), [("a.csv", 3, ""), ("a.csv", 4, 'Color,"cut')]
    )


def test_csv_export_matches_returned_lines_and_round_trips(spark, odd_tables, tmp_path):
    returned_lines = [
        row.line_text
        for row in loading.export_movies_csv(spark, odd_tables, tmp_path).collect()
    ]
    assert sorted(builders.read_published_lines(spark, tmp_path, "csv")) == sorted(
        [HEADER, *returned_lines]
    )
    expected = read_movies(spark, odd_tables).replace("", None)
    assert_same_rows(read_movies(spark, tmp_path).collect(), expected.collect())


def test_record_with_comment_prefix_is_exported_verbatim(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", movies=[movie(color="#x")])
    line = (
        loading.export_movies_csv(spark, input_dir, tmp_path / "out").first().line_text
    )
    assert line.startswith("#x,") and builders.read_published_lines(
        spark, tmp_path / "out", "csv"
    ) == [HEADER, line]


def test_each_exported_file_has_header_and_preserves_line_breaks(spark, tmp_path):
    titles = ["two\nlines", "carriage\rreturn", f"x\n{HEADER}\n"]
    for title in titles:
        input_dir = write_tables(
            tmp_path / "in",
            movies=[movie(movie_title=title, color="#1", aspect_ratio=1e-5)],
        )
    loading.export_movies_csv(spark, input_dir, tmp_path / "out")
    records = []
    for file in builders.list_published_files(spark, tmp_path / "out", "csv"):
        with file.open(newline="") as csv_file:
            reader = csv.DictReader(csv_file)
            assert tuple(reader.fieldnames) == MOVIE_COLUMNS
            records += [
                (row["color"], row["movie_title"], row["aspect_ratio"])
                for row in reader
            ]
    assert_same_rows(records, [("#1", title, "0.00001") for title in titles])


def test_export_with_row_count_mismatch_is_not_published(
    spark, odd_tables, tmp_path, monkeypatch
):
    original_write = loading.write_csv_lines

    def write_first_three_rows(lines, path, header):
        original_write(
            spark.createDataFrame(lines.collect()[:3], lines.schema), path, header
        )

    monkeypatch.setattr(loading, "write_csv_lines", write_first_three_rows)
    with pytest.raises(RuntimeError, match="The files hold 3 records"):
        loading.export_movies_csv(spark, odd_tables, tmp_path)
    assert Output(spark, tmp_path).current() is None


def test_drop_header_lines_preserves_order_across_blocks(spark, odd_tables, tmp_path):
    result = loading.drop_header_lines(spark, odd_tables, tmp_path, lines_per_block=20)
    assert_matches_sql(result, loading_sql.DROP_HEADER_LINES, odd_tables)
    ordered = result.orderBy("file_name", "new_line_no").collect()
    assert builders.read_published_lines(spark, tmp_path, "lines") == [
        row.line_text for row in ordered
    ]
    partitions = {
        unquote(file.parent.parent.name)
        for file in builders.list_published_files(spark, tmp_path, "lines")
    }
    assert partitions == {f"file_name={row.file_name}" for row in ordered}


def test_drop_header_lines_is_idempotent(spark, odd_tables, tmp_path):
    def run_job(input_dir, output_name):
        rows = loading.drop_header_lines(
            spark, input_dir, tmp_path / output_name, lines_per_block=50
        ).collect()
        files = builders.list_published_files(spark, tmp_path / output_name, "lines")
        return sorted(rows), [(file.parts[-3:-1], file.read_bytes()) for file in files]

    rows, layout = run_job(odd_tables, "once")
    assert run_job(tmp_path / "once", "twice") == (rows, layout)
    text_rows, text_layout = run_job(
        (Output(spark, tmp_path / "once").current().folder / "lines").path, "from text"
    )
    assert (sorted(row[1:] for row in text_rows), text_layout) == (
        sorted(row[1:] for row in rows),
        layout,
    )


def test_sparse_line_numbers_are_renumbered_consecutively(spark, tmp_path):
    line_numbers = [3, 4, 16_383, 16_384, 16_390, 10**12, 10**12 + 2]
    texts = ["a", HEADER, "b", HEADER, "c", "d", "e"]
    lines = [
        {"line_id": n, "file_name": "f", "line_no": n, "line_text": text}
        for n, text in zip(line_numbers, texts)
    ]
    result = loading.drop_header_lines(spark, write_tables(tmp_path, movie_lines=lines))
    assert sorted(result.select("new_line_no", "line_text").collect()) == list(
        enumerate("abcde", 1)
    )


def test_faces_by_color_reads_headerless_output(spark, tmp_path):
    record = csv_line(movie(facenumber_in_poster=2))
    input_dir = write_files(
        tmp_path / "in",
        {"a.csv": [HEADER, record] * 2, "b/c.csv": [], "d.csv": [HEADER]},
    )
    loading.drop_header_lines(spark, input_dir, tmp_path / "out")
    assert reports.faces_by_color(spark, tmp_path / "out").collect() == [("Color", 4)]


def test_full_ranking_is_sorted_across_part_files(
    spark, odd_tables, as_if_large, tmp_path
):
    ranking = (
        leaderboards.director_full_ranking(spark, odd_tables, tmp_path)
        .orderBy("place")
        .collect()
    )
    assert len(builders.list_published_files(spark, tmp_path, "report")) > 1
    lines = builders.read_published_lines(spark, tmp_path)
    names = [line.removeprefix("DIRECTOR NAME: ").split(", TOTAL")[0] for line in lines]
    assert names == [
        "null" if row.director_name is None else row.director_name for row in ranking
    ]
