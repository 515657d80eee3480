"""Tests that streaming jobs match their batch results regardless of micro-batch boundaries or interruptions."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from reeltally.sources.outputs import Output
from reeltally.streaming import reports
from reeltally.streaming.runner import (
    MAX_RETAINED_RESULTS,
    PROGRESS_FOLDER,
    TriggerConfig,
)
from tests.builders import SCHEMAS, movie, reading, write_tables
from tests.comparison import assert_same_rows


def delete_batch_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a micro-batch's commit log entry to simulate a crash between writing its output and committing."""
    for commit_file in (output_dir / PROGRESS_FOLDER / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


def test_publishes_each_micro_batch_and_retains_only_latest_versions(spark, tmp_path):
    for _ in range(MAX_RETAINED_RESULTS + 1):
        input_dir = write_tables(tmp_path / "in", movies=[movie(imdb_score=6.0)])
    reports.stream_avg_score_by_language(
        spark, input_dir, tmp_path / "out", pace=TriggerConfig(files_per_batch=1)
    )
    versions = Output(spark, tmp_path / "out").published()
    assert [
        version.read_table("avg_score_by_language").first().row_count
        for version in versions
    ] == [4, 3, 2]


def test_scores_are_renormalized_when_maximum_decreases(spark, tmp_path):
    def ingest(*records):
        input_dir = write_tables(tmp_path / "in", movie_feed=records)
        return sorted(
            reports.stream_top_directors(spark, input_dir, tmp_path / "out").collect()
        )

    initial = reading(1, 5, movie_link="a", director_name="Ann", imdb_score=8.0)
    assert ingest(
        initial, reading(2, 5, movie_link="b", director_name="Bo", imdb_score=4.0)
    )[1] == (2, "Bo", 50.0)
    update = reading(3, 6, movie_link="a", director_name="Cy", imdb_score=2.0)
    late_record = reading(4, 1, movie_link="b", director_name="Di", imdb_score=10.0)
    assert ingest(update, late_record, initial) == [(1, "Bo", 100.0), (2, "Cy", 50.0)]


def test_single_record_micro_batch_reads_only_affected_bucket(spark, tmp_path):
    def ingest(*records):
        input_dir = write_tables(tmp_path / "in", movie_feed=records)
        return sorted(
            reports.stream_top_directors(
                spark, input_dir, tmp_path / "out", length=2
            ).collect()
        )

    ingest(
        *(
            reading(
                n, 0, movie_link=f"film/{n}", director_name=f"D{n}", imdb_score=n / 4
            )
            for n in range(41)
        )
    )
    for file in (tmp_path / "out/latest_readings").glob("*/rows/*/*.parquet"):
        if "film/40" not in pq.ParquetFile(file).read()["movie_link"].to_pylist():
            # Deliberately corrupt the other buckets so that reading any of them fails.
            file.write_bytes(b"damaged")
    leaderboard = ingest(
        reading(99, 1, movie_link="film/40", director_name="D40", imdb_score=1.0)
    )
    assert_same_rows(leaderboard, [(1, "D39", 100.0), (2, "D38", 100 * 38 / 39)])
