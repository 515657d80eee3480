from datetime import UTC, timedelta

from reeltally.plans import versions, versions_sql
from reeltally.sources.outputs import Output
from tests.builders import (
    BASE_TIMESTAMP,
    read_rows,
    reading,
    write_multi_file_tables,
    write_tables,
)
from tests.comparison import assert_matches_sql


def test_late_arriving_readings_update_validity_intervals(spark, tmp_path):
    def ingest_batch(name, *readings):
        feed = [
            reading(id_, hour, movie_link="film", budget=budget, gross=id_)
            for id_, hour, budget in readings
        ]
        history_df = versions.movie_version_history(
            spark, write_tables(tmp_path / name, movie_feed=feed), tmp_path / "out"
        )
        rows = history_df.orderBy("version_no").collect()
        assert [row.version_no for row in rows] == list(range(1, len(rows) + 1))
        return [
            (
                row.budget,
                to_hour_offset(row.valid_from),
                to_hour_offset(row.valid_to),
                row.readings,
            )
            for row in rows
        ]

    def to_hour_offset(timestamp):
        return timestamp and (timestamp.astimezone(UTC) - BASE_TIMESTAMP) / timedelta(
            hours=1
        )

    assert ingest_batch("first", (1, 10, 5), (2, 30, 5), (3, 400, None)) == [
        (5, 10, 400, 2),
        (None, 400, None, 1),
    ]
    assert ingest_batch("late", (4, 20, 6)) == [
        (5, 10, 20, 1),
        (6, 20, 30, 1),
        (5, 30, 400, 1),
        (None, 400, None, 1),
    ]
    assert ingest_batch("same moment", (5, 400, 5)) == [
        (5, 10, 20, 1),
        (6, 20, 30, 1),
        (5, 30, None, 2),
    ]
    history = versions.VersionHistory(Output(spark, tmp_path / "out"))
    actual = [
        [
            row.budget
            for row in history.as_of(BASE_TIMESTAMP + timedelta(hours=hour)).collect()
        ]
        for hour in (9, 20, 30)
    ]
    assert actual == [[], [6], [5]]


def test_handles_out_of_order_and_replayed_batches(spark, odd_tables, tmp_path):
    feed = read_rows(odd_tables, "movie_feed")
    batch_dirs = [
        write_tables(tmp_path / str(index), movie_feed=rows)
        for index, rows in enumerate((feed[60:], feed[:70]))
    ]
    for batch_dir in (*batch_dirs, batch_dirs[1]):
        history_df = versions.movie_version_history(spark, batch_dir, tmp_path / "out")
    assert_matches_sql(history_df, versions_sql.MOVIE_VERSION_HISTORY, odd_tables)


def test_versions_span_time_slices_and_valid_readings_are_logged_once(
    spark, as_if_large, tmp_path
):
    valid_readings = [
        reading(hour, hour, movie_link="film", budget=5 if 70 <= hour < 73 else None)
        for hour in range(100)
    ]
    valid_readings += [
        reading(100, 0, movie_link=""),
        reading(101, 0, movie_link="film "),
    ]
    ignored_readings = [
        reading(-1, 30, movie_link="film", budget=9),
        reading(-2, None, movie_link="film"),
        reading(-3, 1),
    ]
    input_dir = write_multi_file_tables(
        tmp_path / "in",
        movie_feed=valid_readings + ignored_readings + valid_readings[60:80],
    )
    for _ in range(2):
        history_df = versions.movie_version_history(spark, input_dir, tmp_path / "out")
        assert_matches_sql(history_df, versions_sql.MOVIE_VERSION_HISTORY, input_dir)
    logged_readings = spark.read.parquet(str(tmp_path / "out" / "readings")).collect()
    assert sorted(row.record_id for row in logged_readings) == list(range(102))


def test_version_numbering_shuffles_exclude_tracked_columns(spark, shuffles, tmp_path):
    feed = [reading(id_, id_, movie_link=f"film {id_ % 10}") for id_ in range(200)]
    versions.movie_version_history(spark, write_tables(tmp_path, movie_feed=feed))
    # Full readings are shuffled for deduplication, time slicing, change detection and logging.
    # Any other shuffle with tracked columns contains only the ten version rows.
    assert sum(
        shuffle.rows for shuffle in shuffles if "plot_keywords" in shuffle.schema
    ) < 4.5 * len(feed)
