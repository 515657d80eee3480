import pytest

from reeltally.operators.scoring import score, aggregate_measures
from reeltally.plans import incremental, incremental_sql, scorecards, steps_sql
from reeltally.plans.cohorts import cohort_funnel_views, cohort_movie_measures
from reeltally.schema import HEADER
from reeltally.sources import keyed_table
from reeltally.sources.inputs import read_movies
from reeltally.sources.outputs import Output
from tests.builders import (
    csv_line,
    movie,
    read_rows,
    reading,
    write_files,
    write_tables,
)
from tests.comparison import assert_matches_sql


def test_upsert_is_order_independent_and_idempotent(spark, odd_tables, tmp_path):
    movies = read_rows(odd_tables, "movies")
    feed = read_rows(odd_tables, "movie_feed")
    out = tmp_path / "out"
    incremental.upsert_movies(
        spark,
        write_tables(tmp_path / "first", movies=movies, movie_feed=feed[250:]),
        out,
    )
    second_batch = write_tables(tmp_path / "second", movie_feed=feed[:260])
    incremental.upsert_movies(spark, second_batch, out)
    files_before = sorted(out.rglob("*"))
    assert_matches_sql(
        incremental.upsert_movies(spark, second_batch, out),
        incremental_sql.UPSERT_MOVIES,
        odd_tables,
    )
    assert sorted(out.rglob("*")) == files_before

    expected_unlinked = [None for row in movies if row["movie_link"] is None]
    expected_unlinked += {row["record_id"] for row in feed if row["movie_link"] is None}
    actual_unlinked = [
        row.record_id
        for row in incremental.MovieStore(Output(spark, out)).read_unlinked().collect()
    ]
    assert sorted(actual_unlinked, key=str) == sorted(expected_unlinked, key=str)


def test_interrupted_upsert_preserves_previous_version(spark, tmp_path, monkeypatch):
    out = tmp_path / "out"
    initial_load = write_tables(
        tmp_path / "first", movies=[movie(movie_link="film", gross=1)], movie_feed=[]
    )
    incremental.upsert_movies(spark, initial_load, out)
    batch = write_tables(
        tmp_path / "second", movie_feed=[reading(7, None, movie_link="film", gross=2)]
    )
    write_buckets = keyed_table._write_buckets

    def write_then_interrupt(*args):
        write_buckets(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(keyed_table, "_write_buckets", write_then_interrupt)
        incremental.upsert_movies(spark, batch, out)
    columns = ("gross", "record_id", "change_kind")
    assert incremental.MovieStore(Output(spark, out)).read().select(
        *columns
    ).collect() == [(1, None, "kept")]
    assert incremental.upsert_movies(spark, batch, out).select(*columns).collect() == [
        (2, 7, "updated")
    ]
    assert read_movies(spark, out).select("movie_link", "gross").collect() == [
        ("film", 2)
    ]


def test_reingested_file_replaces_its_partial_aggregates(spark, tmp_path):
    def ingest(batch_name, **likes_by_file):
        lines = {
            name: [
                HEADER,
                *(
                    csv_line(movie(director_name=" Ann", movie_facebook_likes=count))
                    for count in likes
                ),
            ]
            for name, likes in likes_by_file.items()
        }
        means = incremental.incremental_like_means(
            spark, write_files(tmp_path / batch_name, lines), tmp_path / "out"
        )
        return (
            means.filter("measure = 'movie_facebook_likes'").drop("measure").collect()
        )

    assert ingest("monday", a=[10, 20, 30]) == [("Ann", 60, 3, 20, 1)]
    assert ingest("tuesday", b=[100]) == [("Ann", 160, 4, 40, 2)]
    assert ingest("wednesday", a=[50]) == [("Ann", 150, 2, 75, 2)]
    assert ingest("thursday", b=[]) == [("Ann", 50, 1, 50, 1)]


def test_incremental_means_are_independent_of_file_batching(
    spark, odd_tables, tmp_path
):
    incremental.incremental_like_means(spark, odd_tables, tmp_path, files=["big.csv"])
    means = incremental.incremental_like_means(
        spark, odd_tables, tmp_path, files=["a b+c%/d.csv"]
    )
    assert_matches_sql(means, incremental_sql.INCREMENTAL_LIKE_MEANS, odd_tables)


def test_scores_feed_on_explicit_scale_without_movies_table(spark, tmp_path):
    record = reading(1, 0, imdb_score=5.0, gross=30, budget=10, movie_facebook_likes=7)
    input_dir = write_tables(tmp_path, movie_feed=[record, record])
    scored = scorecards.score_feed_on_fixed_scale(
        spark, input_dir, scale=[10, 1, 0, 5, None]
    )
    assert scored.collect() == [(1, None, 250.0, 1)]


def test_materialized_cohort_can_be_scored(spark, odd_tables, tmp_path):
    cohort_movie_measures(spark, odd_tables, tmp_path)
    scored = score(
        aggregate_measures(
            Output(spark, tmp_path).read_table("cohort_movie_measures"), "director_name"
        )
    )
    assert_matches_sql(
        scored.select("director_name", "total_score"),
        steps_sql.DIRECTOR_TOTALS,
        odd_tables,
    )


def test_funnel_stages_are_registered_as_views(spark, odd_tables):
    for row in cohort_funnel_views(spark, odd_tables).collect():
        assert (
            spark.sql(f"SELECT count(*) FROM {row.stage}").first()[0] == row.row_count
        )
