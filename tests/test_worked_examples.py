"""Tests against hand-calculated results, using multi-file tables. All movie data is synthetic."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from reeltally.plans import (
    budgets,
    cohorts,
    collaborations,
    history,
    leaderboards,
    steps,
    table_audits,
)
from reeltally.sources.inputs import read_movies
from tests.builders import (
    BASE_TIMESTAMP,
    movie,
    read_rows,
    reading,
    write_multi_file_tables,
)
from tests.comparison import assert_same_rows


def build_rated_movie(director, link, score):
    return {"director_name": director, "movie_link": link, "imdb_score": score}


def test_correlation_is_null_for_constant_measure(spark, data_dir, tmp_path):
    movies = [
        row | {"imdb_score": 7.1} for row in read_rows(data_dir / "sf0.01", "movies")
    ]
    pairs = cohorts.measure_correlations(
        spark, write_multi_file_tables(tmp_path, 4, movies=movies)
    ).collect()
    assert [pair.correlation is None for pair in pairs] == [
        "imdb_score" in pair[:2] for pair in pairs
    ]


def test_field_conflicts_include_differing_and_partially_null_values(spark, tmp_path):
    movies = [
        *(
            movie(movie_link="a", gross=gross, language="Welsh")
            for gross in (9, 10, 10)
        ),
        *(
            movie(movie_link="b", **{column: 5})
            for column in ("duration", "director_facebook_likes")
        ),
        *[movie(movie_link="c", gross=1)] * 2,
        *(movie(gross=gross) for gross in (1, 2)),
    ]
    assert sorted(
        table_audits.movie_field_conflicts(
            spark, write_multi_file_tables(tmp_path, movies=movies)
        ).collect()
    ) == [
        ("a", "gross", 3, 0, "9", "10"),
        ("b", "director_facebook_likes", 2, 1, "5", "5"),
        ("b", "duration", 2, 1, "5", "5"),
    ]


def test_delivery_audit_groups_by_received_date(spark, tmp_path):
    late_reading = reading(1, 23, movie_link="a") | {
        "received_at": BASE_TIMESTAMP + timedelta(hours=24)
    }
    early_reading = reading(2, 5, movie_link="a") | {"received_at": BASE_TIMESTAMP}
    feed = [
        late_reading,
        late_reading,
        late_reading,
        early_reading,
        reading(3, None, movie_link="a"),
        reading(4, 2),
    ]
    assert sorted(
        table_audits.feed_delivery_audit(
            spark, write_multi_file_tables(tmp_path, movie_feed=feed)
        ).collect()
    ) == [
        (date(2025, 1, 6), 3, 0, 0, 1, 1, 1, 0),
        (date(2025, 1, 7), 1, 2, 1, 0, 0, 0, 3600),
    ]


def test_top_keywords_require_min_movies_and_are_normalized_before_filtering(
    spark, tmp_path
):
    keyword_rows = [
        ("a", "sea|ship|sea", 8.0),
        ("b", "sea", 4.0),
        ("b", "sea", 4.0),
        ("c", "ship", 6.0),
        ("d", None, 10.0),
    ]
    movies = [
        movie(movie_link=link, plot_keywords=keywords, imdb_score=score)
        for link, keywords, score in keyword_rows
    ]
    input_dir = write_multi_file_tables(
        tmp_path,
        movies=movies
        + [movie(movie_link="e", plot_keywords="rare", imdb_score=9.0)] * 2,
    )
    actual = leaderboards.top_plot_keywords(spark, input_dir, min_movies=2).collect()
    assert_same_rows(actual, [(1, "ship", 70.0, 2), (2, "sea", 160 / 3, 2)])


def test_leaderboard_movement_reports_entries_exits_and_rank_changes(spark, tmp_path):
    movies = [
        movie(**build_rated_movie("Ann", "a", 9.0)),
        movie(**build_rated_movie("Bo", "b", 8.0)),
        movie(**build_rated_movie("Cy", "c", 7.0)),
    ]
    feed = [
        reading(1, 2, **build_rated_movie("Ann", "a", 1.0)),
        reading(2, 1, **build_rated_movie("Ann", "a", 10.0)),
    ]
    input_dir = write_multi_file_tables(
        tmp_path,
        movies=movies,
        movie_feed=[*feed, reading(3, 1, **build_rated_movie("Di", "d", 7.5))],
    )
    actual = history.leaderboard_movement(spark, input_dir, length=2).collect()
    assert sorted(actual) == [("Ann", 1, None), ("Bo", 2, 1), ("Di", None, 2)]


def test_weekly_leaderboard_forward_fills_latest_reading(spark, tmp_path):
    feed = [
        reading(1, 0, **build_rated_movie("Ann", "a", 8.0)),
        reading(2, 167, **build_rated_movie("Bo", "b", 4.0)),
        reading(3, 2 * 168, **build_rated_movie("Cy", "a", 2.0)),
    ]
    assert sorted(
        history.weekly_leaderboard_history(
            spark, write_multi_file_tables(tmp_path, movie_feed=feed)
        ).collect()
    ) == [
        (date(2025, 1, 6), 1, "Ann", 100.0),
        (date(2025, 1, 6), 2, "Bo", 50.0),
        (date(2025, 1, 20), 1, "Bo", 100.0),
        (date(2025, 1, 20), 2, "Cy", 50.0),
    ]


def test_trending_movies_use_seven_day_window_and_require_baseline(spark, tmp_path):
    likes = {
        ("a", 0): 10,
        ("a", 8): 25,
        ("b", 1): 5,
        ("b", 7): 20,
        ("b", 14): 19,
        ("c", 9): 99,
        ("c", 15): 500,
    }
    feed = [
        reading(record_id, 24 * day, movie_link=link, movie_facebook_likes=count)
        for record_id, ((link, day), count) in enumerate(likes.items())
    ]
    assert sorted(
        history.trending_movies(
            spark, write_multi_file_tables(tmp_path, movie_feed=feed * 2)
        ).collect()
    ) == [
        (date(2025, 1, 14), 1, "a", 25, 15),
        (date(2025, 1, 14), 2, "b", 20, 15),
        (date(2025, 1, 15), 1, "a", 25, 15),
        (date(2025, 1, 15), 2, "b", 20, 15),
        (date(2025, 1, 20), 1, "a", 25, 15),
    ]


def test_star_graph_center_has_highest_pagerank(spark, tmp_path):
    movies = [
        movie(director_name="Ann", actor_1_name=actor)
        for actor in ("Bo", "Bo", "Cy", "Ann")
    ]
    influence_df = collaborations.collaboration_influence(
        spark, write_multi_file_tables(tmp_path, movies=movies), iterations=1
    )
    leaf_rank = 0.05 + 0.85 / 6
    assert_same_rows(
        influence_df.collect(),
        [("Ann", 2, 0.05 + 0.85 * 2 / 3), ("Bo", 1, leaf_rank), ("Cy", 1, leaf_rank)],
    )


def test_actor_effects_are_fitted_to_director_residuals(spark, tmp_path):
    credits = [("Ann", "Xe", 8.0), ("Bo", "Yu", 4.0)]
    movies = [
        movie(director_name=director, actor_1_name=actor, imdb_score=score)
        for director, actor, score in credits
    ]
    effects_df = collaborations.director_actor_effects(
        spark, write_multi_file_tables(tmp_path, movies=movies), iterations=1
    )
    director_effect = 2 / (1 + collaborations.PRIOR_ROWS)
    actor_effect = (2 - director_effect) / (1 + collaborations.PRIOR_ROWS)
    expected = {
        "Ann": 6 + director_effect,
        "Bo": 6 - director_effect,
        "Xe": 6 + actor_effect,
        "Yu": 6 - actor_effect,
    }
    assert {
        row.person: row.adjusted_score for row in effects_df.collect()
    } == pytest.approx(expected)


def test_profit_outliers_are_detected_per_country(spark, tmp_path):
    gross_by_country = {
        "Avalon": [1, 90, 95, 100, 100, 100, 105, 110, 115, 5000, 5000],
        "Lyonesse": [5000, 5000],
    }
    movies = [
        movie(country=country, gross=gross, budget=100)
        for country in gross_by_country
        for gross in gross_by_country[country]
    ]
    assert_same_rows(
        budgets.profit_outliers(
            spark, write_multi_file_tables(tmp_path, movies=movies)
        ).collect(),
        [
            ("Avalon", None, 1, 100, math.log(0.01), "low", 1),
            ("Avalon", None, 5000, 100, math.log(50), "high", 2),
        ],
    )


def test_totals_are_sorted_descending_with_ties_broken_by_name(
    spark, as_if_large, tmp_path
):
    scores = {"Di": 2.0, None: 6.0, "Cy": 6.0, "Ed": 8.0, "Ann": 4.0, "Bo": 6.0}
    input_dir = write_multi_file_tables(
        tmp_path,
        movies=[movie(director_name=name, imdb_score=scores[name]) for name in scores],
    )
    names = [
        row.director_name for row in steps.sorted_totals(spark, input_dir).collect()
    ]
    assert names == ["Ed", "Bo", "Cy", None, "Ann", "Di"]


def test_cohort_sizes_computes_three_breakdowns_in_single_scan(
    spark, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    movies_df = read_movies(
        spark, write_multi_file_tables(tmp_path, movies=[movie(language="Welsh")] * 6)
    )
    monkeypatch.setattr(
        steps,
        "read_movies",
        lambda *_: movies_df.mapInArrow(count_rows, movies_df.schema),
    )
    assert (
        steps.cohort_sizes(spark, str(tmp_path)).agg(F.sum("row_count")).first()[0]
        == 18
    )
    assert rows_read.value == 6
