import pytest

from reeltally.plans import breakdowns, breakdowns_sql
from reeltally.schema import ACTOR_COLUMNS
from tests.builders import movie, write_multi_file_tables, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows


def film(director, link, score, *actors):
    return movie(
        director_name=director,
        movie_link=link,
        imdb_score=score,
        **dict(zip(ACTOR_COLUMNS, actors)),
    )


@pytest.mark.parametrize("copies", [1, 30])
def test_director_actor_pairs_are_unaffected_by_director_skew(
    spark, as_if_large, tmp_path, copies
):
    # All names are fictional.
    ann_movies = [
        *[film("Ann", "a", 8.0, "Bo", " Bo", "Ann")] * 2,
        film(" Ann\t", "a", 2.0, None, "Cy", "Bo"),
        film("Ann", "b", 6.0, "", "Ann", "Bo"),
        film("Ann", "c", 1.0),
        film("Ann", "d", 5.0, " "),
        film("Ann", None, 9.0, "Cy"),
        film("Ann", "e", None, "Cy"),
    ]
    other_movies = [
        film(director, link, 3.0, "Bo")
        for director in (None, " ", "ANN")
        for link in ("a", "")
    ]
    result_df = breakdowns.director_actor_pairs(
        spark,
        write_multi_file_tables(tmp_path, movies=ann_movies * copies + other_movies),
    )
    expected = [
        ("Ann", "Bo", 2, 6.0, 5.0),
        ("Ann", "Ann", 2, 22 / 3, 5.0),
        ("ANN", "Bo", 2, 3.0, 3.0),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_shuffles_one_row_per_movie_not_per_actor(spark, shuffles, tmp_path):
    movies = [
        film(f"director {i % 100}", f"film {i}", i % 7 + 0.5, "x", "y", "z")
        for i in range(300)
    ]
    result_df = breakdowns.director_actor_pairs(
        spark, write_tables(tmp_path, movies=movies)
    )
    result_df.write.parquet(str(tmp_path / "out"))
    assert sum(shuffle.rows for shuffle in shuffles) == len(movies)
    assert_matches_sql(result_df, breakdowns_sql.DIRECTOR_ACTOR_PAIRS, tmp_path)


def test_heavily_duplicated_movies_are_aggregated_before_shuffle(
    spark, as_if_large, shuffles, tmp_path
):
    movies = [film("director", link, 5.0, "x") for link in ("a", "b")] * 500
    breakdowns.director_actor_pairs(
        spark, write_tables(tmp_path, movies=movies)
    ).write.parquet(str(tmp_path / "out"))
    assert max(shuffle.rows for shuffle in shuffles) < 10
