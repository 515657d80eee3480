"""Test that sketches stay within their error bounds and that the pruned bootstrap matches the full bootstrap."""

import numpy as np
import pytest

from reeltally.operators.cohort import DEFAULT_COHORT
from reeltally.operators.randomness import sample_poisson
from reeltally.operators.ranking import rank_top_n
from reeltally.operators.resampling import (
    draw_resamples,
    bootstrap_leaderboard_shares,
    deduplicate_and_seed_rows,
)
from reeltally.operators.scoring import (
    get_cohort_measures,
    score_within_groups,
    aggregate_measures,
)
from reeltally.plans import estimates, shared_sql
from reeltally.sources.inputs import read_movies
from tests.builders import movie, write_tables
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_tables, data_dir):
    return odd_tables if request.param == "odd" else data_dir / request.param


def test_distinct_counts_are_within_five_percent(spark, folder):
    sql = """SELECT grouping(language) = 1, language, count(*), count(DISTINCT movie_link),
             count(DISTINCT director_name) FROM movies GROUP BY ROLLUP (language)"""
    exact = {row[:2]: row[2:] for row in run_sql(sql, folder)[1]}
    estimated = {
        row[:2]: row[2:]
        for row in estimates.approx_distinct_by_language(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, (row_count, *distinct_counts) in exact.items():
        assert estimated[group][0] == row_count
        assert estimated[group][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_quantiles_are_input_values_within_rank_error_bound(spark, folder):
    _, rows = run_sql(
        f"SELECT {', '.join(shared_sql.MEASURES)} FROM {shared_sql.COHORT}", folder
    )
    values = dict(zip(shared_sql.MEASURES, np.array(rows).T))
    quantiles = estimates.approx_measure_quantiles(spark, folder).collect()
    assert len({row[:2] for row in quantiles}) == 30
    for measure, percentile, value, count in quantiles:
        assert count == len(rows) and value in values[measure]
        assert np.sum(values[measure] < value) <= (percentile / 100 + 0.001) * count + 1
        assert (
            np.sum(values[measure] <= value) >= (percentile / 100 - 0.001) * count - 1
        )


def test_detects_heavy_hitter_at_frequency_threshold(spark, tmp_path):
    for part in range(4):
        names = (
            ["Just enough"] * 5 + [f"Director {part} {n}" for n in range(995)] + [None]
        )
        input_dir = write_tables(
            tmp_path, movies=[movie(director_name=name) for name in names]
        )
    assert estimates.approx_frequent_directors(spark, input_dir).collect() == [
        ("Just enough", 20, 4000)
    ]


@pytest.mark.parametrize("mean", [1, 7, 10**9])
def test_samples_follow_poisson_distribution(mean):
    samples = sample_poisson(
        np.random.default_rng(0).integers(-(2**63), 2**63, 2000),
        np.full(2000, mean),
        100,
    )
    assert samples.mean() == pytest.approx(mean, rel=0.01)
    assert samples.var() == pytest.approx(mean, rel=0.02)
    assert np.mean(samples == 0) == pytest.approx(np.exp(-mean), abs=0.005)


@pytest.mark.parametrize(
    ("source", "head_start"), [("sf0.01", 64), ("odd", 64), ("odd", 1), ("losses", 20)]
)
def test_pruning_preserves_bootstrap_shares(
    spark, data_dir, odd_tables, tmp_path, source, head_start
):
    unprofitable_movies = [
        movie(director_name=f"Director {n % 70}", gross=n, budget=200)
        for n in range(150)
    ]
    input_dirs = {
        "sf0.01": data_dir / "sf0.01",
        "odd": odd_tables,
        "losses": write_tables(tmp_path, movies=unprofitable_movies),
    }
    measures_df = get_cohort_measures(
        read_movies(spark, input_dirs[source]), DEFAULT_COHORT
    )
    unpruned_df = aggregate_measures(
        draw_resamples(deduplicate_and_seed_rows(measures_df, seed=4), 50),
        "resample",
        "director_name",
        copies="copies",
    )
    leaderboards_df = rank_top_n(
        score_within_groups(unpruned_df, "resample"), groups=["resample"]
    )
    appearance_counts = dict(leaderboards_df.groupBy("director_name").count().collect())
    shares = bootstrap_leaderboard_shares(
        measures_df, 10, 50, seed=4, head_start=head_start
    ).collect()
    assert [row.share for row in shares] == [
        appearance_counts.get(row.director_name, 0) / 50 for row in shares
    ]
    _, expected_leaderboard = run_sql(
        shared_sql.leaderboard("movies"), input_dirs[source]
    )
    assert_same_rows(
        [row[:2] for row in shares], [row[1:] for row in expected_leaderboard]
    )


def test_top_ten_share_matches_inclusion_probability_with_few_directors(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        movies=[movie(director_name=None)] + [movie(director_name="Prolific")] * 30,
    )
    shares = {
        row.director_name: row.top_ten_share
        for row in estimates.leaderboard_stability(spark, input_dir).collect()
    }
    assert shares == {"Prolific": 1.0, None: pytest.approx(1 - np.exp(-1), abs=0.15)}
