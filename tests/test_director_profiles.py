"""Test the director profile jobs against brute-force NumPy implementations."""

import numpy as np
import pytest

from reeltally.operators.neighbors import nearest_neighbors
from reeltally.operators.skyline import compute_pareto_tiers
from reeltally.plans import director_profiles as jobs
from reeltally.plans import shared_sql
from reeltally.plans.scorecards import director_percentile_scores
from reeltally.sources.outputs import Output
from tests.builders import movie, write_tables
from tests.comparison import run_sql


def compute_standardized_profiles(input_dir):
    measures = ", ".join(shared_sql.MEASURES)
    _, rows = run_sql(
        f"SELECT director_name, {measures} FROM {shared_sql.means()} WHERE director_name NOTNULL",
        input_dir,
    )
    means = np.array([row[1:] for row in rows])
    return [row[0] for row in rows], (means - means.mean(axis=0)) / means.std(axis=0)


def assert_nearest_neighbors(pairs, names, points, count):
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    np.fill_diagonal(distances, np.inf)
    sorted_distances = np.sort(distances, axis=1)
    index_by_name = {name: i for i, name in enumerate(names)}
    expected_row_count = len(names) * min(count, len(names) - 1)
    assert (
        len(pairs)
        == len({(name, neighbor) for name, _, neighbor, _ in pairs})
        == expected_row_count
    )
    assert len({(name, rank) for name, rank, _, _ in pairs}) == expected_row_count
    for name, rank, neighbor, distance in pairs:
        assert distance == pytest.approx(
            distances[index_by_name[name], index_by_name[neighbor]], abs=1e-10
        )
        assert distance == pytest.approx(
            sorted_distances[index_by_name[name], rank - 1], abs=1e-8
        )


def test_similar_directors_are_exact_nearest_neighbors(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    assert_nearest_neighbors(
        jobs.similar_directors(spark, input_dir).collect(),
        *compute_standardized_profiles(input_dir),
        count=5,
    )


@pytest.mark.parametrize(
    ("size", "points_per_cell"), [(1, 10), (3, 10), (40, 2), (1500, 40), (1500, 1000)]
)
def test_nearest_neighbors_handles_duplicate_points_and_outliers(
    spark, size, points_per_cell
):
    points = np.random.default_rng(3).standard_cauchy((size, 5))
    points[: size // 3] = points[0]
    points[size // 2 :, 2] = 0
    names = [f"point {i}" for i in range(size)]
    points_df = spark.createDataFrame(
        list(zip(names, points.tolist())), ["name", "point"]
    )
    pairs_df = nearest_neighbors(points_df, 5, points_per_cell).select(
        "name", "place", "neighbor", "distance"
    )
    assert_nearest_neighbors(pairs_df.collect(), names, points, count=5)


@pytest.mark.parametrize(("trade_off", "points_per_cell"), [(0, 400), (1, 60)])
def test_pareto_tiers_match_brute_force_even_with_large_fronts(
    spark, trade_off, points_per_cell
):
    points = np.random.default_rng(5).integers(0, 9, (1200, 4)).astype(float)
    points[:, 0] -= 2 * trade_off * points[:, 1:].sum(axis=1)
    remaining = np.unique(points, axis=0)
    expected = {}
    for tier in (1, 2, 3):
        is_dominated = (
            (remaining[:, None] <= remaining).all(axis=2)
            & (remaining[:, None] < remaining).any(axis=2)
        ).any(axis=1)
        expected |= dict.fromkeys(map(tuple, remaining[~is_dominated]), tier)
        remaining = remaining[is_dominated]
    points_df = spark.createDataFrame(
        [(point,) for point in points.tolist()], ["point"]
    )
    actual = compute_pareto_tiers(points_df, 3, points_per_cell).collect()
    assert sorted((tuple(point), tier) for point, tier in actual) == sorted(
        expected.items()
    )


def test_segments_are_compact_and_report_distance_to_centroid(spark, data_dir):
    names, points = compute_standardized_profiles(data_dir / "sf0.01")
    rows = {
        row.director_name: row
        for row in jobs.director_segments(spark, data_dir / "sf0.01").collect()
    }
    segments = np.array([rows[name].segment for name in names])
    assert len(rows) == len(names) and set(segments) == set(range(6))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(names)), segments]
    assert [rows[name].distance for name in names] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.9
    assert np.sum(assigned_distances**2) <= 0.65 * np.sum(points**2)


def test_weights_match_first_principal_component(spark, odd_tables, tmp_path):
    names, points = compute_standardized_profiles(odd_tables)
    _, singular_values, components = np.linalg.svd(points)
    expected = components[0] * np.sign(components[0].sum())
    rows = {
        row.measure: row
        for row in jobs.learned_measure_weights(spark, odd_tables, tmp_path).collect()
    }
    assert [rows[measure].weight for measure in shared_sql.MEASURES] == pytest.approx(
        expected
    )
    assert rows["imdb_score"].explained_share == pytest.approx(
        singular_values[0] ** 2 / np.sum(singular_values**2)
    )
    scores = dict(Output(spark, tmp_path).read_table("director_scores").collect())
    assert [scores[name] for name in names] == pytest.approx(points @ expected)


def test_profiles_differing_only_by_floating_point_error_are_treated_as_equal(
    spark, tmp_path
):
    movies = [
        movie(director_name=f"Director {n}", imdb_score=6.6, num_voted_users=n)
        for n in range(30)
    ]
    input_dir = write_tables(tmp_path, movies=movies * 3)
    assert jobs.learned_measure_weights(spark, input_dir).isEmpty()
    assert [
        row.distance for row in jobs.director_segments(spark, input_dir).collect()
    ] == [0] * 30
    assert [
        row.distance for row in jobs.similar_directors(spark, input_dir).collect()
    ] == [0] * 150


def test_equal_means_at_rounding_boundary_have_same_percentile(spark, tmp_path):
    # The profit ratio is 2.3333346875; floating-point summation can put its mean on either side of that boundary.
    movies = [
        movie(director_name=str(n), gross=10_666_671, budget=3_200_000)
        for n in range(1, 30)
        for _ in range(n)
    ]
    percentiles_df = director_percentile_scores(
        spark, write_tables(tmp_path, movies=movies)
    )
    assert {row.profit_pct for row in percentiles_df.collect()} == {0}
