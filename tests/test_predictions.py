"""Tests that evaluate the models on held-out data."""

import random

import numpy as np
import pytest

from reeltally.plans import budgets, predictions, steps
from tests.builders import movie, read_rows, write_tables


@pytest.fixture(scope="module")
def sample(data_dir):
    return data_dir / "sf0.01"


def compute_rmse(predicted, actual):
    return np.sqrt(np.mean((predicted - actual) ** 2))


def is_recent(row):
    return (row["title_year"] or 0) >= 2018


def collect_sorted_values(df, column):
    return np.sort(df.toPandas()[column])


def test_score_model_beats_mean_baseline(spark, sample):
    movies = read_rows(sample, "movies")
    y_train = [
        row["imdb_score"]
        for row in movies
        if row["title_year"] and not is_recent(row) and row["imdb_score"]
    ]
    result = predictions.predict_score(spark, sample).toPandas()
    assert len(result) == sum(map(is_recent, movies))
    rated = result.dropna(subset="imdb_score")
    assert compute_rmse(rated.predicted_score, rated.imdb_score) <= 0.7 * compute_rmse(
        np.mean(y_train), rated.imdb_score
    )


def test_profitability_model_meets_auc_threshold(spark, sample):
    result = predictions.predict_profitable(spark, sample).toPandas()
    positives, negatives = (
        result.probability[result.profitable == label].to_numpy()
        for label in (True, False)
    )
    assert np.mean(positives[:, None] > negatives) >= 0.75


def test_gross_model_beats_mean_baseline_on_held_out_years(spark, sample):
    result = predictions.estimate_missing_gross(spark, sample).toPandas()
    assert result.filled_gross.equals(
        result.gross.fillna(result.estimated_gross).rename("filled_gross")
    )
    labeled = result.dropna(subset="gross")
    held_out = labeled.title_year % 5 == 0
    log_gross = np.log1p(labeled.gross)
    baseline_rmse = compute_rmse(log_gross[~held_out].mean(), log_gross[held_out])
    assert (
        compute_rmse(np.log1p(labeled.estimated_gross[held_out]), log_gross[held_out])
        <= 0.55 * baseline_rmse
    )


def test_recent_scores_do_not_leak_into_predictions(spark, odd_tables, tmp_path):
    modified = [
        row | {"imdb_score": 1.0} if is_recent(row) else row
        for row in read_rows(odd_tables, "movies")
    ]
    before, after = (
        collect_sorted_values(
            predictions.predict_score(spark, input_dir), "predicted_score"
        )
        for input_dir in (odd_tables, write_tables(tmp_path, movies=modified))
    )
    assert after == pytest.approx(before) and 1 <= before.min() and before.max() <= 10


def test_rows_with_null_year_do_not_affect_predictions(spark, odd_tables, tmp_path):
    undated = [
        movie(genres="|".join(f"new {n}" for n in range(30)), imdb_score=1.0)
    ] * 500
    before, after = (
        collect_sorted_values(
            predictions.predict_score(spark, input_dir), "predicted_score"
        )
        for input_dir in (
            odd_tables,
            write_tables(tmp_path, movies=read_rows(odd_tables, "movies") + undated),
        )
    )
    assert after == pytest.approx(before)


def test_score_model_learns_rarest_of_forty_genres(spark, tmp_path):
    train_rows = [
        movie(title_year=2000, genres=f"genre {n}", imdb_score=5.0) for n in range(39)
    ] * 20
    train_rows += [movie(title_year=2000, genres="rare", imdb_score=9.0)] * 5
    test_rows = [
        row | {"title_year": 2020} for row in (*train_rows[:39], train_rows[-1])
    ]
    result = predictions.predict_score(
        spark, write_tables(tmp_path, movies=train_rows + test_rows)
    ).collect()
    assert [row.predicted_score for row in result] == pytest.approx(
        [row.imdb_score for row in result], abs=0.05
    )


def test_logistic_regression_converges_to_observed_rates(spark, tmp_path):
    positive_counts = {"sure": 970, "even": 500, "hopeless": 20}
    train_rows = [
        movie(
            title_year=2000,
            movie_link=genre,
            genres=genre,
            budget=10,
            gross=20 * (n < count),
        )
        for genre, count in positive_counts.items()
        for n in range(1000)
    ]
    input_dir = write_tables(
        tmp_path,
        movies=train_rows + [row | {"title_year": 2020} for row in train_rows[::1000]],
    )
    actual = {
        row.movie_link: 1000 * row.probability
        for row in predictions.predict_profitable(spark, input_dir).collect()
    }
    assert actual == pytest.approx(positive_counts, abs=2)


def test_post_release_columns_do_not_leak_into_probabilities(
    spark, odd_tables, tmp_path
):
    overrides = dict.fromkeys(predictions.KNOWN_AFTER_RELEASE, 1)
    movies = read_rows(odd_tables, "movies")
    modified = [
        row | overrides if is_recent(row) and row["gross"] is not None else row
        for row in movies
    ]
    before, after = (
        collect_sorted_values(
            predictions.predict_profitable(spark, input_dir), "probability"
        )
        for input_dir in (odd_tables, write_tables(tmp_path, movies=modified))
    )
    assert after == pytest.approx(before) and 0 <= before.min() and before.max() <= 1


def test_held_out_gross_does_not_leak_into_estimates(spark, odd_tables, tmp_path):
    movies = read_rows(odd_tables, "movies")
    modified = [
        row | {"gross": 1} if (row["title_year"] or 1) % 5 == 0 else row
        for row in movies
    ]
    before, after = (
        collect_sorted_values(
            predictions.estimate_missing_gross(spark, input_dir), "estimated_gross"
        )
        for input_dir in (odd_tables, write_tables(tmp_path, movies=modified))
    )
    assert (
        after == pytest.approx(before)
        and len(before) == len(movies)
        and before.min() >= 0
    )


def test_models_fit_on_single_training_row(spark, tmp_path):
    train_row = movie(title_year=2001, imdb_score=7.0, gross=99, budget=10)
    input_dir = write_tables(
        tmp_path,
        movies=[train_row, movie(title_year=2020, gross=1, budget=10**15, duration=-1)],
    )
    assert predictions.predict_score(
        spark, input_dir
    ).first().predicted_score == pytest.approx(7)
    assert predictions.predict_profitable(spark, input_dir).first().probability > 0.9
    assert predictions.estimate_missing_gross(
        spark, input_dir
    ).first().estimated_gross == pytest.approx(99)


def test_repairs_injected_budget_errors_and_preserves_valid_budgets(
    spark, sample, tmp_path
):
    # Inject synthetic errors: budgets in a fictional country's currency at 250:1, and budgets in thousands.
    rng, movies, expected = random.Random(2), [], {}
    for i, row in enumerate(read_rows(sample, "movies")):
        if not (
            row["gross"] and row["budget"] and 0.1 < row["gross"] / row["budget"] < 10
        ):
            continue
        country = "Lyonesse" if i % 10 == 0 else "Avalon"
        factor = (
            rng.choice((1, 1, 250))
            if country == "Lyonesse"
            else rng.choice((1,) * 50 + (0.001,))
        )
        expected[str(i)] = (
            row["budget"],
            {1: "none", 250: "currency", 0.001: "unit"}[factor],
        )
        movies.append(
            row
            | {
                "movie_link": str(i),
                "country": country,
                "budget": int(row["budget"] * factor),
            }
        )
    edge_cases = [movie(budget=budget) for budget in (None, 0, -5)]
    result = budgets.repair_budget_units(
        spark, write_tables(tmp_path, movies=movies + edge_cases)
    ).collect()

    assert len(result) == len(movies) + len(edge_cases)
    assert all(
        (row.repair, row.repaired_budget) == ("none", row.budget)
        for row in result
        if row.movie_link is None
    )
    for repair, min_recall in {"none": 0.995, "currency": 0.97, "unit": 0.97}.items():
        rows = [
            row
            for row in result
            if row.movie_link and expected[row.movie_link][1] == repair
        ]
        restored = [
            row
            for row in rows
            if abs(row.repaired_budget / expected[row.movie_link][0] - 1) < 0.2
        ]
        assert (
            sum(row.repair == repair for row in restored) >= min_recall * len(rows) > 0
        )


def test_max_profit_ratio_comes_from_valid_outlier_not_budget_errors(
    spark, sample, tmp_path
):
    # The budget errors and the high-grossing outlier are synthetic.
    complete = [
        row for row in read_rows(sample, "movies") if row["gross"] and row["budget"]
    ]
    valid = [row for row in complete if 0.1 < row["gross"] / row["budget"] < 10]
    typical = sorted(
        (row for row in valid if 1 < row["gross"] / row["budget"] < 3),
        key=lambda row: row["budget"],
    )
    typical = typical[len(typical) // 2 :][:40]
    corrupted = [
        row | {"movie_link": "slip", "budget": row["budget"] // n}
        for row in typical
        for n in (30, 100)
    ]
    outlier = typical[0] | {"movie_link": "hit", "gross": 60 * typical[0]["budget"]}
    result = budgets.repair_budget_units(
        spark, write_tables(tmp_path, movies=[*valid, *corrupted, outlier])
    ).collect()
    top_row = max(result, key=lambda row: row.repaired_profit_ratio)
    assert (top_row.movie_link, top_row.repair, top_row.repaired_profit_ratio) == (
        "hit",
        "none",
        59,
    )
    assert all(
        row.repair != "none" and row.repaired_profit_ratio < 9
        for row in result
        if row.movie_link == "slip"
    )


def test_provided_exchange_rate_restores_budgets_exactly(spark, sample, tmp_path):
    complete = [
        row for row in read_rows(sample, "movies") if row["gross"] and row["budget"]
    ]
    valid = [
        row | {"country": "Avalon"}
        for row in complete
        if 0.5 < row["gross"] / row["budget"] < 2
    ]
    corrupted = [
        row | {"country": "Lyonesse", "budget": 250 * row["budget"]}
        for row in valid[:30]
    ]
    rates = [
        {"country": " lyonesse", "rate": rate}
        for rate in (249.0, 250.0, 251.0, 0.0, -1.0, None)
    ]
    result = budgets.repair_budget_units(
        spark, write_tables(tmp_path, movies=valid + corrupted, exchange_rates=rates)
    )
    restored = [
        row.repaired_budget for row in result.where("repair = 'currency'").collect()
    ]
    assert sorted(restored) == sorted(row["budget"] for row in valid[:30])


def test_repaired_leaderboard_trains_gross_model_on_all_years(spark, tmp_path):
    labeled = [movie(director_name="Ann", title_year=2000, budget=1000, gross=3000)] * 5
    input_dir = write_tables(
        tmp_path,
        movies=[*labeled, movie(director_name="Bo", title_year=2000, budget=1000)],
    )
    scores = [
        row.profit_score
        for row in budgets.top_directors_repaired(spark, input_dir).collect()
    ]
    assert scores == pytest.approx([100, 100])


def test_budget_in_thousands_does_not_distort_repaired_leaderboard(
    spark, sample, tmp_path
):
    movies = read_rows(sample, "movies")
    complete = (row for row in movies if row["gross"] and row["budget"])
    typical = next(row for row in complete if 0.8 < row["gross"] / row["budget"] < 1.2)
    corrupted = typical | {"director_name": "Lucky", "color": "Color"}
    corrupted |= {"num_critic_for_reviews": 101, "budget": typical["budget"] // 1000}
    input_dir = write_tables(tmp_path, movies=[*movies, corrupted])
    assert "Lucky" in {
        row.director_name for row in steps.leading_totals(spark, input_dir).collect()
    }
    leaderboard = budgets.top_directors_repaired(spark, input_dir).collect()
    assert [row.place for row in leaderboard] == list(range(1, 11))
    assert "Lucky" not in {row.director_name for row in leaderboard}
