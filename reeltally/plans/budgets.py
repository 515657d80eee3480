"""Detect and repair budget and gross values that distort the profit component."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.measures import profit_ratio
from reeltally.functions.text import strip_padding
from reeltally.operators.cohort import DEFAULT_COHORT, Cohort
from reeltally.operators.joins import join_lookup
from reeltally.operators.models import Features
from reeltally.operators.quantiles import cumulative_counts, quartile
from reeltally.operators.ranking import LEADERBOARD_LENGTH, rank_top_n
from reeltally.operators.scoring import DIRECTOR_COLUMNS, score_directors
from reeltally.plans.predictions import KNOWN_AFTER_RELEASE, with_imputed_gross
from reeltally.schema import NUMERIC_COLUMNS
from reeltally.sources.inputs import read_exchange_rates, read_movies
from reeltally.sources.scratch import stage

FENCE_WIDTH = 1.5

# A gap is the log10 residual between the reported and expected budget.
SUSPECT_GAP = 1.0
EXPLAINED_GAP = 0.8
UNIT_GAP = 3
MODEST_GAP = 0.6

# Thresholds for inferring that some of a country's budgets are in its local currency.
CURRENCY_MIN_MOVIES = 3
CURRENCY_MIN_SHARE = 0.05


def profit_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return movies whose log return is more than 1.5 IQR outside their country's quartiles."""
    returns = (
        read_movies(spark, input_dir)
        .filter("gross > 0 AND budget > 0")
        .selectExpr(
            "country",
            "movie_link",
            "gross",
            "budget",
            "ln(gross / budget) AS log_return",
        )
    )
    q1 = quartile("log_return", 1)
    q3 = quartile("log_return", 3)
    margin = FENCE_WIDTH * (q3 - q1)
    fences = (
        cumulative_counts(returns, ["country"], "log_return")
        .groupBy("country")
        .agg((q1 - margin).alias("low"), (q3 + margin).alias("high"))
    )
    return (
        join_lookup(returns, fences, ["country"])
        .filter("log_return < low OR log_return > high")
        .groupBy(
            *returns.columns, F.expr("if(log_return < low, 'low', 'high') AS direction")
        )
        .agg(F.count("*").alias("row_count"))
    )


def with_repaired_budgets(
    movies: DataFrame, exchange_rates: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns plus budget repairs. ``keep`` must include movie_link, country and budget.

    A model of the expected budget is fitted on gross, audience and genre features, then refitted without
    outliers: budgets more than 10x too high or too low. A surprise hit also has a low budget relative to
    its gross, so a low budget is accepted if it is consistent with the pre-release features.

    If enough of a country's budgets are too high, they are assumed to be in local currency. The rate is the
    median of the country's ``exchange_rates``, falling back to the median of those movies' gaps. ``repair`` is

    * 'currency' for an outlier explained by this rate,
    * 'unit' for an outlier explained by a power of 1,000,
    * 'estimated' for any other low outlier. It is replaced with the expected budget, since it would
      otherwise set the maximum profit ratio,
    * 'unexplained' for any other high outlier. It is left unchanged, since it may be a real loss, and
    * 'none' for all other rows, including those with a null budget.
    """
    features = Features.without(("budget",))
    prerelease_features = Features.without(("budget", *KNOWN_AFTER_RELEASE))
    log_budget = F.log10("budget")
    training_df = features.rows(movies.filter("budget > 0"), "budget")
    inliers = training_df.filter(
        F.abs(log_budget - features.estimate(training_df, log_budget, default=None))
        <= SUSPECT_GAP
    )
    expected = features.estimate(inliers, log_budget, default=None).alias("expected")
    prerelease_expected = prerelease_features.estimate(
        inliers, log_budget, default=None
    ).alias("usual")
    estimates = stage(
        features.rows(movies, *keep).select(*keep, expected, prerelease_expected)
    )
    estimates = estimates.withColumn("gap", log_budget - F.col("expected"))

    gap = F.col("gap")
    unit_gap = F.round(gap / UNIT_GAP) * UNIT_GAP
    is_plausibly_low = (gap < 0) & (log_budget - F.col("usual") >= -MODEST_GAP)
    repair_type = (
        F.when(gap.isNull() | (F.abs(gap) <= SUSPECT_GAP) | is_plausibly_low, "none")
        .when(F.abs(gap - F.col("currency_gap")) <= EXPLAINED_GAP, "currency")
        .when(F.abs(gap - unit_gap) <= EXPLAINED_GAP, "unit")
        .when(gap < 0, "estimated")
        .otherwise("unexplained")
    )
    log_corrections = {
        "currency": F.col("currency_gap"),
        "unit": unit_gap,
        "estimated": gap,
    }
    log_correction = F.coalesce(
        *(
            F.when(F.col("repair") == name, value)
            for name, value in log_corrections.items()
        )
    )
    repaired_budget = F.coalesce(
        F.round(F.col("budget") / F.pow(10.0, log_correction)).try_cast("bigint"),
        "budget",
    )
    return (
        join_lookup(
            estimates,
            _compute_currency_gaps(estimates, exchange_rates),
            ["country"],
            "left",
        )
        .withColumn("repair", repair_type)
        .select(
            *keep,
            F.pow(10.0, "expected").alias("expected_budget"),
            "repair",
            repaired_budget.alias("repaired_budget"),
        )
    )


def repair_budget_units(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correct budgets entered in a local currency or the wrong unit, returning one row per input row."""
    output_cols = ("movie_link", "country", "gross", "budget")
    movies = with_repaired_budgets(
        read_movies(spark, input_dir),
        read_exchange_rates(spark, input_dir),
        output_cols,
    )
    ratios = {
        "profit_ratio": profit_ratio(),
        "repaired_profit_ratio": profit_ratio(budget="repaired_budget"),
    }
    return movies.withColumns(ratios)


def top_directors_repaired(
    spark: SparkSession,
    input_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    length: int = LEADERBOARD_LENGTH,
) -> DataFrame:
    """Rank the top directors after repairing budgets and imputing missing gross values."""
    required_cols = (
        "movie_link",
        "country",
        "color",
        "director_name",
        "genres",
        *NUMERIC_COLUMNS,
    )
    movies = with_repaired_budgets(
        read_movies(spark, input_dir),
        read_exchange_rates(spark, input_dir),
        required_cols,
    )
    movies = with_imputed_gross(
        movies.withColumn("budget", F.col("repaired_budget")), DIRECTOR_COLUMNS
    )
    scored = score_directors(movies.withColumn("gross", F.col("filled_gross")), cohort)
    return rank_top_n(scored, length=length, keep=["profit_score"])


def _compute_currency_gaps(
    estimates: DataFrame, exchange_rates: DataFrame
) -> DataFrame:
    """Return ``(country, currency_gap)`` for countries with local-currency budgets. Duplicate movies count once."""
    by_movie = estimates.filter("gap IS NOT NULL AND country IS NOT NULL").groupBy(
        "country", "movie_link", "budget"
    )
    country_key = F.lower(strip_padding("country"))
    country_rates = exchange_rates.filter("rate > 0").groupBy(
        country_key.alias("quoted_country")
    )
    country_rates = country_rates.agg(
        F.expr("log10(percentile_approx(rate, 0.5)) AS quoted_gap")
    )
    is_high_outlier = f"gap > {SUSPECT_GAP}"
    return (
        by_movie.agg(F.min("gap").alias("gap"))
        .groupBy("country")
        .agg(
            F.expr(
                f"percentile_approx(gap, 0.5) FILTER (WHERE {is_high_outlier}) AS currency_gap"
            ),
            F.expr(f"count_if({is_high_outlier}) AS suspects"),
            F.expr("count(*) AS movies"),
        )
        .filter(
            f"suspects >= greatest({CURRENCY_MIN_MOVIES}, {CURRENCY_MIN_SHARE} * movies)"
        )
        .join(country_rates, country_key == F.col("quoted_country"), "left")
        .selectExpr(
            "country", "coalesce(quoted_gap, round(currency_gap, 2)) AS currency_gap"
        )
    )
