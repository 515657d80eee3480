"""Sketch and bootstrap estimates for metrics that would need a full shuffle or have no exact answer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.cohort import DEFAULT_COHORT, Cohort
from reeltally.operators.joins import with_statistics
from reeltally.operators.ranking import LEADERBOARD_LENGTH
from reeltally.operators.resampling import bootstrap_leaderboard_shares
from reeltally.operators.reuse import computed_once
from reeltally.operators.scoring import MEASURES, unpivot_measures, get_cohort_measures
from reeltally.sources.inputs import read_movies

# 2**15 registers give a standard error of 0.6%, which keeps estimates well within 5%.
SKETCH_BITS = 15
PERCENTS = (1, 25, 50, 75, 90, 99)
RANK_ERROR = 0.0004
FREQUENT_SHARE = 0.005
RESAMPLES = 100


def approx_distinct_by_language(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct movie and director counts per language and overall.

    The total merges the per-language HyperLogLog sketches, so the table is scanned only once.
    """
    columns_by_alias = {
        "approx_movies": "movie_link",
        "approx_directors": "director_name",
    }
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    sketches = [
        F.expr(
            f"hll_sketch_agg(xxhash64({column}), {SKETCH_BITS}) FILTER (WHERE {column} IS NOT NULL)"
        ).alias(name)
        for name, column in columns_by_alias.items()
    ]
    by_language = computed_once(
        read_movies(spark, input_dir)
        .groupBy("language")
        .agg(F.count("*").alias("row_count"), *sketches)
    )
    total = by_language.agg(
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        *[F.hll_union_agg(name).alias(name) for name in columns_by_alias],
    )
    rollup = by_language.withColumn("is_total", F.lit(False)).unionByName(
        total.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )
    estimates = [F.hll_sketch_estimate(name).alias(name) for name in columns_by_alias]
    return rollup.select("is_total", "language", "row_count", *estimates)


def approx_measure_quantiles(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Estimate percentiles of the five measures to show how far each maximum is from typical values."""
    probabilities = [percent / 100 for percent in PERCENTS]
    sketches = [
        F.percentile_approx(
            F.col(measure).cast("double"), probabilities, round(1 / RANK_ERROR)
        ).alias(measure)
        for measure in MEASURES
    ]
    measures = get_cohort_measures(read_movies(spark, input_dir), cohort)
    percentiles = measures.agg(F.count("*").alias("row_count"), *sketches)
    by_percent = F.explode(F.map_from_arrays(F.lit(list(PERCENTS)), "value")).alias(
        "pct", "approx_value"
    )
    return unpivot_measures(percentiles, "row_count").select(
        "measure", by_percent, "row_count"
    )


def approx_frequent_directors(
    spark: SparkSession, input_dir: str, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Find heavy hitters among non-null director names, such as studio pseudonyms.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives. A
    second pass counts only those candidates, so the long tail of names is never shuffled.
    """
    names = read_movies(spark, input_dir).select("director_name").dropna()
    sketch = names.freqItems(["director_name"], min_share / 2)
    candidates = F.broadcast(
        sketch.select(F.explode("director_name_freqItems").alias("candidate"))
    )
    joined = names.join(candidates, F.expr("director_name = candidate"), "left")
    counts = computed_once(joined.groupBy("candidate").count())
    return (
        with_statistics(counts, "total", counts.selectExpr("sum(count) AS rows"))
        .filter(
            F.col("candidate").isNotNull()
            & (F.col("count") / F.col("total.rows") >= min_share)
        )
        .selectExpr(
            "candidate AS director_name",
            "count AS approx_rows",
            "total.rows AS total_rows",
        )
    )


def leaderboard_stability(
    spark: SparkSession,
    input_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return the fraction of bootstrap resamples in which each top-ten director stays in the top ten.

    Each resample gives every cohort row a Poisson(1) weight and is scored against its own maxima.
    """
    measures = get_cohort_measures(read_movies(spark, input_dir), cohort)
    shares = bootstrap_leaderboard_shares(measures, LEADERBOARD_LENGTH, resamples, seed)
    return shares.withColumnRenamed("share", "top_ten_share")
