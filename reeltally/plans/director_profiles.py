"""Similarity, Pareto, clustering and PCA jobs over each director's five measure means."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.measures import sum_columns, ratio_or_zero
from reeltally.operators.cohort import DEFAULT_COHORT, Cohort
from reeltally.operators.joins import join_lookup, with_statistics
from reeltally.operators.neighbors import nearest_neighbors
from reeltally.operators.reuse import computed_once
from reeltally.operators.scoring import (
    MEASURES,
    rounded_measure_means,
    measure_means,
    get_cohort_measures,
    aggregate_measures,
)
from reeltally.operators.skyline import compute_pareto_tiers
from reeltally.sources.inputs import read_movies
from reeltally.sources.outputs import Output, create_empty_df
from reeltally.sources.scratch import checkpoint

# Relative tolerance: smaller differences between means are floating-point error caused by summation order.
NOISE = 1e-12

CLUSTERING_STARTS = 4
GOOD_EXPLAINED_SHARE = 0.45


def build_standardised_profiles(movies: DataFrame, cohort: Cohort) -> DataFrame:
    """Return row_count and the z-scores of the five measure means for each non-null director.

    A measure with no variance across directors is set to 0.
    """
    measures = get_cohort_measures(movies, cohort).filter("director_name IS NOT NULL")
    aggregates = aggregate_measures(measures, "director_name").withColumns(
        measure_means()
    )
    profiles = computed_once(aggregates.select("director_name", "row_count", *MEASURES))
    with_moments = with_statistics(
        profiles, "moments", profiles.agg(*map(_mean_and_stddev, MEASURES))
    )
    z_scores = {
        name: ratio_or_zero(
            F.expr(f"{name} - moments.{name}.mean"), f"moments.{name}.deviation"
        )
        for name in MEASURES
    }
    return checkpoint(with_moments.withColumns(z_scores).drop("moments"))


def similar_directors(
    spark: SparkSession,
    input_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    length: int = 5,
) -> DataFrame:
    """Return each director's nearest neighbors by standardised rating, profit and popularity."""
    profiles = build_standardised_profiles(read_movies(spark, input_dir), cohort)
    points = profiles.select(
        F.col("director_name").alias("name"), F.array(*MEASURES).alias("point")
    )
    neighbors = nearest_neighbors(points, length)
    return neighbors.selectExpr(
        "name AS director_name", "place", "neighbor AS similar_name", "distance"
    )


def director_pareto_tiers(
    spark: SparkSession, input_dir: str, cohort: Cohort = DEFAULT_COHORT, tiers: int = 3
) -> DataFrame:
    """Return the top Pareto tiers of directors over the five means, a ranking that requires no weights."""
    aggregates = aggregate_measures(
        get_cohort_measures(read_movies(spark, input_dir), cohort), "director_name"
    )
    directors = checkpoint(
        aggregates.select(
            "director_name", F.array(*rounded_measure_means().values()).alias("point")
        )
    )
    return join_lookup(
        directors, compute_pareto_tiers(directors, tiers), ["point"]
    ).drop("point")


def director_segments(
    spark: SparkSession,
    input_dir: str,
    cohort: Cohort = DEFAULT_COHORT,
    segments: int = 6,
) -> DataFrame:
    """Cluster profiles with k-means and return each director's segment and distance to its centroid."""
    profiles = build_standardised_profiles(read_movies(spark, input_dir), cohort)
    if profiles.isEmpty():
        return create_empty_df(
            spark,
            "director_name string, row_count bigint, segment int, distance double",
        )
    profiles = profiles.withColumn("features", array_to_vector(F.array(*MEASURES)))
    assignments = _fit_segments(profiles, segments).transform(profiles)
    centroids = assignments.groupBy("segment").agg(
        *[F.avg(name).alias(f"{name}_centre") for name in MEASURES]
    )
    distance = F.sqrt(
        sum_columns(*[F.expr(f"pow({name} - {name}_centre, 2)") for name in MEASURES])
    )
    assignments = assignments.join(F.broadcast(centroids), "segment")
    return assignments.select(
        "director_name", "row_count", "segment", distance.alias("distance")
    )


def learned_measure_weights(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cohort: Cohort = DEFAULT_COHORT,
) -> DataFrame:
    """Derive weights for the five measures from the first principal component of the profiles.

    Publishes the weights as ``weights`` and each director's weighted sum as ``director_scores``.
    """
    profiles = build_standardised_profiles(read_movies(spark, input_dir), cohort)
    mean_products = profiles.selectExpr(
        *[f"coalesce(avg({a} * {b}), 0)" for a in MEASURES for b in MEASURES]
    )
    covariances = np.reshape(mean_products.first(), (len(MEASURES), len(MEASURES)))
    eigenvalues, eigenvectors = np.linalg.eigh(covariances)
    weights = (
        eigenvectors[:, -1] if eigenvectors[:, -1].sum() >= 0 else -eigenvectors[:, -1]
    ).tolist()

    if covariances.trace() > 0:
        weight_map = F.map_from_arrays(F.lit(list(MEASURES)), F.lit(weights))
        variance_ratio = F.lit(float(eigenvalues[-1] / covariances.trace())).alias(
            "explained_share"
        )
        rows = spark.range(1, numPartitions=1).select(
            F.explode(weight_map).alias("measure", "weight"), variance_ratio
        )
    else:
        rows = create_empty_df(
            spark, "measure string, weight double, explained_share double"
        )
    weighted_sum = sum_columns(
        *[F.col(name) * weight for name, weight in zip(MEASURES, weights)]
    )
    with Output(spark, output_dir).publish() as version:
        version.write_table(
            "director_scores",
            profiles.select("director_name", weighted_sum.alias("score")),
        )
        return version.write_table("weights", rows)


def _mean_and_stddev(name: str) -> Column:
    has_variance = f"max({name}) - min({name}) > {NOISE} * max(abs({name}))"
    return F.expr(
        f"struct(avg({name}) AS mean, if({has_variance}, stddev_pop({name}), 0) AS deviation) AS {name}"
    )


def _fit_segments(profiles: DataFrame, segments: int) -> KMeansModel:
    """Return the best k-means model, retrying poor fits as an initialisation can waste clusters on outliers."""
    total_sum_of_squares = profiles.agg(
        sum_columns(*[F.sum(F.pow(name, 2)) for name in MEASURES])
    ).first()[0]
    models = []
    for seed in range(CLUSTERING_STARTS):
        models.append(
            KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment").fit(
                profiles
            )
        )
        if (
            models[-1].summary.trainingCost
            <= (1 - GOOD_EXPLAINED_SHARE) * total_sum_of_squares
        ):
            break
    return min(models, key=lambda model: model.summary.trainingCost)
