"""Poisson bootstrap of the director leaderboard.

Scoring every director in a hundred resamples would take a hundred passes. Most of that work is
pruned without changing any resample's leaderboard:

* A resample's maximum for a measure is among that measure's top rows, provided one of them was sampled.
* Scoring the original top directors in a resample gives a lower bound on its leaderboard's cutoff score.
* A director's resampled means are bounded by the minimum and maximum of their own rows. Directors
  whose upper bound is below the lowest cutoff cannot appear on any leaderboard.
"""

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.measures import sum_columns
from reeltally.operators.joins import join_lookup, null_safe_join
from reeltally.operators.randomness import sample_poisson
from reeltally.operators.ranking import COMPARISON_DECIMALS, rank_top_n
from reeltally.operators.reuse import union_all
from reeltally.operators.scoring import (
    MEASURES,
    maxima,
    measure_means,
    score,
    aggregate_measures,
    with_scores,
)
from reeltally.sources.scratch import checkpoint, stage

# Number of top rows and extra directors to evaluate first. Affects performance only, not the result.
INITIAL_CANDIDATES = 64


def bootstrap_leaderboard_shares(
    measures_df: DataFrame,
    length: int,
    num_resamples: int,
    seed: int,
    head_start: int = INITIAL_CANDIDATES,
) -> DataFrame:
    """Return the top directors as ``(director_name, total_score, share)``.

    ``share`` is the fraction of resamples in which the director appears on the leaderboard.
    """
    df = stage(deduplicate_and_seed_rows(measures_df, seed))
    ranked = rank_top_n(
        score(aggregate_measures(df, "director_name", copies="copies")),
        length=length + head_start,
    )
    ranked = checkpoint(ranked)
    bootstrap = _BootstrapResamples(
        df, num_resamples, _resampled_maxima(df, num_resamples, head_start)
    )

    cutoffs = (
        bootstrap.lists(ranked, length)
        .where(F.col("place") == length)
        .select("total_score")
        .collect()
    )
    min_cutoff = (
        min(row.total_score for row in cutoffs)
        if len(cutoffs) == num_resamples
        else -math.inf
    )
    candidates = df.groupBy("director_name").agg(
        bootstrap.highest_total().alias("highest")
    )
    candidates = candidates.where(
        F.col("highest") >= min_cutoff - 2 * 10**-COMPARISON_DECIMALS
    )

    appearance_counts = (
        bootstrap.lists(candidates, length).groupBy("director_name").count()
    )
    leaders = null_safe_join(
        ranked.where(F.col("place") <= length),
        appearance_counts,
        ["director_name"],
        "left",
    )
    return leaders.select(
        "director_name",
        "total_score",
        (F.zeroifnull("count") / num_resamples).alias("share"),
    )


def deduplicate_and_seed_rows(measures_df: DataFrame, seed: int) -> DataFrame:
    """Deduplicate on the scoring columns, adding the occurrence count ``copies`` and a per-row ``seed``."""
    dedup_keys = ["director_name", "review_weight", *MEASURES]
    deduplicated = measures_df.groupBy(dedup_keys).agg(F.count("*").alias("copies"))
    return deduplicated.withColumn("seed", F.xxhash64(F.lit(seed), *dedup_keys))


def draw_resamples(df: DataFrame, num_resamples: int) -> DataFrame:
    """Emit each row once per ``resample`` that includes it, with ``copies`` set to the number of times it was drawn.

    Drawing each of n duplicate rows Poisson(1) times is equivalent to drawing one of them Poisson(n) times.
    """

    @F.pandas_udf("array<bigint>")
    def sample_counts(seeds: pd.Series, copies: pd.Series) -> pd.Series:
        return pd.Series(
            list(sample_poisson(seeds.to_numpy(), copies.to_numpy(), num_resamples))
        )

    draws = F.posexplode(sample_counts("seed", "copies")).alias("resample", "copies")
    return df.select(*df.drop("seed", "copies").columns, draws).where("copies > 0")


def _resampled_maxima(df: DataFrame, num_resamples: int, head_start: int) -> DataFrame:
    """Return one row of per-measure maxima for each non-empty resample."""
    top_df = union_all(
        df.orderBy(F.desc(measure), "seed")
        .limit(head_start)
        .withColumn("leads_in", F.lit(measure))
        for measure in MEASURES
    )
    aggs = [
        F.expr(f"max({name}) FILTER (WHERE leads_in = '{name}') AS {name}")
        for name in MEASURES
    ]
    maxima_df = checkpoint(
        draw_resamples(top_df.repartition(1), num_resamples)
        .groupBy("resample")
        .agg(*aggs)
        .dropna()
    )
    if maxima_df.count() == num_resamples:
        return maxima_df
    return checkpoint(
        maxima(
            aggregate_measures(draw_resamples(df, num_resamples), "resample"),
            "resample",
        )
    )


@dataclass(frozen=True)
class _BootstrapResamples:
    rows: DataFrame
    count: int
    scales: DataFrame

    def lists(self, directors: DataFrame, length: int) -> DataFrame:
        """Return each resample's leaderboard, restricted to the given directors."""
        df = join_lookup(
            self.rows, directors.select("director_name"), ["director_name"]
        )
        aggregates = aggregate_measures(
            draw_resamples(df, self.count), "resample", "director_name", copies="copies"
        )
        maxima_df = F.broadcast(
            self.scales.select("resample", F.struct(*MEASURES).alias("maxima"))
        )
        scored = with_scores(aggregates.join(maxima_df, "resample"), measure_means())
        return rank_top_n(scored, length=length, groups=["resample"])

    def highest_total(self) -> Column:
        """Return an aggregate expression for an upper bound on a director's total score across all resamples."""
        maxima_rows = self.scales.collect()
        terms = []
        for name in MEASURES:
            factors = [
                100 / row[name] if row[name] else 0.0 for row in maxima_rows
            ] or [0.0]
            terms.append(
                F.max(
                    F.greatest(F.col(name) * min(factors), F.col(name) * max(factors))
                )
            )
        # A weighted mean is only guaranteed to lie between the minimum and maximum if all weights are positive.
        return F.when(F.min("review_weight") > 0, sum_columns(*terms)).otherwise(
            math.inf
        )
