"""Leaderboard ranking.

Floating-point sums vary slightly with summation order, and therefore with partitioning. Scores are
rounded to six decimals for comparison. Ties are broken by name in code-point order, nulls last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.sliced_window import (
    SLICE_COLUMN,
    SlicedWindow,
    add_global_row_number,
)

COMPARISON_DECIMALS = 6
LEADERBOARD_LENGTH = 10


def rank_top_n(
    df: DataFrame,
    name: str = "director_name",
    length: int = LEADERBOARD_LENGTH,
    groups: Sequence[str] = (),
    score: str = "total_score",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``length`` rows of each group as ``(*groups, place, name, score, *keep)``.

    Each task emits only its local top rows. Without groups, the result is sorted by rank.
    """
    df, order_by = _with_sort_key(df.select(*groups, name, score, *keep), name, score)
    if groups:
        ranked = first_n_per_group(df, groups, order_by, length)
    else:
        rank = F.row_number().over(Window.orderBy(*order_by))
        ranked = df.orderBy(*order_by).limit(length).withColumn("place", rank)
    return ranked.select(*groups, "place", name, score, *keep)


def rank_all(
    df: DataFrame, name: str = "director_name", score: str = "total_score"
) -> DataFrame:
    """Rank all rows with a distributed sort, returning ``(place, name, score)`` in rank order."""
    df, order_by = _with_sort_key(df.select(name, score), name, score)
    return add_global_row_number(df, order_by, "place").select("place", name, score)


def first_n_per_group(
    df: DataFrame, groups: Sequence[str], order_by: Sequence[Column | str], length: int
) -> DataFrame:
    """Return the first ``length`` rows of each group, with their row number in ``place``."""
    # Up to this threshold, Spark applies the per-group limit within each task before the shuffle.
    if length <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "place", F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
        )
    else:
        window = SlicedWindow(groups, order_by)
        ranked = window.running_sum(window.slice(df), F.lit(1), "place").drop(
            SLICE_COLUMN
        )
    return ranked.filter(F.col("place") <= length).withColumn(
        "place", F.col("place").cast("int")
    )


def _with_sort_key(
    df: DataFrame, name: str, score: str
) -> tuple[DataFrame, list[Column]]:
    rounded = df.withColumn("_compared", F.round(score, COMPARISON_DECIMALS))
    return rounded, [F.desc("_compared"), F.asc_nulls_last(name)]
