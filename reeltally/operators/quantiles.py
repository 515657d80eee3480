"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.measures import weighted_mean
from reeltally.operators.joins import join_lookup
from reeltally.operators.sliced_window import SLICE_COLUMN, SlicedWindow


def cumulative_counts(
    df: DataFrame, groups: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with value_count, count_so_far, group_count and group_mean.

    Spark's exact ``percentile`` collects a group's values in one task; this distributes the sort across tasks.
    """
    window = SlicedWindow(groups, [value_col])
    counts = window.slice(
        df.groupBy(*groups, value_col).agg(F.count("*").alias("value_count"))
    )
    mean = weighted_mean(F.col(value_col), F.col("value_count"))
    totals = counts.groupBy(*groups).agg(
        F.sum("value_count").alias("group_count"), mean.alias("group_mean")
    )
    counts = join_lookup(counts, totals, groups)
    return window.running_sum(counts, F.col("value_count"), "count_so_far").drop(
        SLICE_COLUMN
    )


def quartile(value_col: str, k: int) -> Column:
    """Return an aggregate over ``cumulative_counts`` for quartile ``k``: the value at rank ``ceil(n * k / 4)``."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE 4 * count_so_far >= {k} * group_count)"
    )
