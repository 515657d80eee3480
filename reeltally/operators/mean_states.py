"""Partial aggregation states for means, stored as a sum and a count so they can be merged later."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def init_mean_states(df: DataFrame, value: Column, *keys: Column | str) -> DataFrame:
    """Create an initial state ``(*keys, value_sum, value_count)`` for each row."""
    initial_count = F.lit(1).cast("bigint")
    return df.select(
        *keys,
        value.cast("double").alias("value_sum"),
        initial_count.alias("value_count")
    )


def merge_mean_states(states: DataFrame, *keys: str) -> DataFrame:
    """Merge states by key, recording the number of merged states in ``parts``."""
    return states.groupBy(*keys).agg(
        F.sum("value_sum").alias("value_sum"),
        F.sum("value_count").alias("value_count"),
        F.count("*").alias("parts"),
    )


def finalize_mean_states(states: DataFrame) -> DataFrame:
    """Add a ``mean`` column computed from each state's sum and count."""
    return states.withColumn("mean", F.try_divide("value_sum", "value_count"))
