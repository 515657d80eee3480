"""Metric expressions for the five-component score. Nulls are treated as 0 unless noted otherwise."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))


def sum_columns(*columns: Column) -> Column:
    """Sum the columns from left to right."""
    return reduce(add, columns)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or null."""
    return zero_if_null(F.try_divide(numerator, denominator))


def review_weight() -> Column:
    """Return the weight of a movie's rating: the total number of critic reviews, votes and user reviews."""
    return sum_columns(
        *map(
            zero_if_null,
            ("num_critic_for_reviews", "num_voted_users", "num_user_for_reviews"),
        )
    )


def profit_ratio(
    gross: Column | str = "gross", budget: Column | str = "budget"
) -> Column:
    """Return profit divided by budget: 0 if there is no budget, and -1 if there is a budget but no gross."""
    return ratio_or_zero(
        zero_if_null(gross).cast("double") - zero_if_null(budget), budget
    )


def scale_to_100(value: Column, maximum: Column) -> Column:
    """Return the value as an unclamped percentage of the maximum, or 0 if the maximum is 0 or null."""
    return ratio_or_zero(value * 100.0, maximum)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate non-null values into a weighted mean: null if there are none, 0 if their total weight is 0."""
    total_weight = F.sum(F.when(value.isNotNull(), weight.cast("double")))
    return F.when(total_weight == 0, 0.0).otherwise(
        F.sum(value * weight) / total_weight
    )
