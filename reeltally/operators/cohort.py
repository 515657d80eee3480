"""Filters that select the cohort of movies included in a score."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.measures import zero_if_null

COHORT_COLUMNS = ("color", "num_critic_for_reviews")


@dataclass(frozen=True)
class Cohort:
    """Movies that match ``color`` exactly and have strictly more than ``critic_threshold`` critic reviews."""

    color: str = "Color"
    critic_threshold: int = 100

    def has_color(self) -> Column:
        """Match the color exactly, including case and whitespace. A null color never matches."""
        return F.col("color") == self.color

    def is_much_reviewed(self) -> Column:
        """Check that the critic review count exceeds the threshold, treating null as 0.

        When 0 would fail anyway, compare the raw column to allow predicate pushdown.
        """
        review_count = F.col("num_critic_for_reviews")
        return (
            review_count if self.critic_threshold >= 0 else zero_if_null(review_count)
        ) > self.critic_threshold

    def contains(self) -> Column:
        return self.has_color() & self.is_much_reviewed()

    def of(self, movies: DataFrame) -> DataFrame:
        return movies.filter(self.contains())


DEFAULT_COHORT = Cohort()
