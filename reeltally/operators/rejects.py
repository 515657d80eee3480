"""Quarantine rejected lines in the same pass that aggregates the valid ones."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.reuse import computed_once
from reeltally.schema import LINE_SCHEMA
from reeltally.sources.scratch import checkpoint


def fail_on_invalid_line(validated: DataFrame) -> DataFrame:
    """Fail the job on the first line with a ``problem``, without scanning the rest of the input."""
    message = F.format_string(
        "Rejected line in %s (%s), number %s: %s",
        "file_name",
        "problem",
        "line_no",
        "line_text",
    )
    # As a filter, the check survives column pruning. The barrier stops later filters from being pushed below it.
    return computed_once(
        validated.filter(
            F.when(F.isnull("problem"), True).otherwise(F.raise_error(message))
        )
    )


def summarise_valid_lines(
    validated: DataFrame,
    predicate: Column,
    aggregate: Callable[[DataFrame, str], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return a summary of the valid lines matching ``predicate``, and the rejected lines.

    ``aggregate(df, extra_key)`` must group by ``extra_key`` in addition to its own keys, and produce a
    ``row_count`` column. The extra key is null for valid lines and holds the full line for rejected ones.
    Rejected lines therefore survive the aggregation, so the input is neither scanned twice nor cached.
    """
    is_rejected = F.col("problem").isNotNull()
    rejected_line = F.when(is_rejected, F.struct(*LINE_SCHEMA.names, "problem"))
    df = validated.filter(is_rejected | predicate).withColumn("rejected", rejected_line)
    summary = checkpoint(aggregate(df, "rejected"))
    rejected = summary.filter("rejected IS NOT NULL").select(
        "rejected.*", F.col("row_count").alias("copies")
    )
    return summary.filter("rejected IS NULL").drop("rejected"), rejected
