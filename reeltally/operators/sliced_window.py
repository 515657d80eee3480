"""Window functions over groups that are too large for one task.

Spark evaluates a window with each group in a single task. Here the rows are first range-partitioned into
sorted *slices* of similar size, so a large group spans many of them. The window runs within each slice,
and a small carry table supplies the state from preceding slices. Only the first group of a slice can have
started in an earlier one, so that table has at most one row per slice and is safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.measures import zero_if_null
from reeltally.operators.joins import null_safe_join
from reeltally.operators.reuse import computed_once
from reeltally.sources.scratch import checkpoint

SLICE_COLUMN = "_slice"
ROW_ID_COLUMN = "_row_id"


def sort_into_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding a slice ID and a row ID that is consecutive within each slice.

    Range boundaries are sampled, so the checkpoint is required for all consumers to see the same slices.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        SLICE_COLUMN: F.spark_partition_id(),
        ROW_ID_COLUMN: F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(id_columns))


def add_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number using a single shuffle. Rows are returned in sorted order."""
    sliced = sort_into_slices(df, order)
    cumulative_count = F.sum("row_count").over(Window.orderBy(SLICE_COLUMN))
    offsets = (
        sliced.groupBy(SLICE_COLUMN)
        .agg(F.count("*").alias("row_count"), F.max(ROW_ID_COLUMN).alias("last_id"))
        .select(SLICE_COLUMN, (cumulative_count - F.col("last_id")).alias("_shift"))
    )
    numbered = sliced.join(F.broadcast(offsets), SLICE_COLUMN).withColumn(
        output_col, F.col(ROW_ID_COLUMN) + F.col("_shift")
    )
    return numbered.drop(SLICE_COLUMN, ROW_ID_COLUMN, "_shift")


class SlicedWindow:
    """Equivalent of ``Window.partitionBy(*groups).orderBy(*order)`` for groups of any size.

    Call ``slice`` first. The other methods take its result, or any subset of those rows.
    """

    def __init__(self, groups: Sequence[str], order: Sequence[Column | str]):
        self.groups = list(groups)
        self.order = list(order)
        self._piece = [*groups, SLICE_COLUMN]
        self._within_slice = Window.partitionBy(*self._piece).orderBy(*order)
        self._across_slices = Window.partitionBy(*groups).orderBy(SLICE_COLUMN)
        self._earlier_slices = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )

    def slice(
        self, df: DataFrame, tie_breakers: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Range-partition the rows into slices. Tied rows share a slice unless ``tie_breakers`` separates them."""
        return sort_into_slices(df, [*self.groups, *self.order, *tie_breakers]).drop(
            ROW_ID_COLUMN
        )

    def running_sum(
        self, sliced: DataFrame, value: Column, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of ``value`` within each group, including the current row."""
        slice_totals = sliced.groupBy(self._piece).agg(F.sum(value).alias("total"))
        local_sum = F.sum(value).over(
            self._within_slice.rowsBetween(Window.unboundedPreceding, 0)
        )
        df = self._carry(
            sliced.withColumn(output_col, local_sum),
            slice_totals,
            F.sum("total").over(self._earlier_slices),
        )
        return df.withColumn(
            output_col, F.col(output_col) + zero_if_null("_carry")
        ).drop("_carry")

    def lag(self, sliced: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Add the previous row's value of a non-null column. The sort key must be ascending and unique."""
        # Only the last row of a slice can immediately precede a row in another slice.
        last_row = F.max_by(
            F.struct(*self.groups, F.col(input_col).alias("last")),
            F.struct(*self.groups, *self.order),
        )
        slice_ends = sliced.groupBy(SLICE_COLUMN).agg(last_row.alias("end"))
        previous_ends = slice_ends.withColumn(
            "end", F.lag("end").over(Window.orderBy(SLICE_COLUMN))
        ).select(SLICE_COLUMN, "end.*")
        local_lag = F.lag(input_col).over(self._within_slice)
        df = self._carry(
            sliced.withColumn(output_col, local_lag), previous_ends, F.col("last")
        )
        return df.withColumn(output_col, F.coalesce(output_col, "_carry")).drop(
            "_carry"
        )

    def count_below(self, sliced: DataFrame, output_col: str) -> DataFrame:
        """Add the number of rows in the group with a strictly lower value. Requires exactly one order column."""
        (order_col,) = self.order
        ranked = computed_once(
            sliced.withColumn(output_col, F.rank().over(self._within_slice) - 1)
        )
        slice_stats = computed_once(
            ranked.groupBy(self._piece)
            .agg(
                F.count("*").alias("rows"),
                F.max(order_col).alias(order_col),
                F.max(output_col).alias("below_last"),
            )
            .withColumn("earlier", F.sum("rows").over(self._earlier_slices))
            .withColumn(
                "goes_on", F.lead(SLICE_COLUMN).over(self._across_slices).isNotNull()
            )
        )
        # Ties on a slice's last value may span later slices, and must all use the count from the first occurrence.
        count_below_tie = F.min(zero_if_null("earlier") + F.col("below_last")).alias(
            "_below_tie"
        )
        boundary_ties = (
            slice_stats.filter("goes_on")
            .groupBy(*self.groups, order_col)
            .agg(count_below_tie)
        )
        df = self._carry(ranked, slice_stats, F.col("earlier"))
        df = null_safe_join(
            df, F.broadcast(boundary_ties), [*self.groups, order_col], "left"
        )
        total_below = F.coalesce(
            "_below_tie", zero_if_null("_carry") + F.col(output_col)
        )
        return df.withColumn(output_col, total_below).drop("_carry", "_below_tie")

    def _carry(
        self, df: DataFrame, slice_stats: DataFrame, carry_expr: Column
    ) -> DataFrame:
        """Join the state from preceding slices as ``_carry``. ``carry_expr`` must be null in a group's first slice."""
        carry_df = slice_stats.select(*self._piece, carry_expr.alias("_carry")).filter(
            "_carry IS NOT NULL"
        )
        return null_safe_join(df, F.broadcast(carry_df), self._piece, "left")
