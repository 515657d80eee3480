"""Tests that skew-handling operators, which distribute hot keys across tasks, match their standard equivalents."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reeltally.operators import joins
from reeltally.operators.ranking import first_n_per_group
from reeltally.operators.sliced_window import (
    SLICE_COLUMN,
    SlicedWindow,
    add_global_row_number,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where two thirds of the rows have a null key, most with the same value."""
    return spark.range(900, numPartitions=4).selectExpr(
        "id",
        "if(id % 3 = 0, string(id % 90), NULL) AS key",
        "if(id % 5 = 0, id % 7 - 3, 0) AS value",
    )


def test_only_hot_keys_are_salted(rows, as_if_large):
    salter = joins.KeySalter.of(rows, ["key"])
    salt_counts = dict(
        salter.spread(rows)
        .groupBy("key")
        .agg(F.count_distinct(joins.SALT_COLUMN))
        .collect()
    )
    assert salt_counts.pop(None) == 4
    assert set(salt_counts.values()) == {1}


def test_salt_count_depends_on_rows_per_partition(spark, as_if_large, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    configure("spark.sql.shuffle.partitions", "1500")
    df = spark.range(100_000, numPartitions=2).selectExpr(
        "if(id < 50000, -1, if(id < 50090, -2, id)) AS key"
    )
    replicated = (
        joins.KeySalter.of(df, ["key"])
        .replicate(spark.range(-2, 1).toDF("key"))
        .collect()
    )
    assert Counter(row.key for row in replicated) == {-1: 1500, -2: 4, 0: 1}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_unsalted_join(rows, as_if_large, how):
    lookup = rows.filter("NOT key <=> '3'").groupBy("key").count()
    joined = joins.join_lookup(rows, lookup, ["key"], how)
    assert_same_rows(
        joined.collect(), joins.null_safe_join(rows, lookup, ["key"], how).collect()
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    assert joins.fits_broadcast(
        spark.range(1000).selectExpr("repeat(string(id % 10), 100) AS text")
    )
    assert not joins.fits_broadcast(
        spark.range(1000).selectExpr("repeat(string(id % 10), 100000) AS text")
    )


def test_sliced_running_sum_and_lag_match_native_window(rows, as_if_large):
    window = SlicedWindow(["key"], ["id"])
    spec = Window.partitionBy("key").orderBy("id")
    sliced = window.slice(rows)
    assert sliced.filter("key IS NULL").select(SLICE_COLUMN).distinct().count() > 2
    result = window.lag(
        window.running_sum(sliced, F.col("value"), "sum"), "id", "previous"
    ).drop(SLICE_COLUMN)
    assert_same_rows(
        result.collect(),
        rows.select("*", F.sum("value").over(spec), F.lag("id").over(spec)).collect(),
    )


def test_ties_across_slices_have_same_rank(rows, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", "11")
    window = SlicedWindow(["key"], ["value"])
    sliced = window.slice(rows, tie_breakers=["id"])
    assert (
        sliced.filter("key IS NULL AND value = 0")
        .select(SLICE_COLUMN)
        .distinct()
        .count()
        > 2
    )
    expected = rows.select(
        "*", F.rank().over(Window.partitionBy("key").orderBy("value")) - 1
    )
    assert_same_rows(
        window.count_below(sliced, "below").drop(SLICE_COLUMN).collect(),
        expected.collect(),
    )


def test_global_row_numbers_are_consecutive(rows, as_if_large):
    numbered = add_global_row_number(rows, [F.desc("id")], "number").collect()
    assert [(row.number, row.id) for row in numbered] == [
        (number, 900 - number) for number in range(1, 901)
    ]


def test_sliced_top_n_per_group_matches_unsliced_result(rows, as_if_large, configure):
    order_by = [F.desc("value"), "id"]
    expected = first_n_per_group(rows, ["key"], order_by, 400).collect()
    configure("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    assert_same_rows(
        first_n_per_group(rows, ["key"], order_by, 400).collect(), expected
    )
