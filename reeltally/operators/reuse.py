"""Helpers for reusing intermediate results without recomputing them."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame


def computed_once(rows: DataFrame) -> DataFrame:
    """Add an optimization barrier that blocks Catalyst's predicate pushdown and column pruning.

    A pushed-down filter duplicates each expression it references, which would parse the same number
    several times. Also, two consumers of an aggregate can only reuse its shuffle if their plans for it
    are identical. The barrier is lazy, materializes nothing and preserves whole-stage code generation.
    """
    return rows.selectExpr("inline(array(struct(*)))")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)
