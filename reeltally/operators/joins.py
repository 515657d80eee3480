"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from reeltally.operators.reuse import computed_once
from reeltally.sources.scratch import checkpoint

BROADCAST_THRESHOLD_BYTES = 32 * 2**20

SALT_COLUMN = "_salt"
HOT_KEY_SAMPLE = 0.01
MIN_SAMPLED_ROWS = 100


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with unique keys, using null-safe equality.

    The lookup is checkpointed first and its size estimated. A small lookup is broadcast to avoid a
    shuffle. Otherwise both sides are shuffled and hot keys are salted across tasks; detecting hot
    keys requires an extra scan of the key columns of ``df``.
    """
    return LookupTable.of(checkpoint(lookup), keys).join(df, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping the key columns from the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def with_statistics(df: DataFrame, output_col: str, statistics: DataFrame) -> DataFrame:
    """Add the single row of ``statistics`` as a struct column, using a scalar subquery."""
    return df.withColumn(output_col, statistics.selectExpr("struct(*)").scalar())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether broadcasts are enabled and the estimated uncompressed size is within the threshold."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    size_exprs = [str(8 * (len(df.columns) + 1))]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_exprs.append(f"zeroifnull(octet_length(`{field.name}`))")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(
                f"zeroifnull(octet_length(CAST(`{field.name}` AS STRING)))"
            )
    return (
        df.selectExpr(f"zeroifnull(sum({' + '.join(size_exprs)}))").first()[0]
        <= BROADCAST_THRESHOLD_BYTES
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with unique keys, whose size is estimated once and reused across joins."""

    table: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> LookupTable:
        return cls(table, keys, fits_broadcast(table))

    def join(
        self, df: DataFrame, how: str = "inner", keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup. Pass ``keys_like`` to detect hot keys from a cheaper source of the same keys."""
        if self.is_small:
            return null_safe_join(df, F.broadcast(self.table), self.keys, how)
        salter = KeySalter.of(df if keys_like is None else keys_like, self.keys)
        joined = null_safe_join(
            salter.spread(df), salter.replicate(self.table), salter.join_keys, how
        )
        return joined.drop(SALT_COLUMN)


@dataclass(frozen=True)
class KeySalter:
    """Salts hot keys to distribute their rows across tasks, and replicates their lookup rows for each salt."""

    keys: tuple[str, ...]
    hashes_by_salts: dict[int, list[int]]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> KeySalter:
        """Detect keys that would fill more than half a partition, and assign about one salt per half partition.

        This threshold keeps the number of hot keys below twice the partition count, regardless of input size.
        """
        num_partitions = get_shuffle_partitions(df.sparkSession)
        hashes = df.select(F.xxhash64(*keys).alias("hash")).sample(
            HOT_KEY_SAMPLE, seed=0
        )
        counts = computed_once(hashes.groupBy("hash").count())
        half_partitions = (
            F.col("count") / counts.agg(F.sum("count")).scalar() * 2 * num_partitions
        )
        candidates = counts.filter(F.col("count") >= MIN_SAMPLED_ROWS).select(
            "hash", half_partitions.alias("halves")
        )
        hashes_by_salts = {}
        for row in candidates.filter("halves > 1").collect():
            hashes_by_salts.setdefault(
                min(2 ** math.ceil(math.log2(row.halves)), num_partitions), []
            ).append(row.hash)
        return cls(tuple(keys), hashes_by_salts)

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, SALT_COLUMN] if self.hashes_by_salts else list(self.keys)

    @property
    def is_hot(self) -> Column:
        return self._salts() > 1

    def spread(self, df: DataFrame, by: Column | None = None) -> DataFrame:
        """Salt the large side of the join, using the partition ID by default.

        The partition ID distributes even duplicate rows, and produces the same salts when a task is retried.
        """
        if not self.hashes_by_salts:
            return df
        return df.withColumn(
            SALT_COLUMN,
            F.pmod(F.spark_partition_id() if by is None else F.hash(by), self._salts()),
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        if not self.hashes_by_salts:
            return lookup
        return lookup.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._salts() - 1))
        )

    def _salts(self) -> Column:
        key_hash = F.xxhash64(*self.keys)
        return F.coalesce(
            *(
                F.when(key_hash.isin(hashes), n)
                for n, hashes in self.hashes_by_salts.items()
            ),
            F.lit(1),
        )
