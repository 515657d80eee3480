"""A hash-bucketed Parquet table that supports upserts by key."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.operators.joins import get_shuffle_partitions
from reeltally.operators.reuse import cached
from reeltally.sources.outputs import Output, Version, create_empty_df

BUCKET = "bucket"
ROWS, SUMMARIES = "rows", "summaries"
LABEL_PREFIX = "buckets"


class KeyedTable:
    """A table bucketed by key hash. Keys must be non-null but need not be unique.

    Updates are copy-on-write: each publishes a version with full copies of only the affected buckets. Other buckets
    are neither read nor written, and reading the table is a plain scan of each bucket's latest folder. A new table
    gets one bucket per shuffle partition, and only ``replace_all`` can change the bucket count.

    ``summarise`` is an optional aggregation whose grouping keys must include ``bucket``. Its result is kept in sync
    with the rows.
    """

    def __init__(
        self,
        output: Output,
        key: str,
        schema: StructType | str,
        summarise: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.output = output
        self.key = key
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._summarise = summarise
        self._spark = output.folder.spark

    def read(self) -> DataFrame:
        return self._scan(ROWS, get_latest_bucket_versions(self.output), self.schema)

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read all rows from the buckets that the given keys hash to."""
        versions = get_latest_bucket_versions(self.output)
        buckets = self._buckets_of(keys, len(versions)) if versions else ()
        return self._scan(
            ROWS, {bucket: versions[bucket] for bucket in buckets}, self.schema
        )

    def read_summaries(self) -> DataFrame:
        empty_summary_df = self._summarise(
            create_empty_df(self._spark, self.schema).withColumn(BUCKET, F.lit(0))
        )
        return self._scan(
            SUMMARIES,
            get_latest_bucket_versions(self.output),
            empty_summary_df.drop(BUCKET).schema,
        )

    def replace_all(self, rows: DataFrame, buckets: int | None = None) -> None:
        num_buckets = buckets or get_shuffle_partitions(self._spark)
        self._publish(rows, range(num_buckets), num_buckets)

    def replace(self, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert ``rows``, replacing all existing rows for ``keys`` (by default, the keys in ``rows``).

        A key in ``keys`` with no new rows is deleted. With no keys, an existing table is left unchanged.
        """
        versions = get_latest_bucket_versions(self.output)
        if not versions:
            self.replace_all(rows)
            return
        with cached(rows.select(self.schema.names)) as new_df:
            keys = (new_df if keys is None else keys).select(self.key)
            if buckets := self._buckets_of(keys, len(versions)):
                existing_df = self._scan(
                    ROWS, {bucket: versions[bucket] for bucket in buckets}, self.schema
                )
                self._publish(
                    existing_df.join(keys.distinct(), self.key, "anti").unionByName(
                        new_df
                    ),
                    buckets,
                    len(versions),
                )

    def _publish(self, rows: DataFrame, buckets: Collection[int], count: int) -> None:
        previous_versions = get_latest_bucket_versions(self.output).values()
        with self.output.publish(f"{LABEL_PREFIX}{count}") as version:
            # Rebalance to avoid small files while still splitting large buckets across tasks.
            bucketed_df = rows.select(
                *self.schema.names, compute_bucket_id(self.key, count)
            ).hint("rebalance", BUCKET)
            _write_buckets(version, ROWS, bucketed_df, buckets)
            if self._summarise:
                written_df = self._scan(
                    ROWS, dict.fromkeys(buckets, version), self.schema
                )
                summary_df = self._summarise(
                    written_df.select("*", compute_bucket_id(self.key, count))
                )
                _write_buckets(version, SUMMARIES, summary_df, buckets)
        # Retain the previous snapshot until the next publish so in-flight reads can finish.
        self.output.retire_own_versions(keep=1, needed=previous_versions)

    def _buckets_of(self, keys: DataFrame, count: int) -> list[int]:
        return [
            row[0]
            for row in keys.select(compute_bucket_id(self.key, count))
            .distinct()
            .collect()
        ]

    def _scan(
        self, part: str, versions: dict[int, Version], schema: StructType
    ) -> DataFrame:
        paths = get_bucket_paths(versions, part)
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, schema)
        )


def compute_bucket_id(key: str, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int").alias(BUCKET)


def get_latest_bucket_versions(output: Output) -> dict[int, Version]:
    """Map each bucket to its latest version. The result is empty if the folder is not a keyed table."""
    latest_versions, num_buckets = {}, None
    for version in output.published():
        if not (version.label or "").startswith(LABEL_PREFIX):
            break
        num_buckets = num_buckets or int(version.label.removeprefix(LABEL_PREFIX))
        for name in (version.folder / ROWS).names():
            if name.startswith(f"{BUCKET}="):
                latest_versions.setdefault(
                    int(name.removeprefix(f"{BUCKET}=")), version
                )
        if len(latest_versions) == num_buckets:
            break
    return latest_versions


def get_bucket_paths(versions: dict[int, Version], part: str = ROWS) -> list[str]:
    return [
        (version.folder / part / f"{BUCKET}={bucket}").path
        for bucket, version in versions.items()
    ]


def _write_buckets(
    version: Version, part: str, rows: DataFrame, buckets: Collection[int]
) -> None:
    """Write rows partitioned by bucket. An empty bucket gets an empty folder to supersede its earlier versions."""
    folder = version.folder / part
    rows.write.partitionBy(BUCKET).parquet(folder.path)
    for name in {f"{BUCKET}={bucket}" for bucket in buckets}.difference(folder.names()):
        (folder / name).make_folder()
