"""Versioned output folders with atomic publishing.

Each run writes a new version and adds a commit marker once all of its files are written::

    output/v000001-3f9a1c2e77b0/_PUBLISHED
    output/v000001-3f9a1c2e77b0/table=top_directors/part-00000.snappy.parquet
    output/v000001-3f9a1c2e77b0/report/part-00000.txt

Readers use the latest committed version, so a rerun replaces the previous output and an interrupted
run leaves it unchanged. Neither needs a folder rename, which is not atomic on object stores. Each
folder supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally.sources.files import Location, ManagedFolder
from reeltally.sources.scratch import create_scratch_folder

PUBLISHED_MARKER = "_PUBLISHED"
TABLE_PREFIX = "table="
# Label prefix for append-only versions, which never supersede earlier ones.
ADDITION = "added"
LABEL_PATTERN = r"[\w.-]+"
VERSION_NAME_PATTERN = re.compile(
    rf"v(?P<number>\d{{6,}})(?:-(?P<label>{LABEL_PATTERN}))?-[0-9a-f]{{12}}"
)


class NothingToPublish(Exception):
    """Raised inside ``Output.publish`` to discard the new version without failing."""


@dataclass(frozen=True)
class Version:
    """The tables and text files written by one run."""

    folder: Location
    number: int
    label: str | None

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        df.write.parquet(self.table(name).path)
        return self.read_table(name, df.schema)

    def write_with_rejects(
        self,
        name: str,
        df: DataFrame,
        rejects_table: str,
        shared_cols: Sequence[str],
        reason_cols: Sequence[str],
    ) -> DataFrame:
        """Write valid and rejected rows to separate tables in one pass over ``df``, and read back the valid table.

        ``reason_cols`` are string columns that are null for valid rows. Table ``name`` gets the valid rows without
        these columns; ``rejects_table`` gets the ``shared_cols`` and ``reason_cols`` of the rejected rows.
        """
        data_cols = [
            (column, dtype) for column, dtype in df.dtypes if column not in reason_cols
        ]
        # A single write has a single schema, so temporarily store reasons in string columns that rejects don't need.
        reason_to_col = dict(
            zip(
                reason_cols,
                (
                    column
                    for column, dtype in data_cols
                    if dtype == "string" and column not in shared_cols
                ),
            )
        )
        is_valid = F.isnull(reason_cols[0])
        overrides = {
            target: F.when(is_valid, F.col(target)).otherwise(F.col(reason))
            for reason, target in reason_to_col.items()
        }
        staging_folder = self.folder.new_folder(f"{TABLE_PREFIX}{rejects_table}")
        target_table = F.when(is_valid, name).otherwise(
            staging_folder.path.rpartition(TABLE_PREFIX)[2]
        )
        routed_df = df.withColumns({**overrides, "table": target_table}).drop(
            *reason_cols
        )
        routed_df.write.partitionBy("table").parquet(self.folder.path, "append")
        self.table(name).make_folder()

        schema = routed_df.drop("table").schema
        rejected_df = self.folder.spark.read.schema(schema).parquet(staging_folder.path)
        self.write_table(
            rejects_table,
            rejected_df.select(*shared_cols, *reason_to_col.values()).toDF(
                *shared_cols, *reason_cols
            ),
        )
        staging_folder.remove()
        return self.read_table(name, schema)

    def write_lines(self, name: str, lines_df: DataFrame) -> None:
        """Write a single string column as text. Reading the files in name order preserves the row order."""
        lines_df.write.text((self.folder / name).path)

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        reader = self.folder.spark.read
        return (reader.schema(schema) if schema else reader).parquet(
            self.table(name).path
        )

    def table(self, name: str) -> Location:
        return self.folder / f"{TABLE_PREFIX}{name}"


class Output:
    """A job's output folder. Without a path, it is a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.folder = (
            Location(spark, str(path))
            if path
            else create_scratch_folder(spark, "output")
        )
        self._own_versions: list[ManagedFolder] = []

    def __truediv__(self, name: str) -> Output:
        """Return an independently versioned subfolder."""
        return Output(self.folder.spark, (self.folder / name).path)

    def published(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return (
            version
            for version in self._started()
            if (version.folder / PUBLISHED_MARKER).exists()
        )

    def current(self) -> Version | None:
        return next(self.published(), None)

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table from the current version. If none exists and a schema is given, return an empty DataFrame."""
        if version := self.current():
            return version.read_table(name, schema)
        if schema is None:
            raise FileNotFoundError(f"Nothing has been published in {self.folder.path}")
        return create_empty_df(self.folder.spark, schema)

    @contextmanager
    def publish(self, label: str | None = None) -> Iterator[Version]:
        """Yield a new version to write to, and commit it as the current one if the block exits without error."""
        if label and not re.fullmatch(LABEL_PATTERN, label):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-', not {label!r}"
            )
        number = 1 + max((version.number for version in self._started()), default=0)
        folder = self.folder.new_folder(
            f"v{number:06d}-{label}" if label else f"v{number:06d}"
        )
        try:
            yield Version(folder, number, label)
        except NothingToPublish:
            folder.remove()
        except Exception:
            folder.remove()
            raise
        else:
            (folder / PUBLISHED_MARKER).touch()
            self._own_versions.append(folder)

    def publish_table(
        self, name: str, df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Publish a version containing a single table, and read the table back."""
        with self.publish(label) as version:
            return version.write_table(name, df)

    def read_all_versions(self, name: str, schema: StructType | str) -> DataFrame:
        """Read an append-only table across all published versions."""
        paths = [version.table(name).path for version in self.published()]
        spark = self.folder.spark
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema)
        )

    def retire_own_versions(self, keep: int, needed: Iterable[Version] = ()) -> None:
        """Delete versions published by this instance, except the latest ``keep`` and any in ``needed``."""
        retained_paths = {version.folder.path for version in needed}
        for folder in self._own_versions[:-keep]:
            if folder.path not in retained_paths:
                self._own_versions.remove(folder)
                folder.remove()

    def older_than_current(self) -> list[Version]:
        """Return all versions older than the current one, including uncommitted ones."""
        current = self.current()
        return [
            version
            for version in self._started()
            if current and version.number < current.number
        ]

    def _started(self) -> list[Version]:
        matches = filter(None, map(VERSION_NAME_PATTERN.fullmatch, self.folder.names()))
        versions = [
            Version(self.folder / match[0], int(match["number"]), match["label"])
            for match in matches
        ]
        return sorted(versions, key=lambda version: version.number, reverse=True)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
