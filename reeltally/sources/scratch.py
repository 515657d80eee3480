"""Materialize intermediate results so they survive executor loss.

Results are written to the shared folder configured by ``spark.checkpoint.dir``.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources.files import Location, ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_app_checkpoint_folder(spark: SparkSession) -> Location:
    """Return this application's checkpoint folder. ``spark.checkpoint.dir`` is optional only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not folder and not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        if not folder:
            folder = tempfile.mkdtemp(prefix="reeltally-")
            ManagedFolder(spark, folder).remove_at_exit()
        sc.setCheckpointDir(folder)
    return Location(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create an empty folder under the checkpoint folder and register it for deletion on application exit."""
    folder = get_app_checkpoint_folder(spark).new_folder(prefix)
    folder.remove_at_exit()
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and row order."""
    get_app_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Materialize a DataFrame as a Parquet table in a scratch folder to truncate its lineage.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size
    statistics. A checkpoint inherits an estimate, which iterative self-joins inflate without bound.
    """
    location = (folder or create_scratch_folder(rows.sparkSession, "stage")) / "rows"
    rows.write.parquet(location.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(location.path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the table when the block exits."""
    folder = create_scratch_folder(rows.sparkSession, "stage")
    try:
        yield stage(rows, folder)
    finally:
        folder.remove()
