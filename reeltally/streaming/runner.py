"""Read input folders as streams and run streaming queries that write to output folders."""

from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from reeltally.operators.records import parse_movies
from reeltally.schema import FEED_SCHEMA, LINE_SCHEMA, MOVIE_SCHEMA
from reeltally.session import default_setting
from reeltally.sources.inputs import (
    MOVIE_FEED,
    MOVIE_LINES,
    MOVIES,
    InputFolder,
    validate_column_order,
)
from reeltally.sources.outputs import Output
from reeltally.sources.text_files import with_line_numbers

PROGRESS_FOLDER = "_progress"

# Retain older results for a few batches so in-flight reads can finish.
MAX_RETAINED_RESULTS = 3

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerConfig:
    """The maximum number of files per micro-batch and the trigger interval, e.g. '1 minute'."""

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_movies_stream(
    spark: SparkSession, input_dir: str, trigger: TriggerConfig
) -> DataFrame:
    folder = InputFolder(spark, input_dir)
    if folder.holds_tables:
        return _read_table_stream(folder, MOVIES, MOVIE_SCHEMA, trigger)
    return parse_movies(read_lines_stream(spark, input_dir, trigger))


def read_feed_stream(
    spark: SparkSession, input_dir: str, trigger: TriggerConfig
) -> DataFrame:
    return _read_table_stream(
        InputFolder(spark, input_dir), MOVIE_FEED, FEED_SCHEMA, trigger
    )


def read_lines_stream(
    spark: SparkSession,
    input_dir: str,
    trigger: TriggerConfig,
    table: str = MOVIE_LINES,
) -> DataFrame:
    """Stream lines from a Parquet table or text files. Text lines need ``number_batch_lines`` to get line numbers."""
    folder = InputFolder(spark, input_dir)
    if folder.holds_tables:
        return _read_table_stream(folder, table, LINE_SCHEMA, trigger)
    validate_column_order(folder, table)
    files = folder.text_files(table)
    return files.located(
        _create_stream_reader(spark, trigger).text(
            files.location.as_stream_source(), recursiveFileLookup=True
        )
    )


def number_batch_lines(batch_df: DataFrame) -> DataFrame:
    """Add line numbers to a ``read_lines_stream`` micro-batch if missing. A batch always contains whole files."""
    return batch_df if "line_id" in batch_df.columns else with_line_numbers(batch_df)


def run_stream(
    writer: DataStreamWriter, output: Output, trigger: TriggerConfig
) -> None:
    """Run the query until all available input is processed, or indefinitely if the trigger has an interval."""
    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger_kwargs).start(
        checkpointLocation=(output.folder / PROGRESS_FOLDER).path
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def publish_streaming_aggregate(
    agg_df: DataFrame, name: str, output: Output, trigger: TriggerConfig
) -> DataFrame:
    """Publish a low-cardinality streaming aggregate as table ``name`` after each batch, and return the final table.

    Spark manages the aggregation state and commits it together with the source offsets, so a replayed batch
    publishes the same table.
    """
    run_stream(
        agg_df.writeStream.outputMode("complete").foreachBatch(
            partial(publish_result, output, name)
        ),
        output,
        trigger,
    )
    return output.read_table(name, agg_df.schema)


def publish_result(output: Output, name: str, rows: DataFrame, batch_id: int) -> None:
    output.publish_table(name, rows, f"batch{batch_id}")
    output.retire_own_versions(keep=MAX_RETAINED_RESULTS)


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep state off-heap in RocksDB for streams started in the block, unless the session already sets a provider."""
    return default_setting(
        spark, STATE_STORE_PROVIDER_KEY, ROCKSDB_STATE_STORE_PROVIDER
    )


def _read_table_stream(
    folder: InputFolder, table: str, schema: StructType, trigger: TriggerConfig
) -> DataFrame:
    return (
        _create_stream_reader(folder.location.spark, trigger)
        .schema(schema)
        .parquet(folder.table(table).as_stream_source())
    )


def _create_stream_reader(
    spark: SparkSession, trigger: TriggerConfig
) -> DataStreamReader:
    # By default, Spark ignores new files whose modification time is over a week older than the newest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", trigger.files_per_batch)
        if trigger.files_per_batch
        else reader
    )
