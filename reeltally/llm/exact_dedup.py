"""Exact deduplication with stateful streaming, using only DataFrame operations.

Texts are duplicates if they are identical after removing ASCII whitespace; null text is treated as empty. Each group
retains the row with the most code points, breaking ties by smallest ``doc_id`` (nulls last) and then by file position.
Exactly one row is retained per group, even when entire rows are identical.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reeltally.llm.corpus import (
    WHITE_SPACE,
    Store,
    document_key,
    doc_id_from_key,
    join_keys,
    materialize,
    select_texts,
    workspace,
)
from reeltally.session import default_setting
from reeltally.sources.files import Location
from reeltally.sources.scratch import create_scratch_folder

STATE_STORE_CONFIG = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.boundedMemoryUsage": "true",
    "rocksdb.maxMemoryUsageMB": "128",
    # The query stops after processing the available data, so there is no benefit to keeping state stores loaded.
    "unloadOnCommit": "true",
}


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


@dataclass(frozen=True)
class DigestIndex:
    """Incremental deduplication index, stored in ``folder``, for the Parquet documents table at ``source``.

    For each digest, the keyed state holds the row count and the retained row's ID and locator (file and row index).
    The state lives in RocksDB, contains no text and never expires, so duplicates are detected however late they arrive.
    The source must be append-only: files may be added, but not modified or deleted.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256

    def update(self) -> None:
        """Ingest the files added since the last call. Safe to retry after an interruption."""
        folder = Location(self.spark, self.folder)
        digest_records = _build_digest_records(
            _read_stream(Location(self.spark, self.source), self._documents().schema),
            self.digest,
        )
        _run_available_now(
            folder,
            "arrivals",
            digest_records.writeStream.format("parquet").option(
                "path", (folder / "arrivals").path
            ),
        )
        _update_state(folder, digest_records.schema)

    def verdicts(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, digest, doc)`` per ingested row; ``doc`` is the document key.

        Each digest match is verified byte for byte against the text that the stored locator points to. On a hash
        collision, the affected rows are regrouped by their full content.
        """
        return _resolve_duplicates(Location(self.spark, self.folder), self._documents())

    def _documents(self) -> DataFrame:
        return self.spark.read.parquet(self.source).select("doc_id", "text")


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return deduplication results for a Parquet documents table, using a temporary index."""
    folder = create_scratch_folder(spark, "digests")
    try:
        index = DigestIndex(spark, source, folder.path)
        index.update()
        return index.verdicts()
    finally:
        folder.remove()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per group of duplicate texts, preserving all columns.

    Rows read directly from Parquet are referenced in place. Row locators require a backing file, so for any other
    input the texts are staged in the shared folder until the results are materialized.
    """
    folder = create_scratch_folder(docs.sparkSession, "digests")
    try:
        texts = select_texts(docs)
        if not _has_row_locators(texts):
            texts = materialize(texts, folder.new_folder("texts"))
        digest_records = _build_digest_records(texts, sha256)
        digest_records.write.parquet((folder / "arrivals").path)
        _update_state(folder, digest_records.schema)
        dedup_results = _resolve_duplicates(folder, texts)
    finally:
        folder.remove()
    dropped = dedup_results.filter("NOT kept")
    retained_docs = join_keys(docs, dropped, "anti")
    same_id_duplicates = dropped.filter("doc_id <=> keep_id")
    if same_id_duplicates.isEmpty():
        return retained_docs
    # Identical rows share a key that is marked both dropped and kept. The anti join removes them all, so restore one.
    keys_to_restore = materialize(
        dedup_results.filter("kept").join(
            same_id_duplicates.select("doc").distinct(), "doc", "semi"
        )
    )
    return retained_docs.union(
        join_keys(docs, keys_to_restore, "semi").dropDuplicates(["doc_id", "text"])
    )


def _build_digest_records(
    documents: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Return each row's digest and ranking key (``claim``); the row with the lowest key is retained."""
    negative_length = -F.coalesce(F.char_length("text"), F.lit(0))
    doc_key = document_key(F.col("doc_id"), F.col("text"))
    ranking_key = F.struct(
        negative_length.alias("shortness"),
        doc_key.alias("doc"),
        _row_locator(documents),
    )
    return documents.select(
        digest(_normalized_content()).alias("digest"), ranking_key.alias("claim")
    )


def _update_state(folder: Location, schema: StructType) -> None:
    """Update per-digest state. With no watermark, keys never expire. The state is the output, hence the noop sink."""
    aggregates = (
        _read_stream(folder / "arrivals", schema)
        .groupBy("digest")
        .agg(*_dedup_aggregates())
    )
    _run_available_now(
        folder, "state", aggregates.writeStream.format("noop").outputMode("update")
    )


def _read_stream(table: Location, schema: StructType) -> DataFrame:
    # By default, Spark ignores new files whose modification time is over a week older than the newest file's.
    return (
        table.spark.readStream.option("maxFileAge", "36500d")
        .schema(schema)
        .parquet(table.as_stream_source())
    )


def _run_available_now(
    folder: Location, checkpoint_name: str, writer: DataStreamWriter
) -> None:
    with ExitStack() as settings:
        for key, value in STATE_STORE_CONFIG.items():
            settings.enter_context(
                default_setting(
                    folder.spark, f"spark.sql.streaming.stateStore.{key}", value
                )
            )
        writer = writer.option(
            "checkpointLocation", (folder / "progress" / checkpoint_name).path
        )
        writer.trigger(availableNow=True).start().awaitTermination()


def _resolve_duplicates(folder: Location, documents: DataFrame) -> DataFrame:
    spark = folder.spark
    digest_records = spark.read.parquet((folder / "arrivals").path)
    with workspace(spark) as store:
        state = spark.read.format("statestore").load(
            (folder / "progress" / "state").path
        )
        duplicate_groups = store(
            state.select("key.*", "value.*")
            .toDF("digest", "keeper", "copies")
            .filter("copies > 1")
        )
        candidates = store(
            _with_content(digest_records.join(duplicate_groups, "digest"), documents)
        )
        retained = candidates.filter("claim = keeper").selectExpr(
            "digest", "content AS retained"
        )
        collisions = store(
            candidates.join(retained, "digest")
            .filter("content != retained")
            .select("digest")
        )
        resolved = digest_records.join(duplicate_groups, "digest", "left")
        if not collisions.isEmpty():
            regrouped = _resolve_by_content(
                candidates.join(collisions, "digest", "semi"), store
            )
            resolved = resolved.join(collisions, "digest", "anti").unionByName(
                regrouped
            )
        ranking_key = F.col("claim")
        retained_key = F.coalesce("keeper", "claim")
        return materialize(
            resolved.select(
                doc_id_from_key(ranking_key["doc"]).alias("doc_id"),
                doc_id_from_key(retained_key["doc"]).alias("keep_id"),
                F.coalesce("copies", F.lit(1)).alias("group_size"),
                (ranking_key == retained_key).alias("kept"),
                "digest",
                "claim.doc",
            )
        )


def _with_content(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    texts_by_locator = documents.select(
        _row_locator(documents), F.coalesce("text", F.lit("")).alias("text")
    )
    joined = candidates.join(
        texts_by_locator,
        candidates["claim.locator"] == texts_by_locator["locator"],
        "left",
    )
    missing_row_error = F.raise_error(
        F.concat(
            F.lit("A row that the index knows is gone from "), "claim.locator.file"
        )
    )
    return joined.select(
        *candidates.columns,
        F.when(F.isnull("text"), missing_row_error)
        .otherwise(_normalized_content())
        .alias("content"),
    )


def _normalized_content() -> Column:
    return F.regexp_replace(
        F.coalesce("text", F.lit("")), f"[{WHITE_SPACE}]+", ""
    ).cast("binary")


def _row_locator(documents: DataFrame) -> Column:
    metadata = documents.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias("locator")


def _has_row_locators(documents: DataFrame) -> bool:
    """Return whether every row maps to a unique Parquet row and the mapping is stable across recomputation."""
    # After a shuffle, such as distinct(), a row may come from any of several source rows and has no input file name.
    shuffled = (F.input_file_name() == "").alias("shuffled")
    try:
        locators = documents.select(_row_locator(documents), shuffled)
    except AnalysisException:
        return False
    return (
        locators.groupBy("locator.file", "locator.row", "shuffled")
        .count()
        .filter("count > 1 OR shuffled")
        .isEmpty()
    )


def _dedup_aggregates() -> tuple[Column, Column]:
    return F.min("claim").alias("keeper"), F.count("*").alias("copies")


def _resolve_by_content(candidates: DataFrame, store: Store) -> DataFrame:
    records = candidates.select("digest", "content", "claim")
    return records.join(
        store(records.groupBy("content").agg(*_dedup_aggregates())), "content"
    ).drop("content")
