"""Shared helpers for reading documents, building document keys and materializing intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.session import default_setting
from reeltally.sources.files import ManagedFolder
from reeltally.sources.scratch import create_scratch_folder, stage

WHITE_SPACE = r"\x20\x09-\x0D"
KEY_TYPE = "struct<unnamed: boolean, id: bigint, variant: bigint>"

Store = Callable[[DataFrame], DataFrame]


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(input_dir, "documents"))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), _null_to_empty(F.col("text")).alias("text")
    )


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a non-null key that identifies a document and sorts in corpus order, even with null or duplicate ids."""
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        F.coalesce(doc_id.cast("long"), F.lit(0)).alias("id"),
        F.xxhash64(_null_to_empty(text)).alias("variant"),
    )


def doc_id_from_key(key: Column) -> Column:
    return F.when(~key["unnamed"], key["id"])


def join_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents against the keys in the ``doc`` column, preserving the documents' schema."""
    return docs.join(
        keys_df, document_key(docs["doc_id"], docs["text"]) == keys_df["doc"], how
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text, doc)``, where ``doc`` is the document key."""
    return select_texts(docs).withColumn(
        "doc", document_key(F.col("doc_id"), F.col("text"))
    )


def materialize(df: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Write a DataFrame to shared storage so it survives executor loss, and clean up its shuffle files.

    Operators also materialize an aggregate before joining it back to its source rows. Both sides of the join are then
    plain shuffles, which adaptive query execution needs in order to split a skewed key across tasks.
    """
    with default_setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return stage(df, folder)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a ``materialize`` function whose temporary tables are deleted when the context exits."""
    folder = create_scratch_folder(spark, "work")
    try:
        yield lambda df: materialize(df, folder.new_folder("table"))
    finally:
        folder.remove()


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))
