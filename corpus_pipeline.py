"""Build training batches from raw documents: filter, deduplicate, redact secrets and pack sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. Every stage except
the last preserves its input columns, regardless of their names. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.cli import main
from reeltally.llm import bpe, credentials, exact_dedup, near_dedup, packing, quality
from reeltally.llm.corpus import read_documents, materialize
from reeltally.llm.jobs import trusted_ids
from reeltally.sources.outputs import Output
from reeltally.sources.scratch import create_scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on these documents and the trusted ids in ``labels``, and drop the rows it rejects.

    Null, empty and blank texts are always dropped. If no document is trusted, all other rows are kept.
    """
    return quality.keep_good(
        docs, quality.fit(quality.measure(docs, trusted_ids(spark, sf_dir)))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep one row per group: the longest, then the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are all kept."""
    return near_dedup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. No rows are dropped, and null text stays null."""
    redacted_df = credentials.redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its bucket, batch and slot. Texts without tokens are excluded."""
    return packing.pack_sequences(bpe.count_tokens(docs, bpe.Vocabulary.load()))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_batches),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and deleting it once consumed."""
    docs = read_documents(spark, sf_dir)
    previous_folder = None
    for stage_name, stage_fn in STAGES:
        folder = create_scratch_folder(spark, stage_name)
        docs = materialize(stage_fn(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run all stages and publish every result, including the redacted texts that the batches reference.

    Each stage writes to a table and subfolder named after it. Rerunning with the same ``run_id`` resumes after the
    last completed stage, so use a new id when the input changes. Returns the batches.
    """
    output = Output(spark, output_dir)
    docs = read_documents(spark, input_dir)
    resuming = bool(run_id)
    for stage_name, stage_fn in STAGES:
        current_version = (output / stage_name).current()
        resuming = (
            resuming and current_version is not None and current_version.label == run_id
        )
        if resuming:
            docs = current_version.read_table(stage_name)
        else:
            docs = (output / stage_name).publish_table(
                stage_name, stage_fn(spark, docs, input_dir), run_id
            )
    return docs


if __name__ == "__main__":
    main(jobs={"publish": publish}, summary=__doc__.splitlines()[0])
