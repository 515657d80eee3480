"""Jobs that run each operator with production settings on an input directory's full ``documents`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm import (
    bpe,
    credentials,
    exact_dedup,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    passage_dedup,
    quality,
    simhash,
)
from reeltally.llm.corpus import read_documents, materialize, table_path

FOLDS, HELD_OUT_FOLD = 4, 2


def token_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    tokenized = bpe.round_trip(
        read_documents(spark, input_dir), bpe.Vocabulary.load(tokenizer_file)
    )
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_batches(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign each training sequence to a bucket, batch and slot."""
    return packing.pack_sequences(
        bpe.count_tokens(
            read_documents(spark, input_dir), bpe.Vocabulary.load(tokenizer_file)
        )
    )


def padded_batches(
    spark: SparkSession,
    input_dir: str,
    tokenizer_file: str | None = None,
    pad_id: int = 0,
) -> DataFrame:
    """Return each training batch as a padded matrix of token IDs, ready for a data loader."""
    encoded = bpe.encode(
        read_documents(spark, input_dir), bpe.Vocabulary.load(tokenizer_file)
    )
    return packing.fill_batches(encoded, pad_id)


def secret_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strong secret matches, plus all spans as ``kind:start:end``.

    Strong matches need no corroborating match. They are reported in full, so an assignment spans from its keyword
    to the end of its value.
    """
    strong_kinds = [rule.name for rule in credentials.CREDENTIAL_RULES if not rule.weak]

    def to_reported_span(span: Column) -> Column:
        start = F.when(span["kind"].isin(strong_kinds), span["match_start"]).otherwise(
            span["start"]
        )
        rank = F.array_position(
            F.lit([rule.name for rule in credentials.CREDENTIAL_RULES]), span["kind"]
        )
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            span["kind"].alias("kind"),
            span["end"].alias("end"),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    scanned = credentials.scan_secrets(read_documents(spark, input_dir))
    return scanned.withColumn(
        "spans", F.sort_array(F.transform("spans", to_reported_span))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's licenses, their offsets and their differences from the published text."""
    return licenses.scan_licenses(read_documents(spark, input_dir))


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash, near-duplicate count, and the first ID among it and its near duplicates."""
    docs = read_documents(spark, input_dir)
    return simhash.with_near_duplicates(
        docs, materialize(simhash.compute_fingerprints(docs))
    ).drop("doc")


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the group's retained document."""
    dedup_results = exact_dedup.find_exact_duplicates(
        spark, table_path(input_dir, "documents")
    )
    return dedup_results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's shingle count, its near-duplicate group and whether it is retained."""
    return near_dedup.find_near_duplicates(read_documents(spark, input_dir)).drop("doc")


def repeated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document, and report the removed spans."""
    return line_dedup.remove_repeated_lines(read_documents(spark, input_dir))


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of each document repeats an earlier 100-byte passage in the corpus, with a digest of the rest."""
    return passage_dedup.remove_repeated_passages(
        read_documents(spark, input_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality score, its prediction and whether its label was held out from training."""
    scores = quality.score_quality(
        read_documents(spark, input_dir), trusted_ids(spark, input_dir)
    )
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def trusted_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the IDs marked as high quality in ``labels``, excluding the held-out evaluation fold."""
    labels = spark.read.parquet(table_path(input_dir, "labels"))
    return labels.filter((F.col("quality") == 1) & ~_is_held_out()).select("doc_id")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)
