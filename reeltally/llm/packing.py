"""Builds training batches from length buckets whose boundaries minimise padding."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.corpus import materialize
from reeltally.operators.joins import get_shuffle_partitions

MAX_LENGTH = 2048
NUM_BUCKETS = 16
TOKEN_BUDGET = 65_536


def pack_sequences(
    token_counts: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = NUM_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Split documents ``(doc_id, n_tokens)`` into sequences and assign every sequence to a batch.

    Each sequence has at most ``max_length`` tokens and produces a row ``(doc_id, first_token, n_tokens,
    padded_length, batch, slot)``, where ``padded_length`` identifies its bucket and ``batch`` is zero-based within
    that bucket. A padded batch never exceeds ``token_budget``, and only the last batch in a bucket can be partial.
    Sequences are assigned in hash order, so batches are shuffled and independent of the input partitioning.

    Duplicate rows and rows with a null id are packed like any other. A document with a null or non-positive token
    count produces one row of 0 tokens, with a null bucket, batch and slot. Other columns are ignored.
    """
    _validate_sizes(max_length, buckets, token_budget)
    total_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    starts = F.explode(
        F.sequence(F.lit(0), F.greatest(total_tokens - 1, F.lit(0)), F.lit(max_length))
    )
    chunks = token_counts.select(
        "doc_id", total_tokens.alias("total"), starts.alias("first_token")
    )
    sequences = materialize(
        chunks.selectExpr(
            "doc_id",
            "first_token",
            f"least(total - first_token, {max_length}) AS n_tokens",
        )
    )
    assignments = _assign_batch_slots(
        sequences.filter("n_tokens > 0"), buckets, token_budget
    )
    return assignments.unionByName(
        sequences.filter("n_tokens = 0"), allowMissingColumns=True
    )


def fill_batches(
    encoded_docs: DataFrame,
    pad_id: int = 0,
    max_length: int = MAX_LENGTH,
    buckets: int = NUM_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Build padded token batches from documents ``(doc_id, ids)``, using the same layout as ``pack_sequences``.

    Each row is ``(padded_length, batch, doc_ids, first_tokens, lengths, input_ids)``, with one element per slot in
    each array. ``input_ids`` is a matrix of at most ``token_budget`` ids, whose rows are right-padded with ``pad_id``
    beyond their ``lengths``. Documents with null or empty ``ids`` are skipped. Duplicate rows and null document ids
    are handled as in ``pack_sequences``.
    """
    _validate_sizes(max_length, buckets, token_budget)
    ids = F.col("ids")

    def slice_sequence(start: Column) -> Column:
        return F.struct(
            start.cast("long").alias("first_token"),
            F.least(F.size(ids) - start, F.lit(max_length))
            .cast("long")
            .alias("n_tokens"),
            F.slice(ids, start + 1, max_length).alias("ids"),
        )

    starts = F.when(
        F.size(ids) > 0, F.sequence(F.lit(0), F.size(ids) - 1, F.lit(max_length))
    )
    sequences = materialize(
        encoded_docs.select("doc_id", F.inline(F.transform(starts, slice_sequence)))
    )
    padding = F.array_repeat(F.lit(pad_id), F.expr("int(padded_length - n_tokens)"))
    slot = F.struct(
        "slot", "doc_id", "first_token", "n_tokens", F.concat(ids, padding).alias("ids")
    )
    by_batch = _assign_batch_slots(sequences, buckets, token_budget).groupBy(
        "padded_length", "batch"
    )
    return by_batch.agg(F.sort_array(F.collect_list(slot)).alias("slots")).selectExpr(
        "padded_length",
        "batch",
        "slots.doc_id AS doc_ids",
        "slots.first_token AS first_tokens",
        "slots.n_tokens AS lengths",
        "slots.ids AS input_ids",
    )


def optimal_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` boundaries that minimise padding when each sequence is padded to the next boundary.

    Uses dynamic programming: ``cost[k, j]`` is the minimum token count, including padding, needed to cover the
    j shortest lengths with k buckets.
    """
    lengths = sorted(histogram)
    buckets = min(buckets, len(lengths))
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=np.int64
    )
    cost = np.full((buckets + 1, len(lengths) + 1), 2**62, np.int64)
    cost[0, 0] = 0
    backpointers = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        candidate_costs = (
            cost[:-1, :end]
            + (cumulative_counts[end] - cumulative_counts[:end]) * length
        )
        backpointers[1:, end], cost[1:, end] = candidate_costs.argmin(
            axis=1
        ), candidate_costs.min(axis=1)

    boundaries, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = backpointers[bucket, end]
    return boundaries[::-1]


def _validate_sizes(max_length: int, buckets: int, token_budget: int) -> None:
    if not 1 <= max_length <= token_budget or buckets < 1:
        raise ValueError(
            "Packing needs at least one bucket, and 1 <= max_length <= token_budget."
        )


def _assign_batch_slots(
    sequences: DataFrame, buckets: int, token_budget: int
) -> DataFrame:
    """Add ``padded_length``, ``batch`` and ``slot``. The input must be materialized and have no empty sequences."""
    # The histogram covers all sequences but has at most max_length rows, so it is safe to collect.
    boundaries = optimal_boundaries(
        dict(sequences.groupBy("n_tokens").count().collect()), buckets
    )
    numbered = _with_bucket_position(
        sequences.withColumn(
            "padded_length", _next_boundary(F.col("n_tokens"), boundaries)
        )
    )
    batch_size_expr = f"({token_budget} DIV padded_length)"
    return numbered.selectExpr(
        *sequences.columns,
        "padded_length",
        f"place DIV {batch_size_expr} AS batch",
        f"place % {batch_size_expr} AS slot",
    )


def _next_boundary(length: Column, boundaries: list[int]) -> Column:
    return F.coalesce(
        *(F.when(length <= boundary, boundary) for boundary in boundaries), F.lit(None)
    ).cast("long")


def _with_bucket_position(sequences: DataFrame) -> DataFrame:
    """Add ``place``, each sequence's index in its bucket. Buckets are sharded by hash range for parallel numbering."""
    shard_bits = get_shuffle_partitions(sequences.sparkSession).bit_length() + 1
    sort_key = F.xxhash64("doc_id", "first_token", "n_tokens")
    sharded = sequences.withColumn("shard", F.shiftright(sort_key, 64 - shard_bits))
    keys = ["padded_length", "shard"]
    shard_offset = F.sum("count").over(
        Window.partitionBy("padded_length").orderBy("shard")
    ) - F.col("count")
    offsets = sharded.groupBy(keys).count().select(*keys, shard_offset.alias("offset"))
    row_number = F.row_number().over(
        Window.partitionBy(keys).orderBy(sort_key, *sequences.drop(*keys).columns)
    )
    return (
        sharded.withColumn("within", row_number)
        .join(offsets, keys)
        .withColumn("place", F.expr("offset + within - 1"))
    )
