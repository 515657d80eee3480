"""Exact substring deduplication using one suffix array per shard.

A *window* is a substring of the minimum length. Merging every pair of shards would take quadratic time, so the text
is first partitioned to co-locate identical windows:

1. Split texts into chunks. A window's *anchor* (minimizer) is the minimum hash of its n-grams, so identical windows
   share an anchor, as do about thirty adjacent windows. Only anchors are shuffled for the whole corpus.
2. A window with a unique anchor cannot repeat. The others get a *route*, a partition key derived from one chunk that
   contains their anchor. Adjacent windows usually share a route, so a duplicated passage is shuffled as one segment.
3. Each task reads its routes in corpus order, one shard at a time. A shard's suffix and LCP arrays identify the
   duplicates within it, and merging it into the route's earlier shards by binary search identifies the rest.
4. Skewed anchors are salted across multiple routes. The first occurrences on each are repartitioned, with the whole
   window as the anchor, until no route is salted. Each pass processes a small fraction of the previous one.

Hashes are used only for partitioning. Duplicates are detected by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.arrays import (
    run_start_mask,
    argsort_corpus_order,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    slice_bounds,
)
from reeltally.llm.corpus import (
    KEY_TYPE,
    Store,
    select_keyed_texts,
    materialize,
    workspace,
)
from reeltally.llm.suffix_arrays import (
    MergedShards,
    build_lcp_array,
    uint64_windows,
    build_suffix_array,
)

MIN_LENGTH = 100
WINDOWS_PER_CHUNK = 4096
OCCURRENCES_PER_ROUTE = 1024
SHARD_BYTES = 2**18
HASH_BATCH_SIZE = 2**16

FINDINGS_SCHEMA = f"doc {KEY_TYPE}, start bigint, end bigint, content binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    copies_per_route: int = OCCURRENCES_PER_ROUTE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove duplicate passages and return ``(doc_id, n_bytes, spans, kept)`` for every input row.

    A UTF-8 byte is removed if it lies in a substring of ``min_length`` bytes that also starts earlier in the input
    (in an earlier document or earlier in the same one). Substrings never span documents. ``spans`` lists the maximal
    removed ranges as ``(start, end)``, and ``kept`` holds the remaining bytes, which may include partial characters.
    A null text has no bytes. Duplicate rows are treated as the same document and are not deduplicated against each
    other.

    ``copies_per_route`` and ``shard_bytes`` only tune performance and never change the result.
    """
    if min_length < 20 or copies_per_route < 4:
        raise ValueError(
            "min_length must be at least 20, and copies_per_route at least 4."
        )
    contents = select_keyed_texts(docs).select(
        "doc_id", "doc", F.col("text").cast("binary").alias("content")
    )
    with workspace(docs.sparkSession) as persist:
        chunks, pass_results = _split_into_chunks(contents, min_length), []
        while not pass_results or not chunks.isEmpty():
            chunks = chunks.withColumn("piece", F.xxhash64("doc", "start"))
            ngram_size = min_length if pass_results else 2 * min_length // 5
            find_anchors = partial(
                _find_anchor_runs,
                length=min_length,
                gram=ngram_size,
                seed=len(pass_results),
            )
            runs = chunks.select("piece", "content").mapInArrow(
                find_anchors, "anchor long, piece long, at int, n int"
            )
            segments = _extract_segments(
                chunks,
                persist(
                    _find_segment_bounds(
                        _assign_routes(runs, copies_per_route, persist)
                    )
                ),
                min_length,
            )
            pass_results.append(
                persist(
                    segments.mapInArrow(
                        partial(
                            _find_repeated_spans, length=min_length, size=shard_bytes
                        ),
                        FINDINGS_SCHEMA,
                    )
                )
            )
            chunks = pass_results[-1].filter("content IS NOT NULL")
        duplicates = reduce(DataFrame.union, pass_results).filter("content IS NULL")
        spans_by_doc = materialize(
            duplicates.groupBy("doc").agg(
                F.sort_array(F.collect_list(F.array("start", "end"))).alias("found")
            )
        )

    remove_spans_udf = F.arrow_udf(
        _remove_spans,
        "struct<spans: array<struct<start: bigint, end: bigint>>, kept: binary>",
    )
    joined = contents.join(spans_by_doc, "doc", "left")
    cleaned = joined.withColumn(
        "cleaned",
        remove_spans_udf(F.when(F.isnotnull("found"), F.col("content")), "found"),
    )
    return cleaned.select(
        "doc_id",
        F.length("content").cast("long").alias("n_bytes"),
        "cleaned.spans",
        F.coalesce("cleaned.kept", "content").alias("kept"),
    )


def _split_into_chunks(contents: DataFrame, length: int) -> DataFrame:
    """Split documents into overlapping ``(doc, start, content)`` chunks so that each window lies in exactly one."""
    starts_expr = f"sequence(0L, length(content) - {length}, {WINDOWS_PER_CHUNK})"
    chunk_expr = f"named_struct('start', at, 'content', substring(content, at + 1, {WINDOWS_PER_CHUNK + length - 1}))"
    eligible_docs = contents.filter(F.length("content") >= length)
    return eligible_docs.selectExpr(
        "doc", f"inline(transform({starts_expr}, at -> {chunk_expr}))"
    )


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int, gram: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of ``n`` windows from offset ``at`` that share an anchor (their minimum ``gram``-byte n-gram hash)."""
    for batch in batches:
        for start, stop in slice_bounds(
            pc.binary_length(batch["content"]).to_numpy(), HASH_BATCH_SIZE
        ):
            data, offsets = flatten_bytes(batch["content"][start:stop])
            anchors = hashes = _hash_ngrams(data, gram, seed)
            width = gram
            while step := min(width - gram + 1, length - width):
                anchors = np.minimum(anchors[:-step], anchors[step:])
                width = width + step
            # Also end a run when an occurrence of its anchor leaves the window, so periodic text has multiple runs.
            is_run_start = run_start_mask(anchors)
            is_run_start[1:] |= hashes[: len(anchors) - 1] == anchors[:-1]
            is_run_start[offsets[:-1]] = True
            starts = np.flatnonzero(is_run_start)
            rows = np.searchsorted(offsets, starts, "right") - 1
            counts = (
                np.minimum(
                    np.append(starts[1:], len(data)), offsets[rows + 1] - length + 1
                )
                - starts
            )
            columns = {
                "anchor": anchors[starts].view(np.int64),
                "piece": batch["piece"].take(start + rows),
                "at": (starts - offsets[rows]).astype(np.int32),
                "n": counts.astype(np.int32),
            }
            yield pa.record_batch(columns).filter(counts > 0)


def _hash_ngrams(data: np.ndarray, gram: int, seed: int) -> np.ndarray:
    hashes = uint64_windows(data)[:-7] + seed
    width = 8
    while True:
        hashes *= 0x9E3779B97F4A7C15
        hashes ^= hashes >> 29
        if not (step := min(width, gram - width)):
            return hashes
        hashes = hashes[:-step] * 0xBF58476D1CE4E5B9 + hashes[step:]
        width = width + step


def _assign_routes(runs: DataFrame, copies_per_route: int, persist: Store) -> DataFrame:
    """Return the runs whose anchor is shared, each with its route. An odd route marks salted anchors."""
    anchor_counts = runs.groupBy("anchor").agg(
        F.min("piece").alias("owner"), F.count("*").alias("runs")
    )
    # Round up to a power of two so that adjacent anchors in a passage get the same number of salts.
    n_salts = F.pow(
        2, F.greatest(F.ceil(F.log2(F.col("runs") / copies_per_route)), F.lit(0))
    ).cast("long")
    shared_anchors = persist(
        anchor_counts.filter("runs > 1").select(
            "anchor", "owner", n_salts.alias("salts")
        )
    )
    route = F.shiftleft(
        F.xxhash64("owner", "salts", F.pmod(F.xxhash64("piece", "salts"), "salts")), 1
    )
    return runs.join(shared_anchors, "anchor").withColumn(
        "route", route + (F.col("salts") > 1).cast("long")
    )


def _find_segment_bounds(routed_runs: DataFrame) -> DataFrame:
    """For each chunk, return the first and last run of every segment of adjacent runs that share a route."""
    runs = F.col("runs")

    def is_boundary(run: Column, next_run: Column) -> Column:
        return F.coalesce(
            (run["route"] != next_run["route"])
            | (run["at"] + run["n"] != next_run["at"]),
            F.lit(True),
        )

    runs_by_chunk = routed_runs.groupBy("piece").agg(
        F.sort_array(F.collect_set(F.struct("at", "n", "route"))).alias("runs")
    )
    return runs_by_chunk.select(
        "piece",
        F.filter(runs, lambda run, idx: is_boundary(F.get(runs, idx - 1), run)).alias(
            "opening"
        ),
        F.filter(runs, lambda run, idx: is_boundary(run, F.get(runs, idx + 1))).alias(
            "closing"
        ),
    )


def _extract_segments(chunks: DataFrame, bounds: DataFrame, length: int) -> DataFrame:
    """Return ``(doc, route, start, content)`` for each segment, sorted in corpus order within its route."""

    def build_segment(first_run: Column, last_run: Column) -> Column:
        content = F.col("content").substr(
            first_run["at"] + 1,
            last_run["at"] + last_run["n"] - first_run["at"] + length - 1,
        )
        start = F.col("start") + first_run["at"]
        return F.struct(
            first_run["route"].alias("route"),
            start.alias("start"),
            content.alias("content"),
        )

    segments = chunks.join(bounds, "piece").select(
        "doc", F.inline(F.zip_with("opening", "closing", build_segment))
    )
    sort_keys = ["route", "doc", "start"]
    return (
        segments.repartition("route")
        .dropDuplicates(sort_keys)
        .sortWithinPartitions(sort_keys)
    )


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], length: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans with null content, and first occurrences on salted routes with their content."""
    current_route = None
    earlier_shards = MergedShards(length)
    for batch in batches:
        for start, stop in slice_bounds(
            pc.binary_length(batch["content"]).to_numpy(), size
        ):
            shard = batch[start:stop]
            last_route = shard["route"][-1].as_py()
            shard = shard.take(argsort_corpus_order(shard["doc"], shard["start"]))
            data, offsets = flatten_bytes(shard["content"])
            routes = np.repeat(shard["route"].to_numpy(), np.diff(offsets))
            is_window_start = np.arange(length, len(data) + length) <= np.repeat(
                offsets[1:], np.diff(offsets)
            )

            first_offsets = _find_first_occurrences(data, is_window_start, length)
            is_new = np.zeros(len(data), bool)
            is_new[first_offsets] = True
            route_offsets = (
                first_offsets[routes[first_offsets] == current_route]
                if current_route is not None
                else first_offsets[:0]
            )
            is_new[route_offsets[earlier_shards.merge(data, route_offsets)]] = False
            if last_route != current_route:
                current_route = last_route
                earlier_shards = MergedShards(length)
                earlier_shards.merge(
                    data, first_offsets[routes[first_offsets] == last_route]
                )

            yield _build_findings_batch(
                shard,
                data,
                offsets,
                is_window_start & ~is_new,
                length,
                with_content=False,
            )
            yield _build_findings_batch(
                shard,
                data,
                offsets,
                is_new & (routes & 1 == 1),
                length,
                with_content=True,
            )


def _find_first_occurrences(
    data: np.ndarray, is_window_start: np.ndarray, length: int
) -> np.ndarray:
    """Return the earliest start offset of each distinct window, in suffix array order."""
    suffix_array = build_suffix_array(data, length)
    interval_ids = np.cumsum(build_lcp_array(data, suffix_array, length) < length)
    is_full_window = is_window_start[suffix_array]
    return suffix_array[is_full_window][run_start_mask(interval_ids[is_full_window])]


def _build_findings_batch(
    shard: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    mask: np.ndarray,
    length: int,
    with_content: bool,
) -> pa.RecordBatch:
    """Return the byte span covered by each run of consecutive windows selected by ``mask``."""
    starts, stops = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    sizes = stops - starts + length - 1
    doc_offsets = shard["start"].to_numpy()[rows] + starts - offsets[rows]
    content = pa.nulls(len(rows), pa.binary())
    if with_content:
        content = unflatten_bytes(
            data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )
    return pa.record_batch(
        {
            "doc": shard["doc"].take(rows),
            "start": doc_offsets,
            "end": doc_offsets + sizes,
            "content": content,
        }
    )


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Merge each document's sorted spans where they overlap or are adjacent, and remove them from its content."""
    result_type = pa.struct(
        {
            "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
            "kept": pa.binary(),
        }
    )

    def clean_document(content: bytes | None, spans: list[list[int]] | None) -> tuple:
        merged_spans, retained_parts, cursor = [], [], 0
        for start, end in spans or ():
            if merged_spans and start <= cursor:
                start = merged_spans.pop()[0]
            retained_parts.append(content[cursor:start])
            cursor = max(cursor, end)
            merged_spans.append((start, cursor))
        return merged_spans, (
            b"".join([*retained_parts, content[cursor:]]) if spans else None
        )

    for contents, span_lists in batches:
        for start, stop in slice_bounds(
            pc.fill_null(pc.binary_length(contents), 0).to_numpy()
        ):
            yield pa.array(
                map(
                    clean_document,
                    contents[start:stop].to_pylist(),
                    span_lists[start:stop].to_pylist(),
                ),
                result_type,
            )
