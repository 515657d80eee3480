"""Removes later occurrences of repeated line sequences, using a corpus-wide suffix array.

1. Assign an id to each line that occurs more than once. A repeat cannot span a unique line, so each document reduces
   to contiguous segments of ids (the ``stretch`` column), and each suffix stops at the end of its segment.
2. Rank the suffixes by prefix doubling: each pass sorts the distinct pairs of (rank, rank at the current offset).
3. Sorted suffixes that share a prefix form an interval of the longest common prefix (LCP) array. All but the earliest
   suffix in an interval are duplicates. Each slice of the array resolves its intervals locally. For *open* intervals,
   which touch a slice boundary, it emits only the earliest suffix for global resolution.

Prefix doubling stops at the depth where every run is long enough to be removed. A longer run is the union of its
sub-runs of that depth, so sorting deeper would remove exactly the same lines.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm.arrays import argsort_corpus_order
from reeltally.llm.corpus import (
    KEY_TYPE,
    Store,
    select_keyed_texts,
    materialize,
    workspace,
)

MIN_LINES = 1
# Blank lines and lone braces are formatting, so a run of only those must be this long to count as a duplicate.
MIN_LAYOUT_CHARS = 16
ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"

RANK_PAIR_COLUMNS = ["head", "tail"]
DUPLICATES_SCHEMA = f"doc {KEY_TYPE}, line_no int, length int, open_prefix array<long>"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int | None = None
) -> DataFrame:
    """Remove duplicate runs of lines and return ``(doc_id, text, n_lines, n_removed, runs)`` for every input row.

    Lines are split on line feeds and compared verbatim. A run of lines is removed if it also starts earlier in the
    input (in an earlier document or earlier in the same one), has at least ``min_lines`` lines, and contains either
    an alphanumeric character or at least ``MIN_LAYOUT_CHARS`` characters, counting one per line ending. A blank line
    or lone brace is therefore removed only as part of a longer duplicate. If ``min_chars`` is set, a run needs that
    many characters regardless of its content. ``runs`` lists the maximal removed ranges as zero-based, end-exclusive
    ``(start, end)`` line numbers.

    A null or empty text counts as one empty line. Duplicate rows are treated as the same document and are not
    deduplicated against each other.
    """
    if min_lines < 1 or (min_chars or 0) < 0:
        raise ValueError("min_lines must be at least 1, and min_chars not negative.")
    depth = max(min_lines, MIN_LAYOUT_CHARS if min_chars is None else min_chars)
    keyed_docs = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as persist:
        suffixes = _build_suffix_array(
            _find_repeated_segments(keyed_docs, persist), depth, persist
        )
        matches = persist(
            suffixes.mapInArrow(
                partial(_find_repeated_prefixes, depth=depth), DUPLICATES_SCHEMA
            )
        )
        cross_slice_matches = _resolve_open_intervals(
            matches.filter("open_prefix IS NOT NULL"), persist
        )
        duplicates = (
            matches.filter("open_prefix IS NULL")
            .union(cross_slice_matches)
            .filter(F.col("length") >= min_lines)
        )
        sorted_duplicates = F.sort_array(
            F.collect_list(F.struct("line_no", "length"))
        ).alias("copies")
        duplicates_by_doc = materialize(
            duplicates.groupBy("doc").agg(sorted_duplicates)
        )
    return _remove_marked_lines(
        keyed_docs.join(duplicates_by_doc, "doc", "left"), min_chars
    )


def _find_repeated_segments(keyed_docs: DataFrame, persist: Store) -> DataFrame:
    """Return ``(doc, line_no, stretch, line_id)`` for each repeated line. Lines are compared by a 128-bit hash."""
    lines = keyed_docs.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    hashed = lines.selectExpr(
        "doc", "line_no", "xxhash64(line) AS head", "xxhash64(1, line) AS tail"
    )
    repeated = _with_rank(
        hashed, hashed.groupBy(RANK_PAIR_COLUMNS).count().filter("count > 1"), persist
    )
    doc_window = Window.partitionBy("doc").orderBy("line_no")
    segments = repeated.select(
        "doc",
        "line_no",
        (F.col("line_no") - F.dense_rank().over(doc_window)).alias("stretch"),
        F.col("rank").alias("line_id"),
        F.lag("line_no")
        .over(doc_window)
        .eqNullSafe(F.col("line_no"))
        .alias("from_repeated_row"),
    )
    return segments.filter("NOT from_repeated_row").drop("from_repeated_row")


def _build_suffix_array(segments: DataFrame, depth: int, persist: Store) -> DataFrame:
    """Return ``(doc, line_no, prefix)`` for all suffixes, globally sorted by their first ``depth`` line ids."""
    segment_window = Window.partitionBy("doc", "stretch").orderBy("line_no")

    def with_rank_pair(ranked: DataFrame, offset: int) -> DataFrame:
        return ranked.withColumn(
            "tail", F.lead("rank", offset, -1).over(segment_window)
        ).withColumnRenamed("rank", "head")

    suffixes = with_rank_pair(segments.withColumn("rank", F.col("line_id")), 1)
    prefix_length = 2
    while prefix_length < depth:
        suffixes = persist(suffixes)
        suffixes = with_rank_pair(
            _with_rank(
                suffixes, suffixes.select(RANK_PAIR_COLUMNS).distinct(), persist
            ),
            prefix_length,
        )
        prefix_length *= 2
    suffixes = persist(
        suffixes.withColumn(
            "prefix",
            F.collect_list("line_id").over(segment_window.rowsBetween(0, depth - 1)),
        )
    )
    # Include the position in the sort key so that identical suffixes can span partitions, which avoids skew.
    return suffixes.orderBy(*RANK_PAIR_COLUMNS, "doc", "line_no").select(
        "doc", "line_no", "prefix"
    )


def _with_rank(df: DataFrame, distinct_pairs: DataFrame, persist: Store) -> DataFrame:
    """Replace each row's pair with an order-preserving rank. Ranks have gaps, so no partition counts are needed."""
    ranks = persist(
        distinct_pairs.select(RANK_PAIR_COLUMNS)
        .orderBy(RANK_PAIR_COLUMNS)
        .withColumn("rank", F.monotonically_increasing_id())
    )
    return df.join(ranks, RANK_PAIR_COLUMNS).drop(*RANK_PAIR_COLUMNS)


def _find_repeated_prefixes(
    slices: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield each suffix's longest prefix that also occurs earlier, plus the earliest suffix of each open interval."""
    for suffixes in slices:
        lengths = suffixes["prefix"].value_lengths().to_numpy()
        line_ids = np.full((len(suffixes), depth), -1)
        line_ids[np.arange(depth) < lengths[:, None]] = (
            suffixes["prefix"].flatten().to_numpy()
        )
        lcp = np.append(
            0,
            np.logical_and.accumulate(
                (line_ids[1:] == line_ids[:-1]) & (line_ids[1:] >= 0), axis=1
            ).sum(axis=1),
        )
        corpus_order = argsort_corpus_order(suffixes["doc"], suffixes["line_no"])
        corpus_ranks = corpus_order.argsort()

        match_lengths, open_intervals = np.zeros(len(suffixes), np.int32), []
        for length in range(1, lengths.max() + 1):
            earliest = corpus_order[
                np.minimum.reduceat(corpus_ranks, np.flatnonzero(lcp < length))
            ]
            is_duplicate = np.ones(len(suffixes), bool)
            is_duplicate[earliest] = False
            match_lengths[is_duplicate] = length
            open_intervals += [
                (row, length)
                for row in {earliest[0], earliest[-1]}
                if lengths[row] >= length
            ]

        rows = np.concatenate(
            [np.flatnonzero(match_lengths), [row for row, _ in open_intervals]]
        )
        prefixes = [None] * np.count_nonzero(match_lengths) + [
            line_ids[row, :length] for row, length in open_intervals
        ]
        prefixes = pa.array(prefixes, pa.list_(pa.int64()))
        matches = suffixes.select(["doc", "line_no"]).take(rows)
        matches = matches.append_column(
            "length",
            pc.coalesce(prefixes.value_lengths(), pa.array(match_lengths[rows])),
        )
        yield matches.append_column("open_prefix", prefixes)


def _resolve_open_intervals(open_intervals: DataFrame, persist: Store) -> DataFrame:
    """Find duplicates in open intervals. An interval can span many slices, so no single task collects its suffixes."""
    position = F.struct("doc", "line_no")
    earliest = persist(
        open_intervals.groupBy("open_prefix").agg(F.min(position).alias("earliest"))
    )
    return (
        open_intervals.join(earliest, "open_prefix")
        .filter(position != F.col("earliest"))
        .select(open_intervals.columns)
    )


def _remove_marked_lines(docs: DataFrame, min_chars: int | None) -> DataFrame:
    lines, deleted = F.col("lines"), F.col("deleted")

    def should_remove(duplicate: Column) -> Column:
        run_text = F.array_join(
            F.slice(lines, duplicate["line_no"] + 1, duplicate["length"]), "\n"
        )
        n_chars = F.char_length(run_text) + 1
        return (
            run_text.rlike(ALPHANUMERIC_PATTERN) | (n_chars >= MIN_LAYOUT_CHARS)
            if min_chars is None
            else n_chars >= min_chars
        )

    def get_line_numbers(duplicate: Column) -> Column:
        return F.sequence(
            duplicate["line_no"], duplicate["line_no"] + duplicate["length"] - 1
        )

    to_remove = F.array_distinct(
        F.flatten(F.transform(F.filter("copies", should_remove), get_line_numbers))
    )
    marked = docs.withColumn("lines", F.split("text", "\n")).withColumn(
        "deleted", F.coalesce(to_remove, F.array())
    )
    retained_line_nos = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), deleted)
    next_line_nos = F.transform(deleted, lambda line_no: line_no + 1)
    bounds = F.array_except(deleted, next_line_nos).alias("start"), F.array_except(
        next_line_nos, deleted
    ).alias("end")
    return marked.select(
        "doc_id",
        F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        ).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(deleted).cast("long").alias("n_removed"),
        F.arrays_zip(*bounds).alias("runs"),
    )
