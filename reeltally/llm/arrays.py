"""Arrow and NumPy helpers for vectorized processing within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**20


def map_text_slices(
    func: Callable, return_type: str, text: Column, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, slicing each batch to bound task memory.

    Before ``func`` is called, nulls are replaced with empty strings and invalid UTF-8 bytes with U+FFFD.
    """

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in slice_bounds(
                pc.binary_length(texts).to_numpy(), slice_bytes
            ):
                yield func(texts[start:stop])

    return F.arrow_udf(map_batches, return_type)(
        F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))
    )


def slice_bounds(
    sizes: np.ndarray, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` bounds of consecutive slices, each exceeding ``limit`` by at most its last item."""
    return pairwise(
        [*run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist(), len(sizes)]
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no group spans batches. Group sizes must be bounded."""
    buffered = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_group_start := run_starts(keys)[-1]:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_starts(*columns: np.ndarray) -> np.ndarray:
    return np.flatnonzero(run_start_mask(*columns))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Lowercase ASCII letters and split on ASCII whitespace. Return all words and the word count per text."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    word_counts = np.diff(sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()])
    return tokens.filter(is_word).dictionary_encode(), word_counts


def key_columns(keys: pa.StructArray) -> np.ndarray:
    """Convert document keys to an integer matrix with one row per key, most significant field first."""
    return np.column_stack([field.to_numpy(False) for field in keys.flatten()])


def argsort_corpus_order(keys: pa.StructArray, positions: pa.Array) -> np.ndarray:
    """Return the indices that sort rows by document key, then by position within the document."""
    return np.lexsort([positions.to_numpy(), *key_columns(keys).T[::-1]])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
