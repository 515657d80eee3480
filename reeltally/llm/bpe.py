"""Byte-level BPE encoding and decoding, using segment trees to select merges.

No shuffle is needed. Each task splits a slice of texts into pre-tokens, whose boundaries no token crosses, applies the
merges once per distinct pre-token, and assembles each text's token ids from the results.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from reeltally.llm.arrays import (
    run_start_mask,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    map_text_slices,
    slice_bounds,
)
from reeltally.llm.corpus import select_texts
from reeltally.llm.merge_trees import REMOVED_TOKEN, MergeTable

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Larger slices contain more repeated pre-tokens, which only need to be merged once.
SLICE_BYTES = 4 * 2**20

# Vocabulary files represent these bytes as themselves and map the rest to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}
# English contraction suffixes that the byte-level split pattern treats as separate pre-tokens.
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
LETTER, NUMBER, OTHER, SPACE = range(4)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row into ``(doc_id, ids)``. Null or empty text has no ids; special tokens map to their own ids."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    ids = map_text_slices(
        lambda texts: broadcast_vocab.value.encode(texts),
        "array<int>",
        F.col("text"),
        SLICE_BYTES,
    )
    return select_texts(docs).select("doc_id", ids.alias("ids"))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row into ``(doc_id, text)``.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start, stop in slice_bounds(id_lists.value_lengths().to_numpy()):
                yield broadcast_vocab.value.decode(id_lists[start:stop])

    return encoded_df.select(
        "doc_id", decode_udf(F.coalesce("ids", F.array())).alias("text")
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(doc_id, ids, decoded)`` by encoding and then decoding in a single Python UDF."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_vocab.value.decode(ids)], ["ids", "decoded"]
        )

    result = map_text_slices(
        encode_and_decode,
        "struct<ids: array<int>, decoded: string>",
        F.col("text"),
        SLICE_BYTES,
    )
    return (
        select_texts(docs)
        .select("doc_id", result.alias("coded"))
        .select("doc_id", "coded.*")
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(doc_id, n_tokens)``, counting the ids ``encode`` would return without sending them to the JVM."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    count = map_text_slices(
        lambda texts: broadcast_vocab.value.encode(texts).value_lengths(),
        "int",
        F.col("text"),
        SLICE_BYTES,
    )
    return select_texts(docs).select("doc_id", count.cast("long").alias("n_tokens"))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's tokens and merges. Its broadcast size depends on the tokenizer file, not on the corpus."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: MergeTable
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} isn't a plain byte-level BPE tokenizer.")
        vocab = config["model"]["vocab"]
        merge_pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        special_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_bytes = {
            id_: bytes(map(CHAR_TO_BYTE.get, token))
            for token, id_ in vocab.items()
            if id_ not in special_tokens
        } | special_tokens
        return cls(
            # Append an empty token as the fallback for unknown ids.
            tokens=pa.array(
                [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 2)],
                pa.binary(),
            ),
            byte_ids=np.array(
                [vocab[char] for char in sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)],
                np.int32,
            ),
            merges=MergeTable(
                *np.array(
                    [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs],
                    np.int32,
                )
                .reshape(-1, 3)
                .T
            ),
            special_ids={token: id_ for id_, token in special_tokens.items()},
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        boundaries = _pretokenize_offsets(
            data, offsets, list(self._special_spans(texts, offsets))
        )
        pretokens = unflatten_bytes(data, boundaries).dictionary_encode()
        id_lists = self._merged(pretokens.dictionary).take(pretokens.indices)
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(np.searchsorted(boundaries, offsets)), id_lists.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self.tokens) - 1
        ids = pc.fill_null(id_lists.flatten(), unknown_id).to_numpy()
        data, offsets = flatten_bytes(
            self.tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        text_bytes = unflatten_bytes(
            data, offsets[sizes_to_offsets(id_lists.value_lengths().to_numpy())]
        )
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()],
            pa.string(),
        )

    def _special_spans(
        self, texts: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or b"(?!)"
        )
        for offset, text in zip(offsets, texts):
            for match in pattern.finditer(text.as_buffer()):
                yield offset + match.start(), offset + match.end()

    def _merged(self, pretokens: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(pretokens)
        symbols = self.byte_ids[data]
        self.merges.apply(symbols, offsets)
        for token, id_ in self.special_ids.items():
            if (index := pretokens.index(token).as_py()) >= 0:
                symbols[offsets[index] : offsets[index + 1]] = [id_] + [
                    REMOVED_TOKEN
                ] * (len(token) - 1)
        keep_mask = symbols != REMOVED_TOKEN
        return pa.ListArray.from_arrays(
            sizes_to_offsets(keep_mask)[offsets].astype(np.int32), symbols[keep_mask]
        )


def _pretokenize_offsets(
    data: np.ndarray, offsets: np.ndarray, special_spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return the pre-token boundaries of the byte-level split pattern, vectorized over the bytes of all texts.

    A pre-token is a special token, a contraction, a run of whitespace, or a run of letters, numbers or other
    characters with an optional leading space.
    """
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[offsets] = is_hard_boundary[np.array(special_spans, np.int64)] = (
        True
    )
    classes = _classify_bytes(data)
    is_char_start = data & 0xC0 != 0x80
    is_boundary = np.append(run_start_mask(classes), True) | is_hard_boundary

    is_space = classes == SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_spaces + 1] = data[last_spaces] != 0x20
    while not (at_char_start := is_char_start[last_spaces]).all():
        last_spaces -= ~at_char_start
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for contraction in CONTRACTIONS:
        match_starts = apostrophes
        for i in range(1, len(contraction)):
            match_starts = match_starts[~is_hard_boundary[match_starts + i]]
            match_starts = match_starts[data[match_starts + i] == contraction[i]]
        is_boundary[match_starts + 1], is_boundary[match_starts + len(contraction)] = (
            False,
            True,
        )
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class of the character it belongs to."""
    ascii_classes = bytes(
        _classify_character(chr(code_point)) for code_point in range(128)
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_classes * 2), np.uint8)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct_code_points = np.flatnonzero(class_lookup := np.bincount(code_points))
    class_lookup[distinct_code_points] = [
        _classify_character(chr(code_point)) for code_point in distinct_code_points
    ]
    classes[non_ascii_indices] = class_lookup[code_points][
        np.cumsum(data[non_ascii_indices] >= 0xC0) - 1
    ]
    return classes


@cache
def _classify_character(character: str) -> int:
    """Classify a character with ``tokenizers``, since what counts as a letter depends on its Unicode version."""
    pretokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {LETTER: "a", NUMBER: "1", OTHER: "!"}
    return next(
        (
            char_class
            for char_class, sample in samples.items()
            if len(pretokenize(sample + character)) == 1
        ),
        SPACE,
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and not config.get("normalizer")
        and pretokenizer.get("type") == "ByteLevel"
        and pretokenizer.get("use_regex", True)
        and not pretokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
