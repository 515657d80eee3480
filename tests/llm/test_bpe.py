import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reeltally.llm import bpe
from reeltally.llm.merge_trees import REMOVED_TOKEN, MergeTable
from tests.llm.corpora import to_multiset, create_docs_df, build_edge_case_rows

EDGE_CASE_FRAGMENTS = [
    *"'stdm a1.\n\t\r\x1c\x85\xa0 　é中😀́½",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|",
    "  ",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER_FILE))
    )


def encode_to_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("length", [1, 2, 3, 4, 5, 16, 17, 64, 65, 301])
def test_merges_leftmost_lowest_rank_pair_first(length):
    merge_rules = [
        (0, 0, 2),
        (1, 0, 3),
        (2, 2, 4),
        (2, 1, 5),
        (3, 3, 6),
        (4, 0, 7),
        (1, 2, 8),
    ]
    sequences = [
        random.Random(seed).choices((0, 1), (seed % 5 + 1, 1), k=length)
        for seed in range(50)
    ]
    symbols = np.array(sequences, np.int32)
    MergeTable(*np.array(merge_rules, np.int32).T).apply(
        symbols.ravel(), np.arange(51) * length
    )
    for tokens, merged in zip(sequences, symbols):
        while candidates := [
            (i, merged_id)
            for *pair, merged_id in merge_rules
            for i in range(len(tokens))
            if tokens[i : i + 2] == pair
        ]:
            i, merged_id = candidates[0]
            tokens[i : i + 2] = [merged_id]
        assert merged[merged != REMOVED_TOKEN].tolist() == tokens


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_encoding_matches_tokenizers_library(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [encode_to_ids(library, text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [
        *build_edge_case_rows(),
        (1, "ab" * 20_000),
        (2, " " * 999 + "it's<|endoftext|>"),
    ]
    docs_df = create_docs_df(spark, rows)
    expected = [
        (doc_id, encode_to_ids(library, text), text or "") for doc_id, text in rows
    ]
    assert to_multiset(bpe.round_trip(docs_df, vocabulary)) == to_multiset(expected)
    assert to_multiset(
        bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    ) == to_multiset(row[::2] for row in expected)
    assert to_multiset(bpe.count_tokens(docs_df, vocabulary)) == to_multiset(
        (doc_id, len(ids)) for doc_id, ids, _ in expected
    )


def test_decodes_arbitrary_token_ids(spark, vocabulary, library):
    sequences = [random.Random(seed).choices(range(300), k=12) for seed in range(50)]
    encoded_df = spark.createDataFrame(
        enumerate([*sequences, None, [64, None, -1, 10**6, 65]]),
        "doc_id long, ids array<int>",
    )
    assert to_multiset(bpe.decode(encoded_df, vocabulary)) == to_multiset(
        enumerate([*map(library.decode, sequences), "", "ab"])
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(create_docs_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
