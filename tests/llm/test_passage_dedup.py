import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm.passage_dedup import remove_repeated_passages
from reeltally.llm.suffix_arrays import (
    MergedShards,
    build_lcp_array,
    build_suffix_array,
)
from tests.llm.corpora import (
    to_multiset,
    create_docs_df,
    group_and_sort_docs,
    mask_to_spans,
    build_edge_case_rows,
    generate_text,
)

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"\xff", b"abababab", b"a" * 11]), min_size=1
).map(b"".join)


def brute_force_passage_dedup(docs_df, length):
    seen, expected = set(), []
    for doc_id, text, copies in group_and_sort_docs(docs_df):
        data = text.encode()
        duplicate_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        expected += [
            (doc_id, len(data), mask_to_spans(duplicate_mask), deduplicated)
        ] * copies
    return expected


@settings(deadline=None)
@given(REPETITIVE_BYTES_STRATEGY, st.integers(1, 30))
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start : start + depth]
    )
    prefixes = [text[start : start + depth] for start in suffix_array]
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00a\xff"), min_size=4, max_size=30).map(bytes),
        max_size=5,
    )
)
def test_merge_flags_windows_seen_in_earlier_shards(shards):
    merged, seen = MergedShards(4), set()
    for shard in shards:
        windows = dict(
            sorted(
                {
                    shard[start : start + 4]: start for start in range(len(shard) - 3)
                }.items()
            )
        )
        seen_mask = merged.merge(
            np.frombuffer(shard, np.uint8), np.array(list(windows.values()))
        )
        assert seen_mask.tolist() == [window in seen for window in windows]
        seen |= windows.keys()


def test_removes_only_repeats_of_at_least_100_bytes(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=100))
    docs_df = create_docs_df(
        spark,
        [
            (2, f"<{passage}>"),
            (1, f"({passage})"),
            (3, f"[{passage[:99]}]"),
            (4, "z" * 101),
        ],
    )
    assert to_multiset(remove_repeated_passages(docs_df)) == to_multiset(
        [
            (1, 102, [], f"({passage})".encode()),
            (2, 102, [(1, 101)], b"<>"),
            (3, 101, [], f"[{passage[:99]}]".encode()),
            (4, 101, [(1, 101)], b"z"),
        ]
    )


@pytest.mark.parametrize(
    ("length", "sizes"), [(100, {}), (24, {"copies_per_route": 4, "shard_bytes": 300})]
)
def test_passage_dedup_matches_brute_force(spark, as_if_large, length, sizes):
    rng = random.Random(1)
    passages = [generate_text(seed, rng.randint(3, 60)) for seed in range(12)] + [
        "ab" * 70,
        "spam " * 45,
        generate_text(99, 1500),
    ]
    mixed_texts = [
        " ".join(rng.choices(passages, k=3)) + generate_text(200 + doc_id, 5)
        for doc_id in range(80)
    ]
    periodic_texts = [
        (generate_text(300 + period, 20)[:period] * 200)[: length + period]
        for period in range(1, 70)
    ]
    docs_df = create_docs_df(
        spark, [*enumerate(mixed_texts + periodic_texts), *build_edge_case_rows()]
    )
    assert to_multiset(
        remove_repeated_passages(docs_df, length, **sizes)
    ) == to_multiset(brute_force_passage_dedup(docs_df, length))


def test_empty_input_returns_no_rows(spark):
    result_df = remove_repeated_passages(create_docs_df(spark, []))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "n_bytes", "spans", "kept"],
        [],
    )
