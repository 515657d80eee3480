import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm.packing import fill_batches, optimal_boundaries, pack_sequences
from tests.llm.corpora import to_multiset


def count_padded_tokens(histogram, boundaries):
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


def create_token_counts_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, n_tokens long").selectExpr(
        "*", "'x' AS batch", "'x' AS total"
    )


def create_token_ids_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, ids array<int>").selectExpr(
        "*", "'x' AS slot", "'x' AS n_tokens"
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    boundaries = optimal_boundaries(histogram, num_buckets)
    candidates = combinations(histogram, min(num_buckets, len(histogram)) - 1)
    assert len(boundaries) <= num_buckets
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, [*candidate, max(histogram)])
        for candidate in candidates
    )


def test_packing_assigns_each_token_once_and_fills_batches(
    spark, as_if_large, configure
):
    rng = random.Random(0)
    rows = [
        (doc_id, 17 if doc_id % 3 else rng.randint(1, 120)) for doc_id in range(600)
    ]
    rows += [(None, 30), (700, 5), (700, 5), (701, 5001)]
    packed = pack_sequences(
        create_token_counts_df(spark, rows), max_length=50, buckets=4, token_budget=200
    ).collect()
    sequences = [
        (doc_id, start, min(total - start, 50))
        for doc_id, total in rows
        for start in range(0, total, 50)
    ]
    assert to_multiset(row[:3] for row in packed) == to_multiset(sequences)
    boundaries = {row.padded_length for row in packed}
    assert len(boundaries) == 4 and {17, 50} <= boundaries
    assert all(
        row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        for row in packed
    )
    for boundary in boundaries:
        batch_slots = sorted(
            (row.batch, row.slot) for row in packed if row.padded_length == boundary
        )
        assert batch_slots == [
            divmod(index, 200 // boundary) for index in range(len(batch_slots))
        ]

    configure("spark.sql.shuffle.partitions", "1")
    assert to_multiset(
        pack_sequences(
            create_token_counts_df(spark, rows[::-1]),
            max_length=50,
            buckets=4,
            token_budget=200,
        )
    ) == to_multiset(packed)


@pytest.mark.parametrize("rows", [[(1, 0), (2, None), (None, -4)], []])
def test_docs_without_tokens_are_not_assigned_to_batches(spark, rows):
    assert to_multiset(
        pack_sequences(create_token_counts_df(spark, rows))
    ) == to_multiset((doc_id, 0, 0, None, None, None) for doc_id, _ in rows)


def test_fill_batches_preserves_tokens_and_matches_packing_layout(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choices(range(1000), k=rng.randint(1, 120)))
        for doc_id in range(100)
    ]
    rows += [
        (None, [1, 2]),
        (700, [3, 4]),
        (700, [3, 4]),
        (700, [5, 6]),
        (701, list(range(5001))),
    ]
    options = {"max_length": 50, "buckets": 4, "token_budget": 200}
    layout, tokens = [], []
    for padded_length, batch, *slots in fill_batches(
        create_token_ids_df(spark, rows), -1, **options
    ).collect():
        for slot, (doc_id, offset, length, ids) in enumerate(zip(*slots, strict=True)):
            assert ids[length:] == [-1] * (padded_length - length)
            layout.append((doc_id, offset, length, padded_length, batch, slot))
            tokens.append((doc_id, offset, ids[:length]))
    assert to_multiset(tokens) == to_multiset(
        (doc_id, start, ids[start : start + 50])
        for doc_id, ids in rows
        for start in range(0, len(ids), 50)
    )
    assert to_multiset(layout) == to_multiset(
        pack_sequences(
            create_token_counts_df(spark, [(doc_id, len(ids)) for doc_id, ids in rows]),
            **options
        )
    )


@pytest.mark.parametrize("rows", [[(1, []), (2, None)], []])
def test_input_without_tokens_returns_no_batches(spark, rows):
    assert fill_batches(create_token_ids_df(spark, rows)).collect() == []


def test_rejects_max_length_above_token_budget(spark):
    with pytest.raises(ValueError, match="token_budget"):
        pack_sequences(
            create_token_counts_df(spark, []), max_length=100, token_budget=99
        )
