import random

import pytest
import xxhash

from reeltally.llm import jobs, simhash
from tests.llm.corpora import to_multiset, create_docs_df, build_edge_case_rows, words


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def compute_reference_simhash(text, width):
    tokens = (
        [b""] * (width - 1)
        + (text or "").lower().encode().split()
        + [b""] * (width - 1)
    )
    bit_sums = [0] * 64
    for start in range(len(tokens) - width + 1):
        shingle_hash, shingle = 42, tokens[start : start + width]
        for token in shingle:
            shingle_hash = xxhash.xxh64_intdigest(token, shingle_hash)
        weight = min(sum(map(len, shingle)), simhash.MAX_WEIGHT)
        bit_sums = [
            total + (weight if shingle_hash >> bit & 1 else -weight)
            for bit, total in enumerate(bit_sums)
        ]
    return signed(sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0))


@pytest.mark.parametrize("width", [1, 5])
def test_fingerprints_match_reference_implementation(spark, capsys, width):
    rows = [(1, "One two"), (2, " one\tTWO\n"), *build_edge_case_rows()]
    result_df = simhash.compute_fingerprints(create_docs_df(spark, rows), width).drop(
        "doc"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, compute_reference_simhash(text, width)) for doc_id, text in set(rows)
    )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(("radius", "page_size"), [(3, 7), (0, 1024), (5, 1024)])
def test_neighbors_within_hamming_radius_are_counted_once(
    spark, as_if_large, radius, page_size
):
    rng = random.Random(radius)
    centers = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(300)
    )
    fingerprints = [rng.choice(centers) ^ flip_mask for flip_mask in flip_masks]
    neighbors = [
        [
            other_id
            for other_id in range(300)
            if (fingerprint ^ fingerprints[other_id]).bit_count() <= radius
        ]
        for fingerprint in fingerprints
    ]
    fingerprints_df = spark.createDataFrame(
        enumerate(map(signed, fingerprints)), "doc_id long, fingerprint long"
    )
    result_df = simhash.with_neighbors(fingerprints_df, radius, page_size).drop(
        "fingerprint"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, len(neighbor_ids) - 1, neighbor_ids[0])
        for doc_id, neighbor_ids in enumerate(neighbors)
    )


@pytest.mark.parametrize("radius", [0, 1, 5, 6, 10, 11, 12, 20, 62])
def test_bit_flips_within_radius_preserve_at_least_one_table_key(radius):
    rng = random.Random(radius)
    masks = simhash.table_masks(radius)
    for _ in range(5000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(mask & flip_mask == 0 for mask in masks)


def test_unrelated_fingerprints_have_low_collision_probability():
    collision_probs = [
        0.5 ** (mask % 2**64).bit_count()
        for mask in simhash.table_masks(simhash.HAMMING_RADIUS)
    ]
    assert sum(collision_probs) < 1 / 700


def test_both_radii_are_enforced_across_passes_and_pages(spark):
    rng = random.Random(0)
    fingerprints = [
        [
            sum(1 << bit for bit in rng.sample(range(64), num_bits))
            for num_bits in (6, 13)
        ]
        for _ in range(300)
    ]
    neighbors = [
        [
            other_id
            for other_id, other in enumerate(fingerprints)
            if (a ^ other[0]).bit_count() <= 10 and (b ^ other[1]).bit_count() <= 20
        ]
        for a, b in fingerprints
    ]
    rows = [(doc_id, *map(signed, pair)) for doc_id, pair in enumerate(fingerprints)]
    fingerprints_df = spark.createDataFrame(
        rows, "doc_id long, fingerprint long, phrases long"
    )
    result_df = simhash.with_neighbors(fingerprints_df, 10, 32, phrases=20).drop(
        "fingerprint", "phrases"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, len(neighbor_ids) - 1, neighbor_ids[0])
        for doc_id, neighbor_ids in enumerate(neighbors)
    )


def test_only_fingerprints_are_shuffled_to_every_hash_table(spark, shuffles):
    rng = random.Random(0)
    rows = [
        (doc_id, signed(rng.getrandbits(64)), signed(rng.getrandbits(64)))
        for doc_id in range(200)
    ]
    # Add one near-duplicate pair, since AQE removes the shuffles upstream of an empty result from the plan.
    rows.append((200, rows[0][1], rows[0][2] ^ 1))
    simhash.with_neighbors(
        spark.createDataFrame(rows, "doc_id long, fingerprint long, phrases long"),
        4,
        phrases=20,
    )
    assert max(shuffle.rows for shuffle in shuffles) == len(rows) * len(
        simhash.table_masks(4)
    )
    # The largest full-row shuffle aggregates one count record per input row, plus two from the matching pair.
    assert (
        max(shuffle.rows for shuffle in shuffles if "phrases" in shuffle.schema)
        == len(rows) + 2
    )


def test_equal_fingerprints_match_by_phrase_distance_and_nulls_never_match(spark):
    rows = [
        (1, 0, 0),
        (1, 0, 0),
        (None, 0, 1),
        (2, 0, -1),
        (3, 1, 3),
        (4, None, 0),
        (5, 0, None),
    ]
    fingerprints_df = spark.createDataFrame(
        rows, "doc_id long, fingerprint long, phrases long"
    )
    result_df = simhash.with_neighbors(fingerprints_df, 3, phrases=1).drop(
        "fingerprint", "phrases"
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 2, 1), (1, 2, 1), (None, 3, 1), (2, 0, 2), (3, 1, 3)]
    )


def test_matches_lightly_edited_docs_but_not_reordered_docs(spark, tmp_path):
    rows, expected = [], []
    for base_id in range(0, 60, 3):
        original = words(base_id, 300)
        edited = [
            "changed" if position % 50 == 25 else word
            for position, word in enumerate(original)
        ]
        rows += enumerate(map(" ".join, (original, edited, sorted(original))), base_id)
        expected += [
            (base_id, 1, base_id),
            (base_id + 1, 1, base_id),
            (base_id + 2, 0, base_id + 2),
        ]
    create_docs_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(
        jobs.document_fingerprints(spark, str(tmp_path)).drop("fingerprint")
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.with_neighbors(
            simhash.compute_fingerprints(create_docs_df(spark, []))
        ).collect()
        == []
    )
