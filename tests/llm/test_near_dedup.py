import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.llm import hyperminhash, near_dedup
from reeltally.llm.components import link_to_component_roots
from reeltally.llm.corpus import document_key, workspace
from reeltally.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    to_multiset,
    create_docs_df,
    group_and_sort_docs,
    build_edge_case_rows,
    generate_text,
    words,
)


def build_shingle_set(text):
    tokens = text.encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_near_dedup(docs_df):
    documents = group_and_sort_docs(docs_df)
    shingle_sets = [build_shingle_set(text) for _, text, _ in documents]
    roots = list(range(len(shingle_sets)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
                min_root, max_root = sorted((roots[j], roots[i]))
                roots = [min_root if root == max_root else root for root in roots]
    return [
        (
            doc_id,
            len(shingle_sets[index]),
            documents[roots[index]][0],
            roots[index] == index,
        )
        for index, (doc_id, _, copies) in enumerate(documents)
        for _ in range(copies)
    ]


def apply_random_edits(original, seed, num_edits):
    edited = list(original)
    for position, word in zip(
        random.Random(seed).sample(range(len(original)), num_edits),
        words(seed, num_edits),
    ):
        edited[position] = word
    return " ".join(edited)


def build_sketch_pairs(num_shared, num_unique, num_pairs):
    hashes = np.random.default_rng(num_shared).integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_unique), np.uint64
    )
    hash_sets = [
        *np.sort(hashes[:, num_unique:]),
        *np.sort(hashes[:, : num_shared + num_unique]),
    ]
    sketches = hyperminhash.Sketches(
        hyperminhash.sketch(hash_sets), np.full(2 * num_pairs, num_shared + num_unique)
    )
    return sketches, np.arange(num_pairs), np.arange(num_pairs, 2 * num_pairs)


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 7 << 56 | 0b0001_1010101010 << 42
    registers = hyperminhash.sketch(
        [np.array([min_hash, min_hash | 1 << 55], np.uint64)]
    )[0]
    assert (registers[7], np.count_nonzero(registers)) == (4 << 10 | 0b1010101010, 1)


def test_jaccard_estimate_corrects_for_collision_bias():
    sketches, left, right = build_sketch_pairs(0, 1500, 3000)
    uncorrected = (
        (sketches.registers[left] == sketches.registers[right])
        & (sketches.registers[left] > 0)
    ).mean()
    assert abs(sketches.jaccard(left, right)[0].mean()) < uncorrected / 4


@pytest.mark.parametrize("own", [1, 4, 30, 300])
def test_pairs_at_threshold_share_lsh_band_and_pass_sketch_filter(own):
    sketches, left, right = build_sketch_pairs(6 * own, own, 2000)
    band_keys = hyperminhash.compute_band_keys(
        sketches.registers, hyperminhash.choose_band_width(0.75)
    )
    assert (band_keys[left] == band_keys[right]).any(axis=1).all()
    assert sketches.may_reach(left, right, 0.75).all()


@pytest.mark.parametrize("block_load", [500_000, 4000])
def test_groups_match_brute_force(spark, as_if_large, block_load):
    chain_words = words(2, 400)
    texts = [
        *(apply_random_edits(words(1, 150), seed, seed % 7) for seed in range(10, 100)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            generate_text(3, 60) + " " + generate_text(seed, seed % 20)
            for seed in range(100, 160)
        ),
        *(" ".join(words(4, 8)[:count]) for count in range(1, 9)),
        *("One TWO", "one\ttwo ", "Été", "été", "one\xa0two"),
    ]
    random.Random(0).shuffle(texts)
    docs_df = create_docs_df(spark, [*enumerate(texts), *build_edge_case_rows()])
    assert to_multiset(
        find_near_duplicates(docs_df, block_load=block_load).drop("doc")
    ) == to_multiset(brute_force_near_dedup(docs_df))


def test_dissimilar_docs_with_shared_passage_are_not_paired(spark, monkeypatch):
    def record_max_block(sides, shapes):
        cells_df = original_cells(sides, shapes)
        max_blocks.append(cells_df.agg(F.max("block")).first()[0] or 0)
        return cells_df

    max_blocks, original_cells = [], near_dedup._cells
    monkeypatch.setattr(near_dedup, "_cells", record_max_block)
    monkeypatch.setattr(near_dedup, "CROWDED_BLOCKS", 3)
    docs_df = create_docs_df(
        spark,
        [
            (
                seed,
                f"{generate_text(0, 104)} {generate_text(seed, 5 if seed < 4 else 40)}",
            )
            for seed in range(1, 400)
        ],
    )
    assert to_multiset(
        find_near_duplicates(docs_df, block_load=8000).drop("doc")
    ) == to_multiset(brute_force_near_dedup(docs_df))
    assert max_blocks[-1] <= 3


def test_keeps_first_doc_per_group_with_all_columns(spark):
    docs_df = create_docs_df(
        spark,
        [
            (3, generate_text(1, 100)),
            (2, generate_text(1, 99)),
            (None, generate_text(1, 98)),
            (5, None),
            (6, None),
        ],
    )
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        docs_df.filter("doc_id IN (2, 5, 6)")
    )


def test_components_are_merged_across_tasks(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((199, node) for node in range(100, 130))]
    random.Random(1).shuffle(edges)
    key_columns = [
        document_key(F.col(name), F.lit("")).alias(name) for name in ("doc", "other")
    ]
    with workspace(spark) as materialize:
        edges_df = materialize(
            spark.createDataFrame(edges, "doc long, other long").select(key_columns)
        )
        result_df = link_to_component_roots(
            edges_df, materialize, links_per_task=20
        ).select("doc.id", "other.id")
        assert to_multiset(result_df) == to_multiset(
            [
                *((n, 0) for n in range(1, 40)),
                *((n, 100) for n in (*range(101, 130), 199)),
            ]
        )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_docs_df(spark, [])).collect() == []
