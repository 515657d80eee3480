from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reeltally.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from reeltally.sources.scratch import stage
from tests.llm.corpora import to_multiset, create_docs_df, build_edge_case_rows

DEDUP_RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(
    spark, as_if_large, tmp_path
):
    rows = [
        (1, "a b"),
        (3, " a\tb\n"),
        (2, "a \x0b\rb"),
        (4, "A b"),
        (5, "a\xa0b"),
        *build_edge_case_rows(),
    ]
    create_docs_df(spark, rows).write.parquet(
        source_path := str(tmp_path / "some documents")
    )
    singleton_rows = [
        (doc_id, doc_id, 1, True) for doc_id in (4, 5, 9006, 9006, 9007, -1)
    ]
    assert to_multiset(
        find_exact_duplicates(spark, source_path).select(DEDUP_RESULT_COLUMNS)
    ) == to_multiset(
        [
            *[(1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False)],
            *[
                (9001, 9003, 4, False),
                (9002, 9003, 4, False),
                (9003, 9003, 4, True),
                (None, 9003, 4, False),
            ],
            *[
                (None, 9004, 2, False),
                (9004, 9004, 2, True),
                (9005, 9005, 2, True),
                (9005, 9005, 2, False),
            ],
            *singleton_rows,
        ]
    )


def test_incremental_run_deduplicates_against_previously_indexed_files(spark, tmp_path):
    source_path = tmp_path / "documents"
    for rows in ([(5, "old"), (6, "kept")], [(1, "o l d"), (7, "kept"), (8, "new")]):
        create_docs_df(spark, rows).coalesce(1).write.parquet(
            str(source_path), mode="append"
        )
        index = DigestIndex(spark, str(source_path), str(tmp_path / "index"))
        index.update()
    expected = [
        (1, 1, 2, True),
        (5, 1, 2, False),
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 1, True),
    ]
    assert to_multiset(index.verdicts().select(DEDUP_RESULT_COLUMNS)) == to_multiset(
        expected
    )
    assert any((tmp_path / "index").rglob("*.sst"))

    next(source_path.glob("part-*")).unlink()
    with pytest.raises(PySparkException, match="is gone from"):
        index.verdicts()


def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path):
    create_docs_df(
        spark, list(enumerate(["ab", "a b", "ac", "ac", "ad", "b", "b"]))
    ).write.parquet(str(tmp_path / "documents"))
    index = DigestIndex(
        spark,
        str(tmp_path / "documents"),
        str(tmp_path / "index"),
        lambda c: F.substring(c, 1, 1),
    )
    index.update()
    expected_groups = {
        0: (1, 2),
        1: (1, 2),
        2: (2, 2),
        3: (2, 2),
        4: (4, 1),
        5: (5, 2),
        6: (5, 2),
    }
    expected = [
        (doc_id, keep_id, size, doc_id == keep_id)
        for doc_id, (keep_id, size) in expected_groups.items()
    ]
    assert to_multiset(index.verdicts().select(DEDUP_RESULT_COLUMNS)) == to_multiset(
        expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = create_docs_df(spark, build_edge_case_rows())
    assert to_multiset(drop_exact_duplicates(docs_df)) == to_multiset(
        docs_df.filter("doc_id NOT IN (9001, 9002)").distinct()
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_stages_text_only_when_not_read_directly_from_files(spark, tmp_path, shuffled):
    create_docs_df(spark, build_edge_case_rows()).write.parquet(
        source_path := str(tmp_path / "some documents")
    )
    docs_df = spark.read.parquet(source_path).filter("doc_id != 9003")
    with patch("reeltally.llm.corpus.stage", wraps=stage) as stage_spy:
        deduplicated_df = drop_exact_duplicates(
            docs_df.distinct() if shuffled else docs_df
        )
    assert to_multiset(deduplicated_df) == to_multiset(
        docs_df.filter("doc_id != 9002").distinct()
    )
    assert (
        any("text" in call.args[0].columns for call in stage_spy.call_args_list)
        == shuffled
    )


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_distinguishes_rows_exploded_from_same_source_row(spark, tmp_path, file_format):
    create_docs_df(spark, [(1, "a,b,a"), (2, "b,c")]).write.save(
        source_path := str(tmp_path / "documents"), file_format
    )
    docs_df = spark.read.load(source_path, file_format).select(
        "doc_id", F.explode(F.split("text", ",")).alias("text")
    )
    assert to_multiset(drop_exact_duplicates(docs_df)) == to_multiset(
        [(1, "a"), (1, "b"), (2, "c")]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_docs_df(spark, [])).collect() == []
