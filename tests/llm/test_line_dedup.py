import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from reeltally.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    to_multiset,
    create_docs_df,
    group_and_sort_docs,
    mask_to_spans,
    build_edge_case_rows,
    generate_text,
)


def brute_force_line_dedup(docs_df, min_lines, min_chars):
    prior_occurrences = defaultdict(list)
    expected = []
    for doc_id, text, row_count in group_and_sort_docs(docs_df):
        lines = text.split("\n")
        removal_mask = [False] * len(lines)
        for start, line in enumerate(lines):
            matches = (
                commonprefix([lines[start:], prior_lines[offset:]])
                for prior_lines, offset in prior_occurrences[line]
            )
            run = max(matches, key=len, default=[])
            default_min_chars = 0 if any(map(str.isalnum, "".join(run))) else 16
            effective_min_chars = default_min_chars if min_chars is None else min_chars
            if (
                len(run) >= min_lines
                and sum(len(run_line) + 1 for run_line in run) >= effective_min_chars
            ):
                removal_mask[start : start + len(run)] = [True] * len(run)
            prior_occurrences[line].append((lines, start))
        deduplicated_text = "\n".join(
            line for line, is_removed in zip(lines, removal_mask) if not is_removed
        )
        expected += [
            (
                doc_id,
                deduplicated_text,
                len(lines),
                sum(removal_mask),
                mask_to_spans(removal_mask),
            )
        ] * row_count
    return expected


def test_keeps_short_duplicates_only_when_min_chars_is_set(spark):
    footer = "Follow us for more news"
    docs_df = create_docs_df(
        spark,
        [
            (1, f"first\n}}\n{footer}\nOK"),
            (2, f"second\n}}\n{footer}\nOK\nend"),
            (3, "third\n}\nOK"),
        ],
    )
    result_df = remove_repeated_lines(docs_df)
    assert (
        result_df.schema["runs"].dataType.simpleString()
        == "array<struct<start:int,end:int>>"
    )
    common_rows = [
        (1, f"first\n}}\n{footer}\nOK", 4, 0, []),
        (2, "second\nend", 5, 3, [(1, 4)]),
    ]
    assert to_multiset(result_df) == to_multiset(
        [*common_rows, (3, "third\n}", 3, 1, [(2, 3)])]
    )
    assert to_multiset(remove_repeated_lines(docs_df, min_chars=16)) == to_multiset(
        [*common_rows, (3, "third\n}\nOK", 3, 0, [])]
    )


def test_removes_single_short_duplicate_line_only_if_it_contains_alphanumerics(spark):
    first_text = "Menu\na\n}\nb\n\nc\n目录\nd\n42"
    docs_df = create_docs_df(
        spark, [(1, first_text), (2, "e\nMenu\nf\n}\ng\n\nh\n目录\ni\n42")]
    )
    assert to_multiset(
        remove_repeated_lines(docs_df).select("doc_id", "text")
    ) == to_multiset([(1, first_text), (2, "e\nf\n}\ng\n\nh\ni")])


@pytest.mark.parametrize(
    ("min_lines", "min_chars"), [(1, 16), (3, 0), (1, 0), (1, None)]
)
def test_line_dedup_matches_brute_force(
    spark, as_if_large, configure, min_lines, min_chars
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rng = random.Random(0)
    lines = ["", "a", "b", "cc", generate_text(1, 2), generate_text(2, 8)]
    random_texts = [
        "\n".join(rng.choices(lines, [9, 9, 3, 2, 1, 1], k=rng.randint(1, 50)))
        for _ in range(40)
    ]
    docs_df = create_docs_df(
        spark,
        [
            *enumerate([*random_texts, random_texts[0], "x\n" * 60, "\n" * 40]),
            *build_edge_case_rows(),
        ],
    )
    assert to_multiset(
        remove_repeated_lines(docs_df, min_lines, min_chars)
    ) == to_multiset(brute_force_line_dedup(docs_df, min_lines, min_chars))


def test_empty_input_returns_no_rows(spark):
    result_df = remove_repeated_lines(create_docs_df(spark, []))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "text", "n_lines", "n_removed", "runs"],
        [],
    )
