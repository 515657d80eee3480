"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.corpus import select_keyed_texts

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "content",
    "start",
    "kept",
    "spans",
    "score",
    "features",
    "rank",
    "node",
    "ids",
    "_metadata",
)


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def build_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering nulls, blank texts, a very long text, duplicate rows and duplicate IDs."""
    duplicate_row_text = generate_text(901, 60)
    shared_text = generate_text(902, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n"),
        (None, None),
        (None, shared_text),
        (9004, shared_text),
        (9005, duplicate_row_text),
        (9005, duplicate_row_text),
        (9006, generate_text(903, 40)),
        (9006, generate_text(904, 40)),
        (
            9007,
            "\n".join(
                generate_text(1000 + line_index, 20) for line_index in range(2000)
            ),
        ),
        (-1, "\x00" * 150 + "😀"),
    ]


def create_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that collide with internal column names."""
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def group_and_sort_docs(docs_df: DataFrame) -> list[tuple[int | None, str, int]]:
    """Return ``(doc_id, text, row_count)`` for each distinct document, sorted by document key."""
    counts = Counter(
        (row.doc, row.doc_id, row.text) for row in select_keyed_texts(docs_df).collect()
    )
    return [
        (doc_id, text, counts[doc_key, doc_id, text])
        for doc_key, doc_id, text in sorted(counts)
    ]


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    boundaries = [
        i
        for i, (previous, current) in enumerate(zip([False, *mask], [*mask, False]))
        if previous != current
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
