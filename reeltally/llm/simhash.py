"""SimHash fingerprinting and Hamming-radius neighbor search, using only native DataFrame operations."""

from functools import reduce
from itertools import cycle
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.corpus import (
    WHITE_SPACE,
    doc_id_from_key,
    select_keyed_texts,
    materialize,
)
from reeltally.operators.joins import LookupTable, get_shuffle_partitions
from reeltally.session import default_setting

FINGERPRINT_BITS = 64
TERM_WORDS = 5
MAX_WEIGHT = 64
# Texts that share 75% of their 5-word shingles nearly always have word and phrase fingerprints within these radii.
HAMMING_RADIUS = 10
PHRASE_RADIUS = 20
MAX_RADIUS = 62
MAX_RANK = 6
TABLES_PER_PASS = 32
# A join condition that tests a pair against more tables than this is too long for the JVM to compile.
MAX_TABLES_TESTED = 96
PAGE_SIZE = 1024
SAMPLED_PER_PAGE = 16


def compute_fingerprints(
    docs: DataFrame, ngram_size: int = TERM_WORDS, distinct: bool = False
) -> DataFrame:
    """Return ``(doc_id, doc, fingerprint)`` per document, where ``doc`` is its key. Duplicate rows yield one row.

    A term is ``ngram_size`` consecutive lowercased words. The text is padded at both ends so that every word appears
    in the same number of terms. Each fingerprint bit is a weighted majority vote over the hashes of all term
    occurrences. A term's weight is its length in bytes, capped at ``MAX_WEIGHT``, since longer words are rarer. Ties
    resolve to 0, so null, empty or blank text has fingerprint 0. With ``distinct``, only the first occurrence of each
    word is used.

    Votes are aggregated map-side, so only one row per document is shuffled.
    """
    padding = F.array_repeat(F.lit(""), ngram_size - 1)
    words = F.array_remove(F.split(F.lower("text"), f"[{WHITE_SPACE}]"), "")
    words = F.array_distinct(words) if distinct else words
    padded = select_keyed_texts(docs).select(
        "doc.*", F.concat(padding, words, padding).alias("words")
    )
    key_cols = padded.columns[:-1]
    word_cols = [f"word_{i}" for i in range(ngram_size)]
    shifted = (
        F.slice("words", i + 1, F.size("words") - ngram_size + 1).alias(name)
        for i, name in enumerate(word_cols)
    )
    term_length = sum(F.coalesce(F.octet_length(name), F.lit(0)) for name in word_cols)
    terms = padded.select(*key_cols, F.inline_outer(F.arrays_zip(*shifted)))
    weighted_hashes = terms.select(
        *key_cols,
        F.xxhash64(*word_cols).alias("hash"),
        F.least(term_length, F.lit(MAX_WEIGHT)).alias("weight"),
    )

    # Sign-extend each bit into a full mask to avoid branching.
    bit_weights = (
        F.expr(
            f"sum((hash << {FINGERPRINT_BITS - 1 - bit} >> {FINGERPRINT_BITS - 1}) & weight) AS ayes_{bit}"
        )
        for bit in range(FINGERPRINT_BITS)
    )
    weight_sums = weighted_hashes.groupBy(key_cols).agg(
        F.sum("weight").alias("total"), *bit_weights
    )
    majority_bits = ", ".join(
        f"bigint(2 * ayes_{bit} > total) << {bit}" for bit in range(FINGERPRINT_BITS)
    )
    fingerprint = F.expr(
        f"aggregate(array({majority_bits}), 0L, (bits, bit) -> bits | bit) AS fingerprint"
    )
    return weight_sums.select(
        doc_id_from_key(F.struct(key_cols)).alias("doc_id"),
        F.struct(key_cols).alias("doc"),
        fingerprint,
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, and about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def build_neighbor_lists(
    entries: DataFrame,
    radius: int = HAMMING_RADIUS,
    page_size: int = PAGE_SIZE,
    tables: slice = slice(None),
    **radii: int,
) -> DataFrame:
    """Add ``neighbors``, an array of full rows, to materialized distinct rows that have a ``fingerprint``.

    A row can have zero or more neighbor lists. Together they contain every other row within ``radius`` bits exactly
    once. ``radii`` maps additional fingerprint columns to the maximum Hamming distance allowed for each.

    Each hash table is keyed on a different subset of bits (Manku, Jain and Das Sarma, 2007), and a pair is assigned
    to the first table in which its keys match, so ``tables`` can be searched one slice at a time. A skewed bucket is
    split into pages, and each pair of pages forms a cell that can be processed by any task.

    Only the fingerprints are shuffled to every table. Full rows go only to tables where they have a candidate pair.
    """
    all_masks = table_masks(radius)
    masks = _mask_array(radius)
    probe_entry = F.col("entry")
    # Put the key first, since sorting is fastest when the leading column has high cardinality.
    bucket_cols = ["key", "table"]

    def add_bucket_key(df: DataFrame) -> DataFrame:
        packed = df.select(F.struct(*entries.columns).alias("entry"), "table")
        return packed.withColumn(
            "key", probe_entry["fingerprint"].bitwiseAND(masks[F.col("table")])
        )

    def replicate_to_tables(df: DataFrame) -> DataFrame:
        table_ids = F.lit(list(range(len(all_masks)))[tables])
        return add_bucket_key(df.withColumn("table", F.explode(table_ids)))

    def get_page_id(entry: Column) -> Column:
        return F.pmod(F.xxhash64(entry), F.col("pages"))

    def get_cell_id(page: Column, other_page: Column) -> Column:
        return F.least(page, other_page) * F.col("pages") + F.greatest(page, other_page)

    def replicate_to_cells(df: DataFrame, page_counts: LookupTable) -> DataFrame:
        joined = page_counts.join(df, "left").fillna(1, "pages")
        replicated = joined.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("pages") - 1))
        )
        return replicated.select(
            *bucket_cols,
            "pages",
            get_cell_id(get_page_id(probe_entry), F.col("other")).alias("cell"),
            "entry.*",
        )

    def is_within_radii(left: Column, right: Column) -> Column:
        limits = {"fingerprint": radius, **radii}
        return reduce(
            and_,
            (
                F.bit_count(left[name].bitwiseXOR(right[name])) <= limit
                for name, limit in limits.items()
            ),
        )

    def is_neighbor(entry: Column) -> Column:
        diff_bits = entry["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        in_earlier_table = F.exists(
            "earlier_masks", lambda mask: mask.bitwiseAND(diff_bits) == 0
        )
        in_current_cell = get_cell_id(
            get_page_id(probe_entry), get_page_id(entry)
        ) == F.col("cell")
        return (
            is_within_radii(probe_entry, entry)
            & ~in_earlier_table
            & in_current_cell
            & (entry != probe_entry)
        )

    # Page counts only affect load balancing, so estimate them from a sample and shuffle the full tables just once.
    stride = max(page_size // SAMPLED_PER_PAGE, 1)
    sampled = replicate_to_tables(
        entries.filter(F.pmod(F.hash(*entries.columns), F.lit(stride)) == 0)
    )
    skewed_buckets = (
        sampled.groupBy(bucket_cols)
        .agg(F.ceil(F.count("*") * stride / page_size).alias("pages"))
        .filter("pages > 1")
    )
    page_counts = LookupTable.of(materialize(skewed_buckets), bucket_cols)
    candidate_tables = _find_candidate_tables(
        replicate_to_cells(replicate_to_tables(entries), page_counts), radius
    )

    cell_cols = [*bucket_cols, "pages", "cell"]
    cell_entries = replicate_to_cells(
        add_bucket_key(entries.join(candidate_tables, "fingerprint")), page_counts
    )
    # Join conditions use codegen and array filters don't, so first drop rows without a neighbor using a semi join.
    left_entry, right_entry = (
        F.struct(*(f"{side}.{name}" for name in entries.columns))
        for side in ("ours", "theirs")
    )
    same_cell = [F.col(f"ours.{name}") == F.col(f"theirs.{name}") for name in cell_cols]
    right_df = cell_entries.alias("theirs").hint("merge")
    cell_entries = cell_entries.alias("ours").join(
        right_df,
        [
            *same_cell,
            is_within_radii(left_entry, right_entry),
            left_entry != right_entry,
        ],
        "semi",
    )
    # The remaining rows are few but expensive, so repartition explicitly to stop AQE coalescing the small partitions.
    cell_entries = cell_entries.repartition(
        get_shuffle_partitions(entries.sparkSession), *bucket_cols, "cell"
    )
    cells = cell_entries.groupBy(cell_cols).agg(
        F.collect_list(F.struct(*entries.columns)).alias("seated")
    )
    cells = cells.withColumn("earlier_masks", F.slice(masks, 1, F.col("table")))
    probes = cells.withColumn("entry", F.explode("seated")).select(
        "*", F.inline(F.array(probe_entry))
    )
    neighbor_lists = F.filter(
        F.array(F.filter("seated", is_neighbor)),
        lambda neighbors: F.size(neighbors) > 0,
    )
    return probes.select(*entries.columns, F.explode(neighbor_lists).alias("neighbors"))


def with_neighbors(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    page_size: int = PAGE_SIZE,
    **radii: int,
) -> DataFrame:
    """Add neighbor statistics to the materialized output of ``compute_fingerprints``.

    ``n_near`` counts the other documents within ``radius`` bits, including identical fingerprints, and
    ``first_near_id`` is the smallest id among them and the document itself. ``radii`` maps additional fingerprint
    columns to the maximum Hamming distance allowed for each.
    """
    key_cols = ["fingerprint", *radii]
    agg_exprs = F.sum("n_docs").alias("n_docs"), F.min("first_near_id").alias(
        "first_near_id"
    )
    doc_stats = fingerprints.selectExpr(
        *key_cols, "1L AS n_docs", "doc_id AS first_near_id"
    )
    partial_stats = distinct = materialize(doc_stats.groupBy(key_cols).agg(*agg_exprs))
    # Search in passes so that only one pass's tables are on disk at a time.
    for start in range(0, len(table_masks(radius)), TABLES_PER_PASS):
        neighbor_stats = build_neighbor_lists(
            distinct, radius, page_size, slice(start, start + TABLES_PER_PASS), **radii
        ).selectExpr(
            *key_cols,
            "aggregate(neighbors.n_docs, 0L, (total, n) -> total + n) AS n_docs",
            "array_min(neighbors.first_near_id) AS first_near_id",
        )
        partial_stats = partial_stats.union(
            materialize(neighbor_stats.groupBy(key_cols).agg(*agg_exprs))
        )
    totals = materialize(partial_stats.groupBy(key_cols).agg(*agg_exprs))
    return fingerprints.join(totals, key_cols).selectExpr(
        *fingerprints.columns, "n_docs - 1 AS n_near", "first_near_id"
    )


def with_near_duplicates(docs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Add ``n_near`` and ``first_near_id`` for near-duplicates to the materialized output of ``compute_fingerprints``.

    Changing one word changes five terms, which moves a phrase fingerprint beyond the radius the block tables cover.
    The search therefore runs on a second fingerprint of the distinct words. Phrase fingerprints must then match within
    ``PHRASE_RADIUS`` bits, which filters out texts that are close by chance or only share a vocabulary. Both
    fingerprints only approximate text similarity.
    """
    word_fingerprints = compute_fingerprints(docs, 1, distinct=True)
    combined = materialize(
        word_fingerprints.join(
            fingerprints.selectExpr("doc", "fingerprint AS phrases"), "doc"
        )
    )
    neighbor_stats = with_neighbors(combined, phrases=PHRASE_RADIUS)
    return neighbor_stats.selectExpr(
        "doc_id", "doc", "phrases AS fingerprint", "n_near", "first_near_id"
    )


def table_masks(radius: int) -> list[int]:
    """Return each table's key mask as a signed 64-bit integer. Fingerprints within ``radius`` share at least one key.

    The bits are split into blocks whose ranks sum to ``radius + 1``, so some block has fewer differing bits than its
    rank. Each bit in a block gets a ``rank``-bit label, and each nonzero ``rank``-bit vector defines a table, keyed on
    the bits whose labels have an odd dot product with it. Any set of fewer than ``rank`` labels is orthogonal mod 2 to
    some such vector (Pagh, 2016). Each key therefore covers about half of its block: 16 bits or more at radius 10.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be from 0 to {MAX_RADIUS}.")
    num_blocks, masks = radius // MAX_RANK + 1, []
    for block in range(num_blocks):
        bits = range(
            FINGERPRINT_BITS * block // num_blocks,
            FINGERPRINT_BITS * (block + 1) // num_blocks,
        )
        labels = range(2 ** ((radius + 1 + block) // num_blocks) - 1, 0, -1)
        for table in labels:
            masks.append(
                sum(
                    1 << bit
                    for bit, label in zip(bits, cycle(labels))
                    if (label & table).bit_count() % 2
                )
            )
    return [(mask + 2**63) % 2**64 - 2**63 for mask in masks]


def _mask_array(radius: int) -> Column:
    return F.expr(f"array({', '.join(f'{mask}L' for mask in table_masks(radius))})")


def _find_candidate_tables(cell_entries: DataFrame, radius: int) -> DataFrame:
    """Return each ``(fingerprint, table)`` with a pair within ``radius`` bits that may be assigned to that table.

    Several rows can share a fingerprint, so each fingerprint also pairs with itself, in table 0.
    """
    masks = _mask_array(radius)
    # A non-nullable column keeps the generated join code short. At worst, a filled-in 0 adds a false candidate.
    fingerprints = cell_entries.select("table", "cell", "fingerprint").fillna(
        0, "fingerprint"
    )
    # Compute the keys in the join condition to avoid shuffling them.
    left_key, right_key = (
        F.col(f"{side}.fingerprint").bitwiseAND(masks[F.col(f"{side}.table")])
        for side in ("ours", "theirs")
    )
    same_cell = [
        left_key == right_key,
        F.expr("ours.table = theirs.table AND ours.cell = theirs.cell"),
    ]
    diff_bits = "(ours.fingerprint ^ theirs.fingerprint)"
    tested_masks = enumerate(table_masks(radius)[:MAX_TABLES_TESTED])
    when_clauses = " ".join(
        f"WHEN {diff_bits} & {mask}L = 0 THEN {table}" for table, mask in tested_masks
    )
    is_candidate = F.expr(
        f"bit_count({diff_bits}) <= {radius} AND ours.table = CASE {when_clauses} ELSE ours.table END"
    )
    candidates = fingerprints.alias("ours").join(
        fingerprints.alias("theirs").hint("merge"), [*same_cell, is_candidate], "semi"
    )
    # AQE coalesces partitions by compressed size, which would give each task too many of these narrow rows to sort.
    with default_setting(
        cell_entries.sparkSession,
        "spark.sql.adaptive.coalescePartitions.enabled",
        "false",
    ):
        return materialize(candidates.select("fingerprint", "table")).distinct()
