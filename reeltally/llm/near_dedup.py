"""Cluster near-duplicate documents with HyperMinHash, verifying every match against the full shingle sets.

1. Sketch all texts in one pass. Documents with identical shingle sets are deduplicated, with the first one as the
   representative.
2. Assign sketches that match on an LSH band to the same bucket. Each member is first compared with its bucket's
   hub, which connects a large cluster of near duplicates in linear time.
3. Compare all pairs in a bucket that are still in different connected components, so that no match is lost.
   A passage common to many texts produces an oversized bucket of unrelated documents. Before generating its pairs,
   prune every member that shares too few shingles with all other components combined to match any of them.

Both comparison passes take candidate sets (``circle``), in which only documents with different ``side`` values are
compared, and partition them into cells of bounded size. Each cell estimates pairwise similarity from the sketches,
and text is shuffled to it only for documents in a candidate pair, once per document. No step materializes one row
per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm import hyperminhash
from reeltally.llm.arrays import (
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    map_text_slices,
    run_starts,
    slice_bounds,
    rebatch_by_key,
)
from reeltally.llm.components import EDGE_SCHEMA, link_to_component_roots
from reeltally.llm.corpus import (
    KEY_TYPE,
    Store,
    doc_id_from_key,
    join_keys,
    select_keyed_texts,
    materialize,
    workspace,
)
from reeltally.llm.shingles import hash_shingles, encode_shingles

SHINGLE_WORDS = 5
SIMILARITY = 0.75
# A block holds about 500 short documents or 500,000 shingles. A cell contains at most two blocks.
BLOCK_LOAD, DOCUMENT_LOAD = 500_000, 1000
CROWDED_BLOCKS = 8
PAIRS_AT_ONCE = 4096


def find_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept, doc)`` for every row, where ``doc`` is the document key.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words has
    one shingle; a null text or one with no words has none and never matches. Two documents match if the Jaccard
    similarity of their shingle sets is at least ``similarity``. The sketches have a false negative rate of roughly
    one in 100,000 at exactly that threshold, and far lower above it.

    ``component_id`` is the id of the first document in the connected component (smallest id, nulls last), and only
    that document is marked ``kept``. Duplicate rows count as the same document and share the same ``kept`` value.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "similarity must be above 0 and at most 1, and shingle_words at least 1."
        )
    matcher = _Matcher(similarity, shingle_words)
    keyed_texts = select_keyed_texts(docs)
    node_col = F.xxhash64("doc").alias("node")
    with workspace(docs.sparkSession) as keep:
        sketch_col = map_text_slices(
            matcher.sketch,
            "struct<n_shingles: long, digest: binary, registers: binary>",
            F.col("text"),
        )
        sketches = keep(
            keyed_texts.select("doc", sketch_col.alias("sketch")).select(
                "doc", "sketch.*"
            )
        )
        by_shingle_set = sketches.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles", "registers"
        )
        representatives = keep(by_shingle_set.agg(F.min("doc").alias("doc"))).select(
            "*", node_col
        )

        members = _get_bucket_members(representatives, matcher, keep)
        candidate_texts = keyed_texts.select(
            "doc", F.make_valid_utf8("text").alias("text"), node_col
        ).join(members, "node", "semi")
        texts = keep(candidate_texts.select("doc", "text").dropDuplicates(["doc"]))

        def find_cross_side_edges(sides: DataFrame) -> DataFrame:
            shapes = keep(_plan_blocks(sides, block_load))
            oversized_sets = shapes.filter(
                F.col("mixed_blocks") > CROWDED_BLOCKS
            ).select("circle")
            if not oversized_sets.isEmpty():
                pruned_sides = _filter_by_shingle_overlap(
                    sides.join(oversized_sets, "circle", "semi"), texts, matcher, keep
                )
                sides = keep(
                    sides.join(oversized_sets, "circle", "anti").unionByName(
                        pruned_sides
                    )
                )
                shapes = keep(_plan_blocks(sides, block_load))
            cells = _cells(sides, shapes).join(representatives.drop("digest"), "node")
            candidates = _partition_by_cell(cells).mapInArrow(
                matcher.estimate, matcher.CANDIDATES
            )
            return keep(
                _partition_by_cell(candidates.join(texts, "doc")).mapInArrow(
                    matcher.confirm, EDGE_SCHEMA
                )
            )

        groups = link_to_component_roots(
            find_cross_side_edges(keep(_build_hub_candidates(members))), keep
        )
        additional_edges = find_cross_side_edges(
            keep(_build_group_candidates(members, groups))
        )
        groups = link_to_component_roots(groups.union(additional_edges), keep)

        labeled_docs = sketches.join(
            representatives.selectExpr("digest", "doc AS same_set"), "digest", "left"
        )
        labeled_docs = labeled_docs.join(
            groups.toDF("same_set", "linked"), "same_set", "left"
        )
        root_key = F.coalesce("linked", "same_set", "doc")
        doc_key = F.col("doc")
        component_cols = [
            doc_id_from_key(root_key).alias("component_id"),
            (root_key == doc_key).alias("kept"),
        ]
        return materialize(
            labeled_docs.select(
                doc_id_from_key(doc_key).alias("doc_id"),
                "n_shingles",
                *component_cols,
                "doc",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their original columns."""
    return join_keys(
        docs,
        find_near_duplicates(docs, similarity, shingle_words).filter("NOT kept"),
        "anti",
    )


def _get_bucket_members(
    representatives: DataFrame, matcher: "_Matcher", keep: Store
) -> DataFrame:
    """Return ``(bucket, node, load, hub, size)`` for each member of an LSH bucket with more than one member."""
    band_keys = F.explode(
        F.arrow_udf(lambda registers: matcher.bands(registers), "array<long>")(
            "registers"
        )
    )
    entries = representatives.select(
        "node",
        (F.col("n_shingles") + DOCUMENT_LOAD).alias("load"),
        band_keys.alias("bucket"),
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("size")
    )
    return keep(entries.join(keep(buckets.filter("size > 1")), "bucket"))


def _build_hub_candidates(members: DataFrame) -> DataFrame:
    """Build one candidate set per hub, with the hub on one side and the members of all its buckets on the other."""
    return members.selectExpr(
        "hub AS circle", "-1 AS band", "bigint(node = hub) AS side", "node", "load"
    ).distinct()


def _build_group_candidates(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Build a candidate set for each bucket with pairs that exclude the hub, using each component as a side."""
    sides = groups.selectExpr("xxhash64(doc) AS node", "xxhash64(other) AS side")
    band_expr = f"int(pmod(bucket, {hyperminhash.NUM_BUCKETS})) AS band"
    joined = members.filter("size > 2").join(sides, "node", "left")
    return joined.selectExpr(
        "bucket AS circle", band_expr, "coalesce(side, node) AS side", "node", "load"
    )


def _filter_by_shingle_overlap(
    sides: DataFrame, texts: DataFrame, matcher: "_Matcher", keep: Store
) -> DataFrame:
    """Drop members whose fraction of shingles shared with other sides is below the similarity threshold.

    A match requires each text to share at least that fraction of its shingles, so no match is lost.
    """
    members = keep(sides.select("node", "side").distinct()).join(
        texts.withColumn("node", F.xxhash64("doc")), "node"
    )
    shingle_col = F.explode(
        map_text_slices(matcher.shingles, "array<long>", F.col("text"))
    ).alias("shingle")
    shingles = members.select("node", "side", shingle_col)
    cross_side_flags = shingles.groupBy("shingle").agg(
        (F.min("side") < F.max("side")).alias("crosses")
    )
    flagged_shingles = shingles.join(
        keep(cross_side_flags.filter("crosses")), "shingle", "left"
    )
    overlap_ratios = flagged_shingles.groupBy("node").agg(
        (F.count("crosses") / F.count("*")).alias("share")
    )
    return sides.join(
        keep(overlap_ratios.filter(F.col("share") >= matcher.similarity)),
        "node",
        "semi",
    )


def _plan_blocks(sides: DataFrame, block_load: int) -> DataFrame:
    """Compute the number of blocks for each candidate set with more than one side.

    If a candidate set exceeds one block, the side with the highest load gets dedicated blocks. These are never
    compared with each other, so a huge component with a few unrelated documents needs a linear number of cells.
    """
    side_loads = sides.groupBy("circle", "side").agg(F.sum("load").alias("load"))
    set_loads = side_loads.groupBy("circle").agg(
        F.sum("load").alias("total"), F.max(F.struct("load", "side")).alias("top")
    )
    return set_loads.filter("total > top.load").selectExpr(
        "circle",
        f"if(total > {block_load}, top.side, NULL) AS main_side",
        f"ceil((total - top.load) / {block_load}) AS mixed_blocks",
        f"if(total > {block_load}, ceil(top.load / {block_load}), 0) AS main_blocks",
    )


def _cells(sides: DataFrame, shapes: DataFrame) -> DataFrame:
    """Distribute each candidate set across cells so that any two members on different sides share exactly one."""
    hash_expr = "xxhash64(node, circle)"
    block_assignments = sides.join(shapes, "circle").selectExpr(
        "*",
        f"if(side <=> main_side, mixed_blocks + pmod({hash_expr}, main_blocks), pmod({hash_expr}, mixed_blocks)) AS block",
        "explode(sequence(0, mixed_blocks + if(side <=> main_side, 0, main_blocks) - 1)) AS facing",
    )
    cell_expr = (
        "xxhash64(circle, least(block, facing), greatest(block, facing)) AS cell"
    )
    return block_assignments.selectExpr(
        cell_expr, "band", "side", "node", "block", "facing"
    )


def _partition_by_cell(df: DataFrame) -> DataFrame:
    return df.repartition("cell").sortWithinPartitions("cell", "doc")


@dataclass(frozen=True)
class _Matcher:
    """Sketching and pair comparison logic that runs on the executors."""

    similarity: float
    shingle_words: int

    CANDIDATES = f"cell long, doc {KEY_TYPE}, partners array<int>"

    def sketch(self, texts: pa.Array) -> pa.Array:
        shingle_sets = hash_shingles(texts, self.shingle_words)
        registers = hyperminhash.sketch(shingle_sets).view(np.uint8)
        columns = [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            unflatten_bytes(
                registers.ravel(), np.arange(len(shingle_sets) + 1) * registers.shape[1]
            ),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "digest", "registers"]
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        shingle_sets = hash_shingles(texts, self.shingle_words)
        return pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
        )

    def bands(self, registers: pa.Array) -> pa.Array:
        band_keys = hyperminhash.compute_band_keys(
            _unpack_registers(registers),
            hyperminhash.choose_band_width(self.similarity),
        )
        return pa.ListArray.from_arrays(
            np.arange(len(band_keys) + 1, dtype=np.int32) * band_keys.shape[1],
            band_keys.ravel(),
        )

    def estimate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the members of candidate pairs, each with the forward row offsets of its partners in the output."""
        for batch in rebatch_by_key(batches, "cell"):
            left, right = np.concatenate(
                [np.empty((2, 0), np.int64), *self._plausible_pairs(batch)], axis=1
            )
            is_candidate = np.zeros(len(batch), bool)
            is_candidate[left] = is_candidate[right] = True
            positions = np.cumsum(is_candidate)
            offsets = sizes_to_offsets(np.bincount(left, minlength=len(batch))).astype(
                np.int32
            )
            partners = pa.ListArray.from_arrays(
                offsets, (positions[right] - positions[left]).astype(np.int32)
            )
            yield pa.record_batch(
                {"cell": batch["cell"], "doc": batch["doc"], "partners": partners}
            ).filter(is_candidate)

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs by exact Jaccard similarity and yield a spanning forest of each cell's matches."""
        for batch in rebatch_by_key(batches, "cell"):
            cell_offsets = np.append(run_starts(batch["cell"].to_numpy()), len(batch))
            for start, stop in slice_bounds(
                np.diff(
                    sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
                        cell_offsets
                    ]
                )
            ):
                cells = batch[cell_offsets[start] : cell_offsets[stop]]
                left, right = (
                    np.array(list(self._confirmed_pairs(cells)), np.int64)
                    .reshape(-1, 2)
                    .T
                )
                yield pa.record_batch(
                    {"doc": cells["doc"].take(right), "other": cells["doc"].take(left)}
                )

    def _plausible_pairs(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        sketches = hyperminhash.Sketches(
            _unpack_registers(batch["registers"]), batch["n_shingles"].to_numpy()
        )
        band_keys = hyperminhash.compute_band_keys(
            sketches.registers, hyperminhash.choose_band_width(self.similarity)
        )
        band, side, block, paired_block = (
            batch[name].to_numpy() for name in ("band", "side", "block", "facing")
        )
        for start, stop in pairwise(
            [*run_starts(batch["cell"].to_numpy()), len(batch)]
        ):
            cell = slice(start, stop)
            pair_mask = np.triu(
                (side[cell, None] != side[cell])
                & (paired_block[cell, None] == block[cell])
            )
            all_pairs = np.array(pair_mask.nonzero()) + start
            for chunk_start in range(0, all_pairs.shape[1], PAIRS_AT_ONCE):
                pairs = all_pairs[:, chunk_start : chunk_start + PAIRS_AT_ONCE]
                pairs = pairs[:, sketches.may_reach(*pairs, self.similarity)]
                # Deduplicate pairs that share several buckets by assigning them to the first one.
                earlier_band_keys = band_keys[:, : max(band[start], 0)]
                yield pairs[
                    :,
                    (earlier_band_keys[pairs[0]] != earlier_band_keys[pairs[1]]).all(
                        axis=1
                    ),
                ]

    def _confirmed_pairs(self, cells: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        shingle_sets = encode_shingles(cells["text"], self.shingle_words)
        numerator, denominator = Fraction(str(self.similarity)).as_integer_ratio()
        in_current_doc = np.zeros(
            max(shingle_ids[-1] for shingle_ids in shingle_sets) + 1, bool
        )
        component_ids = np.arange(len(shingle_sets))
        for row, partner_offsets in enumerate(cells["partners"].to_numpy(False)):
            in_current_doc[shingle_sets[row]] = True
            for other in (
                row
                + partner_offsets[
                    component_ids[row + partner_offsets] != component_ids[row]
                ]
            ).tolist():
                intersection_size = int(
                    np.count_nonzero(in_current_doc[shingle_sets[other]])
                )
                union_size = (
                    len(shingle_sets[row])
                    + len(shingle_sets[other])
                    - intersection_size
                )
                if (
                    denominator * intersection_size >= numerator * union_size
                    and component_ids[other] != component_ids[row]
                ):
                    component_ids[component_ids == component_ids[other]] = (
                        component_ids[row]
                    )
                    yield row, other
            in_current_doc[shingle_sets[row]] = False


def _unpack_registers(registers: pa.Array) -> np.ndarray:
    return (
        flatten_bytes(registers)[0]
        .view(np.uint16)
        .reshape(-1, hyperminhash.NUM_BUCKETS)
    )
