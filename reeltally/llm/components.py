"""Connected components of a document graph, each identified by its smallest document key."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.arrays import key_columns
from reeltally.llm.corpus import KEY_TYPE, Store

EDGE_SCHEMA = f"doc {KEY_TYPE}, other {KEY_TYPE}"
EDGES_PER_TASK = 200_000


def link_to_component_roots(
    edges_df: DataFrame, materialize_fn: Store, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce materialized ``(doc, other)`` edges to one edge from each non-root document to its component's root.

    Each task first flattens its local components. Across tasks, a document's smaller neighbors are then linked to its
    minimum neighbor, and the document to that neighbor's own minimum (pointer jumping), until convergence.
    """
    while True:
        num_partitions = max(math.ceil(edges_df.count() / links_per_task), 1)
        edges_df = materialize_fn(
            edges_df.coalesce(num_partitions).mapInArrow(
                lambda batches: _flatten_components(batches, links_per_task),
                EDGE_SCHEMA,
            )
        )
        if num_partitions == 1:
            return edges_df
        min_neighbor_df = materialize_fn(
            edges_df.groupBy("doc").agg(F.min("other").alias("earliest"))
        )
        joined_df = edges_df.join(min_neighbor_df, "doc").join(
            min_neighbor_df.toDF("other", "beyond"), "other", "left"
        )
        relinked_df = joined_df.selectExpr(
            "if(other = earliest, doc, other) AS doc",
            "if(other = earliest, coalesce(beyond, other), earliest) AS other",
            "other != earliest OR beyond IS NOT NULL AS moved",
        )
        relinked_df = materialize_fn(
            relinked_df.groupBy("doc", "other").agg(F.max("moved").alias("moved"))
        )
        if relinked_df.filter("moved").isEmpty():
            return edges_df
        edges_df = relinked_df.drop("moved")


def _flatten_components(
    batches: Iterator[pa.RecordBatch], flush_threshold: int
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) > flush_threshold:
            yield _build_star_edges(pa.concat_batches(buffered))
            buffered = []
    if buffered:
        yield _build_star_edges(pa.concat_batches(buffered))


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    keys = pa.concat_arrays([edges["doc"], edges["other"]])
    _, first_indices, node_ids = np.unique(
        key_columns(keys), axis=0, return_index=True, return_inverse=True
    )
    endpoints = node_ids.reshape(2, -1)
    roots = np.arange(len(first_indices))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch(
        {
            "doc": keys.take(first_indices[is_non_root]),
            "other": keys.take(first_indices[roots[is_non_root]]),
        }
    )
