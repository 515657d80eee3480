"""Iterative algorithms for skewed graphs, where one node may have a large fraction of the edges."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import (
    LookupTable,
    KeySalter,
    join_lookup,
    get_shuffle_partitions,
)
from reeltally.operators.reuse import cached
from reeltally.session import default_setting
from reeltally.sources.scratch import checkpoint, create_scratch_folder, stage

DAMPING = 0.85
STEPS_PER_CHECKPOINT = 5
EDGES_PER_PARTITION = 200_000
MAX_SINGLE_TASK_EDGES = 50_000


@dataclass(frozen=True)
class PartitionedEdges:
    """Edges that are partitioned and sorted once for repeated joins with updated node values."""

    edges: DataFrame
    salting: KeySalter

    def join(self, node_values: DataFrame) -> DataFrame:
        """Join node values without reshuffling the edges. Values of high-degree nodes are replicated to every salt."""
        return self.edges.join(
            self.salting.replicate(node_values).hint("merge"), self.salting.join_keys
        )


@contextmanager
def place_edges(
    edges: DataFrame, node: str, other_end: str
) -> Iterator[PartitionedEdges]:
    """Salt, partition and sort the edges by the ``node`` column, and cache them for the duration of the context."""
    spark = edges.sparkSession
    # AQE can't coalesce the partitions of a cached table, so use fewer partitions for a small graph.
    num_partitions = max(
        math.ceil(edges.count() / EDGES_PER_PARTITION),
        spark.sparkContext.defaultParallelism,
    )
    salter = KeySalter.of(edges, [node])
    salted_edges = salter.spread(edges, F.col(other_end))
    salted_edges = salted_edges.repartition(
        min(num_partitions, get_shuffle_partitions(spark)), *salter.join_keys
    )
    # Omit the codegen stage id from class names, so each iteration reuses code the JVM has already compiled.
    codegen_reuse = default_setting(
        spark, "spark.sql.codegen.useIdInClassName", "false"
    )
    with codegen_reuse, cached(
        salted_edges.sortWithinPartitions(*salter.join_keys)
    ) as cached_edges:
        yield PartitionedEdges(cached_edges, salter)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge ``(a, b)`` into two ``(node, neighbor)`` rows, one per direction."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbor)")


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate the edges ``(a, b)``, ignoring direction."""
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def assign_node_ids(
    edges: DataFrame, hash_bits: int = 63
) -> tuple[DataFrame, DataFrame]:
    """Return the ``(name, node)`` mapping to numeric ids, and the distinct edges between those ids.

    Iterations then shuffle ids instead of names. A node's id is the hash of its name, which avoids
    a join. With billions of names a few hashes collide, and those nodes each get a unique negative id.
    """

    def hash_column(column: str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(column), 64 - hash_bits)

    names = stage(edges.selectExpr("explode(array(a, b)) AS name").distinct())
    collisions = checkpoint(
        names.groupBy(hash_column("name").alias("hash")).count().where("count > 1")
    )
    id_overrides = None
    if not collisions.isEmpty():
        colliding_names = names.join(
            collisions, hash_column("name") == F.col("hash"), "left_semi"
        )
        id_overrides = checkpoint(
            colliding_names.withColumn(
                "exception", -1 - F.monotonically_increasing_id()
            )
        )

    def map_to_ids(df: DataFrame, column: str) -> DataFrame:
        if id_overrides is None:
            return df.withColumn(column, hash_column(column))
        df = join_lookup(df, id_overrides.toDF(column, "exception"), [column], "left")
        return df.withColumn(column, F.coalesce("exception", hash_column(column))).drop(
            "exception"
        )

    nodes = map_to_ids(names.selectExpr("name", "name AS node"), "node")
    return nodes, deduplicate_edges(map_to_ids(map_to_ids(edges, "a"), "b"))


def page_rank(edges: DataFrame, iterations: int) -> DataFrame:
    """Run PageRank on the undirected graph ``(a, b)`` for ``iterations`` steps and return ``(name, degree, rank)``."""
    nodes, edges = assign_node_ids(edges.where("a != b"))
    num_nodes = max(nodes.count(), 1)
    dst_node = F.col("neighbor").alias("node")
    degree = F.count("*").alias("degree")
    rank = (
        (1 - DAMPING) / num_nodes + DAMPING * F.sum(F.col("rank") / F.col("degree"))
    ).alias("rank")
    with place_edges(symmetrize_edges(stage(edges)), "node", "neighbor") as partitioned:
        ranks = partitioned.edges.groupBy("node").agg(
            degree, F.lit(1 / num_nodes).alias("rank")
        )
        for step in range(1, iterations + 1):
            ranks = partitioned.join(ranks).groupBy(dst_node).agg(degree, rank)
            if step % STEPS_PER_CHECKPOINT == 0 or step == iterations:
                ranks = checkpoint(ranks)
    return nodes.join(ranks, "node").drop("node")


def connected_components(
    edges: DataFrame, edges_in_one_task: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Return ``(name, label)`` for each node of the graph ``(a, b)``, with one label per connected component.

    Pass isolated nodes as self-loops. Uses randomised contraction (Bögeholz, Brand and Todor, 2020):
    every node merges into the neighbor with the lowest hash, which shrinks even a long chain by a
    constant factor at each step. Once few enough edges remain, a single task finishes with union-find.
    """
    spark = edges.sparkSession
    nodes, edges = assign_node_ids(edges)
    folder = create_scratch_folder(spark, "edges")
    edges = stage(edges, folder)
    label_mappings = []
    while not label_mappings or edges.count() > edges_in_one_task:
        step = len(label_mappings)
        lower_hash_node = (
            f"if(xxhash64({step}, node) < xxhash64({step}, neighbor), node, neighbor)"
        )
        label_expr = F.expr(
            f"min_by({lower_hash_node}, xxhash64({step}, {lower_hash_node})) AS label"
        )
        label_mappings.append(
            stage(symmetrize_edges(edges).groupBy("node").agg(label_expr))
        )
        previous_folder = folder
        folder = create_scratch_folder(spark, "edges")
        edges = stage(
            deduplicate_edges(_relabel_edges(edges, label_mappings[-1])), folder
        )
        previous_folder.remove()

    labels = edges.coalesce(1).mapInPandas(_union_find, "node bigint, label bigint")
    for mapping in reversed([nodes, *label_mappings]):
        joined = join_lookup(
            mapping.toDF("member", "label"),
            labels.toDF("label", "later"),
            ["label"],
            "left",
        )
        labels = joined.selectExpr("member", "coalesce(later, label)")
    return labels.toDF("name", "label")


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels from the ``(node, label)`` mapping."""
    lookup = LookupTable.of(labels, ["node"])
    src_relabeled = lookup.join(edges.selectExpr("a AS node", "b")).selectExpr(
        "label AS a", "b AS node"
    )
    return lookup.join(
        src_relabeled, keys_like=edges.selectExpr("b AS node")
    ).selectExpr("a", "label AS b")


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label the connected components of a small graph using in-memory union-find."""
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for edges in batches:
        for a, b in zip(edges["a"], edges["b"]):
            parents[find_root(a)] = find_root(b)
    if parents:
        yield pd.DataFrame(
            {"node": list(parents), "label": [find_root(node) for node in parents]}
        )
