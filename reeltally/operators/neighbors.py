"""K-nearest-neighbor search without an all-pairs comparison.

Each point first searches its own cell, which gives an upper bound on the distance to its true
neighbors. It then searches only the other cells within that radius. The result is exact, except for
the order of neighbors whose distances differ by a few billionths.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.cells import (
    CellTree,
    coordinates,
    collect_lists_by_row,
    jitter_points,
    split_into_cells,
    cogroup_by_cell,
    with_columns,
)
from reeltally.operators.joins import get_shuffle_partitions
from reeltally.operators.ranking import first_n_per_group
from reeltally.sources.outputs import create_empty_df
from reeltally.sources.scratch import checkpoint

POINTS_PER_CELL = 50_000
POINTS_PER_LEAF = 64
QUERIES_PER_BATCH = 50_000
SEARCH_RESULT_SCHEMA = """name string, point array<double>, seed bigint, cell bigint, radius double,
    visits array<bigint>, found array<struct<neighbor: string, distance: double>>"""
PAIR_SCHEMA = "name string, neighbor string, distance double"


def nearest_neighbors(
    points: DataFrame, k: int, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Return each point's ``k`` nearest neighbors as ``(name, neighbor, distance, place)``.

    ``points`` must have the columns ``(name, point)``, with unique names.
    """
    spark = points.sparkSession
    total = points.count()
    if total < 2:
        return create_empty_df(spark, f"{PAIR_SCHEMA}, place int")
    num_cells = max(
        math.ceil(total / points_per_cell),
        min(get_shuffle_partitions(spark), total // POINTS_PER_LEAF),
    )
    seeded = points.select("name", "point", F.xxhash64("name").alias("seed"))
    tree, partitioned = split_into_cells(seeded, total, num_cells)
    k_with_self = k + 1

    def search_local_cell(cell_points: pa.Table) -> pa.Table:
        size = cell_points.num_rows
        rows, matches, radii = _search_within_radius(
            cell_points, cell_points, np.full(size, np.inf), k_with_self
        )
        query_rows, cell_ids = tree.cells_within(jitter_points(cell_points), radii)
        probes = collect_lists_by_row(query_rows, pa.array(cell_ids), size)
        return with_columns(
            cell_points,
            radius=radii,
            visits=probes,
            found=collect_lists_by_row(rows, matches, size),
        )

    def search_remote_cell(queries: pa.Table, targets: pa.Table) -> pa.Table:
        rows, matches, _ = _search_within_radius(
            queries, targets, queries["radius"].to_numpy(), k
        )
        return pa.Table.from_struct_array(matches).add_column(
            0, "name", queries["name"].take(rows)
        )

    local_results = checkpoint(
        partitioned.groupBy("cell").applyInArrow(
            search_local_cell, SEARCH_RESULT_SCHEMA
        )
    )
    queries = local_results.selectExpr(
        "name", "point", "seed", "radius", "explode(visits) AS cell"
    )
    targets = local_results.select("name", "point", "seed", "cell")
    remote_pairs = cogroup_by_cell(
        queries, targets, search_remote_cell, PAIR_SCHEMA, 2 * points_per_cell
    )
    local_pairs = local_results.select("name", F.inline("found")).filter(
        "neighbor != name"
    )
    return first_n_per_group(
        local_pairs.unionByName(remote_pairs), ["name"], ["distance", "neighbor"], k
    )


def _search_within_radius(
    queries: pa.Table, targets: pa.Table, radii: np.ndarray, k: int
) -> tuple[np.ndarray, pa.StructArray, np.ndarray]:
    """Find up to ``k`` nearest targets within each query's radius.

    Return the query row index of each match, the matches, and the updated radii.
    """
    query_points = jitter_points(queries)
    target_points = jitter_points(targets)
    tree = CellTree.fit(
        target_points, int(math.log2(max(targets.num_rows // POINTS_PER_LEAF, 1)))
    )
    leaf_targets = _group_by_key(
        np.arange(targets.num_rows), tree.locate(target_points)
    )
    best_ids = np.full((queries.num_rows, k), -1)
    best_sq_distances = np.repeat(radii[:, None] ** 2, k, axis=1)

    def update_nearest(rows: np.ndarray, leaves: np.ndarray) -> None:
        for leaf, query_rows in _group_by_key(rows, leaves).items():
            if leaf in leaf_targets:
                deltas = (
                    query_points[query_rows, None] - target_points[leaf_targets[leaf]]
                )
                sq_distances = np.hstack(
                    [
                        best_sq_distances[query_rows],
                        np.einsum("qtd,qtd->qt", deltas, deltas),
                    ]
                )
                candidate_ids = np.hstack(
                    [
                        best_ids[query_rows],
                        np.broadcast_to(leaf_targets[leaf], deltas.shape[:2]),
                    ]
                )
                nearest = np.argpartition(sq_distances, k - 1, axis=1)[:, :k]
                best_sq_distances[query_rows] = np.take_along_axis(
                    sq_distances, nearest, axis=1
                )
                best_ids[query_rows] = np.take_along_axis(
                    candidate_ids, nearest, axis=1
                )

    for batch in np.array_split(
        np.arange(queries.num_rows), math.ceil(queries.num_rows / QUERIES_PER_BATCH)
    ):
        update_nearest(batch, tree.locate(query_points[batch]))
        rows, leaves = tree.cells_within(
            query_points[batch], np.sqrt(best_sq_distances[batch].max(axis=1))
        )
        update_nearest(batch[rows], leaves)

    rows, neighbor_ids = np.nonzero(best_ids >= 0)[0], best_ids[best_ids >= 0]
    distances = np.linalg.norm(
        coordinates(queries)[rows] - coordinates(targets)[neighbor_ids], axis=1
    )
    names = targets["name"].combine_chunks().take(neighbor_ids)
    matches = pa.StructArray.from_arrays(
        [names, pa.array(distances)], ["neighbor", "distance"]
    )
    return rows, matches, np.sqrt(best_sq_distances.max(axis=1))


def _group_by_key(values: np.ndarray, keys: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    unique_keys, offsets = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(values[order], offsets[1:])))
