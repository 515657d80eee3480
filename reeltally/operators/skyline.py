"""Pareto tiers (non-dominated sorting): tier 1 is the skyline, tier 2 the skyline of the rest, and so on.

A point dominates another if it is at least as high in every dimension and strictly higher in at least one.
A point's tier is one more than the highest tier among the points that dominate it. Its tier within any
subset is therefore a lower bound, so a point whose tier exceeds the requested maximum in any subset
can safely be pruned.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.cells import (
    CellTree,
    coordinates,
    split_into_cells,
    cogroup_by_cell,
    with_columns,
)
from reeltally.operators.joins import get_shuffle_partitions
from reeltally.sources.scratch import checkpoint

TIER_SCHEMA = "point array<double>, seed bigint, tier int, cell bigint"
POINTS_PER_CELL = 20_000
CANDIDATES_PER_BATCH = 1000
POINTS_PER_BLOCK = 64


def compute_pareto_tiers(
    points: DataFrame, max_tier: int, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Return ``(point, tier)`` for each distinct ``point`` in tiers 1 to ``max_tier``.

    Points are pruned within random groups, and the remaining candidates are regrouped until they fit in one
    task. If pruning becomes ineffective because the tiers themselves are large, fall back to spatial cells.
    """
    candidates = checkpoint(
        points.select("point")
        .distinct()
        .selectExpr("point", "xxhash64(point) AS seed", "1 AS tier")
    )
    count = candidates.count()
    num_groups = max(
        math.ceil(count / points_per_cell), get_shuffle_partitions(points.sparkSession)
    )
    while count:
        grouped = candidates.withColumn(
            "cell", F.pmod(F.xxhash64(F.lit(num_groups), "seed"), F.lit(num_groups))
        )
        candidates = _rank_within_cells(grouped, max_tier)
        if num_groups == 1:
            break
        previous_count, count = count, candidates.count()
        num_groups = math.ceil(count / points_per_cell)
        if num_groups > 1 and 2 * count > previous_count:
            candidates = _rank_across_cells(
                candidates, count, points_per_cell, max_tier
            )
            break
    return candidates.select("point", "tier")


def _rank_within_cells(points: DataFrame, max_tier: int) -> DataFrame:
    def rank_cell(cell: pa.Table) -> pa.Table:
        values = coordinates(cell)
        tiers = cell["tier"].to_numpy().copy()
        for tier in range(1, max_tier + 1):
            tier_indices = np.flatnonzero(tiers == tier)
            tiers[tier_indices] += _compute_dominated_mask(
                values[tier_indices], values[tiers >= tier]
            )
        return with_columns(cell, tier=tiers).filter(tiers <= max_tier)

    return checkpoint(points.groupBy("cell").applyInArrow(rank_cell, TIER_SCHEMA))


def _rank_across_cells(
    points: DataFrame, count: int, points_per_cell: int, max_tier: int
) -> DataFrame:
    """Resolve global tiers one at a time, comparing each tier's remaining candidates only with each other."""
    num_cells = max(
        math.ceil(count / points_per_cell), get_shuffle_partitions(points.sparkSession)
    )
    tree, partitioned = split_into_cells(points, count, num_cells)
    ranked = _rank_within_cells(partitioned, max_tier)
    for tier in range(1, max_tier + 1):
        candidates = ranked.filter(F.col("tier") == tier)
        if candidates.isEmpty():
            break
        dominated = _find_dominated_across_cells(
            candidates, tree, points_per_cell
        ).selectExpr("point", "1 AS step")
        updated = ranked.join(dominated, "point", "left").withColumn(
            "tier", F.expr("tier + coalesce(step, 0)")
        )
        ranked = checkpoint(updated.drop("step").filter(F.col("tier") <= max_tier))
    return ranked


def _find_dominated_across_cells(
    points: DataFrame, tree: CellTree, probes_per_group: int
) -> DataFrame:
    """Return the dominated points, probing only cells whose upper bounds are >= the point in every dimension."""
    axis_maxima = [
        F.max(F.col("point")[axis]) for axis in range(len(points.first().point))
    ]
    upper_bounds = tree.upper_corners(
        dict(points.groupBy("cell").agg(F.array(axis_maxima)).collect())
    )

    def route_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CANDIDATES_PER_BATCH):
                probes = batch.slice(start, CANDIDATES_PER_BATCH).select(
                    ["point", "seed"]
                )
                row_indices, cell_ids = tree.cells_above(
                    coordinates(pa.table(probes)), upper_bounds
                )
                yield probes.take(row_indices).append_column("cell", pa.array(cell_ids))

    def select_dominated(probes: pa.Table, cell_points: pa.Table) -> pa.Table:
        return with_columns(probes.select(["point"])).filter(
            _compute_dominated_mask(*map(coordinates, (probes, cell_points)))
        )

    probes = points.mapInArrow(
        route_to_cells, "point array<double>, seed bigint, cell bigint"
    )
    return cogroup_by_cell(
        probes, points, select_dominated, "point array<double>", probes_per_group
    ).distinct()


def _compute_dominated_mask(points: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the points dominated by any reference point.

    The references are repeatedly bisected, searching the upper half first. A point is checked against a block only
    if it is not yet dominated and lies within the block's upper bounds. Small blocks use a vectorized comparison.
    """
    dominated = np.zeros(len(points), bool)
    stack = [(references, np.arange(len(points)), 0)]
    while stack:
        references, indices, axis = stack.pop()
        indices = indices[
            ~dominated[indices]
            & (points[indices] <= references.max(axis=0, initial=-np.inf)).all(axis=1)
        ]
        if len(references) <= POINTS_PER_BLOCK:
            all_ge, any_gt = True, False
            for point_values, ref_values in zip(
                points[indices].T[:, :, None], references.T
            ):
                all_ge = all_ge & (ref_values >= point_values)
                any_gt = any_gt | (ref_values > point_values)
            dominated[indices] = (all_ge & any_gt).any(axis=1)
        elif len(indices):
            halves = np.array_split(references[np.argsort(references[:, axis])], 2)
            stack += [(half, indices, (axis + 1) % points.shape[1]) for half in halves]
    return dominated
