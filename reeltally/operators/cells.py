"""Partitioning points in space into cells of similar size, as ``repartitionByRange`` does on a line.

The rows have a ``point``, an array of doubles, and a 64-bit ``seed``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.randomness import sample_uniform

SAMPLE_PER_CELL = 32
MAX_DEPTH = 16

# Points are placed as if moved by up to this much, so that equal points can be parted like any others.
JITTER_SCALE = 1e-9


@dataclass(frozen=True)
class CellTree:
    """A k-d tree. Node ``n`` sends points above its cut to node ``2n + 1``, and the others to ``2n``."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> CellTree:
        """Halve the points ``depth`` times, each time along the axis on which their bulk is widest."""
        axes = np.zeros(2**depth, np.intp)
        cuts = np.full(2**depth, np.inf)
        members = {1: points}
        for node in range(1, 2**depth):
            own = members.pop(node)
            if len(own):
                ordered = np.sort(own, axis=0)
                tail = len(own) // 10
                axes[node] = np.argmax(ordered[-1 - tail] - ordered[tail])
                cuts[node] = ordered[(len(own) - 1) // 2, axes[node]]
            above = own[:, axes[node]] > cuts[node]
            members[2 * node], members[2 * node + 1] = own[~above], own[above]
        return cls(depth, axes, cuts)

    def locate(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and another cell than its own that begins less than its radius away."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        squared_gaps = np.zeros(points.shape)
        for _ in range(self.depth):
            axes = self.axes[nodes]
            offsets = points[rows, axes] - self.cuts[nodes]
            beyond_cut = squared_gaps.copy()
            beyond_cut[np.arange(len(rows)), axes] = offsets**2
            crosses = beyond_cut.sum(axis=1) < radii[rows] ** 2
            near_side = 2 * nodes + (offsets > 0)
            rows = np.concatenate([rows, rows[crosses]])
            nodes = np.concatenate([near_side, near_side[crosses] ^ 1])
            squared_gaps = np.concatenate([squared_gaps, beyond_cut[crosses]])
        return rows[len(points) :], nodes[len(points) :]

    def upper_corners(self, of_cells: dict[int, list[float]]) -> np.ndarray:
        """For every node, the highest value on each axis below it, from those of the cells that have points."""
        known = np.array(list(of_cells.values()))
        corners = np.full((2 ** (self.depth + 1), known.shape[1]), -np.inf)
        corners[list(of_cells)] = known
        for level in reversed(range(self.depth)):
            nodes = np.arange(2**level, 2 ** (level + 1))
            corners[nodes] = np.maximum(corners[2 * nodes], corners[2 * nodes + 1])
        return corners

    def cells_above(
        self, points: np.ndarray, corners: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and a cell whose upper corner is at least as high on every axis."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            rows = np.tile(rows, 2)
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            reached = (points[rows] <= corners[nodes]).all(axis=1)
            rows, nodes = rows[reached], nodes[reached]
        return rows, nodes


def split_into_cells(
    points: DataFrame, count: int, cells: int
) -> tuple[CellTree, DataFrame]:
    """Fit a tree of about so many cells to a bounded sample of the ``count`` rows, and add ``cell``."""
    depth = min(math.ceil(math.log2(cells)), MAX_DEPTH)
    share = min(SAMPLE_PER_CELL * 2**depth / count, 1.0)
    tree = CellTree.fit(
        jitter_points(points.select("point", "seed").sample(share, seed=0).toArrow()),
        depth,
    )

    @F.arrow_udf("bigint")
    def cell_of(point: pa.Array, seed: pa.Array) -> pa.Array:
        return pa.array(
            tree.locate(jitter_points(pa.table({"point": point, "seed": seed})))
        )

    return tree, points.withColumn("cell", cell_of("point", "seed"))


def cogroup_by_cell(
    visitors: DataFrame,
    residents: DataFrame,
    meet: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    party_size: int,
) -> DataFrame:
    """Call ``meet(visitors, residents)`` for the cells that have both.

    A cell with many visitors receives them in parties, each in a task with its own copy of the residents.
    The broadcast table of parties has a row per cell, so at most ``2**MAX_DEPTH``.
    """

    def meet_if_both(party: pa.Table, hosts: pa.Table) -> pa.Table:
        return meet(party, hosts) if party.num_rows and hosts.num_rows else pa.table({})

    counts = F.broadcast(
        visitors.groupBy("cell").agg(F.ceil(F.count("*") / party_size).alias("parties"))
    )
    parties = visitors.join(counts, "cell").selectExpr(
        "*", "pmod(seed, parties) AS party"
    )
    hosts = residents.join(counts, "cell").selectExpr(
        "*", "explode(sequence(0, parties - 1)) AS party"
    )
    # Both sides stem from the same rows; fresh aliases let the analyzer tell their columns apart.
    meetings = parties.groupBy("cell", "party").cogroup(
        hosts.toDF(*hosts.columns).groupBy("cell", "party")
    )
    return meetings.applyInArrow(meet_if_both, schema)


def coordinates(table: pa.Table) -> np.ndarray:
    """The points of a non-empty table, one per row of the matrix."""
    return (
        table["point"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    )


def jitter_points(table: pa.Table) -> np.ndarray:
    points = coordinates(table)
    return points + JITTER_SCALE * sample_uniform(
        table["seed"].to_numpy(), points.shape[1]
    )


def with_columns(table: pa.Table, **columns: pa.Array | np.ndarray) -> pa.Table:
    """Add or replace columns, giving ``point`` the type that a schema's ``array<double>`` stands for."""
    point = table["point"].cast(pa.list_(pa.float64()))
    return pa.table(
        {**dict(zip(table.column_names, table.columns)), "point": point, **columns}
    )


def collect_lists_by_row(
    rows: np.ndarray, values: pa.Array, row_count: int
) -> pa.Array:
    """For each of ``row_count`` rows, the list of the values that are paired with it."""
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values.take(order))
