"""Applies BPE merges using segment trees.

Leaf ``i`` of a piece's tree stores ``rank * width + i`` for the pair starting at symbol ``i``, and each internal node
stores the minimum of its children. The root therefore identifies the leftmost merge with the lowest rank. Each merge
updates three leaves, so a piece of n bytes takes O(n log n) steps.

Most pieces are short, so thousands of trees are updated at once with vectorised NumPy operations. A long piece would
keep the batch iterating after the others have finished, so it uses a scalar loop over the same tree structure.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from reeltally.llm.arrays import concat_ranges

REMOVED_TOKEN = -1
NO_MERGE = 2**24
TREE_WIDTHS = (4, 8, 16, 64)
LEAVES_PER_BATCH = 2**17


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules indexed by rank: ``lefts[rank]`` and ``rights[rank]`` merge into ``results[rank]``."""

    lefts: np.ndarray
    rights: np.ndarray
    results: np.ndarray

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Apply merges in place within each piece ``symbols[offsets[i]:offsets[i + 1]]``.

        The right symbol of each merged pair is set to ``REMOVED_TOKEN``.
        """
        starts, sizes = offsets[:-1], np.diff(offsets)
        for prev_width, width in zip((1, *TREE_WIDTHS), TREE_WIDTHS):
            piece_indices = np.flatnonzero((sizes > prev_width) & (sizes <= width))
            for batch_start in range(0, len(piece_indices), LEAVES_PER_BATCH // width):
                batch = piece_indices[
                    batch_start : batch_start + LEAVES_PER_BATCH // width
                ]
                positions = concat_ranges(starts[batch], sizes[batch])
                mask = np.arange(width) < sizes[batch, None]
                padded = np.full(mask.shape, REMOVED_TOKEN, np.int32)
                padded[mask] = symbols[positions]
                symbols[positions] = self._merge_in_step(padded)[mask]
        for piece_idx in np.flatnonzero(sizes > TREE_WIDTHS[-1]):
            span = slice(offsets[piece_idx], offsets[piece_idx + 1])
            symbols[span] = self._merge_alone(symbols[span].tolist())

    def _merge_in_step(self, pieces: np.ndarray) -> np.ndarray:
        n_pieces, width = pieces.shape
        tree = np.empty((n_pieces, 2 * width), np.int32)
        # Matching the tree shape lets both arrays share row offsets and puts a REMOVED_TOKEN sentinel on both
        # sides of each piece.
        symbols = np.full(tree.shape, REMOVED_TOKEN, np.int32)
        symbols[:, :width] = pieces
        has_next = symbols[:, 1 : width + 1] != REMOVED_TOKEN
        ranks = np.full(pieces.shape, NO_MERGE, np.int32)
        ranks[has_next] = self._ranks_of(
            pieces[has_next], symbols[:, 1 : width + 1][has_next]
        )
        tree[:, width:] = ranks * width + np.arange(width, dtype=np.int32)
        for node in range(width - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        tree, flat_symbols = tree.ravel(), symbols.ravel()
        next_offsets = np.ones(len(flat_symbols), np.int8)
        prev_offsets = np.ones(len(flat_symbols), np.int8)

        row_starts = np.arange(n_pieces) * 2 * width
        while len(row_starts := row_starts[tree[row_starts + 1] < NO_MERGE * width]):
            root = tree[row_starts + 1]
            left = row_starts + (root & (width - 1))
            right = left + next_offsets[left]
            prev_idx = left - prev_offsets[left]
            next_idx = right + next_offsets[right]
            flat_symbols[left] = merged = self.results[root // width]
            flat_symbols[right] = REMOVED_TOKEN
            next_offsets[left] = prev_offsets[next_idx] = next_idx - left
            for leaf, rank in (
                (right, NO_MERGE),
                # If left has no predecessor, this writes to its own leaf, which the next update corrects.
                (
                    np.maximum(prev_idx, row_starts),
                    self._ranks_of(flat_symbols[prev_idx], merged),
                ),
                (left, self._ranks_of(merged, flat_symbols[next_idx])),
            ):
                node = leaf - row_starts
                min_value = (rank * width + node).astype(np.int32)
                node += width
                for _ in range(width.bit_length() - 1):
                    tree[idx := row_starts + node] = min_value
                    np.minimum(min_value, tree[idx ^ 1], out=min_value)
                    node >>= 1
                tree[row_starts + 1] = min_value
        return symbols[:, :width]

    def _merge_alone(self, piece: list[int]) -> list[int]:
        width, ranks = len(piece), self._rank_by_pair
        symbols = [*piece, REMOVED_TOKEN]
        next_indices = list(range(1, width + 2))
        prev_indices = list(range(-1, width))
        leaves = [
            ranks.get(pair, NO_MERGE) * width + idx
            for idx, pair in enumerate(zip(symbols, symbols[1:]))
        ]
        tree = [0] * width + leaves
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update_leaf(leaf: int, rank: int) -> None:
            node = width + leaf
            min_value = rank * width + leaf
            while node and tree[node] != min_value:
                tree[node] = min_value
                min_value = min(min_value, tree[node ^ 1])
                node >>= 1

        while tree[1] < NO_MERGE * width:
            rank, left = divmod(tree[1], width)
            right = next_indices[left]
            prev_idx = prev_indices[left]
            next_idx = next_indices[right]
            symbols[left], symbols[right] = self.results.item(rank), REMOVED_TOKEN
            next_indices[left], prev_indices[next_idx] = next_idx, left
            update_leaf(right, NO_MERGE)
            if prev_idx >= 0:
                update_leaf(
                    prev_idx, ranks.get((symbols[prev_idx], symbols[left]), NO_MERGE)
                )
            update_leaf(left, ranks.get((symbols[left], symbols[next_idx]), NO_MERGE))
        return symbols[:width]

    def _ranks_of(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        ranks = self._pair_index.get_indexer(_encode_pairs(lefts, rights))
        return np.where(ranks < 0, NO_MERGE, ranks)

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(_encode_pairs(self.lefts, self.rights))

    @cached_property
    def _rank_by_pair(self) -> dict[tuple[int, int], int]:
        return {
            pair: rank
            for rank, pair in enumerate(zip(self.lefts.tolist(), self.rights.tolist()))
        }


def _encode_pairs(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
    return lefts.astype(np.int64) << 32 | rights
