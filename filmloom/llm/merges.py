"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Leaf i stores (rank of the pair starting at symbol i, i), and each internal node stores the minimum
of its two children, so the root is the leftmost pair with the lowest rank. A merge updates three
leaves, and each update propagates to the root in logarithmic time.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from filmloom.llm.words import sizes_to_bounds

# Sentinel for padding and for symbols merged into their left neighbour. It matches no merge rule.
REMOVED_ID = -1

# Pre-tokens up to this width are merged in vectorized batches (forests) that fit in the CPU cache.
_MAX_FOREST_WIDTH = 256
_FOREST_LEAVES = 1 << 16

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class MergeRules:
    """A vocabulary's merge rules, mapping id pairs to merged ids in ascending rank order."""

    def __init__(self, rules: Mapping[tuple[int, int], int]):
        self._ranks = {pair: rank for rank, pair in enumerate(rules)}
        self._pairs = pd.Index(
            [left << 32 | right for left, right in rules], dtype=np.int64
        )
        self._merged = np.fromiter(rules.values(), np.int64)
        self._no_merge = len(rules) << _POSITION_BITS

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Merge in place within consecutive pre-tokens of `lengths`. Freed slots get `REMOVED_ID`."""
        starts = sizes_to_bounds(lengths)[:-1]
        # Use the next power of two above the length, so that every pre-token ends with padding.
        widths = np.int64(1) << np.frexp(lengths)[1]
        for width in np.unique(widths[lengths > 1]).tolist():
            pretoken_indices = np.flatnonzero(widths == width)
            batch_size = _FOREST_LEAVES // width if width <= _MAX_FOREST_WIDTH else 1
            for batch in np.split(
                pretoken_indices, range(batch_size, len(pretoken_indices), batch_size)
            ):
                mask = np.arange(width) < lengths[batch, None]
                positions = (starts[batch, None] + np.arange(width))[mask]
                padded = np.full(mask.shape, REMOVED_ID)
                padded[mask] = symbols[positions]
                if width <= _MAX_FOREST_WIDTH:
                    self._merge_forest(padded.reshape(-1), len(batch))
                else:
                    padded[0] = self._merge_tree(padded[0].tolist())
                symbols[positions] = padded[mask]

    def _merge_tree(self, symbols: list[int]) -> list[int]:
        """Merge one long pre-token in pure Python, where NumPy call overhead would dominate."""
        width = len(symbols)
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def compute_leaf(pos: int) -> int:
            pair = symbols[pos], symbols[next_pos[pos]]
            return self._ranks.get(pair, len(self._ranks)) << _POSITION_BITS | pos

        tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
        for node in reversed(range(1, width)):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while (best := tree[1]) < self._no_merge:
            right = next_pos[left := best & _POSITION_MASK]
            symbols[left], symbols[right] = (
                int(self._merged[best >> _POSITION_BITS]),
                REMOVED_ID,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for pos in (prev_pos[left], left, right):
                node, value = width + pos, compute_leaf(pos)
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node // 2, min(value, tree[node ^ 1])
        return symbols

    def _merge_forest(self, symbols: np.ndarray, num_trees: int) -> None:
        """Merge a batch of equal-width pre-tokens, one merge per unfinished pre-token per step."""
        positions = np.arange(len(symbols))
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)

        def compute_leaves(indices: np.ndarray) -> np.ndarray:
            ranks = self._pairs.get_indexer(
                symbols[indices] << 32 | symbols[next_pos[indices]]
            )
            return np.where(
                ranks < 0, self._no_merge, ranks << _POSITION_BITS | indices
            )

        levels = [compute_leaves(positions)]
        while len(roots := levels[-1]) > num_trees:
            levels.append(np.minimum(roots[::2], roots[1::2]))
        while len(best := roots[roots < self._no_merge]):
            right = next_pos[left := best & _POSITION_MASK]
            symbols[left], symbols[right] = (
                self._merged[best >> _POSITION_BITS],
                REMOVED_ID,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            stale_leaves = np.concatenate([prev_pos[left], left])
            levels[0][stale_leaves], levels[0][right] = (
                compute_leaves(stale_leaves),
                self._no_merge,
            )
            nodes = np.concatenate([stale_leaves, right])
            for child_level, parent_level in pairwise(levels):
                parent_level[nodes >> 1] = np.minimum(
                    child_level[nodes], child_level[nodes ^ 1]
                )
                nodes >>= 1
