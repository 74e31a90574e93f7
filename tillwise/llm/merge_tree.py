"""Byte-pair merges driven by a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores the rank of the pair starting at symbol ``i``, with ``i`` packed into the low
bits. Each internal node stores the minimum of its children, so the root is the leftmost merge of
lowest rank. A merge updates three leaves in O(log n) each; merging ends when the root has no rank.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillwise.llm.batches import RaggedArray, concat_ranges

_REMOVED = -1
_NO_RANK = (1 << 31) - 1
_POSITION_MASK = (1 << 32) - 1

# Below this many pieces of the same tree height, NumPy overhead makes plain Python faster.
_MIN_VECTORISED_PIECES = 16


@dataclass(frozen=True)
class MergeTable:
    """BPE merges: sorted ``pairs`` (left id in the high bits), ``ranks`` and merged ids by rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    def apply(self, pieces: RaggedArray) -> RaggedArray:
        """Merge the symbols of each piece until no mergeable pair remains."""
        merged, sizes = pieces.values.copy(), pieces.sizes
        heights = np.frexp(np.maximum(sizes - 1, 0))[1]
        for height in np.unique(heights[heights > 0]).tolist():
            piece_idx = np.flatnonzero(heights == height)
            positions = concat_ranges(pieces.bounds[piece_idx], sizes[piece_idx])
            valid_mask = np.arange(2**height + 1) < sizes[piece_idx, None]
            symbols = np.full(valid_mask.shape, _REMOVED, np.int64)
            symbols[valid_mask] = merged[positions]
            if len(piece_idx) >= _MIN_VECTORISED_PIECES:
                self._merge_together(symbols, height)
            else:
                symbols[:] = [self._merge_alone(row, height) for row in symbols]
            merged[positions] = symbols[valid_mask]
        return RaggedArray(merged, pieces.bounds).where(merged != _REMOVED)

    def _leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pairs = left << 32 | right
        idx = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return (
            np.where(self.pairs[idx] == pairs, self.ranks[idx], _NO_RANK) << 32
            | positions
        )

    def _trees(self, symbols: np.ndarray, height: int) -> np.ndarray:
        """Build a segment tree per row. Each row has one more symbol than its tree has leaves."""
        size = 2**height
        trees = np.zeros((len(symbols), 2 * size), np.int64)
        trees[:, size:] = self._leaves(symbols[:, :-1], symbols[:, 1:], np.arange(size))
        while size := size // 2:
            children = trees[:, 2 * size : 4 * size]
            trees[:, size : 2 * size] = np.minimum(children[:, ::2], children[:, 1::2])
        return trees

    def _merge_together(self, symbols: np.ndarray, height: int) -> None:
        """Merge a batch of pieces in place, one merge per unfinished piece per vectorised step."""
        size = 2**height
        trees = self._trees(symbols, height).ravel()
        next_pos = np.tile(np.minimum(np.arange(size + 1) + 1, size), (len(symbols), 1))
        prev_pos = np.tile(np.maximum(np.arange(size + 1) - 1, 0), (len(symbols), 1))
        rows = np.arange(len(symbols))
        while len(rows := rows[trees[2 * size * rows + 1] >> 32 != _NO_RANK]):
            offsets = 2 * size * rows
            rank = trees[offsets + 1] >> 32
            left = trees[offsets + 1] & _POSITION_MASK
            right = next_pos[rows, left]
            symbols[rows, left], symbols[rows, right] = self.results[rank], _REMOVED
            next_pos[rows, left] = next_pos[rows, right]
            prev_pos[rows, next_pos[rows, right]] = left
            for pos in (right, left, prev_pos[rows, left]):
                min_value = self._leaves(
                    symbols[rows, pos], symbols[rows, next_pos[rows, pos]], pos
                )
                node = size + pos
                for _ in range(height):
                    trees[offsets + node] = min_value
                    min_value = np.minimum(min_value, trees[offsets + (node ^ 1)])
                    node >>= 1
                trees[offsets + 1] = min_value

    def _merge_alone(self, row: np.ndarray, height: int) -> list[int]:
        """Merge a single piece, such as a very long one, with the same steps in plain Python."""
        size = 2**height
        symbols = row.tolist()
        tree = self._trees(row[None], height)[0].tolist()
        next_pos = [*range(1, size + 1), size]
        prev_pos = [0, *range(size)]
        while tree[1] >> 32 != _NO_RANK:
            rank = tree[1] >> 32
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right] = int(self.results[rank]), _REMOVED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (right, left, prev_pos[left]):
                pair = symbols[pos] << 32 | symbols[next_pos[pos]]
                node = size + pos
                min_value = self._rank_of.get(pair, _NO_RANK) << 32 | pos
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    min_value = min(min_value, tree[node ^ 1])
                    node >>= 1
        return symbols

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist(), strict=True))
