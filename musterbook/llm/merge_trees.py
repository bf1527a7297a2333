"""Byte-pair encoding (BPE) merges using a segment tree over the byte positions of a piece.

Each leaf stores the rank of the pair that starts at its position, with the position in the low bits. Each internal
node stores the minimum of its children, so the root is the leftmost pair of lowest rank. Live tokens form a doubly
linked list. A merge updates three leaves (the merged token, the removed token and the preceding token), and each
update propagates to the root. A piece of n bytes therefore takes O(n log n) time regardless of its content.

Short pieces are very common, so they are merged in vectorized batches with one tree each. Long ones use a scalar loop.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from musterbook.llm.arrays import sizes_to_offsets, slice_by_budget, concat_ranges
from musterbook.llm.hashtable import HashTable

LONG_PIECE_THRESHOLD = 256

# Sentinel id for a position where no token starts. It never forms a pair, and every piece is padded with at least one.
_TOMBSTONE = -1
_NO_RANK = (1 << 31) - 1
_NO_PAIR = _NO_RANK << 32
_POSITION_MASK = (1 << 32) - 1
_LEAVES_PER_BATCH = 1 << 17


class PairRanks:
    """Maps a pair of adjacent tokens to the rank of the merged token, covering every valid split of every token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.by_key = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._table = HashTable(np.array(list(self.by_key), np.int64), slots_per_key=8)
        self._ranks = np.array([*self.by_key.values(), _NO_RANK], np.int64)

    def leaves(
        self, left: np.ndarray, right: np.ndarray, position: np.ndarray
    ) -> np.ndarray:
        """Return each pair's leaf value, with the rank in the high 32 bits and the position in the low 32."""
        return self._ranks[self._table.find(left << 32 | right)] << 32 | position


def merge_pieces(
    ids: np.ndarray, sizes: np.ndarray, pairs: PairRanks
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to pieces of byte-level token ids until no ranked pair remains. Return the new ids and sizes."""
    ids = ids.astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    widths = np.where(sizes > 1, 1 << np.frexp(sizes)[1].astype(np.int64), 0)
    for width in np.unique(widths[widths > 0]).tolist():
        bucket = np.flatnonzero(widths == width)
        merge, budget = (
            (_merge_single_piece, 1)
            if width > LONG_PIECE_THRESHOLD
            else (_merge_vectorized, _LEAVES_PER_BATCH)
        )
        for batch_slice in slice_by_budget(widths[bucket], budget):
            batch = bucket[batch_slice]
            source_indices = concat_ranges(offsets[batch], sizes[batch])
            leaf_indices = concat_ranges(np.arange(len(batch)) * width, sizes[batch])
            padded = np.full(len(batch) * width, _TOMBSTONE, np.int64)
            padded[leaf_indices] = ids[source_indices]
            merge(padded, width, pairs)
            ids[source_indices] = padded[leaf_indices]
    return ids[ids != _TOMBSTONE], np.diff(sizes_to_offsets(ids != _TOMBSTONE)[offsets])


def _build_trees(
    ids: np.ndarray, width: int, pairs: PairRanks
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a segment tree (rooted at node 1) and a circular doubly linked list for every ``width`` ids."""
    positions = np.arange(len(ids)).reshape(-1, width)
    prev_pos = np.roll(positions, 1, axis=1).ravel()
    next_pos = np.roll(positions, -1, axis=1).ravel()
    trees = np.empty((len(positions), 2 * width), np.int64)
    trees[:, width:] = pairs.leaves(ids, ids[next_pos], positions.ravel()).reshape(
        -1, width
    )
    while width := width // 2:
        children = trees[:, 2 * width : 4 * width]
        trees[:, width : 2 * width] = np.minimum(children[:, ::2], children[:, 1::2])
    return trees.ravel(), prev_pos, next_pos


def _merge_vectorized(ids: np.ndarray, width: int, pairs: PairRanks) -> None:
    """Merge a batch of pieces in place. Each iteration applies one merge to every unfinished piece."""
    trees, prev_pos, next_pos = _build_trees(ids, width, pairs)
    tree_offsets = np.arange(0, len(trees), 2 * width)
    while len(tree_offsets := tree_offsets[trees[tree_offsets + 1] < _NO_PAIR]):
        token = trees[tree_offsets + 1] >> 32
        current = trees[tree_offsets + 1] & _POSITION_MASK
        left = prev_pos[current]
        removed = next_pos[current]
        right = next_pos[removed]
        ids[current], ids[removed], next_pos[current], prev_pos[right] = (
            token,
            _TOMBSTONE,
            right,
            current,
        )
        updates = (
            (removed, _NO_PAIR),
            (current, pairs.leaves(token, ids[right], current)),
            (left, pairs.leaves(ids[left], token, left)),
        )
        for position, value in updates:
            node = width + (position & width - 1)
            for _ in range(width.bit_length() - 1):
                trees[tree_offsets + node] = value
                value = np.minimum(value, trees[tree_offsets + (node ^ 1)])
                node = node >> 1
            trees[tree_offsets + 1] = value


def _merge_single_piece(padded: np.ndarray, width: int, pairs: PairRanks) -> None:
    ids, tree, prev_pos, next_pos = map(
        memoryview, (padded, *_build_trees(padded, width, pairs))
    )
    get_rank = pairs.by_key.get

    def update_leaf(position: int, value: int) -> None:
        node = width + position
        while node and tree[node] != value:
            tree[node] = value
            value = min(value, tree[node ^ 1])
            node = node >> 1

    while tree[1] < _NO_PAIR:
        token = tree[1] >> 32
        current = tree[1] & _POSITION_MASK
        left = prev_pos[current]
        removed = next_pos[current]
        right = next_pos[removed]
        ids[current], ids[removed], next_pos[current], prev_pos[right] = (
            token,
            _TOMBSTONE,
            right,
            current,
        )
        update_leaf(removed, _NO_PAIR)
        update_leaf(
            current, get_rank(token << 32 | ids[right], _NO_RANK) << 32 | current
        )
        update_leaf(left, get_rank(ids[left] << 32 | token, _NO_RANK) << 32 | left)
