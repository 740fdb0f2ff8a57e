"""A hierarchical index of 64-bit fingerprints in Gray code order (Tang et al., 2015).

Neighbours in Gray code order share many bits. Each node stores the bits common to all fingerprints
in its subtree, so the Hamming distance between two nodes is a lower bound for all descendant pairs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from editwake.llm.tasks import run_starts, spread

# Expand node pairs in batches of this size to bound memory use during a search.
_PAIRS_PER_BATCH = 1 << 15


class _Level(NamedTuple):
    """One tree level: each node's common `bits`, their `mask`, and its range of children."""

    mask: np.ndarray
    bits: np.ndarray
    first_child: np.ndarray
    children: np.ndarray


def gray_ranks(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned integer in the reflected binary Gray code."""
    ranks = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """A tree over the distinct `fingerprints` in Gray code order, grouped by rank prefix."""

    def __init__(self, fingerprints: np.ndarray):
        ranks = np.unique(gray_ranks(fingerprints))
        self.fingerprints = ranks ^ (ranks >> np.uint64(1))
        self.levels: list[_Level] = []
        set_in_all = set_in_any = self.fingerprints
        while len(ranks) > 1:
            ranks = ranks >> np.uint64(1)
            starts = np.flatnonzero(run_starts(ranks))
            # Skip levels that merge few nodes: traversing them costs more than the pruning saves.
            if (
                5 * len(starts) <= 4 * len(ranks)
                or np.diff(starts, append=len(ranks)).max() >= 4
            ):
                set_in_all = np.bitwise_and.reduceat(set_in_all, starts)
                set_in_any = np.bitwise_or.reduceat(set_in_any, starts)
                child_counts = np.diff(starts, append=len(ranks))
                self.levels.insert(
                    0,
                    _Level(set_in_all | ~set_in_any, set_in_all, starts, child_counts),
                )
                ranks = ranks[starts]

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for fingerprints within Hamming distance `max_distance`."""
        root = np.zeros(min(1, len(self.fingerprints)), np.int64)
        stack = [(0, root, root)]
        while stack:
            depth, left, right = stack.pop()
            if depth == len(self.levels):
                distances = np.bitwise_count(
                    self.fingerprints[left] ^ self.fingerprints[right]
                )
                is_match = (distances <= max_distance) & (left != right)
                yield left[is_match], right[is_match]
                continue
            left, right = _expand_node_pairs(
                self.levels[depth], left, right, max_distance
            )
            for start in range(0, len(left), _PAIRS_PER_BATCH):
                batch = slice(start, start + _PAIRS_PER_BATCH)
                stack.append((depth + 1, left[batch], right[batch]))


def _expand_node_pairs(
    level: _Level, left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prune node pairs that already exceed `max_distance` and expand the rest into child pairs."""
    differing_bits = (
        (level.bits[left] ^ level.bits[right]) & level.mask[left] & level.mask[right]
    )
    is_candidate = np.bitwise_count(differing_bits) <= max_distance
    left = left[is_candidate]
    right = right[is_candidate]
    left, pair_indices = spread(level.first_child[left], level.children[left])
    right = right[pair_indices]
    right, pair_indices = spread(level.first_child[right], level.children[right])
    left = left[pair_indices]
    is_ordered = left <= right
    return left[is_ordered], right[is_ordered]
