"""Compute the longest common prefixes (LCP) of a shard's suffixes from its Burrows-Wheeler transform.

Uses the algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013), capped at a given length.
The text is treated as cyclic, so it needs no sentinel and may contain any byte.
"""

import numpy as np

from editwake.llm.tasks import run_starts, spread

# Two ranks and a position are packed into one 64-bit sort key.
_RANK_BITS = 21
MAX_TEXT_BYTES = 1 << _RANK_BITS


def compute_prefix_classes(text: np.ndarray, length: int) -> np.ndarray:
    """Assign each position a class ID, equal if and only if the next `length` bytes match."""
    suffix_array = sort_suffixes(text, length)
    bwt = text[suffix_array - 1]
    is_class_start = compute_lcp_array(bwt, length) < length
    class_ids = np.empty(len(text), np.int32)
    class_ids[suffix_array] = is_class_start.cumsum() - 1
    return class_ids


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffix positions by at least their first `depth` bytes, using prefix doubling."""
    if len(text) > MAX_TEXT_BYTES:
        raise ValueError(f"a shard may hold {MAX_TEXT_BYTES} bytes, not {len(text)}")
    positions = np.arange(len(text))
    keys = np.zeros_like(positions)
    ranks = np.empty_like(positions)
    prefix_len = 2 * _RANK_BITS // 8
    for offset in range(prefix_len):
        keys = keys << 8 | np.roll(text, -offset)
    while True:
        sorted_keys = np.sort(keys << _RANK_BITS | positions)
        suffix_array = sorted_keys & (MAX_TEXT_BYTES - 1)
        is_new_key = run_starts(sorted_keys >> _RANK_BITS)
        if prefix_len >= depth or is_new_key.all():
            return suffix_array
        ranks[suffix_array] = is_new_key.cumsum() - 1
        step = min(prefix_len, depth - prefix_len)
        keys = ranks << _RANK_BITS | np.roll(ranks, -step)
        prefix_len = prefix_len + step


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `max_lcp`.

    Each iteration uses backward search to extend the current row intervals by one byte. A
    boundary's LCP is set when an interval first ends there, and only those intervals are extended.
    """
    run_length_bwt = _RunLengthBWT(bwt)
    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[[0, -1]] = 0
    starts = np.array([0])
    ends = np.array([len(bwt) - 1])
    for length in range(max_lcp):
        starts, ends = run_length_bwt.extend(starts, ends)
        is_unvisited = lcp[ends + 1] == max_lcp
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        if not len(ends):
            break
        lcp[ends + 1] = length
    return lcp[:-1]


class _RunLengthBWT:
    """A run-length encoded BWT with its last-to-first (LF) mapping, `step_back`."""

    def __init__(self, bwt: np.ndarray):
        size = len(bwt)
        self.step_back = np.empty(size, np.int32)
        self.step_back[np.argsort(bwt, kind="stable")] = np.arange(size)
        is_run_start = run_starts(bwt)
        self.run_of = is_run_start.cumsum(dtype=np.int32) - 1
        self.run_bounds = np.append(np.flatnonzero(is_run_start), size)
        symbols = bwt[is_run_start]
        by_symbol = np.argsort(symbols, kind="stable")
        same_symbol = ~run_starts(symbols[by_symbol])[1:]
        prev_runs = by_symbol[:-1][same_symbol]
        next_runs = by_symbol[1:][same_symbol]
        self.previous_alike = np.full(len(symbols), -1, np.int32)
        self.next_alike = np.full(len(symbols), size, np.int32)
        self.previous_alike[next_runs], self.next_alike[prev_runs] = (
            prev_runs,
            next_runs,
        )

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend disjoint, inclusive row intervals backwards, once per distinct preceding byte."""
        first_run = self.run_of[starts]
        last_run = self.run_of[ends]
        runs, interval_ids = spread(first_run, last_run - first_run + 1)
        is_first = self.previous_alike[runs] < first_run[interval_ids]
        is_last = self.next_alike[runs] > last_run[interval_ids]
        first_rows = np.maximum(
            self.run_bounds[runs[is_first]], starts[interval_ids[is_first]]
        )
        last_rows = np.minimum(
            self.run_bounds[runs[is_last] + 1] - 1, ends[interval_ids[is_last]]
        )
        # The new intervals are also disjoint, so sorting aligns each start with its end.
        return np.sort(self.step_back[first_rows]), np.sort(self.step_back[last_rows])
