"""Select anchor hashes shared by identical byte windows via winnowing (Schleimer et al., 2003)."""

import numpy as np

from editwake.llm.tasks import run_starts

_HASH_BASE = 0x9E3779B97F4A7C15

# Hash long texts in batches of this many windows to bound memory usage.
_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class AnchorHasher:
    """Assigns each window of `window` bytes the minimum hash of its `length`-byte substrings."""

    def __init__(self, window: int, length: int):
        self.window, self.length = window, length
        size = _WINDOWS_PER_BATCH + window
        self.powers = np.full(size, _HASH_BASE, np.uint64).cumprod()
        self.inverses = np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64).cumprod()
        self.inverses *= np.uint64(_HASH_BASE)
        self.positions = np.arange(size, dtype=np.uint64)

    def stretches(self, text: bytes) -> np.ndarray:
        """Return one row for each run of consecutive windows that share an anchor.

        Each row is (start window, exclusive end window, anchor, number of anchor positions).
        The text must be at least one window long. Identical windows within a run have different
        anchor positions, so a run with a single position contains no duplicate windows.
        """
        data = np.frombuffer(text, np.uint8)
        num_windows = len(text) - self.window + 1
        batches = [
            self._choose(data, start)
            for start in range(0, num_windows, _WINDOWS_PER_BATCH)
        ]
        starts, anchors = map(np.concatenate, zip(*batches))
        run_offsets = np.flatnonzero(np.append(run_starts(anchors), True))
        bounds = np.append(starts, num_windows)[run_offsets]
        return np.array(
            [
                bounds[:-1],
                bounds[1:],
                anchors[run_offsets[:-1]],
                run_offsets[1:] - run_offsets[:-1],
            ]
        ).T

    def _choose(self, data: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets in one batch where a new anchor is selected, and its hashes."""
        data = data[start : start + _WINDOWS_PER_BATCH + self.window - 1]
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self.length :] - prefix_sums[: -self.length]
        hashes *= self.inverses[: len(hashes)]
        min_hashes = hashes & ~_POSITION_MASK | self.positions[: len(hashes)]
        span = 1
        target_span = self.window - self.length + 1
        while span < target_span:
            step = min(span, target_span - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        change_indices = np.flatnonzero(run_starts(min_hashes))
        return change_indices + start, hashes[
            min_hashes[change_indices] & _POSITION_MASK
        ].view(np.int64)
