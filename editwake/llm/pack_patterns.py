"""Shortest-pack-first histogram packing (Krell et al., 2021).

The algorithm operates on counts only. Sequences containing the same piece lengths form one pattern
with consecutive ids, so the cost depends on the capacity rather than the number of pieces.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass, field
from math import ceil
from typing import NamedTuple


class Slot(NamedTuple):
    """An assignment of a range of pieces to a position in a packing pattern.

    Covers `count` pieces of `piece_length` tokens, starting at rank `first_rank`. From each piece,
    the `length` tokens starting at `skip` are placed at `offset` in one sequence. Sequence ids are
    consecutive, starting at `first_sequence`.
    """

    piece_length: int
    first_rank: int
    count: int
    skip: int
    length: int
    first_sequence: int = -1
    offset: int = -1

    def after(self, count: int) -> "Slot":
        return self._replace(
            first_rank=self.first_rank + count, count=self.count - count
        )


class _PackingPattern(NamedTuple):
    used: int
    first_sequence: int
    count: int


def plan_slots(
    histogram: Mapping[int, int], capacity: int, most_padding: float
) -> list[Slot]:
    """Assign pieces to the shortest sequences, in descending order of piece length.

    New sequences are opened as long as the padding fraction stays within `most_padding`. After
    that, pieces that do not fit are split: the head fills the shortest sequence and the tail is
    requeued. With `most_padding=1`, no piece is split.
    """
    total_tokens = sum(length * count for length, count in histogram.items())
    max_sequences = max(
        ceil(total_tokens / capacity),
        int(total_tokens / max(1.0, capacity * (1 - most_padding))),
    )
    packer = _Packer(capacity, max_sequences)
    for length, count in histogram.items():
        packer.wait(Slot(length, 0, count, 0, length))
    while packer.waiting:
        packer.place(heapq.heappop(packer.waiting)[1])
    return packer.slots


@dataclass
class _Packer:
    capacity: int
    most_sequences: int
    sequences: int = 0
    waiting: list[tuple[int, Slot]] = field(default_factory=list)
    patterns: list[_PackingPattern] = field(default_factory=list)
    slots: list[Slot] = field(default_factory=list)

    def wait(self, pieces: Slot) -> None:
        if pieces.count and pieces.length:
            heapq.heappush(self.waiting, (-pieces.length, pieces))

    def keep_open(self, pattern: _PackingPattern) -> None:
        if pattern.count and pattern.used < self.capacity:
            heapq.heappush(self.patterns, pattern)

    def place(self, pieces: Slot) -> None:
        """Assign up to one piece to each sequence of the shortest pattern and requeue the rest."""
        if not self.patterns or self.patterns[0].used + pieces.length > self.capacity:
            num_needed = ceil(pieces.count / (self.capacity // pieces.length))
            num_opened = min(num_needed, self.most_sequences - self.sequences)
            self.keep_open(_PackingPattern(0, self.sequences, num_opened))
            self.sequences += num_opened
        used, first_sequence, num_available = heapq.heappop(self.patterns)
        count = min(pieces.count, num_available)
        length = min(pieces.length, self.capacity - used)
        placed = pieces._replace(count=count)
        self.slots.append(
            placed._replace(length=length, first_sequence=first_sequence, offset=used)
        )
        self.keep_open(_PackingPattern(used + length, first_sequence, count))
        self.keep_open(
            _PackingPattern(used, first_sequence + count, num_available - count)
        )
        self.wait(pieces.after(count))
        self.wait(
            placed._replace(skip=pieces.skip + length, length=pieces.length - length)
        )
