"""Partition a sequence of indivisible groups to minimize the size of the largest partition.

The sequence may contain billions of groups, so only those near candidate cuts are fetched. The
search assumes that any unexplored offset is a valid cut, which can only underestimate the capacity.
It then fetches the groups at the chosen cuts and repeats. Once every cut is on a known group
boundary, the capacity is both a lower bound and feasible, and therefore optimal.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

Extent = tuple[int, int]


class PartitionPlan(NamedTuple):
    """The maximum partition size and the start offset of each partition after the first."""

    capacity: int
    places: list[int]


def find_minimax_cuts(
    total_size: int,
    num_partitions: int,
    fetch_extents: Callable[[Sequence[int]], Iterable[Extent]],
) -> PartitionPlan:
    """Split ``[0, total_size)`` into contiguous partitions with the minimum feasible capacity.

    Args:
        fetch_extents: Returns ``(start, end)`` for the groups covering the given offsets. It may
            also return other groups.
    """
    extents = _KnownExtents(total_size)
    capacity = -(-total_size // num_partitions)
    while True:
        capacity = _find_min_capacity(extents, num_partitions, at_least=capacity)
        latest_ends = _greedy_ends(extents, num_partitions, capacity)
        earliest_cuts = _greedy_starts(extents, num_partitions, capacity)
        cuts = _balance_cuts(extents, capacity, earliest_cuts)
        unverified = {
            offset
            for offset in (*latest_ends, *earliest_cuts, *cuts)
            if not extents.has_seen(offset)
        }
        if not unverified:
            return PartitionPlan(capacity, cuts)
        extents.learn(fetch_extents(sorted(unverified)))


class _KnownExtents:
    """The group extents fetched so far. Any offset outside them is assumed to be a boundary."""

    def __init__(self, total_size: int) -> None:
        self.total = total_size
        self._ends: dict[int, int] = {}
        self._starts: list[int] = []

    def learn(self, extents: Iterable[Extent]) -> None:
        self._ends.update(extents)
        self._starts = sorted(self._ends)

    def has_seen(self, boundary: int) -> bool:
        return boundary == self.total or boundary in self._ends

    def boundaries_around(self, offset: int) -> Extent:
        """Return the nearest boundaries at or before and at or after ``offset``."""
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self._starts, offset - 1)
        if index and offset < self._ends[start := self._starts[index - 1]]:
            return start, self._ends[start]
        return offset, offset


def _find_min_capacity(
    extents: _KnownExtents, num_partitions: int, at_least: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        return _greedy_ends(extents, num_partitions, capacity)[-1] == extents.total

    return bisect_left(range(extents.total + 1), True, lo=at_least, key=is_feasible)


def _greedy_ends(
    extents: _KnownExtents, num_partitions: int, capacity: int
) -> list[int]:
    """Return the end offsets when partitions are filled greedily from left to right."""
    ends = [0]
    for _ in range(num_partitions):
        ends.append(extents.boundaries_around(ends[-1] + capacity)[0])
    return ends[1:]


def _greedy_starts(
    extents: _KnownExtents, num_partitions: int, capacity: int
) -> list[int]:
    """Return the earliest offset for each cut such that the remainder fits in later partitions."""
    starts = [extents.total]
    for _ in range(num_partitions - 1):
        starts.append(extents.boundaries_around(starts[-1] - capacity)[1])
    return starts[:0:-1]


def _balance_cuts(
    extents: _KnownExtents, capacity: int, earliest_cuts: list[int]
) -> list[int]:
    """Choose the cuts closest to an even split of the remainder without exceeding the capacity.

    If one huge group determines the capacity, greedy filling would leave most partitions empty.
    """
    cuts = [0]
    for partitions_left, min_cut in zip(
        range(len(earliest_cuts) + 1, 1, -1), earliest_cuts
    ):
        start = cuts[-1]
        target = start - (start - extents.total) // partitions_left
        before, after = extents.boundaries_around(target)
        nearest = (
            before if start < before and target - before <= after - target else after
        )
        cuts.append(
            min(max(nearest, min_cut), extents.boundaries_around(start + capacity)[0])
        )
    return cuts[1:]
