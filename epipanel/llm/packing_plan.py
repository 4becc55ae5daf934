"""Plan sequence packing for a whole corpus from its histogram of chunk lengths.

Implements the linear grouping scheme of Fernandez de la Vega and Lueker, "Bin Packing Can Be Solved
within 1 + epsilon in Linear Time" (1981):

1. Split large chunks into groups of equal cardinality and round lengths up to the group maximum.
2. Pack the few remaining distinct sizes using optimal configurations.
3. Substitute the actual chunks for the rounded ones.
4. Use best fit for small chunks and those left over after rounding down the configuration counts.

Chunks are identified by their position in descending length order. Equal-length chunks and equally
filled sequences are run-length encoded, so the plan's size and cost are bounded by the capacity,
regardless of corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from epipanel.llm.configurations import solve_configuration_lp


class Placement(NamedTuple):
    """Maps a run of equal-length chunks to consecutive sequences, ``per_sequence`` chunks each."""

    length: int
    first_position: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    room: int
    first: int
    count: int


@dataclass
class _ChunkRange:
    length: int
    first: int
    count: int


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_fraction: float
) -> list[Placement]:
    """Plan the placement of all chunks from a length histogram. See :func:`packing.pack_chunks`."""
    runs, position = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        runs.append(_ChunkRange(length, position, count))
        position += count
    # Chunks that fill an entire sequence do not benefit from grouping.
    large_runs = [
        run for run in runs if small_fraction * capacity < run.length < capacity
    ]
    groups = _build_linear_groups(large_runs, num_groups)
    plan = _PackingPlan(capacity)
    if groups:
        sizes = np.array(list(groups))
        queues = list(groups.values())
        demands = np.array([sum(run.count for run in queue) for queue in queues])
        for counts, bins in zip(
            *solve_configuration_lp(sizes, demands, capacity), strict=True
        ):
            if num_bins := int(bins + 1e-6):
                size_indices = np.repeat(range(len(sizes)), counts)
                plan.substitute([queues[i] for i in size_indices], num_bins)
    remaining_runs = [*runs, *(run for queue in groups.values() for run in queue)]
    for run in sorted(remaining_runs, key=lambda run: run.first):
        plan.best_fit(run)
    return plan.placements


def _build_linear_groups(
    large_runs: list[_ChunkRange], num_groups: int
) -> dict[int, deque[_ChunkRange]]:
    """Drain ``large_runs`` into groups of equal cardinality, keyed by maximum chunk length."""
    cardinality = -(-sum(run.count for run in large_runs) // num_groups)
    groups = defaultdict(deque)
    max_length = 0
    free_slots = 0
    for run in large_runs:
        while run.count:
            if not free_slots:
                max_length, free_slots = run.length, cardinality
            count = min(run.count, free_slots)
            groups[max_length].append(_ChunkRange(run.length, run.first, count))
            run.first, run.count, free_slots = (
                run.first + count,
                run.count - count,
                free_slots - count,
            )
    return groups


class _PackingPlan:
    """Tracks placements and keeps open sequences sorted by remaining capacity."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._sequences: list[_SequenceRange] = []
        self._opened = 0

    def substitute(self, queues: list[deque[_ChunkRange]], num_bins: int) -> None:
        """Open ``num_bins`` sequences and assign each one an actual chunk from every queue."""
        unfilled = [self._open(num_bins)]
        for queue in queues:
            filled = []
            while unfilled and queue:
                used, unused = self._place(queue[0], unfilled.pop(), per_sequence=1)
                filled.append(used)
                unfilled += unused
                if not queue[0].count:
                    queue.popleft()
            # Pack the longest chunks together so the slack left by the shortest accumulates.
            unfilled += reversed(filled)
        for sequences in unfilled:
            insort(self._sequences, sequences)

    def best_fit(self, chunks: _ChunkRange) -> None:
        """Place each chunk in the fullest sequence it fits in, opening a new one if needed."""
        while chunks.count:
            best_index = bisect_left(self._sequences, (chunks.length,))
            if best_index < len(self._sequences):
                sequences = self._sequences.pop(best_index)
            else:
                sequences = self._open(
                    -(-chunks.count // (self._capacity // chunks.length))
                )
            per_sequence = min(sequences.room // chunks.length, chunks.count)
            used, unused = self._place(chunks, sequences, per_sequence)
            for sequence_range in (used, *unused):
                insort(self._sequences, sequence_range)

    def _open(self, count: int) -> _SequenceRange:
        self._opened += count
        return _SequenceRange(self._capacity, self._opened - count, count)

    def _place(
        self, chunks: _ChunkRange, sequences: _SequenceRange, per_sequence: int
    ) -> tuple[_SequenceRange, list[_SequenceRange]]:
        """Move chunks into as many sequences as possible; return the used and any unused ranges."""
        free_space, first, count = sequences
        num_used = min(count, chunks.count // per_sequence)
        num_placed = num_used * per_sequence
        offset = self._capacity - free_space
        self.placements.append(
            Placement(
                chunks.length, chunks.first, num_placed, first, per_sequence, offset
            )
        )
        chunks.first, chunks.count = (
            chunks.first + num_placed,
            chunks.count - num_placed,
        )
        unused = (
            [_SequenceRange(free_space, first + num_used, count - num_used)]
            if num_used < count
            else []
        )
        return (
            _SequenceRange(free_space - per_sequence * chunks.length, first, num_used),
            unused,
        )
