"""Bin packing over a length histogram using linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan describes runs of identically filled sequences rather than individual pieces, so its size and
the planning time depend on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Column generation converges slowly near the optimum. Stop within this relative gap of the lower bound, or
# at the pricing step limit; the solution is a feasible packing at every step.
_OPTIMALITY_GAP = 3e-4
_MAX_PRICING_STEPS = 40
_TOLERANCE = 1e-9


class SequencePlacement(NamedTuple):
    """Placement of ``per_sequence`` equal-length pieces, contiguous from ``offset``, in each sequence of a run."""

    length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int, small_piece_ratio: float
) -> list[SequencePlacement]:
    """Assign ``histogram[length]`` pieces of each length to sequences numbered from 0.

    Pieces longer than ``small_piece_ratio * capacity`` are divided into ``groups`` groups of equal
    cardinality and rounded up to their group's maximum length. The configuration LP is solved for these
    few sizes and its slots are filled with the actual pieces. Remaining pieces are placed by best fit.

    Actual pieces are slightly shorter than their slots, which would waste space in every sequence. The
    pieces for each configuration's last slot are therefore also placed by best fit, once the actual free
    space is known. Each still has a slot it fits in, and the slack is consolidated into gaps for small pieces.
    """
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_piece_ratio * capacity < length < capacity
    }
    queues_by_size = _build_linear_groups(large_counts, groups)
    sizes = np.array(list(queues_by_size), np.int64)
    demand = np.array(
        [sum(count for _, count in queue) for queue in queues_by_size.values()],
        np.int64,
    )

    layout = _PackingLayout(capacity)
    for configuration, num_sequences in solve_configuration_lp(sizes, demand, capacity):
        slot_queues = [
            queues_by_size[size] for size in np.repeat(sizes, configuration).tolist()
        ]
        layout.substitute(num_sequences, slot_queues[:-1] or slot_queues)

    remaining_counts = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_counts
        }
    )
    for queue in queues_by_size.values():
        for length, count in queue:
            remaining_counts[length] += count
    for length in sorted(remaining_counts, reverse=True):
        layout.best_fit(length, remaining_counts[length])
    return layout.placements


def _build_linear_groups(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to a queue of the actual (length, count) pairs it covers, longest first."""
    cardinality = -(-sum(histogram.values()) // groups)
    queues_by_size = defaultdict(deque)
    size = open_slots = 0
    for length in sorted(histogram, reverse=True):
        num_remaining = histogram[length]
        while num_remaining:
            if not open_slots:
                size, open_slots = length, cardinality
            num_assigned = min(num_remaining, open_slots)
            queues_by_size[size].append((length, num_assigned))
            num_remaining = num_remaining - num_assigned
            open_slots = open_slots - num_assigned
    return queues_by_size


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the configuration LP by column generation (Gilmore and Gomory, 1961) and round the solution down.

    ``sizes`` must be in descending order. Returns (piece counts per size, sequence count) for each configuration.
    """
    if not len(sizes):
        return []
    basis, inverse, solution = _build_greedy_basis(sizes, demand, capacity)
    lower_bound = float(sizes @ demand) / capacity
    for _ in range(_MAX_PRICING_STEPS):
        dual_prices = inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(
            lower_bound, solution.sum() / (candidates @ dual_prices).max()
        )
        if solution.sum() - lower_bound <= max(0.5, _OPTIMALITY_GAP * lower_bound):
            break
        for candidate in candidates[
            np.argsort(-(candidates @ dual_prices), kind="stable")
        ]:
            used = np.flatnonzero(candidate)
            direction = inverse[:, used] @ candidate[used]
            if direction.sum() > 1 + _TOLERANCE:
                basis[_pivot(inverse, solution, direction)] = candidate

    selected, remaining_demand = [], demand.copy()
    for configuration, rounded_count in zip(
        basis, np.floor(solution + 1e-6).astype(np.int64), strict=True
    ):
        used = configuration > 0
        if (
            count := int(
                min(
                    rounded_count, (remaining_demand[used] // configuration[used]).min()
                )
            )
        ) > 0:
            selected.append((configuration, count))
            remaining_demand -= count * configuration
    return selected


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an initial basis, its inverse and the basic solution.

    Each configuration is filled longest first and repeated until one of its sizes is exhausted.
    The inverse is built by pivoting, because multithreaded LAPACK can deadlock after a fork.
    """
    basis = np.zeros((len(sizes), len(sizes)), np.int64)
    inverse = np.eye(len(sizes))
    solution = demand.astype(float)
    has_demand = np.ones(len(sizes), bool)
    while has_demand.any():
        configuration = np.zeros(len(sizes), np.int64)
        free_space = capacity
        while len(eligible_idx := np.flatnonzero(has_demand & (sizes <= free_space))):
            configuration[eligible_idx[0]], free_space = divmod(
                free_space, sizes[eligible_idx[0]]
            )
        exhausted_idx = _pivot(inverse, solution, configuration)
        basis[exhausted_idx], has_demand[exhausted_idx] = configuration, False
    return basis, inverse, solution


def _pivot(inverse: np.ndarray, solution: np.ndarray, direction: np.ndarray) -> int:
    """Perform one simplex pivot in place and return the row whose configuration leaves the basis."""
    positive_idx = np.flatnonzero(direction > 1e-7)
    leaving_idx = positive_idx[
        np.argmin((solution[positive_idx] + _TOLERANCE) / direction[positive_idx])
    ]
    step = solution[leaving_idx] / direction[leaving_idx]
    pivot_row = inverse[leaving_idx] / direction[leaving_idx]
    nonzero_idx = np.flatnonzero(np.abs(direction) > 1e-12)
    solution[nonzero_idx] = np.maximum(
        solution[nonzero_idx] - step * direction[nonzero_idx], 0
    )
    inverse[nonzero_idx] -= direction[nonzero_idx, None] * pivot_row
    solution[leaving_idx], inverse[leaving_idx] = step, pivot_row
    return leaving_idx


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the highest-value configuration containing it."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    min_size = int(sizes.min())
    for block_start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(block_start, min(block_start + min_size, capacity + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(
            residuals >= 0, best_value[residuals] + dual_prices, 0
        )
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes), dtype=np.int64)
    free_space = capacity - sizes
    while len(active_idx := np.flatnonzero(best_item[free_space] >= 0)):
        item_idx = best_item[free_space[active_idx]]
        configurations[active_idx, item_idx] += 1
        free_space[active_idx] -= sizes[item_idx]
    return configurations


class _PackingLayout:
    """Tracks placements and keeps sequence runs sorted by ascending remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self.placements: list[SequencePlacement] = []
        self._capacity = capacity
        self._opened = 0
        self._runs: list[_SequenceRun] = []

    def substitute(
        self, num_sequences: int, slot_queues: list[deque[tuple[int, int]]]
    ) -> None:
        """Open sequences for one configuration and fill each slot with actual pieces from its group."""
        runs = [self._open(num_sequences)]
        for queue in slot_queues:
            pending_runs, runs = runs, []
            for run in pending_runs:
                while run.count:
                    length, available = queue.popleft()
                    if available > run.count:
                        queue.appendleft((length, available - run.count))
                    filled_run, run = self._place(
                        run, length, min(available, run.count), 1
                    )
                    runs.append(filled_run)
        for run in runs:
            insort(self._runs, run)

    def best_fit(self, length: int, count: int) -> None:
        """Place each of ``count`` equal-length pieces where it leaves the least free space."""
        while count:
            best_fit_idx = bisect_left(self._runs, (length,))
            if best_fit_idx < len(self._runs):
                run = self._runs.pop(best_fit_idx)
            else:
                run = self._open(-(-count // (self._capacity // length)))
            per_sequence = min(run.room // length, count)
            num_sequences = min(run.count, count // per_sequence)
            count -= num_sequences * per_sequence
            for sub_run in self._place(run, length, num_sequences, per_sequence):
                if sub_run.count:
                    insort(self._runs, sub_run)

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._opened += num_sequences
        return _SequenceRun(self._capacity, self._opened - num_sequences, num_sequences)

    def _place(
        self, run: _SequenceRun, length: int, num_sequences: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add pieces to the first ``num_sequences`` sequences of a run. Return the updated and unchanged sub-runs."""
        self.placements.append(
            SequencePlacement(
                length,
                run.first,
                num_sequences,
                per_sequence,
                self._capacity - run.room,
            )
        )
        filled_run = _SequenceRun(
            run.room - per_sequence * length, run.first, num_sequences
        )
        return filled_run, _SequenceRun(
            run.room, run.first + num_sequences, run.count - num_sequences
        )
