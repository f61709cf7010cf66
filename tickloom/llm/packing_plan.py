"""Compute a sequence packing plan from a histogram of chunk lengths.

This follows the non-negative least squares packing of Krell et al. (2021). Its cost depends only on
the sequence length, not on the number of chunks.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Slots(NamedTuple):
    """Slot assignments for the chunks of one length with ranks in ``[first_rank, end_rank)``.

    ``position`` is the first chunk's token offset in the concatenation of all sequences. Chunks are
    placed in contiguous runs of ``in_a_row``, at the same offset in each successive sequence.
    """

    length: int
    first_rank: int
    end_rank: int
    position: int
    in_a_row: int


def plan_packing(histogram: np.ndarray, max_padding: int) -> list[Slots]:
    """Assign a slot to each of the ``histogram[n]`` chunks of length ``n``.

    The last histogram index is the sequence length. Chunks that cannot be packed with at most
    ``max_padding`` padding tokens are concatenated at the end, crossing sequence boundaries.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    slots: list[Slots] = []
    position = 0

    def allocate_slots(length: int, count: int, start: int, run_length: int) -> None:
        rank = int(histogram[length] - remaining[length])
        slots.append(Slots(length, rank, rank + count, start, run_length))
        remaining[length] -= count

    for pattern, max_repeats in _iter_packing_patterns(remaining, max_padding):
        repeats = int(
            min(
                max_repeats,
                *(remaining[length] // copies for length, copies in pattern.items()),
            )
        )
        start = position
        for length, copies in pattern.items() if repeats else ():
            allocate_slots(length, repeats * copies, start, copies)
            start += length * copies
        position += repeats * capacity

    for length in np.flatnonzero(remaining)[::-1].tolist():
        count = int(remaining[length])
        allocate_slots(length, count, position, count)
        position += length * count
    return slots


def _iter_packing_patterns(
    remaining: np.ndarray, max_padding: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns and their target repeat counts. The caller updates ``remaining``."""
    capacity = len(remaining) - 1
    strategies = enumerate_packing_strategies(remaining > 0)
    repeats = np.rint(solve_nnls(strategies, remaining)).astype(np.int64)
    for index in sorted(np.flatnonzero(repeats), key=lambda index: -repeats[index]):
        yield Counter(filter(None, strategies[index].tolist())), repeats[index]

    for max_length in range(capacity, 0, -1):
        while remaining[max_length]:
            pattern, padding = _greedy_fill(remaining, max_length)
            if padding > max_padding:
                break
            yield pattern, remaining[max_length]


def _greedy_fill(remaining: np.ndarray, max_length: int) -> tuple[Counter, int]:
    """Fill one sequence longest chunk first, and return the pattern and the unused capacity."""
    pattern = Counter()
    free_space = len(remaining) - 1
    while len(
        candidates := np.flatnonzero(remaining[: min(max_length, free_space) + 1])
    ):
        length = int(candidates[-1])
        pattern[length] = int(min(remaining[length], free_space // length))
        free_space = free_space - length * pattern[length]
        max_length = length - 1
    return pattern, free_space


def enumerate_packing_strategies(present: np.ndarray) -> np.ndarray:
    """Return all exact packings of up to three present lengths, longest first and zero-padded."""
    capacity = len(present) - 1
    usable = np.append(True, present[1:])
    middle, shortest = np.tril_indices(capacity // 2 + 1, m=capacity // 3 + 1)
    triples = np.column_stack([capacity - middle - shortest, middle, shortest])
    return triples[(triples[:, 0] >= middle) & usable[triples].all(axis=1)]


def solve_nnls(
    strategies: np.ndarray, histogram: np.ndarray, tolerance: float = 0.5
) -> np.ndarray:
    """Solve for the non-negative strategy repeat counts that best approximate the histogram.

    Uses the Lawson-Hanson active-set method. It selects no more strategies than there are lengths,
    so the rounding error is small. The inverse of the active Gram matrix is updated in place.
    Stops once no strategy's residual, summed over its lengths, exceeds ``tolerance`` chunks.
    """
    size = len(histogram)
    columns = np.ascontiguousarray(strategies.T)
    active = np.empty(0, np.int64)
    values = np.empty(0)
    inverse = np.zeros((size, size))

    def compute_histogram(indices: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        counts = np.bincount(strategies[indices].ravel(), np.repeat(repeats, 3), size)
        return np.append(0.0, counts[1:])

    for _ in range(10 * size if len(strategies) else 0):
        residual = histogram - compute_histogram(active, values)
        gradient = sum(residual.take(column) for column in columns)
        entering = int(gradient.argmax())
        n_active = len(active)
        entering_column = compute_histogram(np.array([entering]), np.ones(1))
        overlap = entering_column[strategies[active]].sum(axis=1)
        projection = overlap[overlap > 0] @ inverse[:n_active, :n_active][overlap > 0]
        schur_complement = entering_column @ entering_column - overlap @ projection
        if gradient[entering] <= tolerance or schur_complement < 1e-8:
            break
        border = np.append(projection, -1.0)
        inverse[n_active, :] = inverse[:, n_active] = 0
        inverse[: n_active + 1, : n_active + 1] += np.outer(
            border, border / schur_complement
        )
        active = np.append(active, entering)
        values = np.append(values, 0.0)
        target = values + inverse[: n_active + 1, : n_active + 1] @ gradient[active]

        # Step towards the unconstrained optimum, each time dropping the first strategy to hit zero.
        while len(negative := np.flatnonzero(target < 0)):
            step_sizes = values[negative] / (values[negative] - target[negative])
            leaving = negative[step_sizes.argmin()]
            last = len(active) - 1
            values = np.maximum(values + step_sizes.min() * (target - values), 0)
            row = inverse[leaving, : last + 1].copy()
            target -= row * (target[leaving] / row[leaving])
            inverse[: last + 1, : last + 1] -= np.outer(row, row / row[leaving])
            for vector in (inverse, inverse.T, active, values, target):
                vector[leaving] = vector[last]
            active = active[:last]
            values = values[:last]
            target = target[:last]
        values = target

    repeats = np.zeros(len(strategies))
    repeats[active] = values
    return repeats
