"""Build a packing plan from the length histogram alone, independent of corpus size.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021): enumerate
patterns of a few lengths that fill a sequence, fit their repeat counts by non-negative least
squares, round down, and pack the remaining pieces. A single fit over all lengths would have
hundreds of millions of patterns, and binning the lengths would pad every piece. Instead, lengths
are grouped by remainder into families of complementary lengths, and each is fitted independently.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from revtide.llm import ragged

# A family has two remainders, with at most this many lengths each.
LENGTHS_PER_REMAINDER = 64
_TOLERANCE = 1e-9

Pattern = tuple[int, ...]


@dataclass(frozen=True)
class Families:
    """Groups of lengths whose remainders modulo ``modulus`` are equal or sum to ``modulus``."""

    modulus: int
    filled: int

    @classmethod
    def for_capacity(cls, capacity: int) -> "Families":
        min_modulus = -(-capacity // LENGTHS_PER_REMAINDER)
        modulus = min(
            range(min_modulus, 2 * min_modulus),
            key=lambda candidate: capacity % candidate,
        )
        return cls(modulus, capacity - capacity % modulus)


def fit_patterns(
    lengths: np.ndarray, counts: np.ndarray, target_length: int
) -> dict[Pattern, float]:
    """Fit pattern repeat counts to approximate ``counts``. ``lengths`` must be sorted ascending."""
    sizes = np.concatenate([[0], lengths])
    patterns = _enumerate_patterns(sizes, target_length)
    packing_matrix = np.zeros((len(patterns), len(sizes)))
    np.add.at(packing_matrix, (np.arange(len(patterns))[:, None], patterns), 1)
    repeats = non_negative_least_squares(packing_matrix[:, 1:].T, counts.astype(float))
    return {
        tuple(int(size) for size in sizes[patterns[i]] if size): float(repeats[i])
        for i in np.flatnonzero(repeats)
    }


def _enumerate_patterns(sizes: np.ndarray, target_length: int) -> np.ndarray:
    """Return all sorted index 4-tuples whose sizes sum to ``target_length``.

    A size of 0 represents an empty slot.
    """
    first, second = np.triu_indices(len(sizes))
    pair_sums = sizes[first] + sizes[second]
    order = np.argsort(pair_sums, kind="stable")
    starts, stops = (
        np.searchsorted(pair_sums[order], target_length - pair_sums, side)
        for side in ("left", "right")
    )
    left_pairs = np.repeat(np.arange(len(pair_sums)), stops - starts)
    right_pairs = order[ragged.concat_ranges(starts, stops - starts)]
    candidates = np.stack(
        [
            first[left_pairs],
            second[left_pairs],
            first[right_pairs],
            second[right_pairs],
        ],
        axis=1,
    )
    return candidates[candidates[:, 1] <= candidates[:, 2]]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve NNLS with the Lawson-Hanson active-set method.

    The solution has no more nonzero entries than ``matrix`` has rows.
    """
    scale = max(1.0, np.abs(target).max(initial=0))
    target = target / scale
    solution = np.zeros(matrix.shape[1])
    active, coeffs = np.empty(0, int), np.empty(0)
    for _ in range(3 * matrix.shape[1]):
        neg_gradient = (target - matrix[:, active] @ coeffs) @ matrix
        neg_gradient[active] = 0
        if neg_gradient.max() <= _TOLERANCE:
            break
        active, coeffs = np.append(active, neg_gradient.argmax()), np.append(
            coeffs, 0.0
        )
        while (
            unconstrained := _solve_least_squares(matrix[:, active], target)
        ).min() < 0:
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = coeffs[infeasible] / (
                coeffs[infeasible] - unconstrained[infeasible]
            )
            coeffs = coeffs + step_sizes.min() * (unconstrained - coeffs)
            active, coeffs = (
                np.delete(array, infeasible[step_sizes.argmin()])
                for array in (active, coeffs)
            )
        coeffs = unconstrained
    solution[active] = coeffs * scale
    return solution


def _solve_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    gram = matrix.T @ matrix + 1e-12 * np.eye(matrix.shape[1])
    return np.linalg.solve(gram, target @ matrix)


def complete_plan(
    histogram: np.ndarray, fitted_patterns: Iterable[tuple[Pattern, float]]
) -> list[tuple[Pattern, int]]:
    """Return patterns and integer repeats using exactly ``histogram[n]`` pieces of length ``n``."""
    remaining_counts, plan = histogram.copy(), []

    def add_pattern(pattern: Pattern, max_repeats: float) -> None:
        length_counts = Counter(pattern)
        repeats = int(
            min(
                max_repeats,
                *(
                    remaining_counts[length] // count
                    for length, count in length_counts.items()
                ),
            )
        )
        if repeats:
            remaining_counts[list(length_counts)] -= repeats * np.array(
                list(length_counts.values())
            )
            plan.append((pattern, repeats))

    for pattern, repeats in fitted_patterns:
        add_pattern(pattern, repeats + 1e-6)
    while remaining_counts.any():
        add_pattern(tuple(_pack_best_fit(remaining_counts.copy())), np.inf)
    return plan


def _pack_best_fit(remaining_counts: np.ndarray) -> Iterator[int]:
    """Pack one sequence with the longest pieces that fit, preferring two that fill it exactly."""
    free_space = capacity = len(remaining_counts) - 1
    while len(candidates := np.flatnonzero(remaining_counts[: free_space + 1])):
        exact_fits = candidates[
            (candidates == free_space)
            | (
                remaining_counts[free_space - candidates]
                > (2 * candidates == free_space)
            )
        ]
        length = int(
            (exact_fits if len(exact_fits) and free_space < capacity else candidates)[
                -1
            ]
        )
        remaining_counts[length] -= 1
        free_space -= length
        yield length
