"""Helpers for ragged arrays: variable-length lists stored as flat values plus offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of equal values."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(
        np.concatenate([[True], sorted_values[1:] != sorted_values[:-1], [True]])
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes, sorting is much faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of numeric lists into (values, offsets), treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )
