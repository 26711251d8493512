"""NumPy helpers for ragged arrays: many short lists stored contiguously in a flat array."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    run_starts = np.flatnonzero(run_start_mask(*columns))
    return run_starts, np.diff(run_starts, append=len(columns[0]))


def sort_and_deduplicate(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's sorted distinct values and new offsets. Reorders ``values`` in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    keep_mask = run_start_mask(values)
    keep_mask[offsets[offsets < len(values)]] = True
    return values[keep_mask], counts_to_offsets(keep_mask)[offsets]


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of all occurrences of values that appear more than once."""
    order = np.argsort(values)
    repeat_indices = np.flatnonzero(~run_start_mask(values[order]))
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[repeat_indices]] = is_duplicate[order[repeat_indices - 1]] = True
    return is_duplicate


def merge_spans(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per key. The result is sorted by key and start."""
    order = np.lexsort((starts, keys))
    keys = keys[order]
    starts = starts[order]
    ends = ends[order]
    # Offset each key's spans past those of earlier keys so one cumulative maximum covers all keys.
    key_offsets = np.cumsum(run_start_mask(keys)) * (int(ends.max(initial=0)) + 1)
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = (starts + key_offsets)[1:] > np.maximum.accumulate(
        ends + key_offsets
    )[:-1]
    group_starts = np.flatnonzero(is_group_start)
    return (
        keys[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )


def build_struct_lists(
    row_indices: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow array of ``n_rows`` struct lists. Elements must be sorted by row index."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.LargeListArray.from_arrays(
        counts_to_offsets(np.bincount(row_indices, minlength=n_rows)), structs
    )
