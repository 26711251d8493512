"""Encoded rows as NumPy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from twofold.operators.encoding import FeatureLayout

# Far beyond any real value, yet small enough that sums of squares stay finite.
MAX_ABS_VALUE = 1e100
CHUNK_CELLS = 2**19


@dataclass(frozen=True)
class Matrix:
    """Rows of one fit: their ``numbers``, and their category ``codes`` with -1 for unknown."""

    numbers: np.ndarray
    codes: np.ndarray
    layout: FeatureLayout

    @classmethod
    def from_arrow(
        cls, numbers: pa.Array, codes: pa.Array, layout: FeatureLayout
    ) -> Matrix:
        """Read the two list columns that an encoding adds."""
        values = list_array_to_matrix(numbers, layout.n_numbers).clip(
            -MAX_ABS_VALUE, MAX_ABS_VALUE
        )
        return cls(values, list_array_to_matrix(codes, len(layout.sizes)), layout)

    def __len__(self) -> int:
        return len(self.numbers)

    def __getitem__(self, rows: slice | np.ndarray) -> Matrix:
        if isinstance(rows, slice):
            return Matrix(self.numbers[rows], self.codes[rows], self.layout)
        return Matrix(
            self.numbers.take(rows, axis=0), self.codes.take(rows, axis=0), self.layout
        )

    def dense(self, dtype: type = np.float64) -> np.ndarray:
        """One column per slot."""
        cells = np.zeros((len(self), self.layout.width), dtype)
        cells[:, : self.layout.n_numbers] = self.numbers
        row_starts = np.arange(len(self)) * self.layout.width
        for codes, offset in zip(self.codes.T, self.layout.offsets):
            cells.ravel()[(row_starts + codes + offset)[codes >= 0]] = 1
        return cells

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Each row's product with one weight per slot. Indicators are looked up by their codes."""
        products = self.numbers @ weights[: self.layout.n_numbers]
        for codes, offset in zip(self.codes.T, self.layout.offsets):
            products += weights.take(codes + offset, mode="clip") * (codes >= 0)
        return products

    def slot_sums(self, amounts: np.ndarray, power: int = 1) -> np.ndarray:
        """Per slot, the sum of each row's amount times that power of its cell."""
        by_code = (
            np.bincount(codes + 1, amounts, size + 1)[1:]
            for codes, size in zip(self.codes.T, self.layout.sizes)
        )
        return np.concatenate([amounts @ self.numbers**power, *by_code])

    def chunks(self, cells_per_row: int = 0) -> Iterator[slice]:
        """Stretches of rows that are small enough to make dense."""
        step = max(1, CHUNK_CELLS // max(self.layout.width, cells_per_row, 1))
        return (slice(start, start + step) for start in range(0, len(self), step))


def matrices_by_fit(
    fits: pa.Array,
    numbers: pa.Array,
    codes: pa.Array,
    layouts: Mapping[int, FeatureLayout],
) -> Iterator[tuple[int, np.ndarray, Matrix]]:
    """Take apart a batch of mixed fits: each fit, the places of its rows and their matrix."""
    for fit, rows in group_indices_by_key(np.asarray(fits)):
        yield fit, rows, Matrix.from_arrow(
            numbers.take(rows), codes.take(rows), layouts[fit]
        )


def take_unchecked(
    values: np.ndarray, places: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """``take`` for places that are known to exist, where checking them would double the time."""
    return values.take(places, axis, mode="wrap")


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key with the rising places that hold it."""
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places where a run of equal values begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def hash_rows(cells: np.ndarray) -> np.ndarray:
    """A 64-bit number for each row of whole numbers. Its high bits are the best mixed."""
    keys = np.zeros(len(cells), np.uint64)
    for column in cells.T:
        keys += column
        keys *= np.uint64(0x9E3779B97F4A7C15)
    return keys


def group_identical_rows(
    cells: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """An order of rows of whole numbers by group, and where its runs of equal rows begin.

    Rows are brought together by a hash. A collision can cut a run in two, but never joins two.
    """
    keys = hash_rows(cells)
    group_bits = max(1, int(groups.max(initial=0)).bit_length())
    order = np.argsort(
        groups.astype(np.uint64) << (64 - group_bits) | keys >> group_bits
    )
    begins = np.zeros(len(order), bool)
    begins[find_run_starts(groups.take(order))] = True
    for column in cells.take(order, axis=0).T:
        begins[1:] |= column[1:] != column[:-1]
    return order, np.flatnonzero(begins)


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """A column of equally long lists as a two-dimensional array."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return np.asarray(lists.flatten()).reshape(len(lists), length)


def matrix_to_list_array(values: np.ndarray) -> pa.Array:
    """The rows of a two-dimensional array as a column of lists."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def pack_records(
    keys: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each distinct key, the number of its records, and these as one binary value to shuffle."""
    order = np.argsort(keys, kind="stable")
    bounds = np.append(find_run_starts(keys[order]), len(keys))
    offsets = (bounds * records.itemsize).astype(np.int32)
    content = records.take(order).tobytes()
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    parcels = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
    return keys[order[bounds[:-1]]], np.diff(bounds), parcels


def unpack_records(parcels: pa.ChunkedArray, record_type: np.dtype) -> np.ndarray:
    """The records of some binary values together."""
    return np.frombuffer(b"".join(parcels.to_pylist()), record_type)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Probabilities for log-odds of any size."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
