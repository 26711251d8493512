"""Split batches of texts into words, stored as byte ranges for vectorised hashing and matching."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twofold.llm.arrays import (
    counts_to_offsets,
    merge_spans,
    parent_indices,
    concat_ranges,
    duplicate_mask,
)

BLANK, LINE_END = ord(" "), ord("\n")

# Byte translation tables for the ``spelling`` parameter. Each maps word separators to spaces.
PRESERVE_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = PRESERVE_CASE.lower()
LETTERS_AND_DIGITS = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_lowercase + string.digits else BLANK
    for byte in LOWER_CASE
)

_PADDING = b" " * 8
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# SplitMix64 constants.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts, each followed by a newline. Nulls are treated as empty."""

    content: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        filled = column.cast(pa.large_binary()).fill_null(empty)
        _, offsets, data = pc.binary_join_element_wise(filled, empty, newline).buffers()
        if not len(column):
            return cls(_PADDING, np.zeros(1, np.int64))
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1)
        return cls(b"".join((data[: bounds[-1]], _PADDING)), bounds)

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.content, np.uint8)

    def words(self, spelling: bytes) -> Words:
        """Split all texts into words using one of this module's translation tables."""
        data = np.frombuffer(self.content.translate(spelling), np.uint8)
        boundaries = np.flatnonzero(np.diff(data != BLANK, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return Words(data, starts, ends, np.searchsorted(starts, self.bounds))

    def count(self, target_bytes: bytes) -> np.ndarray:
        """Count each text's bytes that are in ``target_bytes``, which must exclude whitespace."""
        mask = self.content.translate(
            bytes(byte in target_bytes for byte in range(256))
        )
        return np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), self.bounds)
        )

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each line's start and newline byte offsets, and each text's line offsets."""
        ends = np.flatnonzero(self.data == LINE_END)
        return np.append(0, ends + 1)[:-1], ends, np.searchsorted(ends, self.bounds)


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges in a shared buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def rows_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the row index for each of a small set of words."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``width``-word window within a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def grams(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word n-gram starting at each word.

        N-grams may cross text boundaries.
        """
        ngram_hashes = self.hashes.copy()
        for step in range(1, width):
            ngram_hashes *= _GOLDEN
            ngram_hashes[:-step] += self.hashes[step:]
        return mix64(ngram_hashes)

    def repeating(self, width: int) -> np.ndarray:
        """Count the words in each text covered by a window that occurs in it more than once."""
        window_starts, counts = self.windows(width)
        rows = parent_indices(counts)
        is_duplicate = duplicate_mask(
            self.grams(width)[window_starts] + rows.view(np.uint64)
        )
        rows, starts, ends = merge_spans(
            rows[is_duplicate],
            window_starts[is_duplicate],
            window_starts[is_duplicate] + width,
        )
        return np.bincount(rows, ends - starts, len(counts)).astype(np.int64)

    def single_spaced(self) -> Words:
        """Collapse separators to single spaces so that equal word sequences have equal bytes."""
        if not len(self) or (self.starts[1:] - self.ends[:-1] == 1).all():
            return self
        keep_mask = self.data != BLANK
        keep_mask[self.ends] = keep_mask[-len(_PADDING) :] = True
        offsets = counts_to_offsets(self.ends - self.starts + 1)
        return Words(self.data[keep_mask], offsets[:-1], offsets[1:] - 1, self.bounds)

    def strings(self) -> pa.Array:
        """Return each word as a binary string."""
        offsets = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        return binary_array(self.data, offsets).take(np.arange(0, 2 * len(self), 2))

    def phrases(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return the bytes of ``counts`` words from each start index. Phrases may overlap."""
        starts = self.starts[start_indices]
        sizes = self.ends[start_indices + counts - 1] - starts
        gathered = pa.LargeListViewArray.from_arrays(starts, sizes, self.data).flatten()
        return binary_array(gathered.to_numpy(), counts_to_offsets(sizes))


def split_words(column: pa.Array, spelling: bytes) -> Words:
    """Split a text column into words."""
    return Texts.of(column).words(spelling)


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a column to Python strings. Nulls become empty and invalid bytes become U+FFFD."""
    values = column.cast(pa.large_binary()).to_pylist()
    return [value.decode(errors="replace") if value else "" for value in values]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span in ``Texts.data`` or ``Words.data``."""
    sizes = ends - starts
    hashes = mix64(_read_uint64(data, starts, sizes) + sizes.view(np.uint64) * _GOLDEN)
    long_spans = np.flatnonzero(sizes > 8)
    counts = (sizes[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, counts)
    offsets = 8 * concat_ranges(1, counts)
    blocks = (
        _read_uint64(
            data, starts[span_indices] + offsets, sizes[span_indices] - offsets
        )
        + offsets.view(np.uint64) * _MIX_1
    )
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + np.add.reduceat(mix64(blocks), counts_to_offsets(counts)[:-1])
    )
    return hashes


def phrases_equal(
    left: Words,
    left_indices: np.ndarray,
    right: Words,
    right_indices: np.ndarray,
    counts,
) -> np.ndarray:
    """Compare pairs of sequences of ``counts`` single-spaced words, byte for byte."""
    left_starts = left.starts[left_indices]
    right_starts = right.starts[right_indices]
    sizes = left.ends[left_indices + counts - 1] - left_starts
    is_equal = sizes == right.ends[right_indices + counts - 1] - right_starts
    n_blocks = np.where(is_equal, (sizes + 7) >> 3, 0)
    pair_indices = parent_indices(n_blocks)
    offsets = 8 * concat_ranges(0, n_blocks)
    remaining = sizes[pair_indices] - offsets
    left_blocks = _read_uint64(
        left.data, left_starts[pair_indices] + offsets, remaining
    )
    is_equal[
        pair_indices[
            left_blocks
            != _read_uint64(right.data, right_starts[pair_indices] + offsets, remaining)
        ]
    ] = False
    return is_equal


def _read_uint64(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Read up to eight bytes at each start offset as a uint64. ``data`` must end in padding."""
    unaligned = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return unaligned[starts] & _LOW_BYTES.take(sizes, mode="clip")
