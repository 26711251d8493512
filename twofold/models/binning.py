"""Feature binning for histogram-based tree training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from twofold.models.matrix import Matrix
from twofold.models.shards import Block
from twofold.models.training import TrainingSet
from twofold.operators.encoding import FeatureLayout

SKETCH_POINTS = 4096

# Quantile sketch: ascending values and the row count in each interval (previous value, value].
Sketch = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Binning:
    """Bin thresholds for each numeric column. Categorical columns use their code plus 1 as the bin.

    Keeping categories in one column lets a single histogram cover all their one-hot slots.
    """

    thresholds: tuple[np.ndarray, ...]
    layout: FeatureLayout

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins per column."""
        return np.array([*map(len, self.thresholds), *self.layout.sizes]) + 1

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every bin index."""
        return np.min_scalar_type(self.sizes.max() - 1)

    @property
    def row_type(self) -> np.dtype:
        """The subarray dtype for storing one row's bins in a record field."""
        return np.dtype((self.dtype, (len(self.sizes),)))

    def bins(self, matrix: Matrix) -> np.ndarray:
        """Return bin indices with shape ``(n_columns, n_rows)``."""
        bins = np.empty((len(self.sizes), len(matrix)), self.dtype)
        for column, thresholds in enumerate(self.thresholds):
            bins[column] = np.searchsorted(thresholds, matrix.numbers[:, column])
        bins[self.layout.n_numbers :] = matrix.codes.T + 1
        return bins

    def last_bins(self, columns: np.ndarray, first_bins: np.ndarray) -> np.ndarray:
        """Return each split's last bin: the highest if numeric, its first bin if categorical."""
        return np.where(
            columns < self.layout.n_numbers, self.sizes[columns] - 1, first_bins
        )

    def slots(self, columns: np.ndarray, first_bins: np.ndarray) -> np.ndarray:
        """Return the feature slot that each split tests."""
        offsets = np.array([*range(self.layout.n_numbers), *self.layout.offsets])[
            columns
        ]
        return np.where(
            columns < self.layout.n_numbers, offsets, offsets + first_bins - 1
        )

    def slot_sources(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each slot's source column and category bin (0 for numeric slots)."""
        widths = [1] * self.layout.n_numbers + list(self.layout.sizes)
        columns = np.repeat(np.arange(len(widths)), widths)
        return columns, np.arange(len(columns)) - self.slots(columns, 0)


def fit_binnings(data: TrainingSet, n_bins: int) -> dict[int, Binning]:
    """Fit thresholds at approximate quantiles, or between all values if cardinality is low."""
    if not 2 <= n_bins <= SKETCH_POINTS:
        raise ValueError(f"the number of bins must be between 2 and {SKETCH_POINTS}")
    sketches = data.blocks.total(
        _sketch_block, dict.fromkeys(data.fits), _merge_sketches
    )
    return {
        fit: Binning(
            tuple(_compute_thresholds(sketch, n_bins) for sketch in sketches[fit]),
            layout,
        )
        for fit, layout in data.layouts.items()
    }


def _sketch_block(block: Block, _: None) -> list[Sketch]:
    return [
        _downsample_sketch(*np.unique(column, return_counts=True))
        for column in block.matrix.numbers.T
    ]


def _merge_sketches(left: list[Sketch], right: list[Sketch]) -> list[Sketch]:
    merged = []
    for a, b in zip(left, right):
        values, inverse = np.unique(np.append(a[0], b[0]), return_inverse=True)
        merged.append(
            _downsample_sketch(values, np.bincount(inverse, np.append(a[1], b[1])))
        )
    return merged


def _downsample_sketch(values: np.ndarray, counts: np.ndarray) -> Sketch:
    indices = _quantile_indices(counts, SKETCH_POINTS)
    return values[indices], np.diff(counts.cumsum()[indices], prepend=0)


def _compute_thresholds(sketch: Sketch, n_bins: int) -> np.ndarray:
    values, counts = sketch
    bin_ends = _quantile_indices(counts, n_bins)[:-1]
    return values[bin_ends] / 2 + values[bin_ends + 1] / 2


def _quantile_indices(counts: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return the end indices of at most ``n_buckets`` buckets with roughly equal counts."""
    if len(counts) <= n_buckets:
        return np.arange(len(counts))
    cum_counts = counts.cumsum()
    return np.unique(
        np.searchsorted(cum_counts, np.linspace(0, cum_counts[-1], n_buckets + 1)[1:])
    )
