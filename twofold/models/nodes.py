"""Binary trees over binned features, stored as arrays for vectorized traversal."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from twofold.models.matrix import take_unchecked

STEPS_PER_COMPACTION = 4
# Up to this size, scanning whole columns at every node is faster than looking up each row's split.
MAX_SCANNED_NODES = 1024
MIN_ROWS_FOR_SCAN = 32


@dataclass(frozen=True)
class TreeNodes:
    """The nodes of any number of trees, stored as parallel arrays.

    A row goes to ``child + 1`` if its bin in ``column`` is in ``[first_bin, first_bin + span)``,
    and to ``child`` otherwise. A leaf is its own child and has a span of 0.
    """

    column: np.ndarray
    first_bin: np.ndarray
    span: np.ndarray
    child: np.ndarray
    value: np.ndarray

    @classmethod
    def leaves(cls, values: np.ndarray) -> TreeNodes:
        """Create one leaf per value."""
        column, span = np.zeros((2, len(values)), np.uint16)
        first_bin = np.zeros(len(values), np.uint32)
        return cls(
            column, first_bin, span, np.arange(len(values), dtype=np.int32), values
        )

    @classmethod
    def joined(cls, parts: Sequence[TreeNodes]) -> tuple[TreeNodes, np.ndarray]:
        """Concatenate the parts and return the combined nodes with each part's offset."""
        lengths = np.array([len(part) for part in parts])
        offsets = lengths.cumsum() - lengths
        nodes = cls(*map(np.concatenate, zip(*(vars(part).values() for part in parts))))
        nodes.child[:] += np.repeat(offsets, lengths)
        return nodes, offsets

    def __len__(self) -> int:
        return len(self.child)

    def split(
        self,
        nodes: np.ndarray,
        columns: np.ndarray,
        first_bins: np.ndarray,
        last_bins: np.ndarray,
        left_children: np.ndarray,
    ) -> None:
        """Split leaves in place by setting their split condition and left child."""
        self.column[nodes], self.first_bin[nodes] = columns, first_bins
        self.span[nodes], self.child[nodes] = last_bins - first_bins + 1, left_children

    def step(self, bins: np.ndarray, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the next node for each row, given its current node."""
        row_bins = take_unchecked(
            bins,
            take_unchecked(self.column, nodes).astype(np.intp) * bins.shape[1] + rows,
        )
        # Unsigned subtraction wraps around, so bins below first_bin also fail this check.
        in_range = row_bins - take_unchecked(self.first_bin, nodes) < take_unchecked(
            self.span, nodes
        )
        return np.add(take_unchecked(self.child, nodes), in_range, dtype=np.intp)

    def descend(
        self,
        bins: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        depth: int | None = None,
    ) -> np.ndarray:
        """Return the leaf each row reaches from its node. A known ``depth`` skips leaf checks."""
        if depth is not None:
            for _ in range(depth):
                nodes = self.step(bins, rows, nodes)
            return nodes
        leaves = np.empty(len(rows), np.intp)
        indices = np.arange(len(rows))
        while len(indices):
            leaves[indices] = nodes = self.descend(
                bins, rows, nodes, STEPS_PER_COMPACTION
            )
            active = np.flatnonzero(take_unchecked(self.child, nodes) != nodes)
            indices = take_unchecked(indices, active)
            rows = take_unchecked(rows, active)
            nodes = take_unchecked(nodes, active)
        return leaves

    def leaves_of(self, bins: np.ndarray, root: int) -> tuple[np.ndarray, np.ndarray]:
        """Return node IDs covering a small tree's leaves, and each row's leaf index into them."""
        tree = [root]
        for node in tree:
            if (child := self.child.item(node)) != node:
                tree += child, child + 1
        n_rows = bins.shape[1]
        index_type = np.min_scalar_type(len(tree) // 2).type
        leaves = []
        if len(tree) > min(MAX_SCANNED_NODES, n_rows // MIN_ROWS_FOR_SCAN):
            leaf_ids = self.descend(bins, np.arange(n_rows), np.full(n_rows, root))
            return np.arange(len(self)), leaf_ids
        leaf_indices = self._scan(bins, root, leaves, index_type)
        return np.array(leaves), (
            leaf_indices if len(tree) > 1 else np.zeros(n_rows, index_type)
        )

    def _scan(
        self, bins: np.ndarray, node: int, leaves: list[int], index_type: type
    ) -> np.ndarray:
        """Append the subtree's leaves to ``leaves`` and return each row's index into that list."""
        child = self.child.item(node)
        if child == node:
            leaves.append(node)
            return index_type(len(leaves) - 1)
        left = self._scan(bins, child, leaves, index_type)
        right = self._scan(bins, child + 1, leaves, index_type)
        in_range = bins[self.column.item(node)] - self.first_bin.item(
            node
        ) < self.span.item(node)
        leaf_indices = in_range.view(np.uint8) * (right - left)
        leaf_indices += left
        return leaf_indices
