"""Test the cost of a boosting pass and verify that its optimizations leave trees unchanged."""

import numpy as np
import pytest

from tests.support import TOY_ROLES, toy_table
from twofold.models import blocks
from twofold.models.nodes import TreeNodes
from twofold.models.training import TrainingSet


@pytest.mark.parametrize("n_bins", [256, 700])
@pytest.mark.parametrize("n_splits", [0, 1, 40, 300, 600])
def test_columnar_leaf_assignment_matches_row_traversal(n_bins, n_splits):
    rng = np.random.default_rng(n_splits)
    bins = rng.integers(0, n_bins, (5, 20_000)).astype(np.min_scalar_type(n_bins - 1))
    nodes = TreeNodes.leaves(np.zeros(2 * n_splits + 1))
    frontier = [0]
    for child in range(1, 2 * n_splits, 2):
        first_bin, last_bin = np.sort(rng.integers(1, n_bins, 2))
        nodes.split(
            frontier.pop(rng.integers(len(frontier))),
            rng.integers(5),
            first_bin,
            last_bin,
            child,
        )
        frontier += child, child + 1
    leaves, leaf_indices = nodes.leaves_of(bins, 0)
    row_indices = np.arange(20_000)
    np.testing.assert_array_equal(
        leaves[leaf_indices], nodes.descend(bins, row_indices, 0 * row_indices)
    )


def test_many_small_trees_are_sent_to_tasks_without_broadcast(spark, monkeypatch):
    trees = [TreeNodes.leaves(np.zeros(255)) for _ in range(45)]
    with TrainingSet.of_all_rows(toy_table(spark), TOY_ROLES) as data:
        cached_blocks = data.blocks
        monkeypatch.delattr(type(spark.sparkContext), "broadcast")
        assert cached_blocks.total(
            lambda _, task_trees: sum(map(len, task_trees)), {-1: trees}, max
        ) == {-1: 45 * 255}
