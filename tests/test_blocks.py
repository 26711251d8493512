"""Test sharding, aggregation and mapping of cached blocks."""

import pickle

import numpy as np
import pytest

from tests.support import TOY_ROLES, toy_table
from twofold.models import blocks, shards
from twofold.models.matrix import matrices_by_fit
from twofold.models.training import TrainingSet
from twofold.operators.roles import ColumnRoles
from twofold.operators.splitting import assign_folds
from twofold.runtime.storage import find

ALL_FITS = range(-1, 5)


def test_shard_size_stays_bounded_as_row_count_grows():
    for n_rows in (1, 10**5, 10**9, 10**12):
        (n_shards,) = {
            shards.Sharding.of(n_rows, 15, n_cores).n_shards for n_cores in (1, 8000)
        }
        assert n_shards > 1 and n_rows * 15 / n_shards <= shards.MAX_SHARD_CELLS


@pytest.mark.parametrize(("tasks_per_core", "shards_per_task"), [(4, 1), (0, 3)])
def test_shard_reduction_order_is_deterministic(
    spark, monkeypatch, tasks_per_core, shards_per_task
):
    monkeypatch.setattr(shards, "ROWS_WORTH_A_TASK", 5)
    monkeypatch.setattr(shards, "FAN_IN", 3)
    monkeypatch.setattr(shards, "MIN_TASKS_PER_CORE", tasks_per_core)
    with TrainingSet.of_all_rows(toy_table(spark), TOY_ROLES) as data:
        assert data.blocks.sharding.shards_per_task == shards_per_task
        assert data.blocks.total(lambda block, _: len(block.labels), {-1: None}) == {
            -1: 600
        }
        reduction_order = data.blocks.total(
            lambda block, _: block.shard, {-1: None}, "({} {})".format
        )
    assert reduction_order == {-1: "(((((0 1) 2) ((3 4) 5)) ((6 7) 8)) (9 10))"}


def test_blocks_match_encoded_training_rows_per_fit(spark):
    # Only fold 0 has non-null "void" values and category 'B', so fit 0 has two fewer feature slots.
    df = assign_folds(toy_table(spark), "y", TOY_ROLES.key).selectExpr(
        "* EXCEPT (void, kind)",
        "IF(_fold = 0, v, NULL) AS void",
        "IF(_fold = 0 AND id % 2 = 0, 'B', kind) AS kind",
    )

    def to_labeled_rows(matrix, labels):
        return np.column_stack([matrix.dense(), labels]).tolist()

    with TrainingSet(df.union(df.filter("id % 9 = 0")), TOY_ROLES, ALL_FITS) as data:
        assert data.layouts[0].width == data.layouts[1].width - 2
        fits = dict.fromkeys(data.fits)
        train_table = data.seen().toArrow()
        actual = data.blocks.total(
            lambda block, _: to_labeled_rows(block.matrix, block.labels),
            fits,
            list.__add__,
        )
    expected = matrices_by_fit(
        train_table["_fit"],
        train_table["_numbers"],
        train_table["_codes"],
        data.layouts,
    )
    assert {fit: sorted(fit_rows) for fit, fit_rows in actual.items()} == {
        fit: sorted(to_labeled_rows(matrix, train_table["label"].take(indices)))
        for fit, indices, matrix in expected
    }


def test_fits_share_one_cached_copy_of_numeric_features_per_shard(spark, monkeypatch):
    n_rows = 1000 * spark.sparkContext.defaultParallelism
    feature_cols = [f"x{i}" for i in range(12)]
    monkeypatch.setattr(shards, "MAX_SHARD_CELLS", 700 * len(feature_cols))
    feature_exprs = (f"hash(id, '{name}') % 10 AS {name}" for name in feature_cols)
    df = assign_folds(
        spark.range(n_rows).selectExpr("id", "id % 2 AS y", *feature_exprs), "y", ["id"]
    )
    with TrainingSet(
        df, ColumnRoles("y", tuple(feature_cols), (), key=("id",)), ALL_FITS
    ) as data:
        bytes_per_copy = 8 * len(feature_cols) * data.n_rows()
        with data.blocks.map(
            lambda block, _: (block,), dict.fromkeys(data.fits)
        ) as mapped_blocks:
            for cached_blocks in (data.blocks, mapped_blocks):
                payloads_rdd = cached_blocks._values.filter(
                    lambda payload: payload != blocks._PADDING
                )
                assert (
                    bytes_per_copy
                    < payloads_rdd.map(pickle.dumps).map(len).sum()
                    < 1.3 * bytes_per_copy
                )
