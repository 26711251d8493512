"""Tests for holdout splits and fold assignment."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import to_sorted_pandas, get_physical_plan, rows, read_test_table
from twofold.operators import ordering, splitting
from twofold.queries import splits as queries


def assert_uniform_test_fraction(is_test):
    for chunk in np.array_split(is_test.to_numpy(), 10):
        assert abs(chunk.sum() - len(chunk) / 5) <= 2 * math.sqrt(len(chunk))


@settings(database=None)
@given(st.integers(1, 200), st.integers(1, 200), st.integers(1, 7))
def test_split_sizes_match_round_robin_assignment(n_negative, n_positive, n_folds):
    sizes = splitting.compute_split_sizes(
        {0: n_negative, 1: n_positive}, Fraction(1, 5), n_folds
    )
    n_rows = n_negative + n_positive
    n_test = (n_rows + 4) // 5
    n_test_positive = math.ceil(Fraction(n_positive * n_test, n_rows) - Fraction(1, 2))
    assert (sizes[0].pop(-1), sizes[1].pop(-1)) == (
        n_test - n_test_positive,
        n_test_positive,
    )

    train_labels = [0] * (n_negative - n_test + n_test_positive) + [1] * (
        n_positive - n_test_positive
    )
    expected = Counter(
        (label, index % n_folds) for index, label in enumerate(train_labels)
    )
    assert all(
        size == expected[label, fold]
        for label in sizes
        for fold, size in sizes[label].items()
    )


def test_fold_assignment_depends_on_seed_not_partitioning(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BUCKETS_PER_PASS", 4)
    df = spark.range(20_000).selectExpr("id", "INT(id % 7 = 0) AS y")
    folds = splitting.assign_folds(df, "y", ["id"])
    assert "Exchange" not in get_physical_plan(folds)
    assert rows(folds) == rows(splitting.assign_folds(df.repartition(3), "y", ["id"]))
    reseeded = splitting.assign_folds(df, "y", ["id"], seed=1)
    assert rows(folds.select("id", "_fold")) != rows(reseeded.select("id", "_fold"))
    assert rows(folds.groupBy("y", "_fold").count()) == rows(
        reseeded.groupBy("y", "_fold").count()
    )


def test_exact_split_handles_heavily_duplicated_rows(spark, monkeypatch):
    df = spark.range(3000).selectExpr("IF(id < 1000, NULL, id) AS value")
    expected = rows(splitting.split_exact(df))
    monkeypatch.setattr(splitting, "COPIES_PER_TASK", 64)
    split = splitting.split_exact(df.repartition(5))
    assert rows(split) == expected
    assert (split.count(), split.where("is_test").count()) == (3000, 600)
    assert 150 < split.where("is_test AND value IS NULL").count() < 250


@pytest.mark.parametrize(("n_rows", "n_test"), [(0, 0), (1, 1), (15, 3), (16, 4)])
def test_exact_split_of_small_tables(spark, n_rows, n_test):
    assert (
        splitting.split_exact(spark.range(n_rows), key=["id"]).where("is_test").count()
        == n_test
    )


def test_stratified_split_requires_binary_label(spark):
    with pytest.raises(ValueError, match="0 or 1"):
        splitting.split_exact(spark.range(3), stratify_by="id", key=["id"])


def test_exact_split_of_passengers_with_duplicates(spark, tables):
    split = to_sorted_pandas(queries.split_exact(spark, tables), "passengerid")
    assert split.passengerid.tolist() == sorted(
        read_test_table(tables, "passengers").passengerid
    )
    assert split.is_test.sum() == math.ceil(len(split) / 5)
    assert_uniform_test_fraction(split.is_test)


def test_stratified_split_of_patients(spark, tables):
    split = to_sorted_pandas(
        queries.split_stratified(spark, tables), "id_patient_care_situation"
    )
    held_out = split[split.is_test]
    assert (
        len(split)
        == read_test_table(tables, "patients").survived_1_year.isin([0, 1]).sum()
    )
    assert len(held_out) == math.ceil(len(split) / 5)
    assert abs(held_out.label.sum() - split.label.mean() * len(held_out)) <= 0.5
    assert_uniform_test_fraction(split.is_test)


def test_weighted_split_of_patients(spark, tables):
    split = to_sorted_pandas(
        queries.split_weighted(spark, tables), "id_patient_care_situation"
    )
    assert len(split) == len(read_test_table(tables, "patients"))
    assert abs(split.is_test.sum() - len(split) / 5) <= 2 * math.sqrt(len(split))
    assert_uniform_test_fraction(split.is_test)


def test_student_folds_are_balanced_and_randomized(spark, tables):
    folds = to_sorted_pandas(
        queries.stratified_kfold(spark, tables), "label", "student_id"
    )
    round_robin = zip(folds.label, np.arange(len(folds)) % 5)
    assert Counter(zip(folds.label, folds.fold)) == Counter(round_robin)
    assert (folds.fold.diff() == 0).mean() == pytest.approx(
        0.2, abs=2 / math.sqrt(len(folds))
    )


def test_write_training_sets_is_idempotent(spark, small, tmp_path):
    queries.write_training_sets(spark, small, str(tmp_path))
    first_run = rows(spark.read.parquet(f"{tmp_path}/folds").na.fill(0))
    queries.write_training_sets(spark, small, str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/folds").na.fill(0)) == first_run
    assert len(list(tmp_path.glob("folds/fold=*"))) == 6
    n_quarantined = spark.read.parquet(f"{tmp_path}/unlabelled").count()
    assert len(first_run) + n_quarantined == len(read_test_table(small, "patients"))
