"""Tests for cross-validation and resumable hyperparameter searches."""

from datetime import date

import numpy as np
import pytest

from tests.support import (
    TOY_ROLES,
    to_sorted_pandas,
    logistic_probabilities,
    mean_log_loss,
    naive_bayes_log_odds,
    pairwise_auc,
    standard_matrix,
    read_test_table,
    toy_table,
)
from twofold.datasets import ADMISSION_ORDER, CARE_SITUATION, PATIENTS
from twofold.models.classifier import FittedClassifier
from twofold.models.training import TrainingSet
from twofold.operators.roles import ColumnRoles
from twofold.plans import validation
from twofold.plans.permutation import build_permuted_variants
from twofold.queries import preparation, selection
from twofold.sources.tables import current_version, read_published


def with_folds(df):
    return TrainingSet(
        validation.assign_stratified_folds(df, TOY_ROLES),
        TOY_ROLES,
        validation.ALL_FITS,
    )


@pytest.fixture(scope="module")
def data(spark):
    with with_folds(toy_table(spark).cache()) as training_set:
        yield training_set


def test_out_of_fold_scores_match_reference_naive_bayes(spark, tables):
    scores = to_sorted_pandas(selection.out_of_fold_scores(spark, tables)).merge(
        read_test_table(tables, "patients")
    )
    assert np.ptp(scores.fold.value_counts()) <= 1
    for fold, held_out in scores.groupby("fold"):
        train = scores[scores.fold != fold]
        x_train, x_held_out = (
            standard_matrix(train, split, PATIENTS) for split in (train, held_out)
        )
        expected = naive_bayes_log_odds(x_train, train.label.to_numpy(), x_held_out)
        np.testing.assert_allclose(held_out.log_odds, expected, rtol=1e-8, atol=1e-6)


def test_cross_validation_metrics_match_published_scores(spark, tables, folder):
    metrics = to_sorted_pandas(
        selection.cross_validate(spark, tables, folder)
    ).set_index(["model", "fold"])
    scores = to_sorted_pandas(read_published(spark, f"{folder}/scores"))
    assert len(metrics) == 20 and metrics.roc_auc.groupby("model").mean().min() > 0.58
    assert scores.groupby("student_id").fold.nunique().max() == 1
    for key, group in scores.groupby(["model", "fold"]):
        expected = (
            len(group),
            (group.label == group.prediction).mean(),
            pairwise_auc(group.label, group.score),
        )
        assert tuple(
            metrics.loc[key, ["n_rows", "accuracy", "roc_auc"]]
        ) == pytest.approx(expected)


def test_refit_uses_depth_with_best_validation_auc(spark, odd, folder):
    result = selection.best_model_refit(spark, odd, folder).first()
    ranking = to_sorted_pandas(read_published(spark, f"{folder}/ranking"), "candidate")
    assert result.mean_auc == ranking.mean_auc.max()
    assert f"max_depth={result.depth}," in ranking.settings[ranking.mean_auc.idxmax()]
    assert result.tp + result.fp + result.tn + result.fn == 30 and result.accuracy > 0.7


def test_each_variant_permutes_one_feature_across_all_rows(spark):
    roles = ColumnRoles("y", ("a", "b"), key=("id",))
    df = spark.range(50).selectExpr(
        "id", "id AS a", "nullif(id, 7) AS b", "INT(id % 2) AS y"
    )
    variants, repartitioned_variants = (
        to_sorted_pandas(
            build_permuted_variants(input_df, roles, 2, seed=1),
            "_feature",
            "_repeat",
            "a",
        )
        for input_df in (df, df.repartition(3))
    )
    assert variants.equals(repartitioned_variants) and len(variants) == 50 * (1 + 2 * 2)
    b_variants = variants.query("_feature == 'b'").fillna(7)
    first, second = (group.b.tolist() for _, group in b_variants.groupby("_repeat"))
    assert sorted(first) == sorted(second) == list(range(50)) != first != second
    assert (b_variants.a % 2 == b_variants.y).all()


@pytest.mark.parametrize("cut_off", [date(2024, 10, 1), date(2100, 1, 1)], ids=str)
def test_publishes_model_with_lower_test_loss(spark, small, folder, cut_off):
    labelled = to_sorted_pandas(preparation.refresh_training_table(spark, small)).query(
        f"{PATIENTS.label} < 2"
    )
    messages = read_test_table(small, "admissions").sort_values(
        list(ADMISSION_ORDER), na_position="first"
    )
    received_at = labelled[CARE_SITUATION].map(
        messages.groupby(CARE_SITUATION).received_at.last()
    )
    is_test = (labelled.origin == "inserted") & (received_at >= str(cut_off))
    test = labelled[is_test]
    initial_train = read_test_table(small, "patients").query(f"{PATIENTS.label} < 2")

    actual = to_sorted_pandas(
        selection.retrain_and_promote(spark, small, folder, cut_off), "model"
    )
    published = FittedClassifier.load(current_version(spark, f"{folder}/model"))
    assert actual.is_published.tolist() == [
        not (promoted := actual.log_loss.diff()[1] < 0),
        promoted,
    ]
    for row, train in zip(actual.itertuples(), (initial_train, labelled[~is_test])):
        assert (row.n_train, row.n_test) == (len(train), len(test))
        center = published.encoding.numbers.scaling("patient_age", -1).center
        ages = train.patient_age.fillna(train.patient_age.median())
        assert row.is_published == (center == pytest.approx(ages.mean()))
        if len(test):
            x_train, x_test = (
                standard_matrix(train, split, PATIENTS) for split in (train, test)
            )
            probabilities = logistic_probabilities(
                x_train, train.survived_1_year.to_numpy(), x_test, penalty=1
            )
            assert row.log_loss == pytest.approx(
                mean_log_loss(test.survived_1_year, probabilities)
            )


@pytest.mark.slow
def test_compare_models(spark, medium):
    comparison = to_sorted_pandas(selection.compare_models(spark, medium), "position")
    assert comparison.model.tolist() == [
        "decision_tree",
        "logistic_l2",
        "mlp",
        "boosted_trees",
    ]
    assert (comparison.roc_auc > [0.58, 0.67, 0.72, 0.72]).all()


@pytest.mark.slow
@pytest.mark.parametrize(
    ("query", "n_candidates", "least_mean", "least_test"),
    [
        (selection.grid_search_boosting, 27, 0.7, 0.77),
        (selection.grid_search_mlp, 18, 0.62, 0.73),
    ],
)
def test_full_grid_search(spark, medium, query, n_candidates, least_mean, least_test):
    ranking = to_sorted_pandas(query(spark, medium), "candidate")
    assert (
        ranking.candidate.tolist() == list(range(n_candidates))
        and ranking.mean_auc.is_unique
    )
    assert ranking.mean_auc.min() > least_mean
    assert ranking.test_auc[ranking.mean_auc.idxmax()] > least_test
