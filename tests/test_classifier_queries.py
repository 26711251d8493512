"""Test single-classifier queries using brute-force references where possible, otherwise holdout metrics."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tests.support import (
    to_sorted_pandas,
    logistic_probabilities,
    mean_log_loss,
    pairwise_auc,
    squared_distances,
    standard_matrix,
    read_test_table,
)
from twofold.datasets import CARE_SITUATION, PASSENGERS, PATIENTS, STUDENTS
from twofold.queries import classifiers
from twofold.sources.tables import read_published


@pytest.fixture
def patients(tables):
    return (
        read_test_table(tables, "patients")
        .query("survived_1_year in (0, 1)")
        .sort_values(CARE_SITUATION)
    )


def split_train_test(scores):
    assert scores.is_test.sum() == math.ceil(len(scores) / 5)
    return scores[~scores.is_test], scores[scores.is_test]


@pytest.mark.parametrize(
    "name",
    [
        "decision_tree",
        "random_forest",
        "boosted_trees",
        "mlp",
        "svm_rbf",
        "svm_probability",
    ],
)
def test_classifier_learns_signal_in_edge_case_data(spark, odd, name):
    scores = to_sorted_pandas(getattr(classifiers, name)(spark, odd))
    _, test_pdf = split_train_test(scores)
    assert (
        scores.notna().all(axis=None)
        and (test_pdf.label == test_pdf.prediction).mean() > 0.7
    )


@pytest.mark.slow
def test_decision_tree(spark, medium):
    train_pdf, test_pdf = split_train_test(
        to_sorted_pandas(classifiers.decision_tree(spark, medium))
    )
    positive_rates = train_pdf.groupby("probability").label.mean()
    np.testing.assert_allclose(positive_rates, positive_rates.index)
    assert pairwise_auc(test_pdf.label, test_pdf.probability) > 0.58


@pytest.mark.slow
def test_random_forest(spark, medium):
    _, test_pdf = split_train_test(
        to_sorted_pandas(classifiers.random_forest(spark, medium))
    )
    assert pairwise_auc(test_pdf.label, test_pdf.probability) > 0.74
    assert (test_pdf.prediction == (test_pdf.probability > 0.5)).all()


@pytest.mark.slow
def test_boosted_trees(spark, medium):
    train_pdf, test_pdf = split_train_test(
        to_sorted_pandas(classifiers.boosted_trees(spark, medium))
    )
    assert pairwise_auc(test_pdf.label, test_pdf.probability) > 0.75
    assert train_pdf.probability.mean() == pytest.approx(
        train_pdf.label.mean(), abs=0.01
    )


@pytest.mark.slow
def test_neural_network(spark, medium, folder):
    train_pdf, test_pdf = split_train_test(
        to_sorted_pandas(classifiers.mlp(spark, medium, folder))
    )
    assert pairwise_auc(test_pdf.label, test_pdf.probability) > 0.72
    assert pairwise_auc(train_pdf.label, train_pdf.probability) > 0.77
    assert 10 < read_published(spark, f"{folder}/training").first().n_passes <= 500


def test_rbf_svm_outperforms_linear_model(spark, medium):
    scores = to_sorted_pandas(classifiers.svm_rbf(spark, medium)).merge(
        read_test_table(medium, "students")
    )
    train_pdf, test_pdf = split_train_test(scores)
    x_train, x_test = (
        standard_matrix(train_pdf, pdf, STUDENTS) for pdf in (train_pdf, test_pdf)
    )
    linear_probs = logistic_probabilities(
        x_train, train_pdf.label.to_numpy(), x_test, penalty=1
    )
    assert pairwise_auc(test_pdf.label, test_pdf.margin) > max(
        0.74, pairwise_auc(test_pdf.label, linear_probs)
    )


def test_svm_probabilities_are_calibrated_from_margins(spark, medium):
    _, test_pdf = split_train_test(
        to_sorted_pandas(classifiers.svm_probability(spark, medium))
    )
    log_odds = np.log(test_pdf.probability / (1 - test_pdf.probability))
    assert np.corrcoef(test_pdf.margin, log_odds)[0, 1] == pytest.approx(1)
    assert (test_pdf.prediction == (test_pdf.margin > 0)).all()
    assert test_pdf.probability.mean() == pytest.approx(test_pdf.label.mean(), abs=0.06)
    assert mean_log_loss(test_pdf.label, test_pdf.probability) < 0.6


def test_penalized_logistic_regression(spark, tables, patients, folder):
    admissions = read_test_table(tables, "admissions").sort_values("record_id")
    x_train, x_test = (
        standard_matrix(patients, pdf, PATIENTS) for pdf in (patients, admissions)
    )
    expected = logistic_probabilities(
        x_train, patients.survived_1_year.to_numpy(), x_test, penalty=1
    )
    actual = to_sorted_pandas(
        classifiers.logistic_l2(spark, tables, folder), "record_id"
    )
    np.testing.assert_allclose(actual.probability, expected, atol=1e-9)
    assert read_published(spark, f"{folder}/weights").count() == x_train.shape[1] + 1
    assert read_published(spark, f"{folder}/convergence").first().converged


def test_logistic_weights_reproduce_reference_probabilities(spark, tables, patients):
    weights = (
        to_sorted_pandas(classifiers.logistic_weights(spark, tables))
        .set_index("feature")
        .weight
    )
    x_train = standard_matrix(patients, patients, PATIENTS)
    intercept = weights.pop("intercept")
    expected = logistic_probabilities(
        x_train, patients.survived_1_year.to_numpy(), x_train, penalty=1
    )
    np.testing.assert_allclose(
        1 / (1 + np.exp(-x_train @ weights - intercept)), expected, atol=1e-9
    )


def test_plain_logistic_regression(spark, tables, patients):
    numeric_pdf = patients[list(PATIENTS.numeric)]
    indicators = [
        patients[name] == value
        for name in PATIENTS.categorical
        for value in patients[name].dropna().unique()
    ]
    x_train = np.column_stack(
        [numeric_pdf.fillna(numeric_pdf.mean()).fillna(0), *indicators]
    )
    actual = to_sorted_pandas(classifiers.logistic_plain(spark, tables), CARE_SITUATION)
    reference_probs = logistic_probabilities(
        x_train, actual.label.to_numpy(), x_train, penalty=1e-5
    )
    assert (
        mean_log_loss(actual.label, actual.probability)
        < mean_log_loss(actual.label, reference_probs) + 0.002
    )
    assert actual.probability.mean() == pytest.approx(actual.label.mean(), abs=0.005)


def test_tree_split_rules_reproduce_node_counts(spark, tables, patients):
    rows_by_node = {1: patients}
    label_score_pairs = []
    for rule in to_sorted_pandas(
        classifiers.decision_tree_shallow(spark, tables), "node"
    ).itertuples():
        node_pdf = rows_by_node.pop(rule.node)
        assert (rule.n_rows, rule.n_positive) == (
            len(node_pdf),
            node_pdf.survived_1_year.sum(),
        )
        if rule.feature is None:
            label_score_pairs += [
                (label, rule.n_positive / rule.n_rows)
                for label in node_pdf.survived_1_year
            ]
            continue
        name, is_indicator, value = rule.feature.partition("=")
        values = (
            node_pdf[name] == value
            if is_indicator
            else node_pdf[name].fillna(patients[name].mean())
        )
        rows_by_node[2 * rule.node] = node_pdf[values <= rule.threshold]
        rows_by_node[2 * rule.node + 1] = node_pdf[values > rule.threshold]
    assert not rows_by_node and rule.node < 64
    assert pairwise_auc(*zip(*label_score_pairs)) > 0.72


def test_approximate_knn_has_high_recall(spark, tables):
    passengers = (
        read_test_table(tables, "passengers").drop_duplicates().set_index("passengerid")
    )
    labeled = passengers.query("survived in (0, 1)")
    unlabeled = passengers[passengers.survived.isna()].sort_index()
    x_train, x_test = (
        standard_matrix(labeled, pdf, PASSENGERS) for pdf in (labeled, unlabeled)
    )
    distances = np.sqrt(squared_distances(x_test, x_train))

    actual = to_sorted_pandas(
        classifiers.knn_approx(spark, tables), "passengerid", "position"
    )
    query_indices = np.repeat(np.arange(len(unlabeled)), 5)
    true_distances = distances[
        query_indices, labeled.index.get_indexer(actual.neighbour_id)
    ]
    np.testing.assert_allclose(actual.distance, true_distances, rtol=0, atol=1e-9)
    assert (
        actual.distance <= np.sort(distances)[query_indices, 4] + 1e-6
    ).mean() >= 0.9


def test_tree_and_forest_feature_importances(spark, medium):
    for _, group in to_sorted_pandas(
        classifiers.feature_importances(spark, medium)
    ).groupby("model"):
        assert (
            group.importance.sum() == pytest.approx(1) and group.importance.min() >= 0
        )
        assert group.feature[group.importance.idxmax()] == "num__admission_grade"


def test_odds_factor_product_matches_reference_odds(spark, small, folder):
    roles = replace(PASSENGERS, categorical=(*PASSENGERS.categorical, "ticket"))
    passengers = (
        read_test_table(small, "passengers")
        .drop_duplicates()
        .sort_values("passengerid")
    )
    labeled = passengers.query("survived in (0, 1)")
    unlabeled = passengers[passengers.survived.isna()]
    x_train = standard_matrix(labeled, labeled, roles)
    labels = labeled.survived.to_numpy()
    probs, probs_without_ticket = (
        logistic_probabilities(
            x_train, labels, standard_matrix(labeled, pdf, roles), penalty=1
        )
        for pdf in (unlabeled, unlabeled.assign(ticket="unseen"))
    )
    actual = to_sorted_pandas(classifiers.explain_predictions(spark, small, folder))
    factors = actual.pivot(index="passengerid", columns="feature", values="odds_factor")
    assert set(factors.columns) == {*roles.features, "intercept"}
    np.testing.assert_allclose(actual.groupby("passengerid").probability.max(), probs)
    np.testing.assert_allclose(factors.prod(axis=1), probs / (1 - probs))
    np.testing.assert_allclose(
        factors.ticket, (1 / probs_without_ticket - 1) / (1 / probs - 1)
    )
    assert (factors.ticket == 1).tolist() == (
        ~unlabeled.ticket.isin([*labeled.ticket, None])
    ).tolist()
    assert read_published(spark, f"{folder}/convergence").first().converged


@pytest.mark.slow
def test_boosting_curve(spark, medium):
    curve = to_sorted_pandas(classifiers.boosting_round_curve(spark, medium), "rounds")
    assert curve.rounds.tolist() == list(range(0, 301, 50))
    assert (curve.train_loss.diff().dropna() < 0).all()
    assert (
        curve.test_auc[0] == 0.5
        and curve.test_auc[1] > 0.76
        and curve.test_auc[2:].min() > 0.72
    )


@pytest.mark.slow
def test_top_features(spark, medium):
    top_features = to_sorted_pandas(classifiers.top_features(spark, medium), "position")
    assert len(top_features) == 15 and top_features.importance.is_monotonic_decreasing
    for expected in (
        "num__patient_body_mass_index",
        "patient_smoker",
        "patient_rural_urban",
    ):
        assert top_features.feature.str.contains(expected).any()
    assert "num__z" not in top_features.feature.tolist()
