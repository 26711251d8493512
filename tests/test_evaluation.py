"""Test classification metrics computed from scored rows."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.linalg import Vectors

from tests.support import to_sorted_pandas, pairwise_auc, rows, read_test_table
from twofold.operators import evaluation, scores
from twofold.queries import evaluation as queries


def create_scored_df(spark, labels, score_values):
    df = spark.createDataFrame(
        list(zip(labels, score_values)), "label INT, score DOUBLE"
    )
    return df.selectExpr("*", "INT(score >= 0.5) AS prediction")


@pytest.fixture
def example(spark):
    return create_scored_df(
        spark, [1, 1, 1, 0, 0, 0, 0, 1], [0.9, 0.8, 0.5, 0.5, 0.3, 0.6, 0.1, 0.2]
    )


def test_evaluate_returns_expected_metrics(example):
    expected = (3, 2, 2, 1, 0.625, 0.6, 0.75, 2 / 3, 0.71875)
    assert tuple(evaluation.evaluate(example).first()) == pytest.approx(expected)


def test_classification_report_returns_expected_f1_scores(example):
    f1 = dict(evaluation.classification_report(example).select("entry", "f1").collect())
    averages = dict.fromkeys(["macro avg", "weighted avg"], 13 / 21)
    assert f1 == pytest.approx({"0": 4 / 7, "1": 2 / 3, "accuracy": 0.625, **averages})


def test_undefined_ratios_are_zero_and_single_class_auc_is_null(spark):
    negatives_df = create_scored_df(spark, [0, 0], [0.1, 0.2])
    assert tuple(evaluation.evaluate(negatives_df).first()) == (
        0,
        0,
        2,
        0,
        1,
        0,
        0,
        0,
        None,
    )
    confusion_counts = rows(evaluation.confusion_matrix(negatives_df))
    assert confusion_counts == [(0, 0, 2), (0, 1, 0), (1, 0, 0), (1, 1, 0)]
    assert rows(evaluation.roc_curve(negatives_df))[-1] == (2, 0.1, 0, 2, None, 1.0)
    assert tuple(evaluation.evaluate(negatives_df.limit(0)).first()) == (0,) * 8 + (
        None,
    )


def test_auc_matches_pairwise_reference_with_ties_and_infinities(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 3000)
    signal = labels + rng.normal(size=3000)
    scores_by_model = {
        "smooth": signal,
        "tied": np.where(rng.random(3000) < 1 / 3, 0.0, signal.round()),
        "constant": np.full(3000, 0.3),
        "narrow": 1 + signal * 1e-13,
        "unbounded": np.where(abs(signal) > 1, signal * np.inf, signal),
    }
    model_tables = [
        pa.table({"model": [model] * 3000, "label": labels, "score": values})
        for model, values in scores_by_model.items()
    ]
    df = spark.createDataFrame(pa.concat_tables(model_tables))
    expected = {
        model: pairwise_auc(labels, values) for model, values in scores_by_model.items()
    }
    for auc_fn, tolerance in (
        (evaluation.roc_auc, 1e-12),
        (evaluation.estimate_roc_auc, 0.003),
    ):
        actual = dict(auc_fn(df, ["model"]).select("model", "roc_auc").collect())
        assert actual == pytest.approx(expected, abs=tolerance)


def test_raw_auc_per_model_matches_pairwise_reference(spark, tables):
    scores_pdf = read_test_table(tables, "model_scores").dropna(subset="raw_prediction")
    scores_pdf = scores_pdf.assign(score=scores_pdf.raw_prediction.str[1]).query(
        "label in (0, 1) and score == score"
    )
    actual = to_sorted_pandas(queries.roc_auc_raw(spark, tables)).set_index("model_id")
    assert sorted(actual.index) == sorted(scores_pdf.model_id.unique())
    for model_id, group in scores_pdf.groupby("model_id"):
        expected = (
            group.label.sum(),
            (1 - group.label).sum(),
            pairwise_auc(group.label, group.score),
        )
        assert tuple(actual.loc[model_id]) == pytest.approx(expected, abs=0.005)


def test_fold_summaries_use_population_stddev(spark):
    folds_df = spark.createDataFrame(
        [(value, value, value, value, None) for value in (0.7, 0.8, 0.9, 0.8, 0.8)],
        ", ".join(f"{name} DOUBLE" for name in evaluation.METRICS),
    )
    summary = {row[0]: row[1:] for row in rows(evaluation.summarize_folds(folds_df))}
    assert summary["f1"] == (5, 0.8, 0.063245553)
    assert summary["roc_auc"] == (0, None, None)


def test_prediction_uses_raw_score_only_when_probability_is_null(spark):
    cases = {
        0: ([0.5, 0.5], [9.0, -9.0], 1),
        1: (None, [0.0, 0.0], 0),
        2: (None, [0.0, 0.1], 1),
        3: ([0.5], [0.0, 1.0], None),
        4: ([0.5, float("nan")], [0.0, 1.0], None),
        5: (None, None, None),
    }
    scores_df = spark.createDataFrame(
        [(case_id, *case[:2]) for case_id, case in cases.items()],
        "id INT, probability ARRAY<DOUBLE>, raw_prediction ARRAY<DOUBLE>",
    )
    predictions = dict(
        scores.with_prediction(scores_df).select("id", "prediction").collect()
    )
    assert predictions == {case_id: case[2] for case_id, case in cases.items()}


def test_preserves_existing_prediction_and_supports_ml_vectors(spark):
    scores_df = spark.createDataFrame(
        [(Vectors.dense(0.1, 0.9), 0.0)], ["probability", "prediction"]
    )
    row = scores.with_positive_probability(scores.with_prediction(scores_df)).first()
    assert (row.positive_probability, row.prediction) == (0.9, 0.0)
