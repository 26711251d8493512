"""Query tests on a small synthetic dataset with hand-calculated expected results."""

import math
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import rows
from twofold.datasets import CARE_SITUATION
from twofold.queries import evaluation, preparation, profiling

JANUARY = datetime(2024, 1, 31)
FEBRUARY = datetime(2024, 2, 1)
TABLES = {
    "patients": {
        CARE_SITUATION: [1, 2, 3, 4],
        "patient_age": [20, 22, 80, 82],
        "diagnosed_condition": [7, 8, 7, 8],
        "patient_smoker": ["NO", "YES", "NO", "YES"],
        "treated_with_drugs": ["dx1", "dx1", "DX1", "dx1"],
        "survived_1_year": [1, 1, 0, 0],
    },
    "admissions": {
        "record_id": [1, 2, 3, 4, 5],
        CARE_SITUATION: [4, 5, 6, 6, 7],
        "patient_age": [21, 21, 21, 81, 21],
        "patient_smoker": ["no", "no", None, "NO", "NO"],
        "treated_with_drugs": ["Dx1"] * 5,
        "received_at": [JANUARY] * 4 + [FEBRUARY],
    },
    "followups": {CARE_SITUATION: [4, 5, 6, 7, 7], "survived_1_year": [1, 1, 0, 1, 0]},
    "students": {
        "student_id": [1, 2, 3, 4],
        "target": ["Dropout", "dropout", "Graduate", None],
    },
    "passengers": {
        "passengerid": [1, 2, 3],
        "age": [float("nan"), None, 3.0],
        "sex": ["f"] * 3,
    },
    "model_setups": {
        "model_id": [1, 2],
        "family": ["tree", "tree"],
        "settings": ["deep", "flat"],
    },
    "model_scores": {
        "score_id": range(16),
        "model_id": [1] * 8 + [2] * 8,
        "fold": ([0] * 4 + [-1] * 4) * 2,
        CARE_SITUATION: [1, 2, 3, 4] * 4,
        "label": [1, 1, 0, 0] * 4,
        "probability": [
            [1 - tenths / 10, tenths / 10]
            for tenths in (9, 3, 4, 1, 9, 2, 6, 2, 4, 3, 2, 1, 7, 3, 1, 2)
        ],
    },
}


@pytest.fixture(scope="module")
def few(small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("few rows")
    for name, columns in TABLES.items():
        schema = pq.read_schema(f"{small}/{name}.parquet")
        records = pa.table(columns).to_pylist()
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def test_value_counts(spark, few):
    counts = profiling.value_counts(spark, few).filter(
        "column_name LIKE '%drugs' OR value LIKE '_'"
    )
    assert [row[1:] for row in rows(counts)] == [
        ("7", 2, 1),
        ("8", 2, 2),
        ("0", 2, 1),
        ("1", 2, 2),
        ("DX1", 1, 2),
        ("dx1", 3, 1),
    ]


def test_unseen_categories(spark, few):
    assert rows(profiling.unseen_categories(spark, few)) == [
        ("patient_smoker", "no", 2, 0.4)
    ]


def test_column_roles(spark, few):
    actual = {
        row.column_name: row[-2:]
        for row in profiling.column_roles(spark, few).collect()
    }
    assert [
        actual[name] for name in ("age", "sex", "name", "scholarship", "target")
    ] == [
        ("numeric", 2),
        ("categorical", 0),
        ("dropped", 3),
        ("categorical", 4),
        ("label", 1),
    ]


def test_binarize_label(spark, few):
    assert rows(preparation.binarize_label(spark, few)) == [
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 0),
    ]


def test_feature_drift(spark, few):
    actual = {row[:2]: row[2:] for row in profiling.feature_drift(spark, few).collect()}
    psi = 0.5 * math.log(2) + (0.5 - 1e-4) * math.log(5000)
    assert actual["2024-02", "patient_smoker"] == pytest.approx((1, 0, psi))
    assert actual["2024-01", "treated_with_drugs"] == (4, 0, 0)
    assert actual["2024-01", "z"] == (4, 4, 0)


def test_best_candidate(spark, few):
    assert rows(evaluation.best_candidate(spark, few)) == [
        ("tree", 2, 2, "flat", 1.0, 1.0)
    ]


def test_evaluate_by_condition(spark, few):
    assert [
        row[:6] + row[-1:] for row in rows(evaluation.evaluate_by_condition(spark, few))
    ] == [
        (1, 7, 2, 1, 1, 0, 1.0),
        (1, 8, 0, 0, 2, 2, 0.875),
        (2, 7, 1, 0, 2, 1, 1.0),
        (2, 8, 0, 0, 2, 2, 1.0),
    ]


def test_evaluate_on_followups(spark, few):
    actual = evaluation.evaluate_on_followups(spark, few).select(
        "month", "tp", "fp", "tn", "fn"
    )
    assert rows(actual) == [("2024-01", 1, 0, 1, 0), ("2024-02", 0, 1, 0, 0)]


def test_tune_threshold(spark, few):
    assert rows(evaluation.tune_threshold(spark, few)) == [
        (1, 0.3, 0.8, 1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5),
        (2, 0.3, 1.0, 2, 0, 2, 0, 1.0, 1.0, 1.0, 2 / 3),
    ]


def test_winner_significance(spark, few):
    (actual,) = rows(evaluation.winner_significance(spark, few))
    assert actual == pytest.approx(
        (1, 2, 2, 2, 1.0, 0.625, math.sqrt(9 / 64 + 1 / 64), False)
    )
