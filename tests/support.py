"""Comparison helpers and single-machine reference implementations of the library's Spark computations."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from twofold.operators.roles import ColumnRoles
from twofold.runtime.storage import find, get_shared_folder


def rows(df):
    """Collect a DataFrame as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def to_sorted_pandas(df, *order):
    """Convert a DataFrame to pandas, sorting by the ``order`` columns if given."""
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(order), ignore_index=True) if order else pdf


def read_test_table(data_dir, name):
    """Read a Parquet test table into pandas."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_checkpoint_dirs(spark):
    """Return the directories of all existing checkpoints."""
    get_shared_folder(spark)
    return set(find(spark, f"{spark.sparkContext.getCheckpointDir()}/rdd-*"))


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's columns, types and rows match DuckDB's result for ``sql``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        expected = conn.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    exact_cols = [field.name for field in actual.schema if field.type != "double"]
    sort_keys = [
        (name, "ascending")
        for name in dict.fromkeys([*exact_cols, *actual.column_names])
    ]
    pd.testing.assert_frame_equal(
        actual.sort_by(sort_keys).to_pandas(),
        expected.sort_by(sort_keys).to_pandas(),
        rtol=1e-9,
        atol=1e-7,
    )


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every positive-negative pair, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def mean_log_loss(labels, probabilities):
    return -np.log(
        np.where(np.asarray(labels) == 1, probabilities, 1 - probabilities)
    ).mean()


def standard_matrix(train_pdf, test_pdf, roles):
    """Return the feature matrix for ``test_pdf`` using the standard encoding fitted on ``train_pdf``."""
    columns = []
    for name in roles.numeric:
        if train_pdf[name].notna().any():
            median = train_pdf[name].median()
            imputed = train_pdf[name].fillna(median)
            scale = imputed.std(ddof=0) if imputed.nunique() > 1 else 1
            columns.append((test_pdf[name].fillna(median) - imputed.mean()) / scale)
    for name in roles.categorical:
        train_values = train_pdf[name]
        test_values = test_pdf[name]
        if name in roles.upper_case:
            train_values = train_values.str.upper()
            test_values = test_values.str.upper()
        for value in sorted(train_values.dropna().unique()):
            columns.append(test_values.fillna(min(train_values.mode())) == value)
    return np.column_stack(columns).astype(float)


def naive_bayes_log_odds(x_train, labels, x_test):
    var_smoothing = 1e-9 * x_train.var(axis=0).max()
    log_likelihoods = []
    for label in (0, 1):
        x_class = x_train[labels == label]
        variance = x_class.var(axis=0) + var_smoothing
        log_likelihoods.append(
            -np.log(variance) / 2
            - (x_test - x_class.mean(axis=0)) ** 2 / (2 * variance)
        )
    return np.log(labels.mean() / (1 - labels.mean())) + (
        log_likelihoods[1] - log_likelihoods[0]
    ).sum(axis=1)


def logistic_probabilities(x_train, labels, x_test, penalty):
    """Score ``x_test`` with an L2 logistic regression (30 full Newton steps, unpenalized intercept)."""
    x_train, x_test = (np.column_stack([m, np.ones(len(m))]) for m in (x_train, x_test))
    ridge = np.append(np.full(x_train.shape[1] - 1, penalty), 0)
    weights = np.zeros(x_train.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * (probs * (1 - probs)) @ x_train + np.diag(ridge)
        weights -= np.linalg.solve(
            hessian, x_train.T @ (probs - labels) + ridge * weights
        )
    return 1 / (1 + np.exp(-x_test @ weights))


def squared_distances(queries, points):
    return ((queries[:, None, :] - points[None, :, :]) ** 2).sum(axis=2)


TOY_ROLES = ColumnRoles(
    "y", numeric=("u", "v", "flat", "void"), categorical=("kind", "blank"), key=("id",)
)
TOY_SCHEMA = "id LONG, u DOUBLE, v DOUBLE, flat INT, void DOUBLE, kind STRING, blank STRING, y INT"


def toy_table(spark, n_rows=600, seed=0, noise=0.1):
    """Generate rows with a noisy label: 1 if ``u`` and ``v`` have the same sign or ``kind`` is 'rare'.

    The data includes nulls, NaN, ties, a constant column and two all-null columns.
    """
    rng = np.random.default_rng(seed)
    records = []
    for row_id in range(n_rows):
        u, v = rng.normal(size=2).round(1).tolist()
        kind = str(
            rng.choice(["a", "A", "b ", "é", "rare"], p=[0.4, 0.2, 0.2, 0.15, 0.05])
        )
        label = int((u * v > 0 or kind == "rare") != (rng.random() < noise))
        u = None if row_id % 41 == 0 else float("nan") if row_id % 43 == 0 else u
        records.append(
            (row_id, u, v, 7, None, None if row_id % 37 == 0 else kind, None, label)
        )
    return spark.createDataFrame(records, TOY_SCHEMA)
