"""Test the quadratic discriminant classifier against its closed-form posterior."""

import random

import numpy as np

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    column,
    documents,
    random_text,
)
from tests.support import to_sorted_pandas, rows
from twofold.llm.quality import (
    STATISTICS,
    FittedDiscriminant,
    QuadraticDiscriminant,
    compute_text_statistics,
    with_labels,
)
from twofold.sources.tables import create_small_table


def test_text_statistics_match_known_values(spark):
    (row,) = compute_text_statistics(documents(spark, ["Go go 42!\n#tag."])).collect()
    ratios = [1 / 12, 2 / 12, 1 / 12, 1 / 12, 1 / 12, 2 / 4, 0, 3 / 4, 1 / 4, 0]
    np.testing.assert_allclose(
        row.statistics, [*np.log([4, 3, 2]), *np.arcsin(np.sqrt(ratios))]
    )


def test_reloaded_model_matches_regularized_gaussian_posterior(spark, folder):
    rng = np.random.default_rng(0)
    labels = (rng.random(300) < 0.7).astype(int)
    features = rng.normal(size=(300, len(STATISTICS))) * (1 + labels[:, None] / 4) + 3
    records = zip(range(300), features.tolist(), labels.tolist())
    train_df = create_small_table(
        spark, records, "doc_id LONG, statistics ARRAY<DOUBLE>, label INT"
    )
    QuadraticDiscriminant(pooling=0.2, shrinkage=0.3).fit(train_df.repartition(3)).save(
        folder
    )

    shrinkage_target = np.diag(features.var(axis=0))
    class_samples = [features[labels == label] for label in (0, 1)]
    scatter_matrices = [
        np.cov(samples.T, bias=True) * len(samples) + shrinkage_target
        for samples in class_samples
    ]
    densities = []
    for samples, scatter in zip(class_samples, scatter_matrices):
        blended_covariance = (
            0.8 * scatter / (len(samples) + 1) + 0.2 * sum(scatter_matrices) / 302
        )
        covariance = 0.7 * blended_covariance + 0.3 * shrinkage_target
        centered = features - samples.mean(axis=0)
        sq_distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            (len(samples) + 1)
            * np.exp(-sq_distances / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    actual = collect_by_id(FittedDiscriminant.load(folder).transform(train_df))
    np.testing.assert_allclose(
        column(actual, "score"), densities[1] / sum(densities), atol=1e-9
    )


def test_edge_case_rows_and_labels_produce_valid_scores(spark):
    texts = [
        random_text(random.Random(size), size) for size in (30, 40, 50, 100_000)
    ] + EDGE_CASE_TEXTS
    docs = with_edge_cases(documents(spark, texts))
    statistics_df = compute_text_statistics(docs).cache()
    label_rows = [(2, 1), (2, 1), (3, 0), (3, 1), (4, None), (5, 7), (None, 1), (99, 0)]
    labelled_df = with_labels(
        statistics_df, create_small_table(spark, label_rows, "doc_id LONG, quality INT")
    )
    assert rows(labelled_df.select("label")) == [(1,)]

    single_class_scores = to_sorted_pandas(
        QuadraticDiscriminant().fit(labelled_df).transform(statistics_df)
    )
    assert (
        len(single_class_scores) == docs.count()
        and single_class_scores.score.between(0, 1).all()
    )
    no_label_scores = to_sorted_pandas(
        QuadraticDiscriminant().fit(labelled_df.limit(0)).transform(statistics_df)
    )
    assert set(no_label_scores.score) == {0.5}
