"""Test AUC computed from batched score arrays against a brute-force pairwise reference."""

import pytest

from tests.support import to_sorted_pandas, pairwise_auc
from twofold.plans import bulk_auc


def test_auc_per_series_is_exact_across_score_bands(spark, monkeypatch):
    monkeypatch.setattr(bulk_auc, "ROWS_PER_BAND", 200)
    scored_df = spark.range(0, 3000, numPartitions=3).selectExpr(
        "INT(id % 3) AS series",
        "IF(id % 3 = 2, 1, pmod(hash(id), 2)) AS label",
        "IF(id % 50 = 0, NULL, hash(id, 1) % 40 / 8) AS score",
    )
    boundaries = bulk_auc.compute_band_boundaries(scored_df, 1000)
    actual = to_sorted_pandas(
        bulk_auc.roc_auc_by_series(scored_df, [boundaries, [], boundaries]), "series"
    )
    non_null_groups = [
        group for _, group in to_sorted_pandas(scored_df).dropna().groupby("series")
    ]
    assert len(boundaries) == 4 and actual.roc_auc.isna().tolist() == [
        False,
        False,
        True,
    ]
    assert (actual.n_positive + actual.n_negative).tolist() == list(
        map(len, non_null_groups)
    )
    expected = [pairwise_auc(group.label, group.score) for group in non_null_groups[:2]]
    assert actual.roc_auc[:2].tolist() == pytest.approx(expected, abs=1e-12)
