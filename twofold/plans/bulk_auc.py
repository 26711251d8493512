"""Exact ROC AUC at scale, shuffling scores as sorted arrays instead of individual rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from twofold.models.matrix import group_indices_by_key, pack_records, unpack_records
from twofold.operators.evaluation import auc_from_bands
from twofold.operators.ordering import BAND
from twofold.runtime.tasks import settle_worker, ship_package

ROWS_PER_BAND = 2**21
SORT_BATCH_ROWS = 2**20

_SCORE_COUNT_DTYPE = np.dtype([("score", "f8"), ("n_rows", "u4")])
_RUNS_SCHEMA = f"series INT, {BAND} BIGINT, label INT, ties BINARY"
_BANDS_SCHEMA = (
    f"series INT, {BAND} BIGINT, n_positive BIGINT, n_negative BIGINT, wins DOUBLE"
)


def compute_band_boundaries(scored_df: DataFrame, n_rows: int) -> list[float]:
    """Return score boundaries for task-sized bands. They affect load balancing, not the AUC."""
    n_bands = -(-n_rows // ROWS_PER_BAND)
    quantiles = [band / n_bands for band in range(1, n_bands)]
    return (
        scored_df.approxQuantile("score", quantiles, 0.05 / n_bands)
        if quantiles
        else []
    )


def roc_auc_by_series(
    scored_df: DataFrame, limits: Sequence[Sequence[float]]
) -> DataFrame:
    """Compute ``roc_auc`` per ``series``, a zero-based index into the band boundaries ``limits``."""
    ship_package(scored_df.sparkSession)
    label_expr = "IF(label IN (0, 1) AND score IS NOT NULL, INT(label), -1) AS label"
    band_counts_df = (
        scored_df.selectExpr("series", label_expr, "nvl(DOUBLE(score), 0) AS score")
        .mapInArrow(partial(_build_sorted_runs, limits), _RUNS_SCHEMA)
        .groupBy("series", BAND)
        .applyInArrow(lambda runs: _count_pairs(runs), _BANDS_SCHEMA)
    )
    return auc_from_bands(band_counts_df, ["series"])


def _build_sorted_runs(
    limits: Sequence[Sequence[float]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    settle_worker()
    for chunk in _buffer_batches(batches):
        series_ids, labels, scores = map(np.asarray, chunk.columns)
        keys = (3 * series_ids + labels + 1).astype(np.min_scalar_type(3 * len(limits)))
        for key, indices in group_indices_by_key(keys):
            values, counts = np.unique(scores.take(indices), return_counts=True)
            score_counts = np.empty(len(values), _SCORE_COUNT_DTYPE)
            score_counts["score"], score_counts["n_rows"] = values, counts
            bands, _, packed = pack_records(
                np.searchsorted(limits[key // 3], values), score_counts
            )
            series, label = (
                np.full(len(bands), n, np.int32) for n in (key // 3, key % 3 - 1)
            )
            yield pa.record_batch(
                {"series": series, BAND: bands, "label": label, "ties": packed}
            )


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= SORT_BATCH_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _count_pairs(runs: pa.Table) -> pa.Table:
    labels = np.asarray(runs["label"])
    by_class = (
        unpack_records(runs["ties"].filter(labels == label), _SCORE_COUNT_DTYPE)
        for label in (0, 1)
    )
    negatives, positives = (
        records.take(records["score"].argsort(kind="stable")) for records in by_class
    )
    cumulative_negatives = np.append(0, negatives["n_rows"].cumsum(dtype=np.int64))
    n_below, n_at_or_below = (
        cumulative_negatives.take(
            negatives["score"].searchsorted(positives["score"], side)
        )
        for side in ("left", "right")
    )
    counts = {
        "n_positive": [positives["n_rows"].sum(dtype=np.int64)],
        "n_negative": cumulative_negatives[-1:],
        "wins": [(n_below + n_at_or_below) / 2 @ positives["n_rows"]],
    }
    return pa.table({"series": runs["series"][:1], BAND: runs[BAND][:1]} | counts)
