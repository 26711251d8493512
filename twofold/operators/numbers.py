"""Impute and scale numeric features using statistics from the training rows.

The ``pyspark.ml`` equivalents behave differently: their median is approximate and never
interpolated, they use the sample standard deviation, and they fail on an all-missing column.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from twofold.functions.sql import typed_array, literal
from twofold.functions.values import as_number
from twofold.operators.cleaning import require_columns
from twofold.operators.fits import FIT, FULL_FIT, per_fit_expr, with_fit_id
from twofold.operators.ordering import BUCKET_SUMMARY, buckets_by_group, values_at_ranks
from twofold.runtime.stages import FittedStage, Stage

BUCKET_WIDTH = 0.01
_BUCKET = ("signum(value)", f"floor(ln(abs(value)) / {BUCKET_WIDTH}D)")
STABLE_BITS = 42
# Above this many columns, the generated method is too large to JIT-compile and a loop is faster.
# With per-fit state lookups, it becomes too large with only a handful of columns.
MAX_INLINE_COLUMNS = 36


@dataclass(frozen=True)
class ColumnStats:
    """Summary statistics for a column with at least one non-missing value."""

    n_values: int
    n_missing: int
    mean: float
    variance: float
    median: float | None = None

    def after_filling(self, fill_value: float) -> tuple[float, float]:
        """Return the mean and population standard deviation after imputing ``fill_value``."""
        missing_rate = self.n_missing / (self.n_values + self.n_missing)
        delta = fill_value - self.mean
        variance = (1 - missing_rate) * (self.variance + missing_rate * delta * delta)
        return self.mean + missing_rate * delta, math.sqrt(variance)


def summarize(
    table: DataFrame, columns: Sequence[str], medians: bool = True
) -> dict[tuple[int, str], ColumnStats]:
    """Compute statistics keyed by ``(fit, column)``, omitting all-missing columns.

    One scan computes the moments and a log-scale histogram. That is enough to get the exact median
    of discrete columns such as codes and counts; only the remaining columns are scanned again.
    """
    require_columns(table, columns)
    if not columns:
        return {}
    select_values = partial(_select_group_values, table, columns)
    moments = ["count(*) AS n_rows", "avg(value) AS mean", "var_pop(value) AS variance"]
    histogram = (
        select_values(range(len(columns)))
        .groupBy("group_id", *map(expr, _BUCKET if medians else []))
        .agg(*map(expr, [*BUCKET_SUMMARY, *moments]))
        .collect()
    )
    bucket_stats = defaultdict(list)
    for row in histogram:
        bucket_stats[row.group_id].append(row)
    buckets = buckets_by_group(histogram)
    summaries = {group: _merge_stats(bucket_stats[group]) for group in buckets}

    if medians:
        median_ranks = {
            g: ((s.n_values - 1) // 2, s.n_values // 2) for g, s in summaries.items()
        }
        targets = [
            (group, rank) for group, ranks in median_ranks.items() for rank in ranks
        ]
        rank_values = values_at_ranks(select_values, buckets, targets)
        for group, (lower, upper) in median_ranks.items():
            median = rank_values[group, lower] / 2 + rank_values[group, upper] / 2
            summaries[group] = replace(summaries[group], median=median)
    return {
        (g // len(columns), columns[g % len(columns)]): s for g, s in summaries.items()
    }


def exact_quantiles(
    table: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Return each column's ``n_bins - 1`` quantile cut points (an empty list if all missing)."""
    require_columns(table, columns)
    if not columns:
        return {}
    select_values = partial(_select_group_values, table.drop(FIT), columns)
    histogram = select_values(range(len(columns))).groupBy(
        "group_id", *map(expr, _BUCKET)
    )
    buckets = buckets_by_group(histogram.agg(*map(expr, BUCKET_SUMMARY)).collect())
    sizes = {
        g: sum(b.n_values for b in group_buckets)
        for g, group_buckets in buckets.items()
    }
    targets = [
        (g, (k * n - 1) // n_bins) for g, n in sizes.items() for k in range(1, n_bins)
    ]
    rank_values = values_at_ranks(select_values, buckets, targets)
    quantiles = {name: [] for name in columns}
    for group, rank in targets:
        quantiles[columns[group % len(columns)]].append(rank_values[group, rank])
    return quantiles


@dataclass(frozen=True)
class Scaling:
    """Parameters for encoding one feature as ``(coalesce(value, fill) - center) / scale``."""

    fill: float
    center: float = 0.0
    scale: float = 1.0


@dataclass(eq=False)
class NumberImputer(Stage):
    """Estimator that imputes null and NaN with the exact median or mean, optionally standardizing.

    A column with no training values stays null unless ``fallback`` provides a fill value. Outputs
    replace the input columns, or are added as new columns if ``suffix`` is set.
    """

    columns: Sequence[str]
    strategy: Literal["median", "mean"] = "median"
    standardize: bool = False
    fallback: float | None = None
    suffix: str = ""

    def _fit(self, dataset: DataFrame) -> NumberImputation:
        if self.strategy not in ("median", "mean"):
            raise ValueError(
                f"unknown strategy {self.strategy!r}; use 'median' or 'mean'"
            )
        scalings: dict[str, dict[int, Scaling]] = {name: {} for name in self.columns}
        summaries = summarize(dataset, self.columns, medians=self.strategy == "median")
        for (fit, name), summary in summaries.items():
            fill_value = getattr(summary, self.strategy)
            moments = (
                _round_center_and_scale(*summary.after_filling(fill_value))
                if self.standardize
                else ()
            )
            scalings[name][fit] = Scaling(fill_value, *moments)
        return NumberImputation(scalings, self.standardize, self.fallback, self.suffix)


@dataclass(eq=False)
class NumberImputation(FittedStage):
    """Fitted imputer that holds ``scalings`` by column and fit and applies them as a projection."""

    scalings: dict[str, dict[int, Scaling]]
    standardize: bool
    fallback: float | None
    suffix: str

    def scaling(self, name: str, fit: int) -> Scaling | None:
        """Return a column's scaling for a fit, or None if it has none and there is no fallback."""
        default = None if self.fallback is None else Scaling(self.fallback)
        return self.scalings[name].get(fit, default)

    def slot_array(self, fits: Sequence[int], force_loop: bool = False) -> str:
        """Build a SQL array of the encoded columns, omitting those the row's fit cannot impute.

        Set ``force_loop`` to minimize the generated code added to a plan that is already large.
        """
        names = [
            name
            for name in self.scalings
            if any(self.scaling(name, fit) for fit in fits)
        ]
        states = {fit: [self._state(name, fit) for name in names] for fit in fits}
        if len(names) <= (
            MAX_INLINE_COLUMNS if len(fits) == 1 and not force_loop else 0
        ):
            elements = [
                _impute_and_scale_expr(
                    as_number(name),
                    per_fit_expr({fit: states[fit][index] for fit in fits}),
                )
                for index, name in enumerate(names)
            ]
            array_expr = typed_array(elements, "DOUBLE")
        else:
            values = typed_array(map(as_number, names), "DOUBLE")
            array_expr = f"zip_with({values}, {per_fit_expr(states)}, (x, state) -> {_impute_and_scale_expr('x', 'state')})"
        all_imputable = all(self.scaling(name, fit) for name in names for fit in fits)
        return array_expr if all_imputable else f"array_compact({array_expr})"

    def _state(self, name: str, fit: int) -> tuple[float | None, ...]:
        scaling = self.scaling(name, fit)
        return astuple(scaling) if scaling else (None, None, 1.0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.scalings)
        outputs = {}
        for name in self.scalings:
            value = as_number(name)
            if self.standardize or self.scaling(name, FULL_FIT):
                value = _impute_and_scale_expr(
                    value, literal(self._state(name, FULL_FIT))
                )
            outputs[name + self.suffix] = expr(value)
        return dataset.withColumns(outputs)


def _select_group_values(
    table: DataFrame, columns: Sequence[str], groups: Iterable[int]
) -> DataFrame:
    """Unpivot the groups' columns into ``value`` rows. ``group_id`` encodes the fit and column."""
    indices = sorted({group % len(columns) for group in groups})
    stack_args = ", ".join(f"{index}, {as_number(columns[index])}" for index in indices)
    return (
        with_fit_id(table)
        .selectExpr(FIT, f"stack({len(indices)}, {stack_args}) AS (place, value)")
        .selectExpr(f"{FIT} * {len(columns)} + place AS group_id", "value")
    )


def _impute_and_scale_expr(value: str, state: str) -> str:
    return f"(coalesce({value}, get({state}, 0)) - get({state}, 1)) / get({state}, 2)"


def _merge_stats(bucket_stats: list[Row]) -> ColumnStats:
    non_empty = [bucket for bucket in bucket_stats if bucket.n_values]
    n_values = sum(bucket.n_values for bucket in non_empty)
    n_missing = sum(bucket.n_rows for bucket in bucket_stats) - n_values
    if len(non_empty) == 1 and non_empty[0].low == non_empty[0].high:
        return ColumnStats(n_values, n_missing, non_empty[0].low, 0.0)
    non_empty.sort(key=lambda bucket: bucket.low)
    mean = sum(bucket.n_values * bucket.mean for bucket in non_empty) / n_values
    sum_sq = sum(
        b.n_values * (b.variance + (b.mean - mean) * (b.mean - mean)) for b in non_empty
    )
    return ColumnStats(n_values, n_missing, mean, sum_sq / n_values)


def _round_center_and_scale(mean: float, stddev: float) -> tuple[float, float]:
    """Round off the low-order bits of the center and scale, which depend on summation order."""
    if not 0 < stddev < math.inf:
        return mean, stddev or 1.0
    step = math.ldexp(1.0, math.frexp(stddev)[1] - STABLE_BITS)
    return round(mean / step) * step, round(stddev / step) * step
