"""SQL expressions for additive scores, which sum one term per feature slot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from twofold.functions.sql import literal
from twofold.models.base import batch_compute_column
from twofold.models.matrix import MAX_ABS_VALUE, Matrix
from twofold.operators.encoding import CODES, NUMBERS, FeatureLayout
from twofold.operators.fits import per_fit_expr

# Above this limit, the generated method is too long for the JVM to compile, and a loop is faster.
MAX_UNROLLED_TERMS = 12
# Above this limit, indicator weights would bloat the query plan, so a Python UDF looks them up.
MAX_INLINE_SLOTS = 2**13


@dataclass(frozen=True)
class Terms:
    """An intercept, a row of ``parameters`` per slot, and per-slot indicator weights (``steps``)."""

    constant: float
    parameters: np.ndarray
    steps: np.ndarray


def with_additive_score(
    encoded: DataFrame,
    output_col: str,
    numeric_term: str,
    terms: Mapping[int, Terms],
    layouts: Mapping[int, FeatureLayout],
) -> DataFrame:
    """Add a score column computed from the terms of each encoded row's fit.

    ``numeric_term`` is a SQL template over the feature value ``{x}`` and parameter array ``{p}``.
    """
    numeric_params = {
        fit: terms[fit].parameters[: layout.n_numbers]
        for fit, layout in layouts.items()
    }
    intercept = per_fit_expr(
        {fit: fit_terms.constant for fit, fit_terms in terms.items()}
    )
    exprs = [intercept, *_numeric_terms(numeric_term, numeric_params)]
    if sum(layout.width for layout in layouts.values()) > MAX_INLINE_SLOTS:
        weights = {fit: fit_terms.steps for fit, fit_terms in terms.items()}
        indicator_score = batch_compute_column(
            encoded.sparkSession, _indicator_steps, weights, layouts
        )
        return encoded.withColumn(
            output_col, expr(_balanced_sum(exprs)) + indicator_score
        )
    return encoded.withColumn(
        output_col, expr(_balanced_sum([*exprs, *_indicator_terms(terms, layouts)]))
    )


def _indicator_terms(
    terms: Mapping[int, Terms], layouts: Mapping[int, FeatureLayout]
) -> list[str]:
    weights: dict[int, dict[int, list[float]]] = {}
    for fit, layout in layouts.items():
        for index, (offset, size) in enumerate(zip(layout.offsets, layout.sizes)):
            weights.setdefault(index, {})[fit] = [
                0.0,
                *terms[fit].steps[offset : offset + size],
            ]
    return [
        f"{per_fit_expr(weights_by_fit)}[{CODES}[{index}] + 1]"
        for index, weights_by_fit in weights.items()
    ]


def _indicator_steps(steps: np.ndarray, matrix: Matrix) -> np.ndarray:
    return replace(matrix, numbers=np.zeros_like(matrix.numbers)).times(steps)


def _numeric_terms(template: str, parameters: Mapping[int, np.ndarray]) -> list[str]:
    def format_term(value_expr: str, params_expr: str) -> str:
        limit = literal(MAX_ABS_VALUE)
        return f"({template.format(x=f'greatest(least({value_expr}, {limit}), -{limit})', p=params_expr)})"

    first_params, *other_params = parameters.values()
    if not other_params and len(first_params) <= MAX_UNROLLED_TERMS:
        return [
            format_term(f"{NUMBERS}[{slot}]", literal(slot_params))
            for slot, slot_params in enumerate(first_params)
        ]
    params_array = f"CAST({per_fit_expr(parameters)} AS ARRAY<ARRAY<DOUBLE>>)"
    terms_array = (
        f"zip_with({NUMBERS}, {params_array}, (x, p) -> {format_term('x', 'p')})"
    )
    return [f"aggregate({terms_array}, 0D, (total, term) -> total + term)"]


def _balanced_sum(terms: Sequence[str]) -> str:
    """Sum terms as a balanced tree, since a chain of hundreds of terms overflows Spark's stack."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )
