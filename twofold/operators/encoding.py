"""Feature vector encoding: numeric slots first, followed by one-hot encoded categories.

Encoded rows stay compact: each stores its numeric values and one code per categorical column, and
a ``FeatureLayout`` maps these to slots in the feature vector.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from twofold.functions.sql import typed_array, literal, quote_identifiers
from twofold.operators.categories import CategoryIndex, CategoryIndexer
from twofold.operators.cleaning import require_columns
from twofold.operators.fits import FIT, FULL_FIT, with_fit_id
from twofold.operators.numbers import NumberImputation, NumberImputer
from twofold.operators.roles import ColumnRoles
from twofold.runtime.stages import FittedStage, Stage
from twofold.runtime.tasks import run_concurrently
from twofold.sources.tables import create_small_table

NUMBERS, CODES = "_numbers", "_codes"


@dataclass(frozen=True)
class FeatureLayout:
    """The number of numeric slots and the one-hot size of each categorical column for a fit."""

    n_numbers: int
    sizes: tuple[int, ...]

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return self.n_numbers + sum(self.sizes)

    @property
    def offsets(self) -> tuple[int, ...]:
        """The start index of each categorical column in the feature vector."""
        return tuple(accumulate(self.sizes, initial=self.n_numbers))[:-1]


@dataclass(eq=False)
class Encoder(Stage):
    """Fits an ``Encoding`` on training data."""

    numbers: NumberImputer
    categories: CategoryIndexer

    def _fit(self, dataset: DataFrame) -> Encoding:
        require_columns(dataset, [*self.numbers.columns, *self.categories.columns])
        imputation, category_index = run_concurrently(
            dataset.sparkSession,
            lambda: self.numbers.fit(dataset),
            lambda: self.categories.fit(dataset),
        )
        return Encoding(imputation, category_index)


def standard_encoder(roles: ColumnRoles) -> Encoder:
    """Build the default encoder.

    Numeric features are median-imputed and standardised. Categorical features are mode-imputed and
    indexed in sorted order.
    """
    return Encoder(
        NumberImputer(roles.numeric, "median", standardize=True),
        CategoryIndexer(
            roles.categorical, "value", fill_missing=True, upper_case=roles.upper_case
        ),
    )


def indexed_encoder(roles: ColumnRoles) -> Encoder:
    """Build an encoder that indexes categories by descending frequency.

    Categories are matched exactly. Numeric features are mean-imputed and left unscaled.
    """
    return Encoder(
        NumberImputer(roles.numeric, "mean", fallback=0.0),
        CategoryIndexer(roles.categorical, "frequency"),
    )


@dataclass(eq=False)
class Encoding(FittedStage):
    """Fitted fill values, scales and vocabularies. ``transform`` adds the ``features`` vector."""

    numbers: NumberImputation
    categories: CategoryIndex

    def numeric_columns(self, fit_id: int = FULL_FIT) -> list[str]:
        """Return the numeric columns in a fit's feature vector, i.e. those it can impute."""
        return [
            name for name in self.numbers.scalings if self.numbers.scaling(name, fit_id)
        ]

    def layout(self, fit_id: int = FULL_FIT) -> FeatureLayout:
        """Return the feature vector layout for a fit."""
        index = self.categories
        sizes = (index.vocabulary(name, fit_id).size for name in index.vocabularies)
        return FeatureLayout(len(self.numeric_columns(fit_id)), tuple(sizes))

    def encode(
        self, df: DataFrame, fit_ids: Sequence[int] = (FULL_FIT,), looped: bool = False
    ) -> DataFrame:
        """Add ``_numbers`` and ``_codes``, encoded with each row's fit (one of ``fit_ids``)."""
        require_columns(df, [*self.numbers.scalings, *self.categories.vocabularies])
        numbers_expr = self.numbers.slot_array(fit_ids, looped)
        code_cols = [f"_code_{i}" for i in range(len(self.categories.vocabularies))]
        return (
            self.categories.with_codes(with_fit_id(df), code_cols)
            .selectExpr(
                "*",
                f"{numbers_expr} AS {NUMBERS}",
                f"{typed_array(code_cols, 'INT')} AS {CODES}",
            )
            .drop(*code_cols)
        )

    def cells(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the ``position`` and ``value`` of every numeric slot and active one-hot slot."""
        layout = self.layout()
        entries = [(i, f"{NUMBERS}[{i}]") for i in range(layout.n_numbers)] + [
            (f"{offset} + nullif({CODES}[{i}], -1)", "1D")
            for i, offset in enumerate(layout.offsets)
        ]
        entries_expr = typed_array(
            (
                f"struct({position} AS position, {value} AS value)"
                for position, value in entries
            ),
            "STRUCT<position: INT, value: DOUBLE>",
        )
        exploded_df = self.encode(df).selectExpr(
            *quote_identifiers(key), f"inline({entries_expr})"
        )
        return exploded_df.filter("position IS NOT NULL")

    def slots(self, spark: SparkSession, fit_id: int = FULL_FIT) -> DataFrame:
        """Return the ``feature`` name, source column and fitted parameters per ``position``."""
        rows = []
        for position, name in enumerate(self.numeric_columns(fit_id)):
            scaling = self.numbers.scaling(name, fit_id)
            rows.append(
                (position, name, None, scaling.fill, scaling.center, scaling.scale)
            )
        names = list(self.categories.vocabularies)
        offsets = self.layout(fit_id).offsets
        vocabularies = [self.categories.vocabulary(name, fit_id) for name in names]
        for name, offset, vocab in zip(names, offsets, vocabularies):
            for code, value in enumerate(vocab.values or ()):
                is_mode = float(code == vocab.mode)
                rows.append((offset + code, name, value, is_mode, 0.0, 1.0))
        slots_df = create_small_table(
            spark,
            rows,
            "position INT, column_name STRING, category STRING, "
            "fill_value DOUBLE, center DOUBLE, scale DOUBLE",
        )
        if self.categories.entries is not None:
            modes_expr = literal([vocab.mode for vocab in vocabularies])
            slots_df = slots_df.union(
                self.categories.entries.filter(f"{FIT} = {fit_id}").selectExpr(
                    f"{literal(offsets)}[feature] + code",
                    f"{literal(names)}[feature]",
                    "value",
                    f"DOUBLE(code = {modes_expr}[feature])",
                    "0D",
                    "1D",
                )
            )
        feature_expr = "coalesce('cat__' || column_name || '_' || category, 'num__' || column_name)"
        return slots_df.selectExpr(
            "position", f"{feature_expr} AS feature", "* EXCEPT (position)"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        assembled_df = with_feature_vector(self.encode(dataset), self.layout())
        return assembled_df.selectExpr(*quote_identifiers(dataset.columns), "features")


def with_feature_vector(encoded_df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Assemble one fit's ``features`` as a ``pyspark.ml`` vector, sparse if high-dimensional."""
    numeric_cols = {
        f"_number_{i}": expr(f"{NUMBERS}[{i}]") for i in range(layout.n_numbers)
    }
    sizes = {i: size for i, size in enumerate(layout.sizes) if size}
    # Size metadata lets OneHotEncoder skip a scan. The last index means unknown and is dropped.
    index_cols = [
        expr(f"pmod({CODES}[{i}], {size + 1})").alias(
            f"_index_{i}",
            metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
        )
        for i, size in sizes.items()
    ]
    df = encoded_df.withColumns(numeric_cols).select("*", *index_cols)
    one_hot_cols = [f"_block_{i}" for i in sizes]
    if one_hot_cols:
        encoder = OneHotEncoder(
            inputCols=[f"_index_{i}" for i in sizes], outputCols=one_hot_cols
        )
        df = encoder.fit(df).transform(df)
    assembled_df = VectorAssembler(
        inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"
    ).transform(df)
    return assembled_df.selectExpr(
        *quote_identifiers(encoded_df.columns), "features"
    ).withMetadata("features", {"ml_attr": {"num_attrs": layout.width}})
