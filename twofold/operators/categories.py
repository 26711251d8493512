"""Imputation and indexing of categorical features using the training vocabulary."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc, expr

from twofold.functions.sql import literal, quote_identifiers
from twofold.functions.values import as_category
from twofold.operators.cleaning import require_columns
from twofold.operators.fits import FIT, FULL_FIT, per_fit_expr, with_fit_id
from twofold.operators.joins import join_lookup
from twofold.operators.ordering import with_position
from twofold.operators.profiling import category_counts
from twofold.runtime.stages import FittedStage, Stage
from twofold.runtime.storage import checkpoint

MAX_COLLECTED_VALUES = 2**14
MAX_INLINE_VALUES = 256
MAX_INLINE_LENGTH = 1024


@dataclass(eq=False)
class ModeImputer(Stage):
    """Computes each column's mode for imputing nulls, breaking ties by smallest value."""

    columns: Sequence[str]

    def _fit(self, dataset: DataFrame) -> ModeImputation:
        modes = dict(
            category_counts(dataset, self.columns)
            .groupBy("feature")
            .agg(expr("min_by(value, struct(-n_rows, value))"))
            .collect()
        )
        return ModeImputation(
            {name: modes.get(i) for i, name in enumerate(self.columns)}
        )


@dataclass(eq=False)
class ModeImputation(FittedStage):
    """Imputes nulls with each column's mode, which is None if it had no training values."""

    modes: dict[str, str | None]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.modes)
        return dataset.withColumns(
            {
                name: expr(
                    f"coalesce({as_category(dataset.schema[name])}, {literal(mode)})"
                )
                for name, mode in self.modes.items()
            }
        )


@dataclass(frozen=True)
class Vocabulary:
    """A column's cardinality and the code of its mode for one fit.

    ``values`` lists the categories in code order, or is None if they are stored in a lookup table.
    """

    size: int = 0
    mode: int = -1
    values: tuple[str, ...] | None = ()


@dataclass(eq=False)
class CategoryIndexer(Stage):
    """Assigns each category a zero-based code, in code point order or by descending frequency.

    If ``fill_missing`` is set, nulls get the code of the most frequent category.
    """

    columns: Sequence[str]
    order: Literal["value", "frequency"] = "value"
    fill_missing: bool = False
    upper_case: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> CategoryIndex:
        if self.order not in ("value", "frequency"):
            raise ValueError(
                f"unknown order {self.order!r}; use 'value' or 'frequency'"
            )
        counts_df = category_counts(
            with_fit_id(dataset), self.columns, self.upper_case, by=[FIT]
        )
        short_value = expr(
            f"IF(octet_length(value) <= {MAX_INLINE_LENGTH}, value, NULL)"
        )
        rows = counts_df.withColumn("value", short_value).take(MAX_COLLECTED_VALUES + 1)
        vocab_by_key, lookup_df = (
            (self._list(rows), None)
            if _can_inline_vocabulary(rows)
            else self._tabulate(counts_df)
        )

        vocabularies: dict[str, dict[int, Vocabulary]] = {
            name: {} for name in self.columns
        }
        for (fit_id, feature_idx), vocab in vocab_by_key.items():
            vocabularies[self.columns[feature_idx]][fit_id] = vocab
        return CategoryIndex(
            vocabularies, lookup_df, self.fill_missing, tuple(self.upper_case)
        )

    def _list(self, count_rows: list[Row]) -> dict[tuple[int, int], Vocabulary]:
        by_frequency = defaultdict(list)
        for row in sorted(count_rows, key=lambda row: (-row.n_rows, row.value)):
            by_frequency[row[FIT], row.feature].append(row.value)
        vocab_by_key = {}
        for key, ranked_values in by_frequency.items():
            values = tuple(
                sorted(ranked_values) if self.order == "value" else ranked_values
            )
            vocab_by_key[key] = Vocabulary(
                len(values), values.index(ranked_values[0]), values
            )
        return vocab_by_key

    def _tabulate(
        self, counts_df: DataFrame
    ) -> tuple[dict[tuple[int, int], Vocabulary], DataFrame]:
        sort_cols = ["value"] if self.order == "value" else [desc("n_rows"), "value"]
        lookup_df = checkpoint(
            with_position(counts_df, [FIT, "feature"], sort_cols).selectExpr(
                FIT, "feature", "value", "n_rows", "CAST(position - 1 AS INT) AS code"
            )
        )
        stats_df = lookup_df.groupBy(FIT, "feature").agg(
            expr("count(*)"), expr("min_by(code, struct(-n_rows, code))")
        )
        vocab_by_key = {
            (fit_id, i): Vocabulary(*stats, None)
            for fit_id, i, *stats in stats_df.collect()
        }
        return vocab_by_key, lookup_df.drop("n_rows")


@dataclass(eq=False)
class CategoryIndex(FittedStage):
    """Fitted ``vocabularies``, keyed by column name and fit ID.

    Small vocabularies are inlined in the projection; larger ones are joined from the ``entries``
    lookup table. ``transform`` adds ``<column>_idx``, with one extra index for unknown values.
    """

    vocabularies: dict[str, dict[int, Vocabulary]]
    entries: DataFrame | None
    fill_missing: bool
    upper_case: tuple[str, ...]

    def vocabulary(self, name: str, fit_id: int = FULL_FIT) -> Vocabulary:
        """Return a column's vocabulary for the given fit."""
        return self.vocabularies[name].get(fit_id, Vocabulary())

    def with_codes(self, table: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add each column's code under its name in ``output_cols``; unknown values get -1."""
        require_columns(table, self.vocabularies)
        df, code_cols = with_fit_id(table), {}
        for i, (name, output_col) in enumerate(
            zip(self.vocabularies, output_cols, strict=True)
        ):
            category_expr = as_category(table.schema[name], name in self.upper_case)
            vocab_by_fit = self.vocabularies[name]
            if self.entries is None:
                values = per_fit_expr(
                    {fit_id: vocab.values for fit_id, vocab in vocab_by_fit.items()}
                )
                code = f"INT(array_position(CAST({values} AS ARRAY<STRING>), {category_expr})) - 1"
            else:
                code = f"_found_{i}"
                lookup_df = self.entries.filter(f"feature = {i}")
                lookup_df = lookup_df.selectExpr(
                    FIT, "value AS _value", f"code AS {code}"
                )
                df = df.selectExpr("*", f"{category_expr} AS _value")
                df = join_lookup(df, lookup_df, [FIT, "_value"]).drop("_value")
            if self.fill_missing:
                mode = per_fit_expr(
                    {fit_id: vocab.mode for fit_id, vocab in vocab_by_fit.items()}
                )
                code = f"IF({as_category(table.schema[name])} IS NULL, {mode}, {code})"
            code_cols[output_col] = expr(f"coalesce({code}, -1)")
        return df.withColumns(code_cols).selectExpr(
            *quote_identifiers(dict.fromkeys([*table.columns, *code_cols]))
        )

    def indicators(self, table: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the one-hot ``width`` and active position, if any, per row and ``feature``."""
        code_cols = {name: f"_code_{i}" for i, name in enumerate(self.vocabularies)}
        stack_args = ", ".join(
            f"{literal(name)}, {self.vocabulary(name).size}, nullif({code_col}, -1)"
            for name, code_col in code_cols.items()
        )
        return self.with_codes(table, list(code_cols.values())).selectExpr(
            *quote_identifiers(key),
            f"stack({len(code_cols)}, {stack_args}) AS (feature, width, hot_position)",
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sizes = {
            f"{name}_idx": self.vocabulary(name).size for name in self.vocabularies
        }
        return self.with_codes(dataset, list(sizes)).withColumns(
            {
                output_col: expr(f"IF({quoted_col} < 0, {size}, {quoted_col})")
                for (output_col, size), quoted_col in zip(
                    sizes.items(), quote_identifiers(sizes)
                )
            }
        )


def _can_inline_vocabulary(count_rows: list[Row]) -> bool:
    """Return whether all values were collected and fit the inline length and cardinality limits."""
    sizes = Counter((row[FIT], row.feature) for row in count_rows)
    return (
        len(count_rows) <= MAX_COLLECTED_VALUES
        and all(row.value is not None for row in count_rows)
        and all(size <= MAX_INLINE_VALUES for size in sizes.values())
    )
