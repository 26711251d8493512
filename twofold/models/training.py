"""Labelled, encoded training data that can be shared across models."""

from __future__ import annotations

import copy
import math
import threading
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from twofold.functions.sql import typed_array, quote, quote_identifiers
from twofold.functions.values import as_number, is_binary
from twofold.models.blocks import Blocks
from twofold.models.shards import RAW_NUMBERS, Scaler, Sharding
from twofold.operators.encoding import (
    CODES,
    NUMBERS,
    Encoder,
    Encoding,
    standard_encoder,
    with_feature_vector,
)
from twofold.operators.fits import (
    FIT,
    FULL_FIT,
    held_out_rows_per_fit,
    training_rows_per_fit,
)
from twofold.operators.roles import ColumnRoles
from twofold.operators.splitting import DRAW, FOLD, HOLDOUT, assign_folds
from twofold.runtime.storage import checkpoint
from twofold.runtime.tasks import run_concurrently, ensure_parallelism

VECTOR_CELLS_PER_TASK = 2**25


class TrainingSet:
    """Rows with fold assignments (see ``assign_folds``) and a separate encoding for each fit.

    Models that share a training set reuse its encodings and cached blocks. ``encoder`` also accepts
    an ``Encoding`` that is already fitted for these fits. Use as a context manager to release the
    cache on exit; fitted models and scored DataFrames remain valid afterwards.
    """

    def __init__(
        self,
        df: DataFrame,
        roles: ColumnRoles,
        fit_ids: Iterable[int] = (FULL_FIT,),
        encoder: Encoder | Encoding | None = None,
    ):
        self.spark = df.sparkSession
        partitioned_df = ensure_parallelism(df, DRAW)
        self.rows = df if partitioned_df is df else checkpoint(partitioned_df)
        self.roles, self.fits = roles, tuple(fit_ids)
        encoder = encoder or standard_encoder(roles)
        train_df = training_rows_per_fit(self.rows, self.fits)
        self.encoding, self._class_sizes = run_concurrently(
            self.spark,
            lambda: encoder if isinstance(encoder, Encoding) else encoder.fit(train_df),
            self._count_classes,
        )
        self.layouts = {fit_id: self.encoding.layout(fit_id) for fit_id in self.fits}
        self._validate()
        self._whole = self
        self._blocks: Blocks | None = None
        self._packing = threading.Lock()

    @classmethod
    def of_all_rows(
        cls, table: DataFrame, roles: ColumnRoles, encoder: Encoder | None = None
    ) -> TrainingSet:
        """Create a training set with a single fit on all rows and no holdout."""
        df = assign_folds(roles.select(table), None, roles.key, test_share=0, n_folds=1)
        return cls(df, roles, encoder=encoder)

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_: object) -> None:
        if self._blocks is not None:
            self._blocks.release()

    def only(self, fit_ids: Iterable[int]) -> TrainingSet:
        """Return a view restricted to the given fits."""
        view = copy.copy(self)
        view.fits = tuple(fit_ids)
        view.layouts = {fit_id: self.layouts[fit_id] for fit_id in view.fits}
        return view

    def n_rows(self, fit_id: int = FULL_FIT, labels: Sequence[int] = (0, 1)) -> int:
        """Return the number of training rows with the given labels for a fit."""
        return sum(
            count
            for (row_fit_id, fold, label), count in self._class_sizes.items()
            if fold != HOLDOUT and label in labels
            if (fold != fit_id if row_fit_id is None else row_fit_id == fit_id)
        )

    def positive_share(self, fit_id: int) -> float:
        """Return the fraction of a fit's training rows that have label 1."""
        return self.n_rows(fit_id, labels=[1]) / self.n_rows(fit_id)

    def seen(self) -> DataFrame:
        """Return the encoded training rows for each fit."""
        return self._encode(training_rows_per_fit(self.rows, self.fits))

    def vectors(self, fit_id: int, cells_per_row: int) -> DataFrame:
        """Return one fit's training data as ``label`` and ``features`` for ``pyspark.ml``.

        Its estimators cache ``cells_per_row`` values per row, many times the row's size on disk.
        The data is repartitioned if this would make the partitions too large.
        """
        train_df = self.only([fit_id]).seen()
        n_partitions = math.ceil(
            self.n_rows(fit_id) * cells_per_row / VECTOR_CELLS_PER_TASK
        )
        if n_partitions > self.rows.rdd.getNumPartitions():
            # Sort so that the estimator's sampling is deterministic across runs.
            train_df = train_df.repartition(n_partitions, DRAW).sortWithinPartitions(
                DRAW
            )
        return with_feature_vector(train_df, self.layouts[fit_id]).select(
            "label", "features"
        )

    def left_out(self) -> DataFrame:
        """Return the encoded held-out rows for each fit."""
        return self._encode(held_out_rows_per_fit(self.rows, self.fits))

    def everything(self) -> DataFrame:
        """Return all training and held-out rows, using the full fit's encoding."""
        return self._encode(self.rows)

    @property
    def blocks(self) -> Blocks:
        """The training rows as cached blocks, built lazily on first access."""
        with self._packing:
            if self._whole._blocks is None:
                self._whole._blocks = self._whole._pack()
        return self._whole._blocks

    def _pack(self) -> Blocks:
        n_cores = self.spark.sparkContext.defaultParallelism
        n_rows = max(map(self.n_rows, (FULL_FIT, *self.fits)))
        sharding = Sharding.of(n_rows, len(self.roles.features), n_cores)
        raw_numbers_expr = typed_array(
            map(as_number, self.encoding.numbers.scalings), "DOUBLE"
        )
        encode = partial(self._encode, numbers=f"{raw_numbers_expr} AS {RAW_NUMBERS}")
        if self.encoding.categories.entries is None:
            # Encoding is a projection, so each row is shuffled once rather than once per fit.
            sharded_df = encode(
                training_rows_per_fit(sharding.arrange(self.rows), self.fits)
            )
        else:
            sharded_df = sharding.arrange(
                encode(training_rows_per_fit(self.rows, self.fits))
            )
        scalers = {fit_id: Scaler.of(self.encoding, fit_id) for fit_id in self.fits}
        return Blocks(self.spark, sharding.pack(sharded_df, scalers), sharding)

    def _encode(self, df: DataFrame, numbers: str = NUMBERS) -> DataFrame:
        label_expr = f"CAST({quote(self.roles.label)} AS INT) AS label"
        # Codegen puts fold assignment, scoring and encoding in the same generated method.
        return self.encoding.encode(df, self.fits, looped=True).selectExpr(
            *quote_identifiers(self.roles.key),
            DRAW,
            FOLD,
            FIT,
            numbers,
            CODES,
            label_expr,
        )

    def _count_classes(self) -> dict[tuple, int]:
        """Count rows by fit ID (None if not assigned to a single fit), fold and label."""
        fit_id_expr = FIT if FIT in self.rows.columns else "INT(NULL)"
        label_expr = (
            f"IF({is_binary(self.roles.label)}, INT({quote(self.roles.label)}), NULL)"
        )
        counts_df = self.rows.groupBy(expr(fit_id_expr), FOLD, expr(label_expr)).count()
        return {row[:-1]: row[-1] for row in counts_df.collect()}

    def _validate(self) -> None:
        if any(label is None for *_, label in self._class_sizes):
            raise ValueError(
                f"{self.roles.label} must be 0 or 1 in every row; see labelled()"
            )
        for fit_id, layout in self.layouts.items():
            if self.n_rows(fit_id) == 0:
                raise ValueError("there are too few labelled rows to learn from")
            if layout.width == 0:
                raise ValueError("no feature has a value in the training rows")
        for name, scalings in self.encoding.numbers.scalings.items():
            if not all(
                math.isfinite(s.fill + s.center + s.scale) for s in scalings.values()
            ):
                raise ValueError(
                    f"{name} holds infinite or overflowing training values"
                )
