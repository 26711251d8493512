"""A quality classifier: regularised quadratic discriminant (Friedman, 1989) on text statistics."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr

from twofold.llm.arrays import run_start_mask, sort_and_deduplicate, sums
from twofold.llm.tables import Columns, map_batches, map_texts
from twofold.llm.words import LOWER_CASE, Texts
from twofold.runtime.stages import FittedStage, Stage

# All but the first three are proportions, with the variance-stabilising arcsine transform applied.
STATISTICS = (
    "log_words",
    "log_word_bytes",
    "log_line_words",
    "capitals",
    "digits",
    "stops",
    "exclamations",
    "symbols",
    "words_without_letter_start",
    "long_words",
    "distinct_words",
    "doubled_words",
    "words_in_repeated_phrases",
)

_STOPS, _EXCLAMATIONS = ".,;:", "!?"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _STOPS,
    _EXCLAMATIONS,
    "".join(char for char in string.punctuation if char not in _STOPS + _EXCLAMATIONS),
)
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_LONG_WORD_BYTES = 20
_PHRASE_WORDS = 4
_N_STATISTICS = len(STATISTICS)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Compute the features in ``STATISTICS`` from the full text of each document independently.

    Returns one ``doc_id, statistics`` row per input row, including rows with a null or duplicate
    id. Null text is treated as empty.
    """
    texts = docs.select("doc_id", "text")
    return map_texts(texts, _measure, "statistics array<double>", carry=["doc_id"])


def with_labels(
    statistics: DataFrame, labels: DataFrame, label_col: str = "quality"
) -> DataFrame:
    """Return ``statistics, label`` for documents labelled either 0 or 1, but not both."""
    consistent_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("highest"))
        .filter("label = highest")
    )
    labelled = statistics.select("doc_id", "statistics").join(
        consistent_labels, "doc_id"
    )
    return labelled.select("statistics", col("label").cast("int"))


@dataclass
class QuadraticDiscriminant(Stage):
    """Fits one Gaussian per class from all rows of ``with_labels``, in one aggregation.

    Each class's covariance is shrunk towards the pooled covariance by ``pooling``, and then towards
    the overall feature variances by ``shrinkage``. One pseudo-observation per class keeps the model
    well defined when a class is small or missing: without any labels, every score is 0.5.
    """

    pooling: float = 0.05
    shrinkage: float = 0.1

    def _fit(self, labelled: DataFrame) -> FittedDiscriminant:
        if not (0 <= self.pooling <= 1 and 0 <= self.shrinkage <= 1):
            raise ValueError("pooling and shrinkage must lie between 0 and 1")
        training = labelled.select("statistics", "label")
        moment_sums = (
            map_batches(training, _moments, "cell int, value double")
            .groupBy("cell")
            .sum("value")
        )
        indices, values = (column.to_numpy() for column in moment_sums.toArrow())
        moments = np.bincount(indices, values, 2 * (_N_STATISTICS + 1) ** 2).reshape(
            2, _N_STATISTICS + 1, -1
        )
        counts = moments[:, 0, 0]
        totals = moments[:, 0, 1:]
        products = moments[:, 1:, 1:]

        n_rows = max(counts.sum(), 1)
        global_mean = totals.sum(axis=0) / n_rows
        variances = products.sum(axis=0).diagonal() / n_rows - global_mean**2
        target_cov = np.diag(np.where(variances > 1e-9, variances, 1))
        means = np.where(
            counts[:, None] > 0, totals / np.maximum(counts, 1)[:, None], global_mean
        )
        scatters = products - totals[:, :, None] * means[:, None, :] + target_cov
        class_cov = scatters / (counts + 1)[:, None, None]
        pooled_cov = scatters.sum(axis=0) / (n_rows + 2)
        blended_cov = (1 - self.pooling) * class_cov + self.pooling * pooled_cov
        factors = np.linalg.cholesky(
            (1 - self.shrinkage) * blended_cov + self.shrinkage * target_cov
        )
        return FittedDiscriminant(
            means, factors, np.log((counts + 1) / (counts.sum() + 2))
        )


@dataclass
class FittedDiscriminant(FittedStage):
    """A fitted model holding each class's mean, covariance Cholesky factor and log prior.

    ``transform`` maps the output of ``compute_text_statistics`` to ``doc_id, score``, where
    ``score`` is the probability of class 1. Identical texts get identical scores.
    """

    means: np.ndarray
    factors: np.ndarray
    log_priors: np.ndarray

    def _transform(self, statistics: DataFrame) -> DataFrame:
        log_odds = self._log_density(1) - self._log_density(0)
        return statistics.select("doc_id", (1 / (1 + exp(-log_odds))).alias("score"))

    def _log_density(self, label: int) -> Column:
        """Return the class's log density plus its log prior, up to an additive constant.

        The inverse Cholesky factor whitens each row, so the resulting vector's norm is the row's
        Mahalanobis distance.
        """
        factor = self.factors[label]
        whitening = np.linalg.inv(factor)
        squared_terms = []
        for i, (row, shift) in enumerate(zip(whitening, whitening @ self.means[label])):
            terms = (f"{row[j]:.17e} * statistics[{j}]" for j in range(i + 1))
            squared_terms.append(f"pow({' + '.join(terms)} - ({shift:.17e}), 2)")
        constant = self.log_priors[label] - np.log(factor.diagonal()).sum()
        return float(constant) - expr(" + ".join(squared_terms)) / 2


def _measure(chunk: pa.RecordBatch) -> Columns:
    texts = Texts.of(chunk["text"])
    words = texts.words(LOWER_CASE)
    word_lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(sums(word_lengths, words.bounds), 1)
    repeats_previous = ~run_start_mask(words.hashes, words.rows)
    word_counts = [
        sums(~_IS_LETTER[words.data[words.starts]], words.bounds),
        sums(word_lengths >= _LONG_WORD_BYTES, words.bounds),
        np.diff(sort_and_deduplicate(words.hashes.copy(), words.bounds)[1]),
        sums(repeats_previous, words.bounds),
        words.repeating(_PHRASE_WORDS),
    ]
    proportions = [
        texts.count(chars.encode()) / n_bytes for chars in _CHARACTER_CLASSES
    ]
    proportions += [count / n_words for count in word_counts]
    length_features = [n_words, n_bytes / n_words, n_words / np.diff(texts.lines()[2])]
    features = np.column_stack(
        [*np.log(length_features), *np.arcsin(np.sqrt(proportions))]
    )
    return {
        "statistics": pa.FixedSizeListArray.from_arrays(features.ravel(), _N_STATISTICS)
    }


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the per-class count, sums and sums of products for one partition."""
    moments = np.zeros((2, _N_STATISTICS + 1, _N_STATISTICS + 1))
    for batch in batches:
        rows = np.insert(
            batch["statistics"].flatten().to_numpy().reshape(-1, _N_STATISTICS),
            0,
            1,
            axis=1,
        )
        for label in (0, 1):
            class_rows = rows[batch["label"].to_numpy() == label]
            moments[label] += class_rows.T @ class_rows
    yield {"cell": np.arange(moments.size), "value": moments.ravel()}
