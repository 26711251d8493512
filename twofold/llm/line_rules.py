"""Rule-based quality filtering using per-document metrics and per-host boilerplate detection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from twofold.llm.arrays import build_struct_lists, parent_indices, sums
from twofold.llm.tables import Columns, map_texts, deduplicate_by_id, replace_text
from twofold.llm.words import PRESERVE_CASE, LOWER_CASE, Texts, hash_spans
from twofold.runtime.storage import ScratchSpace, checkpoint

SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LINE_NORMALIZATION = LOWER_CASE.translate(bytes.maketrans(b"123456789", b"000000000"))
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_LINES_SCHEMA = "lines array<struct<key: long, number: int, n_words: int>>"


@dataclass(frozen=True)
class LineRules:
    """Removes per-host boilerplate lines and filters out low-quality documents.

    Lines are compared after lower-casing, mapping digits to 0 and collapsing whitespace. A line is
    boilerplate when it appears in more than ``max_documents`` of a host's documents and in more
    than ``max_host_share`` of them. Exact duplicates count as one document, so duplication alone
    does not make a text boilerplate. A document is also rejected when boilerplate removal leaves
    fewer than ``min_words`` words or less than ``min_kept_share`` of its original words.

    Null text has no words and is rejected as too short. Rows with a null host are grouped as one
    host. Rows with a null id are dropped, the rest are deduplicated by id (see
    ``deduplicate_by_id``), and empty input returns an empty result.
    """

    host: str = "source"
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_documents: int = 10
    max_host_share: float = 0.01
    min_kept_share: float = 0.3

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return per-document metrics, ``removed_lines`` (0-based), ``base_failed`` and ``kept``.

        ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that
        duplicate an earlier line, and ``n_repeat_words`` counts words in n-grams repeated within
        the document. A document fails the base rules if it is too short or too repetitive.
        """
        hashed_docs = deduplicate_by_id(docs).select(
            "doc_id",
            "text",
            xxhash64(self.host).alias("host"),
            xxhash64("text").alias("copy"),
        )
        schema = ", ".join(
            [*(f"{name} long" for name in _METRIC_COLUMNS), _LINES_SCHEMA]
        )
        with ScratchSpace(docs.sparkSession) as scratch:
            metrics = scratch.store(
                map_texts(
                    hashed_docs, self._measure, schema, carry=["doc_id", "host", "copy"]
                )
            )
            boilerplate = self._boilerplate_by_document(metrics)
            return checkpoint(
                self._verdicts(metrics.join(boilerplate, "doc_id", "left"))
            )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that pass ``judge``, with boilerplate lines removed."""
        accepted = self.judge(docs).filter("kept").select("doc_id", "removed_lines")
        joined = (
            deduplicate_by_id(docs)
            .select("doc_id", struct("*").alias("row"))
            .join(accepted, "doc_id")
        )
        retained_indices = array_except(
            sequence(lit(0), size("lines") - 1), "removed_lines"
        )
        text = array_join(transform(retained_indices, lambda i: get("lines", i)), "\n")
        return replace_text(joined.withColumn("lines", split("row.text", "\n")), text)

    def _boilerplate_by_document(self, metrics: DataFrame) -> DataFrame:
        lines = metrics.select("doc_id", "host", "copy", inline("lines"))
        host_sizes = metrics.groupBy("host").agg(
            count_distinct("copy").alias("host_size")
        )
        boilerplate = (
            lines.groupBy("host", "key")
            .agg(count_distinct("copy").alias("n"))
            .filter(col("n") > self.max_documents)
            .join(host_sizes, "host")
            .filter(col("n") > self.max_host_share * col("host_size"))
        )
        return (
            lines.join(boilerplate, ["host", "key"], "semi")
            .groupBy("doc_id")
            .agg(
                collect_list("number").alias("numbers"),
                F.sum("n_words").alias("n_lost"),
            )
        )

    def _verdicts(self, metrics: DataFrame) -> DataFrame:
        n_words = col("n_words")
        n_removed = coalesce("n_lost", lit(0))
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        base_failed = (n_words < self.min_words) | is_repetitive
        min_remaining = greatest(lit(self.min_words), self.min_kept_share * n_words)
        return metrics.select(
            "doc_id",
            *_METRIC_COLUMNS,
            base_failed.alias("base_failed"),
            (~base_failed & (n_words - n_removed >= min_remaining)).alias("kept"),
            n_removed.alias("n_removed_words"),
            sort_array(coalesce("numbers", array())).alias("removed_lines"),
        )

    def _measure(self, chunk: pa.RecordBatch) -> Columns:
        texts = Texts.of(chunk["text"])
        words = texts.words(PRESERVE_CASE)
        starts, ends, line_bounds = texts.lines()
        start_word, end_word = np.searchsorted(words.starts, [starts, ends])
        non_blank = np.flatnonzero(end_word > start_word)
        rows = parent_indices(np.diff(line_bounds))[non_blank]
        start_word = start_word[non_blank]
        end_word = end_word[non_blank]

        raw_hashes = hash_spans(
            texts.data, starts[non_blank], ends[non_blank]
        ) + rows.view(np.uint64)
        duplicate_line_rows = np.delete(
            rows, np.unique(raw_hashes, return_index=True)[1]
        )
        normalized = texts.words(_LINE_NORMALIZATION).single_spaced()
        keys = hash_spans(
            normalized.data,
            normalized.starts[start_word],
            normalized.ends[end_word - 1],
        ).view(np.int64)
        word_bytes = sums(words.ends - words.starts, words.bounds)
        line_numbers = non_blank - line_bounds[rows]
        return {
            "n_words": words.counts,
            "word_chars": word_bytes - texts.count(_CONTINUATION_BYTES),
            "n_symbols": texts.count(SYMBOLS),
            "n_dup_lines": np.bincount(duplicate_line_rows, minlength=len(chunk)),
            "n_repeat_words": words.repeating(self.repeat_window),
            "lines": build_struct_lists(
                rows,
                len(chunk),
                key=keys,
                number=line_numbers,
                n_words=end_word - start_word,
            ),
        }
