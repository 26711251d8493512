"""Exact substring deduplication using super-k-mer partitioning.

A window's minimiser is its lowest-ranked n-gram in a corpus-wide order, so equal windows have equal
minimisers. Consecutive windows that share a minimiser form a super-k-mer, which is shuffled to the
minimiser's bucket as a single string (Li et al., 2013). Sorting the windows in each bucket finds
all duplicates. A super-k-mer in a singleton bucket contains no duplicates, so its string is never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, lit, pmod, struct, when, xxhash64

from twofold.llm.arrays import (
    counts_to_offsets,
    merge_spans,
    build_struct_lists,
    parent_indices,
    concat_ranges,
    find_runs,
    sums,
)
from twofold.llm.frequency import (
    NgramOrder,
    is_common,
    rank_ngrams,
    drop_singleton_keys,
)
from twofold.llm.tables import (
    CHUNK_BYTES,
    Columns,
    chunks,
    filter_by_id,
    map_batches,
    map_texts,
    deduplicate_by_id,
    replace_text,
)
from twofold.llm.words import (
    PRESERVE_CASE,
    Texts,
    Words,
    binary_array,
    phrases_equal,
    split_words,
)
from twofold.runtime.storage import ScratchSpace, checkpoint

MINIMISER_WORDS = 7
SALT_BUCKETS = 64

_LOCATION_SCHEMA = "minimiser long, doc_id long, start int, end int"
_RECORD_SCHEMA = f"{_LOCATION_SCHEMA}, packed binary"


def remove_duplicate_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove duplicate spans and return ``doc_id, text, n_words, n_removed, spans`` per document.

    A word is removed if it is part of ``window`` consecutive words that also occur earlier, either
    in a document with a smaller id or at an earlier offset in the same document. Matching is
    case-sensitive, ignores the whitespace between words, and always uses the original input.
    ``spans`` lists the removed word ranges. Whitespace in the remaining text is preserved.

    Null texts stay null and have no words; texts shorter than the window are unchanged. Rows with
    a null id are dropped, duplicate ids are reduced to one row (see ``deduplicate_by_id``), and
    empty input produces an empty result.
    """
    deduplicated = _remove_spans_from_rows(docs.select("doc_id", "text"), window)
    return deduplicated.select("row.doc_id", "text", "n_words", "n_removed", "spans")


def deduplicate_substrings(docs: DataFrame, window: int = 20) -> DataFrame:
    """Update texts as in ``remove_duplicate_spans`` and drop rows with every word removed."""
    deduplicated = _remove_spans_from_rows(docs, window).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    return replace_text(deduplicated, col("text"))


def _remove_spans_from_rows(docs: DataFrame, window: int) -> DataFrame:
    """Remove duplicate spans, keeping other columns in ``row`` to shuffle the table only once."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs = deduplicate_by_id(docs)
    spans = _find_duplicate_spans(docs.select("doc_id", "text"), window)
    row = struct("*").withField("text", lit(None).cast("string"))
    rows = docs.select("doc_id", "text", row.alias("row")).join(spans, "doc_id", "left")
    schema = "text string, n_words long, n_removed long, spans array<struct<start: int, end: int>>"
    return map_texts(rows.drop("doc_id"), _remove_spans, schema, carry=["row"])


def _find_duplicate_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return ``doc_id, spans`` for documents with duplicate spans. Spans may overlap."""
    width = min(MINIMISER_WORDS, (window + 1) // 2)
    with ScratchSpace(docs.sparkSession) as scratch:
        order = rank_ngrams(docs, width, PRESERVE_CASE, scratch)
        locate = partial(_locate_super_kmers, window=window, width=width, order=order)
        locations = scratch.store(map_texts(docs, locate, _LOCATION_SCHEMA))
        candidates = (
            drop_singleton_keys(locations, "minimiser")
            .groupBy("doc_id")
            .agg(collect_list(struct("minimiser", "start", "end")).alias("places"))
        )
        candidates = scratch.store(candidates)
        candidate_docs = filter_by_id(docs, candidates, "semi").join(
            candidates, "doc_id"
        )
        records = map_texts(candidate_docs, _pack_super_kmers, _RECORD_SCHEMA)

        # Salt frequent minimisers to limit skew, then compare first occurrences across the salts.
        salt = when(is_common("minimiser"), pmod(xxhash64("doc_id"), lit(SALT_BUCKETS)))
        partial_results = scratch.store(
            _find_duplicates_by_bucket(records, salt, window)
        )
        first_occurrences = partial_results.filter("packed IS NOT NULL")
        duplicates = partial_results.filter("packed IS NULL").union(
            _find_duplicates_by_bucket(
                first_occurrences, lit(None).cast("long"), window
            )
        )
        spans = collect_list(struct("start", "end")).alias("spans")
        return checkpoint(duplicates.groupBy("doc_id").agg(spans))


def _find_duplicates_by_bucket(
    records: DataFrame, salt: Column, window: int
) -> DataFrame:
    partitioned = records.withColumn("salt", salt).repartition("minimiser", "salt")
    find_duplicates = partial(_find_duplicates_in_partition, window=window)
    return map_batches(
        partitioned.sortWithinPartitions("minimiser"), find_duplicates, _RECORD_SCHEMA
    )


def _locate_super_kmers(
    chunk: pa.RecordBatch, window: int, width: int, order: NgramOrder
) -> Columns:
    words = split_words(chunk["text"], PRESERVE_CASE)
    window_starts, counts = words.windows(window)
    keys = order.keys(words.grams(width))
    minimisers = _sliding_minimum(keys, window - width + 1)[window_starts]
    rows = parent_indices(counts)
    run_starts, lengths = find_runs(minimisers, rows)

    # A run containing its minimiser more than once may have internal duplicates. Split it in two
    # so that it is not dropped as a singleton.
    n_grams = lengths + window - width
    is_minimiser = keys[concat_ranges(window_starts[run_starts], n_grams)] == np.repeat(
        minimisers[run_starts], n_grams
    )
    periodic = (sums(is_minimiser, counts_to_offsets(n_grams)) > 1) & (lengths > 1)
    run_starts = np.sort(np.append(run_starts, run_starts[periodic] + 1))
    lengths = np.diff(run_starts, append=len(window_starts))

    starts = window_starts[run_starts] - words.bounds[rows[run_starts]]
    return {
        "minimiser": minimisers[run_starts],
        "doc_id": chunk["doc_id"].take(rows[run_starts]),
        "start": starts,
        "end": starts + lengths + window - 1,
    }


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _pack_super_kmers(chunk: pa.RecordBatch) -> Columns:
    words = split_words(chunk["text"], PRESERVE_CASE).single_spaced()
    rows, (minimisers, starts, ends) = _unnest(chunk["places"])
    return {
        "minimiser": minimisers,
        "doc_id": chunk["doc_id"].take(rows),
        "start": starts,
        "end": ends,
        "packed": words.phrases(words.bounds[rows] + starts, ends - starts),
    }


def _find_duplicates_in_partition(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Yield duplicate spans (null ``packed``) and salted records containing a first occurrence.

    Records must be sorted by minimiser. When a bucket spans several chunks, only records with a
    first occurrence are carried over, so duplicates never accumulate in memory.
    """
    pending: list[pa.RecordBatch] = []
    chunk_iter = chunks(batches, "packed")
    for chunk in chunk_iter:
        # Read as much new data as is pending to keep the cost linear for large buckets.
        extra_chunks = islice(
            chunk_iter, sum(records.nbytes for records in pending) // CHUNK_BYTES
        )
        records = pa.concat_batches([*pending, chunk, *extra_chunks])
        last_minimiser = records["minimiser"][-1].as_py()
        records = records.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        words = split_words(records["packed"], PRESERVE_CASE)
        window_starts, counts = words.windows(window)
        is_duplicate = _duplicate_window_mask(words, window_starts, window)

        starts = concat_ranges(records["start"].to_numpy(), counts)[is_duplicate]
        ids = np.repeat(records["doc_id"].to_numpy(), counts)[is_duplicate]
        ids, starts, ends = merge_spans(ids, starts, starts + window)
        nulls = pa.nulls(len(ids))
        yield {
            "minimiser": nulls,
            "doc_id": ids,
            "start": starts,
            "end": ends,
            "packed": nulls,
        }

        first_occurrences = records.filter(
            sums(~is_duplicate, counts_to_offsets(counts)) > 0
        )
        in_last_bucket = first_occurrences["minimiser"].to_numpy() == last_minimiser
        pending = [first_occurrences.filter(in_last_bucket)]
        yield first_occurrences.filter(~in_last_bucket).drop_null()
    yield from (records.drop_null() for records in pending)


def _duplicate_window_mask(
    words: Words, window_starts: np.ndarray, window: int
) -> np.ndarray:
    """Flag windows that equal an earlier one, grouping by hash and verifying byte for byte."""
    hashes = words.grams(window)[window_starts]
    is_duplicate = np.zeros(len(window_starts), bool)
    unresolved = np.argsort(hashes)
    while len(unresolved):
        run_starts, lengths = find_runs(hashes[unresolved])
        earliest = np.repeat(np.minimum.reduceat(unresolved, run_starts), lengths)
        later = unresolved[unresolved != earliest]
        earliest = earliest[unresolved != earliest]
        is_equal = phrases_equal(
            words, window_starts[later], words, window_starts[earliest], window
        )
        is_duplicate[later[is_equal]] = True
        unresolved = later[~is_equal]
    return is_duplicate


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    texts = Texts.of(chunk["text"])
    words = texts.words(PRESERVE_CASE)
    rows, spans = _unnest(chunk["spans"])
    rows, starts, ends = merge_spans(rows, *spans)
    start_word = words.bounds[rows] + starts
    end_word = words.bounds[rows] + ends

    # Also remove the whitespace before each span, or after it if the span starts the text.
    is_prefix = (starts == 0) & (ends < words.counts[rows])
    byte_starts = np.where(
        starts > 0, words.ends[start_word - 1], words.starts[start_word]
    )
    byte_ends = np.where(
        is_prefix, words.starts.take(end_word, mode="clip"), words.ends[end_word - 1]
    )
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = keep_mask[
        texts.bounds[1:] - 1
    ] = False
    span_offsets = counts_to_offsets(np.bincount(rows, minlength=len(chunk)))
    sizes = np.diff(texts.bounds) - 1 - sums(byte_ends - byte_starts, span_offsets)
    cleaned_texts = binary_array(texts.data[keep_mask], counts_to_offsets(sizes))
    return {
        "text": pc.if_else(chunk["text"].is_valid(), cleaned_texts, None),
        "n_words": words.counts,
        "n_removed": sums(ends - starts, span_offsets),
        "spans": build_struct_lists(rows, len(chunk), start=starts, end=ends),
    }


def _unnest(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one array per field."""
    rows = parent_indices(lists.value_lengths().fill_null(0).to_numpy())
    return rows, [field.to_numpy() for field in lists.flatten().flatten()]
