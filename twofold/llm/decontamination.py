"""Detect benchmark contamination with word-level Wu-Manber search (Wu and Manber, 1994)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from twofold.llm.arrays import (
    counts_to_offsets,
    merge_spans,
    build_struct_lists,
    parent_indices,
    concat_ranges,
)
from twofold.llm.tables import Columns, filter_by_id, map_texts, deduplicate_by_id
from twofold.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    hash_spans,
    mix64,
    phrases_equal,
    split_words,
)
from twofold.runtime.storage import ScratchSpace, checkpoint

SHARD_BYTES = 8 << 20
_WORDS_PER_LANE = 96
_MATCHES_SCHEMA = (
    "n_words long, matches array<struct<start: long, end: long, item_id: string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, matches, n_hit, item_ids, contaminated`` for each document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. The patterns
    are the ``window``-word n-grams of each benchmark item ``(item_id, text)``, or the whole item if
    it is shorter. ``matches`` lists the word spans matched by each item and ``n_hit`` counts the
    words covered by any span. A document is contaminated if it has a match and at least
    ``min_hit_percent`` percent of its words are covered.

    The benchmark is broadcast in shards of at most ``shard_bytes``, unless a single item exceeds
    that size. The corpus is scanned once per shard. Texts are never shuffled.

    Null texts have no words. Items that share an id are treated as one item, and a null item id is
    treated as an empty string. Documents with a null id are dropped and the rest are deduplicated
    by id (see ``deduplicate_by_id``). An empty benchmark produces no matches.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    with ScratchSpace(spark) as scratch:
        scans = []
        for items in _split_into_shards(benchmark.select(item_id, "text"), shard_bytes):
            patterns = spark.sparkContext.broadcast(PatternIndex(items, window))
            search = partial(_search_texts, patterns=patterns)
            scans.append(
                scratch.store(
                    map_texts(docs, search, _MATCHES_SCHEMA, carry=["doc_id"])
                )
            )
            patterns.destroy()
        matches = sort_array(flatten(collect_list("matches"))).alias("matches")
        doc_matches = checkpoint(
            reduce(DataFrame.union, scans).groupBy("doc_id", "n_words").agg(matches)
        )
    item_ids = sort_array(array_distinct("matches.item_id"))
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_hit_percent * col("n_words")
    )
    doc_stats = doc_matches.withColumns(
        {"n_hit": _count_covered_words("matches"), "item_ids": item_ids}
    )
    return doc_stats.withColumn("contaminated", is_contaminated)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Deduplicate ``docs`` by id and drop those ``find_contamination`` flags with ``settings``."""
    contaminated = find_contamination(docs, benchmark, **settings).filter(
        "contaminated"
    )
    return filter_by_id(deduplicate_by_id(docs), contaminated, "anti")


class PatternIndex:
    """Search index of distinct benchmark n-grams and the items that contain each one."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(
            items["text"].combine_chunks(), LETTERS_AND_DIGITS
        ).single_spaced()
        widths = np.minimum(words.counts, window)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        widths = np.repeat(widths, counts)
        pattern_ids = (
            words.phrases(starts, widths).dictionary_encode().indices.to_numpy()
        )
        ids = items["item_id"].combine_chunks().dictionary_encode()
        pattern_items = np.unique(
            [pattern_ids, np.repeat(ids.indices.to_numpy(), counts)], axis=1
        )
        unique_indices = np.unique(pattern_ids, return_index=True)[1]

        self.words = words
        self.firsts = starts[unique_indices]
        self.widths = widths[unique_indices]
        self.item_ids = ids.dictionary
        self.items = pattern_items[1]
        self.item_bounds = counts_to_offsets(np.bincount(pattern_items[0]))
        # Shifts are limited by the shortest pattern, so short items get separate shift tables.
        length_groups = np.where(
            self.widths == window, -1, np.log2(self.widths).astype(int)
        )
        self.tables = [
            _ShiftTable(self, np.flatnonzero(length_groups == group))
            for group in np.unique(length_groups)
        ]

    def occurrences(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern id of each match that lies within one text."""
        candidates = [
            np.empty((2, 0), np.int64),
            *(table.candidates(text) for table in self.tables),
        ]
        positions, pattern_ids = np.concatenate(candidates, axis=1)
        in_bounds = (
            positions + self.widths[pattern_ids]
            <= text.bounds[text.rows_of(positions) + 1]
        )
        positions = positions[in_bounds]
        pattern_ids = pattern_ids[in_bounds]
        is_match = phrases_equal(
            text,
            positions,
            self.words,
            self.firsts[pattern_ids],
            self.widths[pattern_ids],
        )
        return positions[is_match], pattern_ids[is_match]


class _ShiftTable:
    """Block shifts and suffix buckets for the first ``span`` words of similar-length patterns."""

    def __init__(self, patterns: PatternIndex, pattern_ids: np.ndarray):
        words = patterns.words
        starts = patterns.firsts[pattern_ids]
        self.span = int(patterns.widths[pattern_ids].min())
        self.block = min(3, (self.span + 1) // 2)
        last_offset = self.span - self.block
        block_hashes = self._blocks(words, np.arange(len(words) - self.block + 1))

        n_slots = (
            1
            << (
                8 * min(len(block_hashes), len(pattern_ids) * (last_offset + 1)) + 4095
            ).bit_length()
        )
        self.shifts = np.full(
            n_slots, last_offset + 1, np.min_scalar_type(last_offset + 1)
        )
        for offset in range(last_offset + 1):
            self.shifts[block_hashes[starts + offset] % n_slots] = last_offset - offset
        # Subdivide each suffix bucket by prefix hash to avoid most comparisons.
        keys = block_hashes[starts + last_offset] ^ mix64(block_hashes[starts])
        order = np.argsort(keys)
        self.bucket_keys = keys[order]
        self.members = pattern_ids[order]

    def candidates(self, text: Words) -> np.ndarray:
        """Pair each zero-shift position with the ids of the patterns in its bucket."""
        positions = self._stops(text)
        keys = self._blocks(text, positions + self.span - self.block) ^ mix64(
            self._blocks(text, positions)
        )
        bucket_starts = np.searchsorted(self.bucket_keys, keys)
        counts = np.searchsorted(self.bucket_keys, keys, side="right") - bucket_starts
        return np.stack(
            [
                np.repeat(positions, counts),
                self.members[concat_ranges(bucket_starts, counts)],
            ]
        )

    def _stops(self, text: Words) -> np.ndarray:
        """Return the positions with a shift of zero.

        The scan is vectorised with one cursor per fixed-size segment. Skipped words are not read.
        """
        n_positions = len(text) - self.span + 1
        cursors = np.arange(0, n_positions, _WORDS_PER_LANE)
        limits = np.minimum(cursors + _WORDS_PER_LANE, n_positions)
        zero_shift_positions = [cursors[:0]]
        while len(cursors):
            suffix_hashes = self._blocks(text, cursors + self.span - self.block)
            shifts = self.shifts[suffix_hashes % len(self.shifts)]
            zero_shift_positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(zero_shift_positions)

    def _blocks(self, words: Words, positions: np.ndarray) -> np.ndarray:
        return hash_spans(
            words.data, words.starts[positions], words.ends[positions + self.block - 1]
        )


def _split_into_shards(
    items: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Recursively split by id hash until each shard fits in ``max_bytes`` or has a single item."""
    row_bytes = octet_length("item_id") + coalesce(octet_length("text"), lit(0)) + 1
    total_bytes, has_multiple_ids = items.agg(
        F.sum(row_bytes), F.min("item_id") != F.max("item_id")
    ).first()
    if not has_multiple_ids or total_bytes <= max_bytes:
        yield items.toArrow()
        return
    in_lower_half = xxhash64("item_id", lit(depth)) < 0
    for predicate in (in_lower_half, ~in_lower_half):
        yield from filter(
            len, _split_into_shards(items.filter(predicate), max_bytes, depth + 1)
        )


def _search_texts(chunk: pa.RecordBatch, patterns: Broadcast) -> Columns:
    index: PatternIndex = patterns.value
    text = split_words(chunk["text"], LETTERS_AND_DIGITS).single_spaced()
    positions, pattern_ids = index.occurrences(text)
    n_items = index.item_bounds[pattern_ids + 1] - index.item_bounds[pattern_ids]
    items = index.items[concat_ranges(index.item_bounds[pattern_ids], n_items)]
    match_indices = parent_indices(n_items)
    rows = text.rows_of(positions)[match_indices]
    starts = positions[match_indices] - text.bounds[rows]
    keys, starts, ends = merge_spans(
        rows << 32 | items, starts, starts + index.widths[pattern_ids[match_indices]]
    )
    item_ids = index.item_ids.take(keys & 0xFFFFFFFF)
    return {
        "n_words": text.counts,
        "matches": build_struct_lists(
            keys >> 32, len(chunk), start=starts, end=ends, item_id=item_ids
        ),
    }


def _count_covered_words(sorted_spans_col: str) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        n_new_words = max_end - greatest(acc["reach"], span["start"])
        return struct((acc["n"] + n_new_words).alias("n"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(
        sorted_spans_col, struct(zero.alias("n"), zero.alias("reach")), add_span
    )["n"]
