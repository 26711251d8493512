"""Order word n-grams by corpus frequency, most frequent last, to avoid hot keys.

Prefix filters and minimisers are exact under any ordering shared by all tasks, so this ordering
affects only load balancing, never the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from twofold.llm.arrays import counts_to_offsets, sort_and_deduplicate
from twofold.llm.tables import Columns, chunks, map_batches, collect_most_frequent
from twofold.llm.words import split_words
from twofold.runtime.storage import ScratchSpace

MAX_COMMON_GRAMS = 1 << 18
_HASH_BITS = 57
_CHUNKS_PER_COUNT = 32
_SLOTS_PER_GRAM = 32


@dataclass(frozen=True)
class NgramOrder:
    """An ordering defined by common n-gram hashes (``grams``) and log2 counts (``levels``)."""

    grams: np.ndarray
    levels: np.ndarray

    @cached_property
    def _slots(self) -> np.ndarray:
        slots = np.zeros(
            1 << (_SLOTS_PER_GRAM * len(self.grams)).bit_length(), np.uint8
        )
        np.maximum.at(slots, self.grams & (len(slots) - 1), self.levels)
        return slots

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return fingerprints that sort by frequency level, then pseudorandomly by hash."""
        signed_hashes = hashes.view(np.int64)
        levels = self._slots[signed_hashes & (len(self._slots) - 1)].astype(np.int64)
        return levels << _HASH_BITS | signed_hashes & ((1 << _HASH_BITS) - 1)


def rank_ngrams(
    docs: DataFrame, width: int, spelling: bytes, scratch: ScratchSpace
) -> NgramOrder:
    """Scan all documents and rank the n-grams found in at least three documents of one batch."""
    count_ngrams = partial(_count_common_grams, width=width, spelling=spelling)
    partial_counts = map_batches(docs.select("text"), count_ngrams, "gram long, n long")
    counts = scratch.store(partial_counts.groupBy("gram").agg(F.sum("n").alias("n")))
    common = collect_most_frequent(counts, MAX_COMMON_GRAMS)
    return NgramOrder(
        common["gram"].to_numpy(), np.log2(common["n"].to_numpy()).astype(np.uint8)
    )


def is_common(key_col: str) -> Column:
    """Return whether the ``NgramOrder`` key in ``key_col`` belongs to a common n-gram."""
    return col(key_col) >= 1 << _HASH_BITS


def drop_singleton_keys(stored_df: DataFrame, key_col: str) -> DataFrame:
    """Drop rows whose key occurs only once and add ``n_rows``, the row count per key.

    Common keys could cause partition skew, so their rows bypass the shuffle and get a null count.
    """
    n_rows = count("*").over(Window.partitionBy(key_col))
    rare_df = (
        stored_df.filter(~is_common(key_col))
        .withColumn("n_rows", n_rows)
        .filter("n_rows > 1")
    )
    return rare_df.unionByName(
        stored_df.filter(is_common(key_col)), allowMissingColumns=True
    )


def _count_common_grams(
    batches: Iterator[pa.RecordBatch], width: int, spelling: bytes
) -> Iterator[Columns]:
    def get_distinct_ngrams(chunk: pa.RecordBatch) -> np.ndarray:
        words = split_words(chunk["text"], spelling)
        starts, counts = words.windows(width)
        return sort_and_deduplicate(
            words.grams(width)[starts].view(np.int64), counts_to_offsets(counts)
        )[0]

    for parts in batched(
        map(get_distinct_ngrams, chunks(batches, "text")), _CHUNKS_PER_COUNT
    ):
        ngrams = np.concatenate(parts)
        ngrams.sort()
        common, excess_counts = np.unique(
            ngrams[2:][ngrams[2:] == ngrams[:-2]], return_counts=True
        )
        yield {"gram": common, "n": excess_counts + 2}
