"""Bin-pack tokenized documents into training sequences, splitting only oversized documents.

Pieces are hash-partitioned into pools of bounded size. Each pool is packed by an island-model
genetic algorithm whose islands run in separate tasks and receive only piece lengths. After every
epoch, each island's best packing migrates to the next island.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from twofold.llm.arrays import counts_to_offsets, parent_indices, concat_ranges
from twofold.llm.genetic import Island
from twofold.llm.tables import Columns, map_batches, map_texts, deduplicate_by_id
from twofold.llm.tokenizer import get_encoder, broadcast_tokenizer
from twofold.llm.words import binary_array, decode_strings
from twofold.runtime.storage import ScratchSpace, checkpoint

SEQUENCE_LENGTH = 2048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_MIGRANT_SCHEMA = "pool long, island int, packing binary, n_bins long, evenness long"
_PLACEMENT_SCHEMA = "doc_id long, piece int, sequence_id long, offset long"


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces that fit ``capacity``.

    Returns ``doc_id, piece, start, length, ids``. Only documents longer than ``capacity`` are
    split. The first piece takes the remainder, so the others are full. ``ids`` holds little-endian
    unsigned 32-bit integers.

    Null or empty text produces only the end token. Rows with a null id are dropped, the rest are
    deduplicated by id (see ``deduplicate_by_id``), and empty input returns an empty result.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer)
    split_batch = partial(
        _tokenize_and_split, tokenizer=tokenizer_bc, capacity=capacity, end_id=end_id
    )
    return map_texts(
        deduplicate_by_id(docs.select("doc_id", "text")), split_batch, _PIECE_SCHEMA
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate placed pieces into training sequences: ``sequence_id, ids, doc_ids, offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids, "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


@dataclass(frozen=True)
class GeneticPacker:
    """Packs pieces into sequences of at most ``capacity`` tokens.

    A pool holds about ``pool_size`` pieces. Each of its ``islands`` keeps ``population`` packings
    and generates ``children`` offspring in each of the ``epochs``. A pool's result is never worse
    than best-fit decreasing and is independent of row order and partitioning.
    """

    capacity: int = SEQUENCE_LENGTH
    pool_size: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 6
    children: int = 40
    seed: int = 42

    def place(self, pieces: DataFrame) -> DataFrame:
        """Add ``sequence_id`` and a contiguous ``offset`` to the rows of ``split_into_pieces``.

        Only ``doc_id``, ``piece`` and ``length`` are required; other columns are passed through. A
        full-length piece gets its own sequence and is never shuffled. Raises ``ValueError`` if a
        piece exceeds ``capacity``.
        """
        pieces = checkpoint(pieces.drop("sequence_id", "offset"))
        is_short = col("length") < self.capacity
        with ScratchSpace(pieces.sparkSession) as scratch:
            lengths = scratch.store(pieces.select("doc_id", "piece", "length"))
            n_short, max_length = lengths.agg(
                count_if(is_short), F.max("length")
            ).first()
            if (max_length or 0) > self.capacity:
                raise ValueError(
                    f"a piece of {max_length} tokens does not fit in {self.capacity}"
                )
            n_pools = max(1, -(-n_short // self.pool_size))
            placements = checkpoint(
                self._pack(lengths.filter(is_short), n_pools, scratch)
            )
        full_piece_columns = {
            "sequence_id": 2 * monotonically_increasing_id(),
            "offset": lit(0),
        }
        packed = pieces.filter(is_short).join(placements, ["doc_id", "piece"])
        return (
            pieces.filter(~is_short).withColumns(full_piece_columns).unionByName(packed)
        )

    def _pack(
        self, pieces: DataFrame, n_pools: int, scratch: ScratchSpace
    ) -> DataFrame:
        pool_id = pmod(xxhash64("doc_id", "piece", lit(self.seed)), lit(n_pools))
        items = sort_array(collect_list(struct("doc_id", "piece", "length")))
        pools = scratch.store(
            pieces.groupBy(pool_id.alias("pool")).agg(items.alias("items"))
        )
        island_id = explode(sequence(lit(0), lit(self.islands - 1))).alias("island")
        island_inputs = pools.select(
            "pool", col("items.length").alias("lengths"), island_id
        )
        # Set the task count explicitly: Spark sizes tasks by bytes, but evolution is CPU-bound.
        cores = pieces.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(n_pools * self.islands, max(cores, n_pools // 64))

        islands = island_inputs.withColumn("packings", array().cast("array<binary>"))
        for epoch in range(self.epochs):
            partitioned = islands.repartition(n_tasks, "pool", "island")
            evolved = scratch.store(
                map_batches(partitioned, partial(self._evolve, epoch), _MIGRANT_SCHEMA)
            )
            packings = sort_array(collect_list("packing")).alias("packings")
            islands = island_inputs.join(
                evolved.groupBy("pool", "island").agg(packings), ["pool", "island"]
            )
        best_packing = F.min(struct("n_bins", "evenness", "packing"))["packing"].alias(
            "packing"
        )
        packed_pools = pools.join(evolved.groupBy("pool").agg(best_packing), "pool")
        return map_batches(packed_pools, self._lay_out, _PLACEMENT_SCHEMA)

    def _evolve(
        self, epoch: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Yield each island's survivors, plus a copy of its best packing for the next island."""
        for row in _rows(batches):
            rng = np.random.default_rng([self.seed, row["pool"], row["island"], epoch])
            island = Island(np.array(row["lengths"]), self.capacity, rng)
            previous_packings = [
                np.frombuffer(packing, "<i4") for packing in row["packings"]
            ]
            parents = previous_packings or island.founders(self.population)
            survivors = island.evolve(parents, self.population, self.children)
            next_packings = [*survivors, survivors[0]]
            n_bins, evenness = zip(*map(island.cost, next_packings))
            yield {
                "pool": [row["pool"]] * len(next_packings),
                "island": [row["island"]] * len(survivors)
                + [(row["island"] + 1) % self.islands],
                "packing": [
                    packing.astype("<i4").tobytes() for packing in next_packings
                ],
                "n_bins": n_bins,
                "evenness": evenness,
            }

    def _lay_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in _rows(batches):
            items = pa.Table.from_pylist(row["items"])
            bins = np.frombuffer(row["packing"], "<i4")
            order = np.argsort(bins, kind="stable")
            items = items.take(order)
            bins = bins[order].astype(np.int64)
            offsets = counts_to_offsets(items["length"].to_numpy())
            yield {
                "doc_id": items["doc_id"].to_numpy(),
                "piece": items["piece"].to_numpy(),
                # Even sequence ids are reserved for full-length pieces.
                "sequence_id": 2 * (row["pool"] << 32 | bins) + 1,
                "offset": offsets[:-1] - offsets[np.searchsorted(bins, bins)],
            }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()


def _tokenize_and_split(
    chunk: pa.RecordBatch, tokenizer: Broadcast, capacity: int, end_id: int
) -> Columns:
    encode = get_encoder(tokenizer).encode
    end_token = np.array([end_id], np.uint32)
    encoded_docs = [encode(text) for text in decode_strings(chunk["text"])]
    ids = np.concatenate(
        [part for tokens in encoded_docs for part in (tokens, end_token)]
    )
    doc_lengths = np.array([len(tokens) + 1 for tokens in encoded_docs])
    piece_counts = -(-doc_lengths // capacity)
    rows = parent_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    piece_lengths = np.where(
        piece_indices == 0, (doc_lengths[rows] - 1) % capacity + 1, capacity
    )
    bounds = counts_to_offsets(piece_lengths)
    return {
        "doc_id": chunk["doc_id"].take(rows),
        "piece": piece_indices,
        "start": bounds[:-1] - counts_to_offsets(doc_lengths)[rows],
        "length": piece_lengths,
        "ids": binary_array(ids.astype("<u4").view(np.uint8), 4 * bounds),
    }
