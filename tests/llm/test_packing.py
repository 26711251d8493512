"""Test that sequence packing round-trips exactly and outperforms best-fit decreasing."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    documents,
    random_text,
    token_ids,
)
from tests.support import to_sorted_pandas, rows
from twofold.llm.genetic import Island, lower_bound
from twofold.llm.packing import GeneticPacker, assemble_sequences, split_into_pieces
from twofold.sources.tables import create_small_table


def generate_triplet_lengths(n_bins):
    """Generate triplets that exactly fill ``n_bins`` bins of 1000, a hard case for best fit."""
    rng = np.random.default_rng(1)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, 260, n_bins)
    return np.concatenate([first, second, 1000 - first - second])


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(13)
    boundary_texts = [" a" * size for size in (62, 63, 64, 127)]
    texts = (
        [random_text(rng, rng.randrange(40)) for _ in range(120)]
        + boundary_texts
        + EDGE_CASE_TEXTS
    )
    pieces = split_into_pieces(with_edge_cases(documents(spark, texts)), capacity=64)
    packed_df = GeneticPacker(capacity=64, pool_size=50, epochs=2).place(pieces)
    sequences = {
        seq_id: np.frombuffer(ids, "<u4")
        for seq_id, ids, *_ in assemble_sequences(packed_df).collect()
    }

    reconstructed = [[] for _ in texts]
    for row in to_sorted_pandas(packed_df, "doc_id", "piece").itertuples():
        assert row.start == len(reconstructed[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        reconstructed[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert reconstructed == [[*token_ids(text), 0] for text in texts]
    sizes = [len(ids) for ids in sequences.values()]
    assert max(sizes) == 64 and sum(sizes) == sum(
        map(len, reconstructed)
    ) > 0.95 * 64 * len(sizes)


def test_genetic_packer_beats_best_fit_regardless_of_partitioning(spark):
    lengths = generate_triplet_lengths(40)
    (best_fit,) = Island(lengths, 1000, np.random.default_rng(0)).founders(1)
    records = [(doc_id, 0, length) for doc_id, length in enumerate(lengths.tolist())]
    pieces = create_small_table(spark, records, "doc_id LONG, piece INT, length LONG")
    packer = GeneticPacker(capacity=1000, epochs=2)
    packed_df = packer.place(pieces)
    assert rows(packed_df) == rows(packer.place(pieces.repartition(3)))
    sequence_lengths = to_sorted_pandas(packed_df).groupby("sequence_id").length.sum()
    assert (
        sequence_lengths.max() <= 1000
        and len(sequence_lengths) <= 42 < best_fit.max() + 1
    )


def test_crossover_inherits_only_whole_bins_from_parents():
    def get_bins(packing):
        return {
            tuple(np.flatnonzero(packing == bin_id)) for bin_id in set(packing) - {-1}
        }

    island = Island(generate_triplet_lengths(30), 1000, np.random.default_rng(0))
    parent_a, *_, parent_b = island.founders(6)
    child = island.cross(parent_a, parent_b)
    assert get_bins(child) <= get_bins(parent_a) | get_bins(parent_b) and get_bins(
        child
    ) - get_bins(parent_a)


@pytest.mark.parametrize(
    ("lengths", "fewest"),
    [([5, 5, 5], 2), ([6, 6, 6], 3), ([7, 7, 4, 4, 4], 4), ([1], 1)],
)
def test_lower_bound_matches_known_values(lengths, fewest):
    assert lower_bound(np.array(lengths), 10) == fewest


def test_rejects_piece_exceeding_capacity(spark):
    pieces = create_small_table(
        spark, [(1, 0, 9)], "doc_id LONG, piece INT, length LONG"
    )
    with pytest.raises(ValueError, match="does not fit"):
        GeneticPacker(capacity=8).place(pieces)
