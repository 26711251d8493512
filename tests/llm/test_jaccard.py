"""Test the grouped prefix join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    column,
    documents,
    lower,
    random_text,
    windows,
    words,
)
from tests.support import rows
from twofold.llm import jaccard
from twofold.llm.components import find_connected_components
from twofold.llm.jaccard import find_near_duplicates, find_similar_pairs
from twofold.runtime.storage import ScratchSpace


def shingles(text, width):
    doc_words = words(lower(text))
    return frozenset(
        windows(doc_words, min(width, len(doc_words))) if doc_words else ()
    )


def brute_force_similar_pairs(sets, threshold):
    min_similarity = Fraction(str(threshold))
    pairs = combinations(
        [doc_id for doc_id, shingle_set in enumerate(sets) if shingle_set], 2
    )
    return [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= min_similarity * len(sets[a] | sets[b])
    ]


def reference_component_labels(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicates():
    """Generate clusters of incrementally edited texts, so many pairs fall near any threshold."""
    rng, texts = random.Random(1), []
    shared_passage = random_text(rng, 25)
    for size in (3, 6, 12, 20, 23, 40, 60, 90, 150, 400):
        cluster = [random_text(rng, size).split()]
        for _ in range(20):
            edited = list(rng.choice(cluster))
            pos = rng.choice([0, len(edited), rng.randrange(len(edited) + 1)])
            edited[pos : pos + rng.randrange(3)] = random_text(
                rng, rng.randrange(3)
            ).split()
            cluster.append(edited)
        texts += [rng.choice([" ", "\n", " \t"]).join(variant) for variant in cluster]
        texts.append(f"{random_text(rng, size)} {shared_passage}")
    long_text = random_text(rng, 30_000)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        long_text[500:],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (1, 0.5)])
def test_components_match_brute_force(spark, width, threshold):
    texts = generate_near_duplicates()
    sets = [shingles(text, width) for text in texts]
    actual = collect_by_id(
        find_near_duplicates(with_edge_cases(documents(spark, texts)), width, threshold)
    )
    assert column(actual, "n_shingles") == list(map(len, sets))
    assert column(actual, "copy_of") == [
        sets.index(s) if s else doc_id for doc_id, s in enumerate(sets)
    ]
    edges = brute_force_similar_pairs(sets, threshold)
    assert column(actual, "component_id") == reference_component_labels(
        len(sets), edges
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates()
    sets = [shingles(text, 5) for text in texts]
    distinct_sets = [
        s if sets.index(s) == doc_id else None for doc_id, s in enumerate(sets)
    ]
    pairs = brute_force_similar_pairs(distinct_sets, 0.8)
    similarities = [len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs]
    assert 0.8 in similarities
    expected = [(*pair, similarity) for pair, similarity in zip(pairs, similarities)]
    assert rows(find_similar_pairs(documents(spark, texts))) == expected


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    base_words = random_text(random.Random(2), 200).split()
    texts = [
        " ".join([*base_words[: n % 200], f"own{n}", *base_words[n % 200 :]])
        for n in range(1500)
    ]
    original_verified = jaccard._GroupedJoin.verified
    candidate_counts = []

    def verified_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verified(join, candidates)

    monkeypatch.setattr(jaccard._GroupedJoin, "verified", verified_spy)
    assert set(
        column(
            collect_by_id(find_near_duplicates(documents(spark, texts))), "component_id"
        )
    ) == {0}
    assert sum(candidate_counts) < 5 * len(texts)


def test_connected_components_handle_long_chains(spark):
    nodes = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(nodes[:39], nodes[1:40]),
        *zip(nodes[41:], nodes[40:]),
        (nodes[1], nodes[0]),
    ]
    with ScratchSpace(spark) as scratch:
        roots = dict(
            rows(
                find_connected_components(
                    spark.createDataFrame(edges, "a LONG, b LONG"), scratch
                )
            )
        )
    assert [roots.get(node, node) for node in range(60)] == reference_component_labels(
        60, edges
    )


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(documents(spark, ["a"]), threshold=0)
