"""Test lattice likelihoods against brute-force enumeration of all segmentations."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    column,
    documents,
    lower,
    random_text,
    words,
)
from twofold.llm.language_model import (
    DEFAULT_VOCABULARY,
    PRIOR_STRENGTH,
    score_documents,
)
from twofold.llm.lattice import Lattice, Vocabulary
from twofold.llm.tokenizer import read_vocabulary_file

PIECES = {
    b" ": 3.0,
    b" a": 5.0,
    b"a": 4.0,
    b"ab": 2.0,
    b"bab": 6.0,
    b"aa": 1.0,
    "é".encode(): 2.0,
}
WORDS = [b"a", b"abab", b"aaaab", "béz".encode()]


def segmentations(text, pieces):
    if not text:
        return [[]]
    suffixes = {
        piece_id: text[len(piece) :]
        for piece_id, piece in enumerate(pieces)
        if text.startswith(piece)
    }
    return [
        [piece_id, *path]
        for piece_id, suffix in suffixes.items()
        for path in segmentations(suffix, pieces)
    ]


def test_forward_backward_sums_over_all_segmentations():
    vocabulary = Vocabulary.of(PIECES)
    pieces = list(dict.fromkeys([*(bytes([byte]) for byte in range(256)), *PIECES]))
    marginals = []
    expected_counts = np.zeros(len(pieces))
    for count, word in enumerate(WORDS, start=1):
        paths = segmentations(b" " + word, pieces)
        path_probs = [vocabulary.prior[path].prod() for path in paths]
        marginals.append(sum(path_probs))
        for path, prob in zip(paths, path_probs):
            np.add.at(expected_counts, path, count * prob / sum(path_probs))
    lattice = Lattice(pa.array(WORDS), vocabulary, np.log(vocabulary.prior))
    np.testing.assert_allclose(lattice.log_marginals(), np.log(marginals))
    np.testing.assert_allclose(
        lattice.expected_counts(np.arange(1, 5)), expected_counts, atol=1e-12
    )


def test_long_word_does_not_underflow():
    vocabulary = Vocabulary.of({b"z": 1.0})
    lattice = Lattice(pa.array([b"z" * 9999]), vocabulary, np.log(vocabulary.prior))
    assert lattice.log_marginals() == pytest.approx([-10_000 * math.log(256)])


@pytest.mark.parametrize("head_words", [20, 10_000])
def test_scores_match_single_node_reference(spark, head_words):
    rng = random.Random(10)
    texts = [random_text(rng, size) for size in (*range(1, 40), 5000)] + [
        *EDGE_CASE_TEXTS,
        "</s> <end>",
    ]
    tokenized_docs = [[*words(lower(text)), None] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in enumerate(tokenized_docs)
        if doc_id % 3
        for token in tokens
    )
    docs = with_edge_cases(documents(spark, texts))
    actual = collect_by_id(
        score_documents(docs, col("doc_id") % 3 == 0, head_words=head_words)
    )

    vocabulary = Vocabulary.from_sentencepiece(
        read_vocabulary_file(spark, None, DEFAULT_VOCABULARY)
    )
    prior = PRIOR_STRENGTH * vocabulary.prior
    train_words = [token for token in counts if token]
    lattice = Lattice(
        pa.array(train_words), vocabulary, np.log(prior / (PRIOR_STRENGTH + 1))
    )
    piece_counts = prior + lattice.expected_counts(
        np.array([counts[token] for token in train_words])
    )
    piece_total = piece_counts.sum() + counts[None] + 1
    smoothed_word_total = counts.total() + len(counts) + 1
    for (doc_id, row), tokens in zip(actual.items(), tokenized_docs, strict=True):
        lattice = Lattice(
            pa.array(tokens[:-1], pa.string()),
            vocabulary,
            np.log(piece_counts / piece_total),
        )
        log_likelihood = lattice.log_marginals().sum() + math.log(
            (counts[None] + 1) / piece_total
        )
        expected = {
            "held_out": doc_id % 3 == 0,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 1) / smoothed_word_total)
                for token in tokens
            ),
            "score": log_likelihood / math.log(10),
        }
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )


def test_prior_scores_words_above_noise_without_training_data(spark):
    docs = documents(spark, ["the house of the people", "eht esuoh fo eht elpoep"])
    actual = collect_by_id(score_documents(docs, held_out=lit(True)))
    assert column(actual, "n_known") == column(actual, "train_tokens") == [0, 0]
    assert 0 > actual[0]["score"] > actual[1]["score"]
