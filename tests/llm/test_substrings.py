"""Test substring deduplication against a brute-force reference that tracks every n-gram."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    column,
    documents,
    random_text,
    windows,
    words,
)
from twofold.llm import substrings, tables
from twofold.llm.substrings import deduplicate_substrings, remove_duplicate_spans
from twofold.llm.words import PRESERVE_CASE, Words, split_words


def reference_removed_positions(texts, width):
    seen, removed = set(), []
    for text in texts:
        removed.append(set())
        for start, ngram in enumerate(windows(words(text), width)):
            if ngram in seen:
                removed[-1].update(range(start, start + width))
            seen.add(ngram)
    return removed


def generate_overlapping_texts():
    rng = random.Random(4)
    passages = [random_text(rng, size).split() for size in (19, 20, 21, 45, 120)]
    texts = []
    for _ in range(150):
        passage = rng.choice(passages)[rng.choice([0, 0, 1, 7]) :]
        prefix = random_text(rng, rng.choice([0, 3, 30]))
        parts = [prefix, *passage, random_text(rng, rng.randrange(9))]
        texts.append(
            rng.choice([" ", "\n", " \t"]).join(parts * rng.choice([1, 1, 1, 2]))
        )
    texts += [" ".join(rng.choices("01", k=3000)), random_text(rng, 60_000) * 2]
    for period in range(1, 23):
        for n_repeated in (19, 20, 27):
            texts.append(
                " ".join((random_text(rng, period).split() * 50)[: period + n_repeated])
            )
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *[texts[0]] * 80, texts[1].upper()]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("window", [20, 3])
def test_removes_exactly_the_words_in_previously_seen_ngrams(spark, window):
    texts = generate_overlapping_texts()
    actual = collect_by_id(
        remove_duplicate_spans(with_edge_cases(documents(spark, texts)), window)
    )
    for text, removed, row in zip(
        texts, reference_removed_positions(texts, window), actual.values(), strict=True
    ):
        assert (row["n_words"], row["n_removed"]) == (len(words(text)), len(removed))
        assert words(row["text"]) == [
            word for pos, word in enumerate(words(text)) if pos not in removed
        ]
        assert {
            pos for span in row["spans"] for pos in range(*span.values())
        } == removed
        assert removed or row["text"] == text


def test_deduplication_preserves_whitespace_and_schema(spark):
    texts = ["a b c", "x\n\ny a b\tc\nz ", " a b c\nw", "a  b c", None]
    docs = with_edge_cases(documents(spark, texts))
    cleaned_df = deduplicate_substrings(docs, window=3)
    actual = collect_by_id(cleaned_df)
    assert cleaned_df.dtypes == docs.dtypes and list(actual) == [0, 1, 2, 4]
    assert column(actual, "text") == ["a b c", "x\n\ny\nz ", " w", None]
    assert column(actual, "n_chars") == [5, 7, 2, None] and set(
        column(actual, "spans")
    ) == {"x"}


def test_hash_collisions_are_not_treated_as_duplicates(monkeypatch):
    monkeypatch.setattr(
        Words, "grams", lambda self, width: np.zeros(len(self), np.uint64)
    )
    doc_words = split_words(pa.array(["a b c a b c b"]), PRESERVE_CASE)
    duplicate_mask = substrings._duplicate_window_mask(
        doc_words, doc_words.windows(2)[0], 2
    )
    assert duplicate_mask.tolist() == [False, False, False, True, True, False]


def test_finds_duplicates_in_bucket_spanning_multiple_chunks(monkeypatch):
    monkeypatch.setattr(tables, "CHUNK_BYTES", 8)
    doc_ids = [5, 9, 2, 7, 1, 8]
    packed = [b"a b c", b"a b d", b"a b c", b"a b d", b"a b e", b"a b c"]
    constant_columns = {
        "minimiser": [1] * 6,
        "start": [0] * 6,
        "end": [3] * 6,
        "salt": [None] * 6,
    }
    bucket = pa.record_batch(constant_columns | {"doc_id": doc_ids, "packed": packed})
    batches = substrings._find_duplicates_in_partition(iter([bucket]), window=3)
    assert sorted(int(doc_id) for batch in batches for doc_id in batch["doc_id"]) == [
        5,
        8,
        9,
    ]
