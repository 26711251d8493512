"""Test Wu-Manber search against a brute-force n-gram lookup."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    column,
    documents,
    normalized_words,
    random_text,
    windows,
)
from twofold.llm import decontamination
from twofold.llm.decontamination import (
    PatternIndex,
    drop_contaminated,
    find_contamination,
)
from twofold.llm.words import LETTERS_AND_DIGITS, split_words
from twofold.sources.tables import create_small_table


def create_benchmark(spark, items):
    return create_small_table(spark, items, "item_id LONG, text STRING")


def contamination(text, items):
    doc_words = normalized_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        width = min(13, len(normalized_words(item_text)))
        item_ngrams = set(windows(normalized_words(item_text), width))
        for start, ngram in enumerate(windows(doc_words, width) if width else ()):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add("" if item_id is None else str(item_id))
    return {
        "n_words": len(doc_words),
        "n_hit": len(hit_positions),
        "item_ids": sorted(item_ids),
        "contaminated": bool(hit_positions)
        and 20 * len(hit_positions) >= len(doc_words),
    }


@pytest.mark.parametrize("shard_bytes", [decontamination.SHARD_BYTES, 900])
def test_finds_all_occurrences(spark, shard_bytes):
    rng = random.Random(8)
    sizes = (1, 2, 3, 4, 7, 8, 12, 13, 14, 30, 60)
    items = [
        (item_id, random_text(rng, size)) for item_id, size in enumerate(sizes, start=2)
    ]
    items += [
        (20, items[-1][1]),
        items[-2],
        (2, "la " * 14),
        (None, "one"),
        (21, None),
        (22, "?!"),
    ]
    texts = [*EDGE_CASE_TEXTS, random_text(rng, 20_000), *items[8][1].split(" ", 1)]
    for _ in range(150):
        leaked_words = normalized_words(rng.choice(items)[1])[
            rng.choice([0, 0, 1, 9]) :
        ]
        leaked_text = rng.choice([" ", ", ", "\n-"]).join(leaked_words)
        texts.append(
            f"{random_text(rng, rng.choice([0, 5, 300]))} {leaked_text} {random_text(rng, 1)}"
        )
    docs = with_edge_cases(documents(spark, texts))
    benchmark = create_benchmark(spark, items)
    actual = collect_by_id(find_contamination(docs, benchmark, shard_bytes=shard_bytes))
    for text, row in zip(texts, actual.values(), strict=True):
        assert row | contamination(text, items) == row


def test_drops_documents_at_five_percent_overlap(spark):
    docs = with_edge_cases(
        documents(spark, ["Secret" + " x" * 19, "secret" + " x" * 20, None])
    )
    cleaned_df = drop_contaminated(docs, create_benchmark(spark, [(1, "SECRET.")]))
    assert cleaned_df.dtypes == docs.dtypes and list(collect_by_id(cleaned_df)) == [
        1,
        2,
    ]


def test_empty_benchmark_flags_no_documents(spark):
    actual = collect_by_id(
        find_contamination(documents(spark, ["a b", None]), create_benchmark(spark, []))
    )
    assert column(actual, "n_words") == [2, 0] and not any(
        column(actual, "contaminated")
    )


def test_search_skips_most_positions_in_clean_text(monkeypatch):
    rng = random.Random(9)
    hashed_positions = []
    original_hash_spans = decontamination.hash_spans
    pattern_index = PatternIndex(
        pa.table({"item_id": ["1"], "text": [random_text(rng, 100)]}), window=13
    )
    doc_words = split_words(
        pa.array([random_text(rng, 10_000)]), LETTERS_AND_DIGITS
    ).single_spaced()

    def hash_spans_spy(data, starts, ends):
        hashed_positions.extend(starts)
        return original_hash_spans(data, starts, ends)

    monkeypatch.setattr(decontamination, "hash_spans", hash_spans_spy)
    assert (
        len(pattern_index.occurrences(doc_words)[0]) == 0
        and len(hashed_positions) < len(doc_words) / 8
    )
