"""Test token IDs and incremental token counts against full-text encoding with ``tokenizers``."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    column,
    documents,
    random_text,
    token_ids,
)
from tests.support import rows
from twofold.llm.token_counts import TokenTree, apply_edits, index_tokens
from twofold.llm.tokenizer import (
    DEFAULT_TOKENIZER,
    BytePairEncoder,
    read_vocabulary_file,
)
from twofold.sources.tables import create_small_table

PARTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "the",
    "s",
    "'",
    "'ll",
    "19",
    "é",
    "𝄞",
    "!?",
]
TEXT = st.lists(st.sampled_from([*PARTS, "<|endoftext|>"]), max_size=50).map("".join)
EDIT = st.tuples(
    st.integers(-3, 120), st.integers(-1, 30), TEXT | st.sampled_from(["", *PARTS])
)
deterministic_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def encode(spark):
    return BytePairEncoder(read_vocabulary_file(spark, None, DEFAULT_TOKENIZER)).encode


@deterministic_settings
@given(TEXT | st.text())
def test_token_ids_match_tokenizers_library(encode, text):
    assert encode(text).tolist() == token_ids(text)


def test_encodes_long_whitespace_run(encode):
    text = "a" + " " * 150_000 + "b"
    assert encode(text).tolist() == token_ids(text)


@deterministic_settings
@given(TEXT, st.lists(EDIT, max_size=6), st.sampled_from([1, 4, 30]))
def test_deserialized_tree_updates_text_and_token_count_on_edit(
    encode, text, edits, leaf_chars
):
    tree = TokenTree(text, encode, leaf_chars)
    assert tree.n_tokens == len(token_ids(text))
    for start, length, replacement in edits:
        tree = TokenTree(text, encode, leaf_chars, tree.to_bytes())
        tree.edit(start, length, replacement)
        text = (
            text[: max(start, 0)] + replacement + text[max(start, 0) + max(length, 0) :]
        )
        assert (tree.text, tree.n_tokens) == (text, len(token_ids(text)))


def test_rejects_serialized_tree_for_different_text(encode):
    with pytest.raises(ValueError, match="another text"):
        TokenTree("longer", encode, 8, TokenTree("short", encode, 8).to_bytes())


def test_apply_edits_reencodes_only_affected_text(spark, folder):
    long_text = random_text(random.Random(12), 100_000)
    index_tokens(documents(spark, [long_text, None, None, "as it was"])).write.parquet(
        folder
    )
    edits = [
        (0, 2, 9, 1, "B"),
        (0, 1, 9, 0, "A"),
        (1, 1, None, None, "y"),
        (1, 1, None, None, "x"),
    ]
    edits += [(2, None, 5, 5, None), (None, 1, 0, 0, "lost"), (9, 1, 0, 0, "lost")]
    schema = "doc_id LONG, step INT, start INT, length INT, replacement STRING"
    actual = collect_by_id(
        apply_edits(
            spark.read.parquet(folder), create_small_table(spark, edits, schema)
        )
    )
    expected = [f"{long_text[:9]}B{long_text[9:]}", "yx", None, "as it was"]
    assert column(actual, "text") == expected
    assert column(actual, "n_tokens") == [len(token_ids(text)) for text in expected]
    assert actual[0]["n_reencoded_chars"] < 1200 and actual[3]["n_reencoded_chars"] == 0


def test_index_tokens_counts_tokens_for_every_row(spark):
    docs_df = with_edge_cases(documents(spark, ["first text", *EDGE_CASE_TEXTS]))
    expected = [
        (*row, len(token_ids(row[1]))) for row in rows(docs_df.select("doc_id", "text"))
    ]
    assert rows(index_tokens(docs_df).drop("tree")) == expected
