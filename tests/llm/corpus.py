"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
import string
from functools import cache

import pyarrow as pa
from tokenizers import Tokenizer

from twofold.llm.tokenizer import DEFAULT_TOKENIZER

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ENDINGS = ("", "n", "R", "ling.", "stümpfe")
VOCABULARY = [a + b + ending for a in "bdkTé" for b in "aeiouß" for ending in _ENDINGS]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE ",
    "É \x00 \xa0 \x1c 𝄞",
    "x" * 5000,
    "la " * 300,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row size prefix group lines kept host copy spans new_text n_words count held_out edits tree "
    "label ids length offset component_id removed_lines matches statistics"
).split()


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def lower(text):
    return (text or "").translate(_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


@cache
def _tokenizer():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}")


def token_ids(text):
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def documents(spark, texts, sources=None):
    """Build a multi-partition documents DataFrame with sequential IDs starting at 0."""
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources or [None] * len(texts), pa.string()),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    return df.selectExpr("*", "BIGINT(length(text)) AS n_chars")


def with_edge_cases(docs):
    """Add conflicting column names, duplicate rows, duplicate IDs and null IDs to the documents."""
    first_docs = docs.filter("doc_id < 2")
    extra_docs = first_docs.union(
        first_docs.selectExpr("doc_id", "NULL", "source", "n_chars")
    )
    extra_docs = extra_docs.union(
        first_docs.selectExpr("NULL", "text", "source", "n_chars")
    )
    return (
        docs.union(extra_docs)
        .coalesce(3)
        .selectExpr("*", *(f"'x' AS {name}" for name in CONFLICTING_COLUMNS))
    )


def collect_by_id(df):
    records = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in records}) == len(records)
    return {
        row.pop("doc_id"): row for row in sorted(records, key=lambda row: row["doc_id"])
    }


def column(rows_by_id, name):
    return [row[name] for row in rows_by_id.values()]
