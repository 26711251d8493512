"""Incremental token counts that avoid re-encoding whole documents after edits.

Each document has a segment tree whose leaves cover runs of whole pre-tokens and whose nodes store
character and token totals. An edit descends to the affected leaves, re-encodes only those, and
updates the totals of their ancestors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sized
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct, transform

from twofold.llm.tables import Columns, map_texts
from twofold.llm.tokenizer import get_encoder, broadcast_tokenizer
from twofold.llm.words import decode_strings

LEAF_CHARS = 512
EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"

# The pre-tokenizer never matches or looks across a boundary from non-whitespace to whitespace.
_SAFE_SPLIT_POINT = re.compile(r"(?<=\S)[ \t\r\n]")
_CHARS, _TOKENS = 0, 1
_MAX_LEAF_GROWTH = 4
_INDEX_SCHEMA = "text string, tree binary, n_tokens long, n_tokens_before long, n_reencoded_chars long"

Encode = Callable[[str], Sized]


def index_tokens(
    docs: DataFrame, tokenizer: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Build a ``doc_id, text, tree, n_tokens`` index to store and later pass to ``apply_edits``.

    Returns one row per input row, even for null or duplicate ids. Null and empty texts have no
    tokens.
    """
    unedited = docs.select("doc_id", "text", lit(None).cast(EDITS_TYPE).alias("edits"))
    return recount_tokens(unedited, tokenizer, leaf_chars).select(
        "doc_id", "text", "tree", "n_tokens"
    )


def apply_edits(
    index: DataFrame,
    edits: DataFrame,
    tokenizer: str | None = None,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Apply an edit log to a stored index using ``recount_tokens``.

    ``edits`` has the columns ``doc_id, step, start, length, replacement``. Each document's edits
    are applied in ascending ``step`` order, with ties broken by the other columns. Edits with
    unknown or null ids are ignored. The tokenizer must match the one used to build the index.
    Unedited rows are never sent to Python, and an index bucketed by ``doc_id`` is not shuffled.
    """
    sorted_edits = sort_array(
        collect_list(struct("step", "start", "length", "replacement"))
    )
    edit_list = transform(sorted_edits, lambda edit: edit.dropFields("step")).alias(
        "edits"
    )
    edits_by_doc = edits.groupBy("doc_id").agg(edit_list)
    rows = index.select("doc_id", "text", "tree", "n_tokens")
    unedited_columns = {"n_tokens_before": col("n_tokens"), "n_reencoded_chars": lit(0)}
    edited = recount_tokens(
        rows.join(edits_by_doc, "doc_id"), tokenizer, leaf_chars, tree="tree"
    )
    return edited.unionByName(
        rows.join(edits_by_doc, "doc_id", "anti").withColumns(unedited_columns)
    )


def recount_tokens(
    docs: DataFrame,
    tokenizer: str | None = None,
    leaf_chars: int = LEAF_CHARS,
    tree: str | None = None,
) -> DataFrame:
    """Apply each row's ``edits`` to its text and segment tree.

    Trees are read from the column named by ``tree``, or built if it is not given. Returns
    ``doc_id, text, tree, n_tokens, n_tokens_before, n_reencoded_chars``, with one row per input row
    and no shuffle.

    An edit replaces ``length`` code points from ``start`` in the text produced by the preceding
    edits, and is clipped to that text. A null start or length is treated as 0, a null replacement
    as empty, and a null edit as a no-op. A null text is treated as empty and stays null unless
    something is inserted.
    """
    tree_col = (col(tree) if tree else lit(None)).cast("binary").alias("tree")
    rows = docs.select("doc_id", "text", col("edits").cast(EDITS_TYPE), tree_col)
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)
    edit_chunk = partial(
        _edit_texts, tokenizer=tokenizer_broadcast, leaf_chars=leaf_chars
    )
    return map_texts(rows, edit_chunk, _INDEX_SCHEMA, carry=["doc_id"])


class TokenTree:
    """A text with a segment tree of its character and token counts.

    Node 1 is the root, and the children of node i are 2i and 2i + 1.
    """

    def __init__(
        self,
        text: str,
        encode: Encode,
        leaf_chars: int,
        tree_bytes: bytes | None = None,
    ):
        self.text, self.n_reencoded_chars = text, 0
        self._encode = encode
        self._leaf_chars = leaf_chars
        if tree_bytes is None:
            self._build(self._segments(text))
            return
        self._sums = np.frombuffer(tree_bytes, "<u4").reshape(2, -1).tolist()
        if self._sums[_CHARS][1] != len(text):
            raise ValueError("the stored tree belongs to another text")

    @property
    def n_tokens(self) -> int:
        return self._sums[_TOKENS][1]

    def to_bytes(self) -> bytes:
        return np.array(self._sums, "<u4").tobytes()

    def edit(self, start: int, length: int, replacement: str) -> None:
        start = min(max(start, 0), len(self.text))
        end = min(start + max(length, 0), len(self.text))
        # Include one unedited character on each side so both region ends remain safe split points.
        first_leaf, region_start = self._leaf_at(max(start - 1, 0))
        last_leaf, last_start = self._leaf_at(min(end, max(len(self.text) - 1, 0)))
        region_end = (
            last_start
            + self._sums[_CHARS][last_leaf]
            + len(replacement)
            - (end - start)
        )
        self.text = self.text[:start] + replacement + self.text[end:]
        self.n_reencoded_chars += region_end - region_start
        self._replace(
            first_leaf,
            last_leaf + 1,
            self._segments(self.text[region_start:region_end]),
        )

    def _segments(self, text: str) -> list[tuple[int, int]]:
        """Count characters and tokens between safe split points at least ``leaf_chars`` apart."""
        segments, start = [], 0
        while start < len(text):
            split_point = _SAFE_SPLIT_POINT.search(text, start + self._leaf_chars)
            end = split_point.start() if split_point else len(text)
            segments.append((end - start, len(self._encode(text[start:end]))))
            start = end
        return segments

    def _build(self, leaves: list[tuple[int, int]]) -> None:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [(0, 0)] * width + leaves + [(0, 0)] * (width - len(leaves))
        self._sums = [list(values) for values in zip(*nodes)]
        for values in self._sums:
            for node in range(width - 1, 0, -1):
                values[node] = values[2 * node] + values[2 * node + 1]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing a character position, and that leaf's start offset."""
        chars, node, start = self._sums[_CHARS], 1, 0
        while 2 * node < len(chars):
            node *= 2
            if position >= start + chars[node]:
                start, node = start + chars[node], node + 1
        return node, start

    def _replace(
        self, start_leaf: int, end_leaf: int, segments: list[tuple[int, int]]
    ) -> None:
        """Distribute segments over a range of leaves, or rebuild the tree if there are too many."""
        per_leaf = -(-len(segments) // (end_leaf - start_leaf))
        if per_leaf > _MAX_LEAF_GROWTH:
            nodes = list(zip(*self._sums))
            leaves = nodes[len(nodes) // 2 : start_leaf] + segments + nodes[end_leaf:]
            self._build([leaf for leaf in leaves if leaf[_CHARS]])
            return
        for i, leaf in enumerate(range(start_leaf, end_leaf)):
            leaf_segments = segments[i * per_leaf : (i + 1) * per_leaf]
            for measure, values in enumerate(self._sums):
                node = leaf
                delta = (
                    sum(segment[measure] for segment in leaf_segments) - values[leaf]
                )
                while node:
                    values[node] += delta
                    node //= 2


def _edit_texts(
    chunk: pa.RecordBatch, tokenizer: Broadcast, leaf_chars: int
) -> Columns:
    encode = get_encoder(tokenizer).encode
    trees = []
    n_tokens_before = []
    for text, tree_bytes, edits in zip(
        decode_strings(chunk["text"]),
        chunk["tree"].to_pylist(),
        chunk["edits"].to_pylist(),
    ):
        tree = TokenTree(text, encode, leaf_chars, tree_bytes)
        n_tokens_before.append(tree.n_tokens)
        for edit in filter(None, edits or ()):
            tree.edit(
                edit["start"] or 0, edit["length"] or 0, edit["replacement"] or ""
            )
        trees.append(tree)
    validity = chunk["text"].is_valid().to_pylist()
    return {
        "text": [
            tree.text if was_valid or tree.text else None
            for tree, was_valid in zip(trees, validity)
        ],
        "tree": [tree.to_bytes() for tree in trees],
        "n_tokens": [tree.n_tokens for tree in trees],
        "n_tokens_before": n_tokens_before,
        "n_reencoded_chars": [tree.n_reencoded_chars for tree in trees],
    }
