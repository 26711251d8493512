"""Detect licence notices with an exact set containment join between text blocks and templates.

A single scan extracts the template tokens in each block. Tokens are then ordered by ascending
corpus frequency, and the prefix, length and positional filters (Xiao et al., 2008) select the
candidate pairs to verify. Document text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
)

from twofold.llm.arrays import counts_to_offsets, build_struct_lists, find_runs
from twofold.llm.tables import Columns, map_batches, map_texts, deduplicate_by_id
from twofold.llm.words import (
    LETTERS_AND_DIGITS,
    Texts,
    Words,
    phrases_equal,
    split_words,
)
from twofold.runtime.storage import ScratchSpace, checkpoint
from twofold.sources.tables import create_small_table

MAX_TEMPLATE_WORDS = 500_000

# Licence names for which an exact phrase match is enough to assign the label.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Sentences from the public notices of common licences, and their usual short forms.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-nc", "CC BY-NC 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "under the terms of the GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    ("proprietary", "All rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)
_SCAN_SCHEMA = (
    "n_words long, places array<struct<start: long, label: string>>, "
    "blocks array<struct<start: long, end: long, tokens: array<int>>>"
)


@dataclass(frozen=True)
class LicenseScanner:
    """Matches ``phrases`` exactly and ``templates`` by containment. Both are (label, text) pairs.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased, and a token
    is an n-gram of ``token_words`` words. A block ends at an empty line or at a line that ends a
    sentence, so a line-wrapped notice is not split. A block matches a template if it contains at
    least ``threshold`` of the template's distinct tokens. Templates are broadcast, so exceeding
    ``MAX_TEMPLATE_WORDS`` in total raises ``ValueError``, as does a template shorter than a token.

    Null text has no words and no labels. Rows with a null id are dropped, the rest are deduplicated
    by id (see ``deduplicate_by_id``), and empty input returns an empty result.
    """

    templates: Sequence[tuple[str, str]] = TEMPLATES
    phrases: Sequence[tuple[str, str]] = PHRASES
    threshold: float = 0.8
    token_words: int = 2

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_words, places, matches`` for every document.

        ``places`` lists the start position and label of each phrase match. ``matches`` lists each
        block's word range with the index, label and containment of every template that it matches.
        """
        vocabulary, token_sets = self._template_tokens()
        scan_batch = partial(self._reduce, known=vocabulary)
        unique_docs = deduplicate_by_id(docs.select("doc_id", "text"))
        with ScratchSpace(docs.sparkSession) as scratch:
            scanned = scratch.store(
                map_texts(unique_docs, scan_batch, _SCAN_SCHEMA, carry=["doc_id"])
            )
            pairs = self._join(scanned.select("doc_id", inline("blocks")), token_sets)
            match = struct("start", "end", "template", "label", "containment")
            doc_matches = pairs.groupBy("doc_id").agg(
                sort_array(collect_list(match)).alias("found")
            )
            matches = coalesce("found", array()).alias("matches")
            joined = scanned.join(doc_matches, "doc_id", "left")
            return checkpoint(joined.select("doc_id", "n_words", "places", matches))

    def _template_tokens(self) -> tuple[np.ndarray, list[list[int]]]:
        """Return the sorted vocabulary of token hashes and each template's indices into it."""
        words = _split_labelled_texts(self.templates)
        if not 0 < self.threshold <= 1 or not 0 < len(words) <= MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"expected a threshold in (0, 1] and 1 to {MAX_TEMPLATE_WORDS} words"
            )
        if (
            words.counts.min() < self.token_words
            or not _split_labelled_texts(self.phrases).counts.all()
        ):
            raise ValueError("every template needs a token and every phrase a word")
        starts, counts = words.windows(self.token_words)
        vocabulary, token_ids = np.unique(
            words.grams(self.token_words)[starts], return_inverse=True
        )
        return vocabulary, [
            np.unique(ids).tolist()
            for ids in np.split(token_ids, counts_to_offsets(counts)[1:-1])
        ]

    def _join(self, blocks: DataFrame, token_sets: list[list[int]]) -> DataFrame:
        counts = (
            blocks.select(explode("tokens").alias("token")).groupBy("token").count()
        )
        tokens, frequencies = (column.to_numpy() for column in counts.toArrow())
        frequency_by_token = np.bincount(
            tokens, frequencies, max(map(max, token_sets)) + 1
        )
        rank = np.argsort(np.argsort(frequency_by_token, kind="stable"))
        ranked_blocks = map_batches(
            blocks, partial(_rank_tokens, rank=rank), blocks.schema
        )
        ranked_blocks = ranked_blocks.withColumn("tokens", sort_array("tokens"))

        templates = self._template_table(
            blocks, [sorted(rank[ids].tolist()) for ids in token_sets]
        )
        prefix = expr("slice(wanted, 1, size(wanted) - needed + 1)")
        prefix_index = templates.select(
            "template", "needed", explode(prefix).alias("token")
        )
        candidates = (
            ranked_blocks.select("*", posexplode("tokens").alias("place", "token"))
            .join(broadcast(prefix_index), "token")
            .where("size(tokens) >= needed")
            .where("size(tokens) - place >= needed")
            .select("doc_id", "start", "end", "tokens", "template")
            .distinct()
        )
        overlap = size(array_intersect("tokens", "wanted"))
        pairs = candidates.join(broadcast(templates), "template")
        return pairs.where(overlap >= col("needed")).withColumn(
            "containment", overlap / size("wanted")
        )

    def _template_table(
        self, df: DataFrame, ranked_tokens: list[list[int]]
    ) -> DataFrame:
        threshold = Fraction(self.threshold).limit_denominator()
        rows = [
            (template_id, label, math.ceil(threshold * len(tokens)), tokens)
            for template_id, ((label, _), tokens) in enumerate(
                zip(self.templates, ranked_tokens)
            )
        ]
        schema = "template int, label string, needed int, wanted array<int>"
        return create_small_table(df.sparkSession, rows, schema)

    def _reduce(self, chunk: pa.RecordBatch, known: np.ndarray) -> Columns:
        texts = Texts.of(chunk["text"])
        words = texts.words(LETTERS_AND_DIGITS)
        return {
            "n_words": words.counts,
            "places": self._places(words),
            "blocks": self._blocks(words, _block_bounds(texts, words), known),
        }

    def _places(self, words: Words) -> pa.Array:
        phrase_words = _split_labelled_texts(self.phrases)
        matches = [np.empty((2, 0), np.int64)]
        for phrase_id, (start, length) in enumerate(
            zip(phrase_words.bounds, phrase_words.counts)
        ):
            positions = np.flatnonzero(words.hashes == phrase_words.hashes[start])
            positions = positions[
                positions + length <= words.bounds[words.rows_of(positions) + 1]
            ]
            for offset in range(length):
                expected = np.full(len(positions), start + offset)
                positions = positions[
                    phrases_equal(words, positions + offset, phrase_words, expected, 1)
                ]
            matches.append(np.stack([positions, np.full(len(positions), phrase_id)]))
        positions, phrase_ids = np.unique(np.concatenate(matches, axis=1), axis=1)
        rows = words.rows_of(positions)
        labels = pa.array([label for label, _ in self.phrases], pa.string()).take(
            phrase_ids
        )
        return build_struct_lists(
            rows, len(words.counts), start=positions - words.bounds[rows], label=labels
        )

    def _blocks(self, words: Words, bounds: np.ndarray, known: np.ndarray) -> pa.Array:
        token_ids = pd.Index(known).get_indexer(words.grams(self.token_words))
        positions = np.flatnonzero(token_ids >= 0)
        block_ids = np.searchsorted(bounds, positions, side="right") - 1
        within_block = positions + self.token_words <= bounds[block_ids + 1]
        pair_keys = np.unique(
            (block_ids * len(known) + token_ids[positions])[within_block]
        )
        block_ids, tokens = np.divmod(pair_keys, len(known))
        run_starts, counts = find_runs(block_ids)
        starts = bounds[block_ids[run_starts]]
        ends = bounds[block_ids[run_starts] + 1]
        rows = words.rows_of(starts)
        return build_struct_lists(
            rows,
            len(words.counts),
            start=starts - words.bounds[rows],
            end=ends - words.bounds[rows],
            tokens=pa.LargeListArray.from_arrays(counts_to_offsets(counts), tokens),
        )


def _split_labelled_texts(labelled_texts: Sequence[tuple[str, str]]) -> Words:
    return split_words(
        pa.array([text for _, text in labelled_texts], pa.string()), LETTERS_AND_DIGITS
    )


def _rank_tokens(
    batches: Iterator[pa.RecordBatch], rank: np.ndarray
) -> Iterator[Columns]:
    for batch in batches:
        token_lists = batch["tokens"]
        ranked = pa.ListArray.from_arrays(
            token_lists.offsets, rank[token_lists.values.to_numpy()]
        )
        yield batch.drop_columns("tokens").append_column("tokens", ranked)


def _block_bounds(texts: Texts, words: Words) -> np.ndarray:
    """Return the index of each block's first word, followed by the total word count."""
    starts, ends, _ = texts.lines()
    start_word, end_word = np.searchsorted(words.starts, [starts, ends])
    last_byte = texts.data[ends - 1 - (texts.data[ends - 1] == ord("\r"))]
    return np.union1d(
        words.bounds,
        end_word[(start_word == end_word) | np.isin(last_byte, _SENTENCE_ENDS)],
    )
