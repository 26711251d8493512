"""Extract the main text of web pages by classifying blocks with a bidirectional LSTM.

A page is modelled as a sequence of leaf blocks (Leonhardt, Anand and Khosla, 2020). Each block is
encoded from its tag path and hashed words, then classified using the whole page as context.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from twofold.llm.arrays import counts_to_offsets, parent_indices, concat_ranges
from twofold.llm.html_blocks import BLOCK_TAGS, ROLES, Block, parse_leaf_blocks
from twofold.llm.layouts import SyntheticPageGenerator
from twofold.llm.lstm import Adam, ForwardPass, Weights, initialize_weights
from twofold.llm.tables import Columns, map_texts
from twofold.llm.words import LETTERS_AND_DIGITS, Texts, decode_strings
from twofold.runtime.stages import FittedStage, Stage

WORD_BUCKETS = 128

_CONTENT_BIT = 1 << ROLES.index("content")
_HEADER_BIT = 1 << ROLES.index("header")
_ARTICLE_BIT = 1 << BLOCK_TAGS.index("article")
_HEADLINE_BIT = 1 << BLOCK_TAGS.index("h1")
_PAGES_PER_STEP = 32
_BLOCKS_PER_STEP = 64

LabelledPage = tuple[list[Block], list[bool]]


@dataclass
class BlockLabeller(Stage):
    """Trains a classifier for article blocks on a DataFrame with an ``html`` column.

    Training uses a bounded sample: at most ``sample_pages`` pages of up to ``sample_page_bytes``,
    selected by content hash. Pages with an ``<article>`` element are labelled from their markup.
    Their text is also used to generate ``layouts`` synthetic pages, many without semantic markup.
    A network with ``width`` units per direction is then trained for ``steps`` updates. An empty
    DataFrame still produces a model.
    """

    sample_pages: int = 200
    sample_page_bytes: int = 200_000
    layouts: int = 1500
    steps: int = 400
    width: int = 24
    seed: int = 42

    def _fit(self, pages: DataFrame) -> MainTextExtractor:
        sample = [parse_leaf_blocks(page) for page in self._sample(pages)]
        labelled = [
            (blocks, labels)
            for blocks in sample
            if any(labels := _label_blocks_from_markup(blocks))
        ]
        article_blocks = [
            block for blocks, labels in labelled for block in compress(blocks, labels)
        ]
        generator = SyntheticPageGenerator(
            [block.text for block in article_blocks or chain(*sample)], self.seed
        )
        return self.fit_labelled(
            [*labelled, *(generator.page() for _ in range(self.layouts))]
        )

    def fit_labelled(self, pages: Sequence[LabelledPage]) -> MainTextExtractor:
        """Train on ``parse_leaf_blocks`` output paired with labels, such as manual annotations."""
        pages = [page for page in pages if page[0]]
        features = build_block_features([blocks for blocks, _ in pages])
        labels = np.concatenate([page_labels for _, page_labels in pages]).astype(
            np.float32
        )
        sizes = np.array([len(page_labels) for _, page_labels in pages])
        starts = counts_to_offsets(sizes)
        rng = np.random.default_rng(self.seed)
        adam = Adam(initialize_weights(features.shape[1], self.width, rng), decay=0.05)
        for step in range(self.steps):
            batch = rng.integers(len(pages), size=_PAGES_PER_STEP)
            lengths = np.minimum(sizes[batch], _BLOCKS_PER_STEP)
            rows = concat_ranges(
                starts[batch] + rng.integers(sizes[batch] - lengths + 1), lengths
            )
            gradients = ForwardPass(adam.weights, features[rows], lengths).gradients(
                labels[rows]
            )
            adam.step(gradients, rate=0.02 * (1 - step / self.steps))
        return MainTextExtractor(adam.weights)

    def _sample(self, pages: DataFrame) -> list[str]:
        sample_key = pmod(xxhash64("html", lit(self.seed)), lit(max(pages.count(), 1)))
        eligible = pages.select("html").filter(
            octet_length("html") <= self.sample_page_bytes
        )
        sampled = eligible.filter(sample_key < 2 * self.sample_pages).distinct()
        return decode_strings(
            sampled.orderBy(sample_key, "html")
            .limit(self.sample_pages)
            .toArrow()["html"]
        )


@dataclass
class MainTextExtractor(FittedStage):
    """Transforms ``page_id, url, html`` into ``page_id, url, text, n_blocks, n_kept_blocks``.

    ``text`` contains the article's blocks, including its headline, separated by blank lines. Pages
    are never truncated and no shuffle is needed. Each input row produces one output row, even if
    its id or URL is null or duplicated. Null pages and pages without an article produce empty text.
    """

    weights: Weights

    def _transform(self, pages: DataFrame) -> DataFrame:
        return map_texts(
            pages.select("page_id", "url", "html"),
            partial(_extract_main_text, weights=self.weights),
            "text string, n_blocks long, n_kept_blocks long",
            text="html",
            carry=["page_id", "url"],
        )


def build_block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return one row per block of tag path, structural and hashed term frequency features."""
    page_indices = parent_indices(np.array([len(blocks) for blocks in pages], int))
    texts, *numeric_fields = list(zip(*chain(*pages))) or [()] * len(Block._fields)
    block = Block(
        Texts.of(pa.array(texts, pa.string())), *np.array(numeric_fields, np.int64)
    )
    words = block.text.words(LETTERS_AND_DIGITS)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.diff(block.text.bounds)

    link_density = np.minimum(block.link_chars / n_bytes, 1)
    non_link_bytes = n_bytes * (1 - link_density) + 1
    regions = np.unique(page_indices << 32 | block.region, return_inverse=True)[1]
    region_bytes = np.bincount(regions, non_link_bytes)[regions]
    max_region_bytes = np.zeros(len(pages))
    np.maximum.at(max_region_bytes, page_indices, region_bytes)
    levels_closed = np.where(
        block.shared_depth > 0, np.roll(block.depth, 1) - block.shared_depth, 0
    )
    structural_features = [
        np.minimum(np.log(n_words), 5) / 2.5,
        link_density,
        region_bytes / max_region_bytes[page_indices],
        np.minimum(block.text.count(b".,;:!?") / n_words, 1),
        *(np.minimum(levels_closed, 3) == levels for levels in range(4)),
        *(
            np.minimum(block.depth - block.shared_depth, 3) == levels
            for levels in range(4)
        ),
    ]
    buckets = words.rows * WORD_BUCKETS + (
        words.hashes.view(np.int64) & (WORD_BUCKETS - 1)
    )
    term_counts = np.bincount(
        buckets, minlength=len(page_indices) * WORD_BUCKETS
    ).astype(np.float32)
    feature_groups = [
        *(
            _unpack_bits(tags, len(BLOCK_TAGS))
            for tags in (block.leaf_tag, block.path_tags)
        ),
        *(
            _unpack_bits(roles, len(ROLES))
            for roles in (block.nearest_roles, block.path_roles)
        ),
        np.column_stack(structural_features),
        term_counts.reshape(-1, WORD_BUCKETS)
        / (n_words[:, None] + 2).astype(np.float32),
    ]
    return np.concatenate(feature_groups, axis=1, dtype=np.float32)


def _unpack_bits(values: np.ndarray, n_bits: int) -> np.ndarray:
    octets = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, count=n_bits, bitorder="little")


def _label_blocks_from_markup(blocks: list[Block]) -> list[bool]:
    """Label a block as content if it is inside an ``<article>`` and has no boilerplate role."""
    return [
        bool(block.path_tags & _ARTICLE_BIT)
        and block.path_roles & ~(_HEADER_BIT if block.leaf_tag == _HEADLINE_BIT else 0)
        == _CONTENT_BIT
        for block in blocks
    ]


def _extract_main_text(chunk: pa.RecordBatch, weights: Weights) -> Columns:
    pages = [parse_leaf_blocks(page) for page in decode_strings(chunk["html"])]
    sizes = np.array([len(blocks) for blocks in pages])
    predictions = iter(
        (ForwardPass(weights, build_block_features(pages), sizes).log_odds > 0).tolist()
    )
    article_texts = [
        [block.text for block in blocks if next(predictions)] for blocks in pages
    ]
    return {
        "text": ["\n\n".join(texts) for texts in article_texts],
        "n_blocks": sizes,
        "n_kept_blocks": [len(texts) for texts in article_texts],
    }
