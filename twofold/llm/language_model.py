"""Document likelihood under a subword unigram model, summed over all segmentations.

No piece spans two words, so a document's lattice is a chain of word lattices. The forward algorithm
therefore runs once per distinct word in the corpus, and word scores are summed per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, zeroifnull

from twofold.llm.arrays import counts_to_offsets
from twofold.llm.lattice import Lattice, Vocabulary
from twofold.llm.tables import (
    Columns,
    chunks,
    map_batches,
    map_texts,
    collect_most_frequent,
    deduplicate_by_id,
)
from twofold.llm.tokenizer import read_vocabulary_file
from twofold.llm.words import LOWER_CASE, Texts, hash_spans, split_words
from twofold.runtime.storage import ScratchSpace, checkpoint

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
MAX_HEAD_WORDS = 1 << 19
MAX_HEAD_WORD_BYTES = 64
# Total pseudo-count given to the vocabulary's own scores, in pieces of training text.
PRIOR_STRENGTH = 10_000

_CHUNKS_PER_COUNT = 48
_SUM_COLUMNS = ("n_known", "log_counts", "log_probability")
_PARTIAL_SCORE_SCHEMA = "n_words long, n_known long, log_counts double, log_probability double, rare array<binary>"


def score_documents(
    docs_df: DataFrame,
    held_out: Column,
    vocabulary: str | None = None,
    n_iterations: int = 1,
    head_words: int = MAX_HEAD_WORDS,
) -> DataFrame:
    """Compute the log-likelihood and perplexity of each document.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity``.

    Each text is split into words with A-Z lowercased, followed by an end-of-sequence (EOS) token.
    ``score`` is its log10 marginal probability under the pieces of a SentencePiece ``vocabulary``
    file. The set of pieces is fixed. Their scores are fitted to the rows that are not ``held_out``
    with ``n_iterations`` steps of expectation-maximisation, or used unchanged if that is 0.
    ``perplexity`` is per token.

    ``base_score`` is the log10 probability under whole-token counts with add-one smoothing.
    ``n_known`` counts the tokens seen in training, and ``train_tokens`` counts all training tokens.

    Scores for up to ``head_words`` frequent, short words are broadcast. The rest are joined, so the
    vocabulary can be any size and frequent words do not skew the join.

    A null or blank text contains only the EOS token, and a null ``held_out`` is treated as false.
    Rows with a null id are dropped, repeated ids are deduplicated (see ``deduplicate_by_id``), and
    empty input returns an empty result.
    """
    spark = docs_df.sparkSession
    corpus_df = deduplicate_by_id(docs_df).select(
        "doc_id", "text", held_out.eqNullSafe(True).alias("held_out")
    )
    piece_vocab = Vocabulary.from_sentencepiece(
        read_vocabulary_file(spark, vocabulary, DEFAULT_VOCABULARY)
    )
    with ScratchSpace(spark) as scratch:
        counts_df = map_batches(
            corpus_df.drop("doc_id"), _count_words, "word binary, n long, trained long"
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("n", "trained")]
        counts_df = scratch.store(counts_df.groupBy("word").agg(*sum_exprs))
        train_df = counts_df.where("trained > 0").select("word", "trained")
        n_distinct, n_words = (
            train_df.agg(count("*"), F.sum("trained")).fillna(0).first()
        )
        n_eos = corpus_df.where("NOT held_out").count()

        log_weights, eos_log_prob = _fit_weights(
            train_df, piece_vocab, n_eos, n_iterations
        )
        score = partial(_score_words, vocabulary=piece_vocab, log_weights=log_weights)
        schema = "n_known long, log_counts double, log_probability double"
        word_scores_df = scratch.store(
            map_texts(counts_df, score, schema, text="word", carry=["word", "n"])
        )
        totals_df = checkpoint(
            _sum_by_document(corpus_df, word_scores_df, head_words, scratch)
        )

    n_tokens = col("n_words") + 1
    eos_known = int(n_eos > 0)
    log_total = math.log10(n_words + n_eos + n_distinct + eos_known + 1)
    score = (col("log_probability") + eos_log_prob) / math.log(10)
    return totals_df.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("n_known") + eos_known).alias("n_known"),
        lit(n_words + n_eos).cast("long").alias("train_tokens"),
        (col("log_counts") + math.log10(n_eos + 1) - n_tokens * log_total).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(lit(10.0), -score / n_tokens).alias("perplexity"),
    )


def _fit_weights(
    train_df: DataFrame, vocabulary: Vocabulary, n_eos: int, n_iterations: int
) -> tuple[np.ndarray, float]:
    """Fit jointly normalised log-probabilities for the pieces and the EOS token."""

    def compute_log_probs(
        piece_counts: np.ndarray | int, eos_count: int
    ) -> tuple[np.ndarray, float]:
        counts = np.append(
            PRIOR_STRENGTH * vocabulary.prior + piece_counts, eos_count + 1
        )
        log_probs = np.log(counts / counts.sum())
        return log_probs[:-1], float(log_probs[-1])

    log_weights, eos_log_prob = compute_log_probs(0, 0)
    for _ in range(n_iterations):
        e_step = partial(_count_pieces, vocabulary=vocabulary, log_weights=log_weights)
        counts_df = (
            map_batches(train_df, e_step, "piece int, n double")
            .groupBy("piece")
            .sum("n")
        )
        piece_ids, counts = (column.to_numpy() for column in counts_df.toArrow())
        log_weights, eos_log_prob = compute_log_probs(
            np.bincount(piece_ids, counts, len(log_weights)), n_eos
        )
    return log_weights, eos_log_prob


def _sum_by_document(
    docs_df: DataFrame,
    word_scores_df: DataFrame,
    head_words: int,
    scratch: ScratchSpace,
) -> DataFrame:
    short_words_df = word_scores_df.where(length("word") <= MAX_HEAD_WORD_BYTES)
    head_lookup = docs_df.sparkSession.sparkContext.broadcast(
        _HeadWordLookup(collect_most_frequent(short_words_df, head_words))
    )
    sum_head_scores = partial(_sum_head_word_scores, head=head_lookup)
    head_scores_df = scratch.store(
        map_texts(
            docs_df,
            sum_head_scores,
            _PARTIAL_SCORE_SCHEMA,
            carry=["doc_id", "held_out"],
        )
    )
    head_lookup.destroy()
    tail_scores_df = (
        head_scores_df.select("doc_id", explode("rare").alias("word"))
        .join(word_scores_df, "word")
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )
    totals = [
        (col(name) + zeroifnull(f"rare_{name}")).alias(name) for name in _SUM_COLUMNS
    ]
    return head_scores_df.join(tail_scores_df, "doc_id", "left").select(
        "doc_id", "held_out", "n_words", *totals
    )


class _HeadWordLookup:
    """Lookup table from frequent words to their contributions to a document's scores."""

    def __init__(self, table: pa.Table):
        words = table["word"].combine_chunks().cast(pa.large_binary())
        self._hashes, rows = np.unique(_hash_words(words), return_index=True)
        self._words = words.take(rows)
        self.values = {
            name: np.append(table[name].to_numpy()[rows], 0) for name in _SUM_COLUMNS
        }

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._hashes)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index into ``values``, or -1 (a zero sentinel) if it is missing."""
        indices = self._index.get_indexer(_hash_words(words))
        hits = np.flatnonzero(indices >= 0)
        is_collision = pc.not_equal(self._words.take(indices[hits]), words.take(hits))
        indices[hits[is_collision.to_numpy(zero_copy_only=False)]] = -1
        return indices


def _hash_words(words: pa.Array) -> np.ndarray:
    texts = Texts.of(words)
    return hash_spans(texts.data, texts.bounds[:-1], texts.bounds[1:] - 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def count_chunk_words(chunk: pa.RecordBatch) -> pa.Table:
        words = split_words(chunk["text"], LOWER_CASE)
        encoded = words.strings().dictionary_encode()
        codes = encoded.indices.to_numpy()
        n_codes = len(encoded.dictionary)
        train_mask = np.repeat(
            ~chunk["held_out"].to_numpy(zero_copy_only=False), words.counts
        )
        counts = (
            np.bincount(subset, minlength=n_codes)
            for subset in (codes, codes[train_mask])
        )
        return pa.table([encoded.dictionary, *counts], ["word", "n", "trained"])

    for partial_counts in batched(
        map(count_chunk_words, chunks(batches, "text")), _CHUNKS_PER_COUNT
    ):
        table = pa.concat_tables(partial_counts)
        encoded = table["word"].combine_chunks().dictionary_encode()
        codes = encoded.indices.to_numpy()
        sums = {
            name: np.bincount(codes, table[name]).astype(int)
            for name in ("n", "trained")
        }
        yield {"word": encoded.dictionary} | sums


def _count_pieces(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, log_weights: np.ndarray
) -> Iterator[Columns]:
    counts = np.zeros(len(log_weights))
    for chunk in chunks(batches, "word"):
        lattice = Lattice(chunk["word"], vocabulary, log_weights)
        counts += lattice.expected_counts(chunk["trained"].to_numpy())
    yield {"piece": np.flatnonzero(counts), "n": counts[counts != 0]}


def _score_words(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, log_weights: np.ndarray
) -> Columns:
    train_counts = chunk["trained"].to_numpy()
    return {
        "n_known": np.minimum(train_counts, 1),
        "log_counts": np.log10(train_counts + 1),
        "log_probability": Lattice(
            chunk["word"], vocabulary, log_weights
        ).log_marginals(),
    }


def _sum_head_word_scores(chunk: pa.RecordBatch, head: Broadcast) -> Columns:
    words = split_words(chunk["text"], LOWER_CASE)
    tokens = words.strings()
    head_indices = head.value.find(tokens)
    rare_indices = np.flatnonzero(head_indices < 0)
    rare_offsets = counts_to_offsets(
        np.bincount(words.rows[rare_indices], minlength=len(chunk))
    )
    sums = {
        name: np.bincount(words.rows, values[head_indices], len(chunk)).astype(
            values.dtype
        )
        for name, values in head.value.values.items()
    }
    rare_words = pa.LargeListArray.from_arrays(rare_offsets, tokens.take(rare_indices))
    return sums | {"n_words": words.counts, "rare": rare_words}
