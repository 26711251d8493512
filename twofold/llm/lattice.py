"""Batched word segmentation lattices over a fixed subword vocabulary (Kudo, 2018)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from twofold.llm.arrays import counts_to_offsets, parent_indices, concat_ranges
from twofold.llm.words import BLANK, LINE_END, Texts

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_ZIPF_OFFSET = 10


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces stored in a byte trie. Every byte is a piece, so any word can be segmented.

    Node 0 is the root, and ``steps[i]`` is the transition ``parent * 256 + byte`` to node ``i + 1``.
    ``piece_at`` holds each node's piece id or -1, and ``prior`` holds each piece's probability.
    """

    steps: np.ndarray
    piece_at: np.ndarray
    prior: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> Vocabulary:
        """Build a vocabulary from pieces and their relative weights. A space marks a word start."""
        min_weight = min(weights.values())
        weights = {bytes([byte]): min_weight for byte in range(256)} | weights
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in weights:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        piece_at = np.full(len(transitions) + 1, -1, np.int32)
        piece_at[terminal_nodes] = np.arange(len(weights))
        prior = np.array(list(weights.values()))
        return cls(np.array(list(transitions)), piece_at, prior / prior.sum())

    @classmethod
    def from_sentencepiece(cls, model: bytes) -> Vocabulary:
        """Build a vocabulary from a serialised SentencePiece model.

        Unigram scores are log-probabilities and are used directly. BPE scores are integers that
        only rank the pieces, so the ranks are converted to weights using Zipf's law.
        """
        sp = SentencePieceProcessor(model_proto=model)
        special_token_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        ids = [
            i
            for i in range(len(sp))
            if not any(check(i) for check in special_token_checks)
        ]
        scores = np.array([sp.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            weights = 1 / (
                _ZIPF_OFFSET + np.argsort(np.argsort(-scores, kind="stable"))
            )
        else:
            weights = np.exp(scores)
        pieces = (sp.id_to_piece(i).replace(_WORD_START, " ").encode() for i in ids)
        return cls.of(dict(zip(pieces, weights)))

    @cached_property
    def _children(self) -> pd.Index:
        return pd.Index(self.steps)

    def occurrences(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and piece id of every match within a line of ``data``.

        ``data`` must end with ``LINE_END``.
        """
        ends = np.flatnonzero(data != LINE_END)
        nodes = np.zeros_like(ends)
        length = 0
        matches = [(ends[:0],) * 3]
        while len(ends):
            nodes = self._children.get_indexer(nodes << 8 | data[ends]) + 1
            ends, length = ends + 1, length + 1
            pieces = self.piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            matches.append((ends[matched] - length, ends[matched], pieces[matched]))
            active = np.flatnonzero((nodes > 0) & (data[ends] != LINE_END))
            nodes, ends = nodes[active], ends[active]
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """Segmentation lattice with a node per byte position in each word and an edge per piece match.

    Edges are sorted by their end offset within the word, so each step is vectorised over all words.
    """

    def __init__(
        self, words: pa.Array, vocabulary: Vocabulary, log_weights: np.ndarray
    ):
        texts = Texts.of(words)
        data = np.insert(texts.data[: texts.bounds[-1]], texts.bounds[:-1], BLANK)
        self._sizes = np.diff(texts.bounds) + 1
        offsets = counts_to_offsets(self._sizes)
        self._firsts = offsets[:-1]
        self._lasts = offsets[1:] - 1
        self._n_nodes = len(data)

        sources, targets, pieces = vocabulary.occurrences(data)
        depth_dtype = np.min_scalar_type(self._sizes.max(initial=0))
        depths = concat_ranges(0, self._sizes).astype(depth_dtype)[targets]
        order = np.argsort(depths, kind="stable")
        self._sources = sources[order]
        self._targets = targets[order]
        self._pieces = pieces[order]
        self._steps = counts_to_offsets(np.bincount(depths)).tolist()
        self._weights = log_weights[self._pieces]
        self._n_pieces = len(log_weights)

    def log_marginals(self) -> np.ndarray:
        """Return each word's log-probability, marginalised over all its segmentations."""
        return self._forward()[self._lasts]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts, weighted by ``word_counts``, using forward-backward."""
        forward = self._forward()
        backward = np.full(self._n_nodes, -np.inf)
        backward[self._lasts] = -forward[self._lasts]
        for end, start in pairwise(reversed(self._steps)):
            path_log_probs = (
                backward[self._targets[start:end]] + self._weights[start:end]
            )
            np.logaddexp.at(backward, self._sources[start:end], path_log_probs)
        edge_posteriors = np.exp(
            forward[self._sources] + self._weights + backward[self._targets]
        )
        counts = word_counts[parent_indices(self._sizes)][self._sources]
        return np.bincount(self._pieces, edge_posteriors * counts, self._n_pieces)

    def _forward(self) -> np.ndarray:
        forward = np.full(self._n_nodes, -np.inf)
        forward[self._firsts] = 0
        for start, end in pairwise(self._steps):
            path_log_probs = (
                forward[self._sources[start:end]] + self._weights[start:end]
            )
            np.logaddexp.at(forward, self._targets[start:end], path_log_probs)
        return forward
