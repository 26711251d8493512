"""A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file and broadcast to executors."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from twofold.runtime.storage import read_file

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Split pattern of the ByteLevel pre-tokenizer. Tokens never cross a split boundary.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NONSTANDARD_BPE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)
_LONG_TEXT_THRESHOLD = 100_000
_LONG_WHITESPACE_RUN = re.compile(r"(?<!\s)\s{10000}")

_encoder_cache: dict[bytes, BytePairEncoder] = {}


def read_vocabulary_file(
    spark: SparkSession, path: str | None, default_name: str
) -> bytes:
    """Read a local path or URI, defaulting to ``default_name`` under ``TOKENIZER_DIR``."""
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the tokenizer's path or set TOKENIZER_DIR")
        path = f"{os.environ['TOKENIZER_DIR']}/{default_name}"
    return read_file(spark, path) if "://" in path else Path(path).read_bytes()


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a tokenizer file. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(
        read_vocabulary_file(spark, path, DEFAULT_TOKENIZER)
    )


def get_encoder(broadcast: Broadcast) -> BytePairEncoder:
    """Return the encoder for a broadcast file. Each worker caches the latest one across tasks."""
    if broadcast.value not in _encoder_cache:
        _encoder_cache.clear()
        _encoder_cache[broadcast.value] = BytePairEncoder(broadcast.value)
    return _encoder_cache[broadcast.value]


class BytePairEncoder:
    """An encoder whose token ids match ``tokenizers`` with ``add_special_tokens=False``.

    Uses ``tiktoken`` when the ids follow the merge order, since it produces the same ids several
    times faster. As in ``tokenizers``, added tokens in the text are encoded as their own ids.
    """

    def __init__(self, definition: bytes):
        self._definition = definition
        spec = json.loads(definition)
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if not is_byte_level or pre_tokenizer["add_prefix_space"] or spec["normalizer"]:
            raise ValueError(
                "expected a byte-level BPE without a normaliser or a prefix space"
            )
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        self._fast = None
        if merge_ids == sorted(merge_ids) and not any(
            model.get(name) for name in _NONSTANDARD_BPE_OPTIONS
        ):
            byte_decoder = _byte_alphabet()
            ranks = {
                token.translate(byte_decoder).encode("latin-1"): token_id
                for token, token_id in model["vocab"].items()
                if token not in added_tokens
            }
            self._fast = tiktoken.Encoding(
                "corpus",
                pat_str=PRE_TOKENIZER_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=added_tokens,
            )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a text as unsigned 32-bit integers."""
        # tiktoken's regex engine overflows its stack on very long runs of whitespace.
        if self._fast is None or (
            len(text) > _LONG_TEXT_THRESHOLD and _LONG_WHITESPACE_RUN.search(text)
        ):
            return np.array(
                self._general.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return self._fast.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        )

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_buffer(self._definition)


def _byte_alphabet() -> dict[int, int]:
    """Map byte-level vocabulary code points (U+0100 onwards, in order) to unprintable bytes."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, start=256))
