"""Compute token ids and token counts with the `tokenizers` or `sentencepiece` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from panelcast.llm.support.arrays import join_lists, list_sums
from panelcast.llm.support.workers import MEGABYTE, map_text_blocks, text_blocks
from panelcast.llm.tokens.segments import SegmentCache

BLOCK_BYTES = 4 * MEGABYTE
LIBRARY_BATCH_BYTES = 16 * 1024

# Preprocessing steps for byte-level BPE, and for lowercased BPE with end-of-word suffixes.
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]
_WORD_LEVEL_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


def with_token_counts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of each text without added special tokens.

    An Arrow UDF reads texts in size-limited blocks and splits them at safe boundaries, so even very
    long texts are tokenized in small, size-limited batches. Only counts are returned, and no
    shuffle is needed. Null or empty text has 0 tokens. All rows and columns are preserved,
    including duplicates and rows with a null id; empty input gives empty output.
    """
    spark = documents.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(Tokenizer(tokenizer_path))
    counts = map_text_blocks(
        spark, lambda texts: broadcast_tokenizer.value.count(texts), "long", BLOCK_BYTES
    )
    return documents.withColumn("n_tokens", counts)


class Tokenizer:
    """A `.json` or `.model` tokenizer, read on the driver and lazily initialized in each worker.

    Texts are encoded without added special tokens, truncation or padding. Special token strings
    within a text get the library's default handling.
    """

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        self._is_sentencepiece = Path(path).suffix == ".model"

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return join_lists(*self._ids(texts))

    def count(self, texts: pa.Array) -> pa.Array:
        lengths, offsets = self._lengths(texts)
        return pa.array(list_sums(lengths.to_numpy(), offsets))

    @cached_property
    def _ids(self) -> SegmentCache:
        def encode_segments(segments: pa.Array) -> pa.Array:
            encodings = self._encodings(segments)
            id_lists = (
                encodings
                if self._is_sentencepiece
                else (encoding.ids for encoding in encodings)
            )
            return pa.array(id_lists, pa.list_(pa.int32()), size=len(segments))

        return SegmentCache(encode_segments, self._safe_marks())

    @cached_property
    def _lengths(self) -> SegmentCache:
        return SegmentCache(
            lambda segments: pa.array(map(len, self._encodings(segments)), pa.int32()),
            self._safe_marks(),
        )

    def _encodings(self, segments: pa.Array) -> Iterator:
        for batch in text_blocks([segments], LIBRARY_BATCH_BYTES):
            yield from self._encode_batch(batch.to_numpy(zero_copy_only=False).tolist())

    @cached_property
    def _encode_batch(self) -> Callable[[list[str]], list]:
        """The library's batch encoding function, single-threaded because a task has one core."""
        if self._is_sentencepiece:
            processor = sentencepiece.SentencePieceProcessor(model_proto=self._content)
            return lambda texts: processor.encode(texts, num_threads=1)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: tokenizer.encode_batch_fast(
            texts, add_special_tokens=False
        )

    def _safe_marks(self) -> str | None:
        """Return the punctuation that is safe to split before, or None if texts cannot be split."""
        if self._is_sentencepiece:
            return None
        config = json.loads(self._content)
        steps = _flatten_steps(config["normalizer"]) + _flatten_steps(
            config["pre_tokenizer"]
        )
        added_tokens = config["added_tokens"]
        reserved_chars = "".join(token["content"] for token in added_tokens)
        is_context_sensitive = any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
        )
        if steps not in (_BYTE_LEVEL_STEPS, _WORD_LEVEL_STEPS):
            return None
        if is_context_sensitive or any(map(str.isspace, reserved_chars)):
            return None
        return "".join(
            mark for mark in string.punctuation if mark not in reserved_chars
        )


def _flatten_steps(config: dict | None) -> list[dict]:
    """Flatten a normalizer or pre-tokenizer config into steps, dropping offset-only options."""
    if config is None:
        return []
    if config["type"] == "Sequence":
        children = config.get("normalizers") or config.get("pretokenizers") or []
        return [step for child in children for step in _flatten_steps(child)]
    return [{name: value for name, value in config.items() if name != "trim_offsets"}]
