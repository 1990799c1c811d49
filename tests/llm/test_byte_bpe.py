from __future__ import annotations

import base64
import hashlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import queries
from panelcast.llm.tokens import byte_bpe
from tests.llm import corpus

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SINGLE_BYTES = {bytes([value]): value for value in range(256)}


@cache
def library() -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(corpus.tokenizer_file(RANK_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@cache
def vocabulary() -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary.read(corpus.tokenizer_file(RANK_FILE))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("aeht .,'s!1\n\t\x1c  \u0085é́я日\u088f", max_size=60), max_size=8)
)
def test_encoding_matches_tiktoken_and_round_trips(texts):
    ids = vocabulary().encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library().encode_ordinary(text) for text in texts]
    assert vocabulary().decode(ids).to_pylist() == [text.encode() for text in texts]


def test_repeated_tokens_merge_left_to_right():
    vocab = byte_bpe.Vocabulary(SINGLE_BYTES | {b"aa": 256, b"aaaa": 257, b"aaa": 258})
    encoded = vocab.encode(pa.array(["a" * 3, "a" * 5, "a" * 7, "a" * 10]))
    assert encoded.to_pylist() == [[258], [257, 97], [257, 258], [257, 257, 256]]


def test_rejects_tokens_unreachable_by_merges():
    with pytest.raises(ValueError, match="abc"):
        byte_bpe.Vocabulary(SINGLE_BYTES | {b"abc": 256})


def test_round_trips_edge_case_long_and_duplicate_rows(spark):
    texts = [*corpus.EDGE_CASE_TEXTS, corpus.generate_prose(2, 40_000), "z" * 20_001]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    documents = corpus.with_clashing_columns(
        corpus.frame_from_rows(spark, rows), "token_ids", "decoded"
    )
    encoded = byte_bpe.with_token_ids(documents, vocabulary())
    result = byte_bpe.with_decoded_bytes(encoded, vocabulary()).collect()
    assert [(row.doc_id, row.token_ids, row.decoded) for row in result] == [
        (doc_id, library().encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]


def test_null_ids_decode_to_empty_bytes():
    ids = pa.array(
        [None, [None], [], library().encode_ordinary("ok")], pa.list_(pa.int32())
    )
    assert vocabulary().decode(ids).to_pylist() == [b"", b"", b"", b"ok"]


def test_empty_input_returns_no_rows(spark):
    assert (
        byte_bpe.with_token_ids(corpus.frame(spark, []), vocabulary()).collect() == []
    )


def test_query_matches_reference_digests_on_sample_corpus(spark, sample_folder):
    result = corpus.collect_by_id(queries.byte_bpe_round_trip(spark, sample_folder))
    for doc_id, text in corpus.sample_texts(sample_folder).items():
        ids = np.array(library().encode_ordinary(text), "<u4")
        digests = [
            hashlib.sha256(content).hexdigest() for content in (ids, text.encode())
        ]
        assert tuple(result[doc_id]) == (doc_id, len(ids), *digests)
