from __future__ import annotations

import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import queries
from panelcast.llm.support.workers import text_blocks
from panelcast.llm.tokens import segments
from panelcast.llm.tokens.tokenizer import Tokenizer, with_token_counts
from tests.llm import corpus
from tests.support import physical_plan

TEXT_FRAGMENTS = [
    *"aZ1.,'!<|> \n\t  　\u0085\x1cé́Σ日",
    "'s",
    "  ",
    "<|endoftext|>",
    "the",
]


@cache
def library(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(corpus.tokenizer_file(name))


@cache
def ours(name: str) -> Tokenizer:
    return Tokenizer(corpus.tokenizer_file(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
    )
)
def test_splitting_at_safe_boundaries_preserves_token_ids(name, texts):
    expected = [reference_token_ids(name, text) for text in texts]
    block = pa.array(texts, pa.string())
    assert ours(name).encode(block).to_pylist() == expected
    assert ours(name).count(block).to_pylist() == [len(ids) for ids in expected]


def test_token_counts_handle_edge_case_long_and_duplicate_rows(spark):
    rows = [
        *enumerate([*corpus.EDGE_CASE_TEXTS, corpus.generate_prose(1, 40_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    documents = corpus.with_clashing_columns(
        corpus.frame_from_rows(spark, rows), "n_tokens"
    )
    counts_df = with_token_counts(documents, corpus.tokenizer_file("byte_bpe_50k.json"))
    expected = [
        (doc_id, len(reference_token_ids("byte_bpe_50k.json", text)))
        for doc_id, text in rows
    ]
    assert [(row.doc_id, row.n_tokens) for row in counts_df.collect()] == expected
    assert counts_df.columns == documents.columns
    assert "Exchange" not in physical_plan(counts_df)


def test_empty_input_returns_no_token_counts(spark):
    path = corpus.tokenizer_file("byte_bpe_50k.json")
    assert with_token_counts(corpus.frame(spark, []), path).collect() == []


def test_sentencepiece_ids_and_counts_match_reference_library():
    path = corpus.tokenizer_file("piece_bpe_32k.model")
    texts = [text or "" for text in corpus.EDGE_CASE_TEXTS]
    expected = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    assert Tokenizer(path).encode(pa.array(texts)).to_pylist() == expected
    assert Tokenizer(path).count(pa.array(texts)).to_pylist() == list(
        map(len, expected)
    )


def test_unknown_pre_tokenizer_disables_text_splitting(tmp_path):
    config = json.loads(Path(corpus.tokenizer_file("byte_bpe_50k.json")).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    expected = tokenizers.Tokenizer.from_file(str(path)).encode("one, two\nthree").ids
    assert Tokenizer(str(path)).encode(pa.array(["one, two\nthree"])).to_pylist() == [
        expected
    ]


def test_segment_cache_computes_each_segment_once_until_full(monkeypatch):
    cache_misses = []

    def record_misses(uncached):
        cache_misses.extend(uncached.to_pylist())
        return uncached

    segment_cache = segments.SegmentCache(record_misses, marks=".")
    segment_cache(pa.array(["red fox fox.", "red hen"]))
    monkeypatch.setattr(segments, "MEMO_BYTES", 0)
    values, offsets = segment_cache(pa.array(["red owl", ""]))
    segment_cache(pa.array(["red fox"]))
    assert (values.to_pylist(), offsets.tolist()) == (["red", " owl"], [0, 2, 2])
    assert cache_misses == ["red", " fox", ".", " hen", " owl", " fox"]


def test_blocks_are_balanced_by_bytes_across_batches():
    batches = [
        pa.array(["x" * size for size in sizes])
        for sizes in ([34], [34, 34, 500], [0, 9])
    ]
    sizes = [
        [len(text) for text in block.to_pylist()] for block in text_blocks(batches, 100)
    ]
    assert sizes == [[34, 34], [34], [500], [0, 9]]


def test_token_counts_query_matches_reference_on_sample_corpus(spark, sample_folder):
    counts_by_id = corpus.collect_by_id(queries.token_counts(spark, sample_folder))
    for doc_id, text in corpus.sample_texts(sample_folder).items():
        n_tokens = len(reference_token_ids("byte_bpe_50k.json", text))
        assert tuple(counts_by_id[doc_id]) == (
            doc_id,
            len(text.encode()),
            n_tokens,
            n_tokens > 512,
        )
