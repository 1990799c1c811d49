from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from panelcast.llm import queries
from panelcast.llm.__main__ import main
from panelcast.llm.tokens import packing
from panelcast.llm.tokens.best_two_fit import best_two_fit
from tests.llm import corpus
from tests.llm.test_tokenizer import reference_token_ids

TOKENIZER = "word_bpe_49k.json"


def reference_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        bin_items = []
        for length in list(unpacked):
            if sum(bin_items) + length <= capacity:
                bin_items.append(length)
                unpacked.remove(length)
        free_space = capacity - sum(bin_items[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if bin_items[-1] < sum(pair) <= free_space
        ]
        if pairs:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = Counter([*unpacked, bin_items.pop()]) - Counter(pair)
            unpacked = sorted(remaining.elements(), reverse=True)
            bin_items += pair
        bins.append(sorted(bin_items))
    return bins


def planned_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    plan = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(pattern.elements())
        for pattern, num_bins in plan
        for _ in range(num_bins)
    ]


def sequence_lengths(rows, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting there are no gaps, overlaps or overflows."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


def test_better_fitting_pair_replaces_smallest_item():
    assert planned_bins([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 9)), max_size=8))
def test_pattern_plan_matches_reference_bin_packing(length_counts):
    lengths = [length for length, count in length_counts for _ in range(count)]
    assert planned_bins(lengths, 30) == reference_bin_packing(lengths, 30)


def test_plan_size_is_bounded_for_a_trillion_pieces():
    histogram = {length: 10**12 // (length + 40) ** 2 * 40 for length in range(1, 2049)}
    assert len(list(best_two_fit(histogram, 2048))) < 4 * 2048


def test_rejects_lengths_exceeding_capacity():
    with pytest.raises(ValueError):
        planned_bins([11], 10)


def test_preserves_all_tokens_of_edge_case_long_and_duplicate_rows(spark):
    rows = [
        *enumerate(
            [
                *corpus.EDGE_CASE_TEXTS,
                "a " * 63,
                "a " * 64,
                corpus.generate_prose(3, 5000),
            ]
        )
    ]
    rows += [(3, "one"), (None, "no id")]
    documents = corpus.with_clashing_columns(
        corpus.frame_from_rows(spark, rows), "length", "piece"
    )
    pieces = packing.token_pieces(
        documents, corpus.tokenizer_file(TOKENIZER), 0, capacity=64
    )
    packed = packing.pack(
        corpus.with_clashing_columns(pieces, "rank", "offset"), capacity=64
    )
    sequence_lengths(packed.collect(), 64)

    actual = Counter()
    for sequence in packing.assemble_sequences(packed).collect():
        parts = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual.update(zip(sequence.doc_ids, map(tuple, parts)))
    encoded = [
        (doc_id, [*reference_token_ids(TOKENIZER, text), 0]) for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, tuple(ids[start : start + 64]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces = spark.range(3000).withColumn(
        "length", expr("if(id % 3 = 0, 7, id % 40 + 1)")
    )
    first, second = (packing.pack(pieces.repartition(n), 50).collect() for n in (1, 5))
    assert sorted(first) == sorted(second)
    assert len(sequence_lengths(first, 50)) == len(
        planned_bins([row.length for row in first], 50)
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.packing_layout(corpus.frame(spark, [])).collect() == []


def test_query_packs_sample_corpus_near_optimally(spark, sample_folder):
    rows = queries.packed_pieces(spark, sample_folder).collect()
    texts = corpus.sample_texts(sample_folder)
    ids = {
        doc_id: np.array([*reference_token_ids(TOKENIZER, t), 0], "<u4")
        for doc_id, t in texts.items()
    }
    for row in rows:
        assert row.start == 2048 * row.piece
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + 2048]
        )
    lengths = sequence_lengths(rows, 2048)
    assert sum(lengths) == sum(map(len, ids.values()))
    assert len(lengths) <= 1.02 * math.ceil(sum(lengths) / 2048)


def test_cli_writes_training_sequences(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("panelcast.llm.__main__.build_session", lambda *_: spark)
    corpus.frame(spark, ["one two", "three"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(["training_sequences", str(tmp_path), str(tmp_path / "sequences")])

    (sequence,) = spark.read.parquet(str(tmp_path / "sequences")).collect()
    expected = [
        *reference_token_ids(TOKENIZER, "one two"),
        0,
        *reference_token_ids(TOKENIZER, "three"),
        0,
    ]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
    assert (sequence.doc_ids, sequence.offsets) == ([0, 1], [0, 3])
