from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from panelcast.llm import queries
from panelcast.llm.dedup import anchors, passages
from panelcast.llm.dedup.suffix_index import SuffixIndex
from tests.llm import corpus


def brute_force_spans(
    texts: dict[int, str | None], length: int
) -> dict[int, list[tuple]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(content[start : start + length])
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def actual_spans(documents, length: int) -> dict[int, list[tuple]]:
    rows = passages.with_repeated_spans(documents, length).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: list(map(tuple, row.spans)) for row in rows}


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 200]), min_size=11, max_size=60), max_size=12
    )
)
def test_suffix_index_finds_duplicates_within_and_across_batches(batches):
    index, seen = SuffixIndex(depth=11), set()
    for batch in map(bytes, batches):
        starts = np.arange(len(batch) - 10)
        expected = []
        for start in starts:
            expected.append(batch[start : start + 11] in seen)
            seen.add(batch[start : start + 11])
        assert index.add(np.frombuffer(batch, np.uint8), starts).tolist() == expected


def test_suffix_index_merges_equal_size_levels_without_storing_duplicates():
    index = SuffixIndex(depth=8)
    for batch_id in range(14):
        index.add(np.full(20, batch_id % 7, np.uint8), np.arange(13))
    assert [level.batches for level in index.levels] == [8, 4, 1, 1]
    assert sum(len(level.text) for level in index.levels) == 7 * 8


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=4))
def test_anchor_runs_cover_each_window_once_and_flag_all_duplicates(texts):
    batch = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    windows = [
        (
            texts[run["doc_id"]][start : start + 10],
            run["key"],
            run["tally"] != run["windows"],
        )
        for run in anchors.anchor_runs(batch, 10).to_pylist()
        for start in range(run["start"], run["start"] + run["windows"])
    ]
    expected = [
        text[start : start + 10] for text in texts for start in range(len(text) - 9)
    ]
    assert [window for window, _, _ in windows] == expected
    assert len({(window, key) for window, key, _ in windows}) == len(set(expected))
    assert all(flagged for window, _, flagged in windows if expected.count(window) > 1)


def test_finds_spans_in_edge_case_long_and_duplicate_rows(spark):
    passage = corpus.generate_prose(1, 60)
    long_text = corpus.generate_prose(2, 30_000)
    texts = dict(
        enumerate(
            [*corpus.EDGE_CASE_TEXTS, "x" * 100, "x" * 100, "y" * 99, "y" * 99], -3
        )
    )
    texts |= {
        70: f"a {passage} b",
        60: f"{passage}{passage}",
        81: long_text,
        80: long_text[999:],
    }
    rows = [*texts.items(), (60, texts[60]), (None, passage)]
    documents = corpus.with_clashing_columns(
        corpus.frame_from_rows(spark, rows), "runs", "shard"
    )
    assert actual_spans(documents, 100) == brute_force_spans(texts, 100)


def test_spans_match_brute_force_with_skewed_anchors_and_small_shards(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(passages, "SHARD_WINDOWS", 300)
    rng = random.Random(3)
    shared_passages = [corpus.generate_prose(seed, 9) for seed in range(12)]
    texts = {
        doc_id: corpus.generate_prose(100 + doc_id, 4).join(
            [shared_passages[0], *rng.choices(shared_passages, k=3)]
        )
        for doc_id in rng.sample(range(10**6), 400)
    }
    documents = corpus.frame_from_rows(spark, texts.items()).repartition(5)
    assert actual_spans(documents, 50) == brute_force_spans(texts, 50)


def test_long_periodic_text_with_skewed_anchor_produces_few_shuffle_rows():
    run = {"start": 0, "windows": 1901, "shard": passages._BY_WINDOW}
    batch = pa.record_batch(
        {"doc_id": [7], "text": [b"ab" * 1000], "runs": [[run]], "shards": [9]}
    )
    (fragments,) = passages._extract_fragments([batch], 100)
    assert (fragments["start"].to_pylist(), fragments["end"].to_pylist()) == (
        [0, 1, 2],
        [100, 101, 2000],
    )


def test_removal_respects_utf8_boundaries_and_updates_n_chars(spark):
    passage = corpus.generate_prose(4, 40)
    texts = [f"é{passage}é", f"start ĩ{passage}è end", passage, None]
    documents = corpus.frame(spark, texts).withColumn("n_chars", lit(-1).cast("long"))
    assert sorted(map(tuple, passages.remove_repeated_spans(documents).collect())) == [
        (0, texts[0], -1),
        (1, "start  end", 10),
        (2, "", 0),
        (3, None, -1),
    ]


def test_query_matches_reference_digests_on_sample_corpus(spark, sample_folder):
    texts = corpus.sample_texts(sample_folder)
    result = corpus.collect_by_id(queries.repeated_passages(spark, sample_folder))
    for doc_id, spans in brute_force_spans(texts, 100).items():
        content = texts[doc_id].encode()
        deduplicated = bytearray(content)
        for start, end in reversed(spans):
            del deduplicated[start:end]
        sizes = (len(content), len(content) - len(deduplicated), len(spans))
        assert tuple(result[doc_id]) == (
            doc_id,
            *sizes,
            hashlib.sha256(deduplicated).hexdigest(),
        )
