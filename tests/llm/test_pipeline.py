from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from panelcast.llm import queries
from panelcast.runtime.scratch import stage
from tests.llm import corpus
from tests.llm.test_near_copies import brute_force_groups
from tests.llm.test_packing import TOKENIZER, sequence_lengths
from tests.llm.test_passages import brute_force_spans
from tests.llm.test_privacy import reference_spans
from tests.llm.test_tokenizer import reference_token_ids

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, sample_folder, monkeypatch):
    stage_outputs = []

    def stage_spy(docs, name):
        stage_outputs.append(stage(docs, name))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stage", stage_spy)
    pieces = corpus_pipeline.run(spark, sample_folder).collect()
    input_dtypes = queries.read_table(spark, sample_folder, "documents").dtypes
    assert all(docs.dtypes == input_dtypes for docs in stage_outputs[:-1])
    assert stage_outputs[-2].filter("n_chars != length(text)").isEmpty()
    filtered, near_deduped, span_deduped, masked = (
        dict(docs.select("doc_id", "text").collect()) for docs in stage_outputs[:-1]
    )

    labels = queries.read_table(spark, sample_folder, "labels").collect()
    assert sum((row.doc_id in filtered) == row.quality for row in labels) >= 0.95 * len(
        labels
    )
    assert near_deduped == {
        doc_id: filtered[doc_id]
        for doc_id, *_, is_canonical in brute_force_groups(filtered)
        if is_canonical
    }
    for doc_id, spans in brute_force_spans(near_deduped, 100).items():
        assert (span_deduped[doc_id] != near_deduped[doc_id]) == bool(spans)
        assert (masked[doc_id] != span_deduped[doc_id]) == bool(
            reference_spans(span_deduped[doc_id])
        )
        assert reference_spans(masked[doc_id]) == []
    num_tokens = sum(
        len(reference_token_ids(TOKENIZER, text)) + 1 for text in masked.values()
    )
    assert sum(sequence_lengths(pieces, 2048)) == num_tokens


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, sample_folder, name):
    docs = queries.read_table(spark, sample_folder, "documents").limit(0)
    assert STAGES[name](spark, docs, sample_folder).collect() == []


@pytest.mark.parametrize(
    ("name", "expected_ids"),
    [
        ("quality_classifier", [None, 3, 3]),
        ("minhash_near_dedup", [1, 2, 3]),
        ("suffix_array_dedup", [1, 2, 3]),
        ("pii", [None, 1, 2, 3, 3]),
        ("best_fit_packing", [None, 1, 2, 3, 3]),
    ],
)
def test_stage_handles_nulls_duplicates_and_column_name_collisions(
    spark, sample_folder, name, expected_ids
):
    labels = queries.read_table(spark, sample_folder, "labels").filter("quality = 1")
    high_quality_docs = queries.read_table(spark, sample_folder, "documents").join(
        labels, "doc_id"
    )
    text = (
        high_quality_docs.filter("n_chars between 1000 and 3000")
        .orderBy("doc_id")
        .first()
        .text
    )
    input_df = corpus.frame_from_rows(
        spark, [(1, None), (2, ""), (3, text), (3, text), (None, text)]
    )
    null_columns = {
        "source": lit(None).cast("string"),
        "n_chars": lit(None).cast("long"),
    }
    docs = corpus.with_clashing_columns(
        input_df.withColumns(null_columns), "outcome", "shortened", "length"
    )

    result = stage(STAGES[name](spark, docs, sample_folder), name)
    assert [row.doc_id for row in result.orderBy("doc_id").collect()] == expected_ids
    if name != "best_fit_packing":
        assert result.dtypes == docs.dtypes
        assert {value for row in result.collect() for value in row[4:]} == {"extra"}
