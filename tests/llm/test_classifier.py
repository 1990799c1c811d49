from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from panelcast.llm import queries
from panelcast.llm.quality import classifier
from panelcast.llm.quality.features import FEATURES, text_features
from tests.llm import corpus


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting synthetic prose in one of four ways."""
    rng = random.Random(seed)
    words = corpus.generate_prose(seed, rng.randint(40, 300)).split()
    return [
        " ".join(word.upper() + "!!" for word in words),
        " ".join(words[:4] * 40),
        " > ".join(words),
        " ".join(str(rng.getrandbits(30)) for _ in words),
    ][seed % 4]


def high_quality_texts(seeds) -> list[str]:
    return [corpus.generate_prose(seed, 40 + seed % 260) for seed in seeds]


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9, 1.0])
def test_learns_prior_and_labels_without_labeled_negatives(prior):
    num_positives = int(600 * prior)
    unlabeled = [
        *high_quality_texts(range(1000, 1000 + num_positives)),
        *map(junk, range(600 - num_positives)),
    ]
    model = classifier.fit_features(
        text_features(pa.array(high_quality_texts(range(400)))),
        text_features(pa.array(unlabeled)),
    )
    assert model.prior == pytest.approx(prior, abs=0.03)
    held_out_features = text_features(pa.array(high_quality_texts(range(5000, 5200))))
    assert np.mean(model.score(held_out_features) >= 0.7) > 0.98
    if prior < 1:
        assert (
            model.score(
                text_features(pa.array(list(map(junk, range(7000, 7100)))))
            ).max()
            < 0.7
        )


def test_prior_includes_unsampled_documents(spark):
    ids = spark.range(900).orderBy(pmod(xxhash64("id"), lit(2**52))).toArrow()["id"]
    # Half of the first 400 IDs in sampling order get low-quality text; all others are high quality.
    mixed_texts = [
        junk(seed // 2) if seed % 2 else corpus.generate_prose(seed, 150)
        for seed in range(400)
    ]
    unlabeled = corpus.frame_from_rows(
        spark, zip(ids.to_pylist(), mixed_texts + high_quality_texts(range(1000, 1500)))
    )
    positives = corpus.frame(spark, high_quality_texts(range(2000, 2300)))
    model = classifier.fit_quality_model(positives, unlabeled, max_examples=300)
    assert model.prior == pytest.approx(700 / 900, abs=0.03)


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in [*corpus.EDGE_CASE_TEXTS, "x y x y x", "y x y"]]
    batch_features = text_features(pa.array(texts))
    assert np.array_equal(
        batch_features, np.vstack([text_features(pa.array([text])) for text in texts])
    )
    features_by_name = dict(zip(FEATURES, batch_features[-2]))
    repetition_ratios = [
        features_by_name[f"repeated_{unit}"] for unit in ("words", "pairs", "triples")
    ]
    assert repetition_ratios == [0.6, 0.4, 0.2]


def test_scores_edge_case_long_and_duplicate_rows(spark):
    unlabeled = corpus.frame(
        spark, [*high_quality_texts(range(300, 600)), *map(junk, range(100)), None, ""]
    )
    positives = corpus.frame(spark, high_quality_texts(range(300)))
    model = classifier.fit_quality_model(positives, unlabeled, max_examples=250)
    text_with_spam_suffix = corpus.generate_prose(1, 300) + " BUY!!" * 50_000
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (50, text_with_spam_suffix),
        *[(None, corpus.generate_prose(2, 99))] * 2,
    ]
    documents = corpus.with_clashing_columns(corpus.frame_from_rows(spark, rows))
    scores = [row.score for row in model.with_scores(documents).collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert (
        scores[:3] == [0, 0, 0] and scores[-3] < 0.1 and scores[-2] == scores[-1] > 0.7
    )


def test_model_without_training_data_accepts_any_nonblank_text(spark):
    empty_df = corpus.frame(spark, [])
    model = classifier.fit_quality_model(empty_df, empty_df)
    assert model.with_scores(empty_df).collect() == []
    assert model.score(text_features(pa.array(["", junk(1)]))).round(2).tolist() == [
        0,
        1,
    ]


def test_query_is_accurate_on_held_out_data_without_label_leakage(
    spark, sample_folder, tmp_path
):
    folder = os.path.join(os.path.dirname(sample_folder), "sf0.01")
    scored = queries.quality_scores(spark, folder)
    labels = queries.read_table(spark, folder, "labels").join(scored, "doc_id")
    is_correct = (col("predicted") == col("quality")).cast("int")
    assert labels.filter("held_out").agg(avg(is_correct)).first()[0] >= 0.97

    flipped_labels = labels.selectExpr(
        "doc_id", "if(held_out, 1 - quality, quality) as quality"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    documents = queries.read_table(spark, folder, "documents")
    documents.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rerun_scores = dict(
        queries.quality_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert rerun_scores == pytest.approx(
        {row.doc_id: row.score for row in scored.collect()}
    )
