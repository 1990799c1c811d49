"""Positive-unlabelled (PU) quality classifier that needs no negative examples.

Trusted texts are the positives, and unlabelled text is a mixture of positives and negatives. Given
the class prior, the negative risk is the risk on the mixture minus its positive component. Training
minimises the resulting unbiased risk while constraining the negative risk to be non-negative
(Kiryo et al., 2017). The prior is estimated from the top score range, which only positives reach
(Garg et al., 2021).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from panelcast.llm.quality.features import FEATURES, text_features
from panelcast.llm.support.arrays import binary_array, mix64
from panelcast.llm.support.workers import map_text_blocks

log = logging.getLogger(__name__)

MAX_EXAMPLES = 20_000

_STEPS = 500
_STEP_SIZE = 0.1
_WEIGHT_DECAY = 1e-3
_TYPICAL_QUANTILES = (0.02, 0.98)
_MIN_RANGE_WIDTH = 0.02
_SHRINKAGE_WORDS = 20

# Maps the predicted probabilities of the trusted and unlabelled examples to the gradient of the
# objective with respect to each example's logit, as one array per dataset.
_Objective = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on each feature's deviation below `low` or above `high`."""

    low: np.ndarray
    high: np.ndarray
    weights: np.ndarray
    prior: float

    def with_scores(self, documents: DataFrame) -> DataFrame:
        """Add `score`, the probability that a document is high quality, from its full text alone.

        Null texts and texts without words score 0. All rows and other columns are preserved,
        including duplicates and rows with a null id. Empty input produces empty output.
        """
        spark = documents.sparkSession
        scores = map_text_blocks(
            spark, lambda texts: pa.array(self.score(text_features(texts))), "double"
        )
        return documents.withColumn("score", scores)

    def score(self, features: np.ndarray) -> np.ndarray:
        scores = _sigmoid(_deviations(features, self.low, self.high) @ self.weights)
        return np.where(features[:, -1] > 0, scores, 0.0)


def fit_quality_model(
    trusted: DataFrame, unlabelled: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit on up to `max_examples` documents per dataset, sampled uniformly by id hash.

    Only the sampled features are collected to the driver. The class prior is estimated over all
    unlabelled documents, split into two folds by feature hash. If either fold lacks trusted or
    unlabelled examples, negatives cannot be identified and the model accepts any text with a word.
    """
    samples = (_sample_features(df, max_examples) for df in (trusted, unlabelled))
    model = fit_features(*samples, partial(_corpus_rank_counts, unlabelled))
    log.info("an estimated %.1f%% of the unlabelled text is good", 100 * model.prior)
    return model


def fit_features(
    trusted: np.ndarray,
    unlabelled: np.ndarray,
    count_ranks: Callable[[_CrossFitRanker], np.ndarray] | None = None,
) -> QualityModel:
    """Fit a quality model on feature matrices.

    If `unlabelled` is a sample, `count_ranks` supplies the rank histogram of the full corpus.
    """
    if any(len(set(_assign_folds(features))) < 2 for features in (trusted, unlabelled)):
        zeros = np.zeros(len(FEATURES) - 1)
        return QualityModel(zeros, zeros, np.concatenate([[10.0], zeros, zeros]), 1.0)
    ranker = _CrossFitRanker(trusted, unlabelled)
    unlabelled_counts = (
        count_ranks(ranker) if count_ranks else ranker.counts(ranker.ranks(unlabelled))
    )
    prior = _estimate_prior(ranker.counts(ranker.ranks(trusted)), unlabelled_counts)
    return QualityModel(*_fit(_non_negative_risk(prior), trusted, unlabelled), prior)


def _fit(objective: _Objective, trusted: np.ndarray, unlabelled: np.ndarray) -> tuple:
    low, high = np.quantile(trusted[:, :-1], _TYPICAL_QUANTILES, axis=0)
    design_matrices = (
        _deviations(features, low, high) for features in (trusted, unlabelled)
    )
    return low, high, _minimise(objective, *design_matrices)


class _CrossFitRanker:
    """Ranks each text by the number of distinct trusted scores at or below its own.

    Uses two-fold cross-fitting to avoid in-sample bias: each fold is scored by a model trained on
    the other.
    """

    def __init__(self, trusted: np.ndarray, unlabelled: np.ndarray):
        datasets = trusted, unlabelled
        train_splits = (
            [data[_assign_folds(data) != fold] for data in datasets] for fold in (0, 1)
        )
        self._models = [_fit(_naive_pu_objective, *split) for split in train_splits]
        self._thresholds = np.unique(self._scores(trusted))

    def ranks(self, features: np.ndarray) -> np.ndarray:
        return self._thresholds.searchsorted(self._scores(features), "right")

    def counts(
        self, ranks: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(ranks, weights, len(self._thresholds) + 1)

    def _scores(self, features: np.ndarray) -> np.ndarray:
        """Return out-of-fold scores, rounded so that identical texts tie across batches."""
        logits = [
            _deviations(features, low, high) @ weights - weights[0]
            for low, high, weights in self._models
        ]
        return np.choose(_assign_folds(features), logits).round(9)


def _assign_folds(features: np.ndarray) -> np.ndarray:
    hashes = mix64(features.view(np.uint64).sum(axis=1))
    return (hashes >> np.uint64(63)).astype(np.int64)


def _corpus_rank_counts(documents: DataFrame, ranking: _CrossFitRanker) -> np.ndarray:
    """Count documents by rank. There is roughly one rank per trusted example."""
    spark = documents.sparkSession
    rank = map_text_blocks(
        spark, lambda texts: pa.array(ranking.ranks(text_features(texts))), "long"
    )
    histogram = documents.select(rank.alias("rank")).groupBy("rank").count().toArrow()
    return ranking.counts(histogram["rank"].to_numpy(), histogram["count"].to_numpy())


def _sample_features(documents: DataFrame, max_examples: int) -> np.ndarray:
    sample_key = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    sample_df = documents.filter(sample_key < max_examples / max(documents.count(), 1))

    def serialise_features(texts: pa.Array) -> pa.Array:
        return binary_array(
            text_features(texts).ravel(), len(FEATURES) * np.arange(len(texts) + 1)
        )

    features = map_text_blocks(
        documents.sparkSession, serialise_features, "binary"
    ).alias("features")
    sorted_df = sample_df.select(sample_key.alias("draw"), features).orderBy(
        "draw", "features"
    )
    feature_bytes = b"".join(row.features for row in sorted_df.take(max_examples))
    return np.frombuffer(feature_bytes).reshape(-1, len(FEATURES))


def _deviations(features: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Build the design matrix, shrinking deviations for short texts, whose statistics are noisy."""
    values = features[:, :-1]
    word_counts = features[:, -1:]
    width = np.maximum(high - low, _MIN_RANGE_WIDTH)
    deviations = np.maximum(
        np.hstack([(low - values) / width, (values - high) / width]), 0
    )
    shrinkage_factor = word_counts / (word_counts + _SHRINKAGE_WORDS)
    return np.column_stack(
        [np.ones(len(features)), np.log1p(deviations * shrinkage_factor)]
    )


def _naive_pu_objective(
    trusted: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Treat all unlabelled examples as negative. Scores are biased low but correctly ordered."""
    return (trusted - 1) / len(trusted), unlabelled / len(unlabelled)


def _non_negative_risk(prior: float) -> _Objective:
    def compute_gradients(
        trusted: np.ndarray, unlabelled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        negative_class_risk = (
            prior * np.log1p(-trusted).mean() - np.log1p(-unlabelled).mean()
        )
        if negative_class_risk < 0:
            # A risk below zero indicates overfitting, so take a gradient ascent step on it.
            return prior * trusted / len(trusted), -unlabelled / len(unlabelled)
        return np.full(len(trusted), -prior / len(trusted)), unlabelled / len(
            unlabelled
        )

    return compute_gradients


def _estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior from the trusted and unlabelled rank histograms.

    The estimate is the fraction of unlabelled texts at or above a rank, divided by the same
    fraction for trusted texts. Every rank overestimates the prior, so the one with the lowest upper
    confidence bound is used.
    """
    histograms = trusted, unlabelled
    tail_fractions = [np.cumsum(counts[::-1]) / counts.sum() for counts in histograms]
    margin = sum(math.sqrt(math.log(40) / (2 * counts.sum())) for counts in histograms)
    best_index = np.argmin((tail_fractions[1] + margin) / tail_fractions[0])
    return min(
        float(tail_fractions[1][best_index] / tail_fractions[0][best_index]), 1.0
    )


def _minimise(
    objective: _Objective, trusted: np.ndarray, unlabelled: np.ndarray
) -> np.ndarray:
    """Minimise the objective with full-batch Adam.

    Feature weights are capped at zero so that deviating from trusted text never raises a score.
    """
    weights, moment1, moment2 = np.zeros((3, trusted.shape[1]))
    for step in range(1, _STEPS + 1):
        logit_grads = objective(
            _sigmoid(trusted @ weights), _sigmoid(unlabelled @ weights)
        )
        gradient = (
            logit_grads[0] @ trusted
            + logit_grads[1] @ unlabelled
            + _WEIGHT_DECAY * weights
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - _STEP_SIZE * (1 - step / _STEPS) * direction
        weights[1:] = np.minimum(weights[1:], 0)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
