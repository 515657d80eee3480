"""A text quality classifier trained with positive-unlabelled (PU) learning, using trusted documents as positives.

Features are extracted once. Each training iteration is then a single pass over the features of all documents, in
which each task returns a few partial sums.

1. A ranking model separates trusted documents from the corpus. Its top-scoring bins contain only good text, so the
   ratio of the corpus fraction to the trusted fraction there is the class prior (best-bin estimation, Garg et al.,
   2021).
2. The classifier minimises the non-negative risk under that prior (Kiryo et al., 2017).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.arrays import map_text_slices
from reeltally.llm.corpus import materialize, select_texts
from reeltally.llm.text_features import FEATURES, extract_text_features

THRESHOLD = 0.7
RIDGE_PENALTY = 0.01
TOLERANCE = 1e-5
SCORE_BINS = 1000
PRIOR_BOUND_DELTA = 0.1

# A risk vector packs the value, gradient and flattened Hessian with respect to the intercept and the weights.
NUM_WEIGHTS = len(FEATURES) + 1
GRADIENT = slice(1, 1 + NUM_WEIGHTS)
HESSIAN = slice(1 + NUM_WEIGHTS, None)
RISK_VECTOR_SIZE = 1 + NUM_WEIGHTS + NUM_WEIGHTS**2

Objective = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class QualityModel:
    """A logistic model. If trained without trusted documents, it has no weights and accepts any non-blank text."""

    weights: tuple[float, ...] = ()
    prior: float = 1.0

    def score(self, features: Column) -> Column:
        """Return the probability that a text is good. Null, empty or blank text has null features and scores 0."""
        if not self.weights:
            return features.isNotNull().cast("double")
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda value, weight: value * weight
        )
        margin = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        return F.coalesce(1 / (1 + F.exp(-margin)), F.lit(0.0))


def score_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Fit a model to ``docs`` and the ``doc_id``s in ``trusted``, and return ``(doc_id, score)`` for every row.

    Scores depend only on the text. Duplicate rows each count in training; duplicate or null trusted ids are
    ignored. A text without words scores 0, and if no trusted document has any words, all other texts score 1.
    """
    examples = measure(docs, trusted)
    return examples.select(
        "doc_id", fit(examples).score(F.col("features")).alias("score")
    )


def keep_good(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows that score at least ``threshold``, keeping all columns. No text is shuffled."""
    return docs.filter(model.score(build_feature_vector(F.col("text"))) >= threshold)


def build_feature_vector(text: Column) -> Column:
    """Return an array of 1 (the intercept term) followed by the ``FEATURES``, or null for a text without words."""

    def vectorize(texts: pa.Array) -> pa.Array:
        features, has_words = extract_text_features(texts)
        flat_values = (
            np.column_stack([np.ones(len(texts)), features]).astype(np.float32).ravel()
        )
        offsets = np.arange(0, len(flat_values) + 1, NUM_WEIGHTS, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, flat_values, mask=pa.array(~has_words))

    return map_text_slices(vectorize, "array<float>", text)


def measure(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Build and materialize the training examples ``(doc_id, features, trusted)``, one per input row."""
    features = select_texts(docs).select(
        "doc_id", build_feature_vector(F.col("text")).alias("features")
    )
    labels = materialize(
        trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    )
    return materialize(
        features.join(labels, "doc_id", "left").fillna({"trusted": False})
    )


def fit(examples: DataFrame, prior: float | None = None) -> QualityModel:
    """Fit a model to the output of ``measure``. ``prior`` is the fraction of good documents in the corpus, if known."""
    examples = examples.filter("features IS NOT NULL").select("features", "trusted")
    num_positives = examples.filter("trusted").count()
    if not num_positives:
        return QualityModel()
    # The penalty prevents overfitting to the risk's sampling error, which shrinks as 1 / sqrt(num_positives).
    ridge = RIDGE_PENALTY / math.sqrt(num_positives)
    if prior is None:
        ranker_weights = _minimise_risk(
            examples, ridge, lambda pos_risk, _, corpus_risk: (pos_risk, corpus_risk)
        )
        prior = _estimate_prior(examples, QualityModel(ranker_weights))
    weights = _minimise_risk(
        examples,
        ridge,
        lambda pos_risk, neg_risk, corpus_risk: (
            prior * pos_risk,
            corpus_risk - prior * neg_risk,
        ),
    )
    return QualityModel(weights, prior)


def _estimate_prior(examples: DataFrame, ranker: QualityModel) -> float:
    """Return the ratio of corpus to trusted fraction above the score threshold that minimises its upper bound."""
    bins = examples.groupBy(F.floor(ranker.score(F.col("features")) * SCORE_BINS))
    counts = np.array(
        sorted(bins.agg(F.count_if("trusted"), F.count("*")).collect(), reverse=True)
    )
    cum_counts = counts[:, 1:].cumsum(axis=0)
    trusted_fraction, corpus_fraction = (
        cum_counts[cum_counts[:, 0] > 0] / cum_counts[-1]
    ).T
    error_bound = np.sqrt(math.log(4 / PRIOR_BOUND_DELTA) / (2 * cum_counts[-1])).sum()
    best_bin = np.argmin((corpus_fraction + error_bound) / trusted_fraction)
    return min(float(corpus_fraction[best_bin] / trusted_fraction[best_bin]), 1.0)


def _minimise_risk(
    examples: DataFrame, ridge: float, objective: Objective
) -> tuple[float, ...]:
    """Minimise ``positive_risk + max(0, negative_risk) + penalty`` with damped Newton steps.

    Stops once the expected decrease is within ``TOLERANCE``. Under the logistic loss the objective is the maximum
    of two convex functions, so any local minimum is global.
    """
    weights = step = np.zeros(NUM_WEIGHTS)
    best_risk = expected_decrease = math.inf
    while expected_decrease > TOLERANCE:
        trial = weights + step
        positive_risk, negative_risk = objective(*_mean_losses(examples, trial))
        positive_risk = positive_risk + ridge * np.concatenate(
            [[trial @ trial / 2], trial, np.eye(NUM_WEIGHTS).ravel()]
        )
        risk = positive_risk[0] + max(negative_risk[0], 0)
        if risk < best_risk:
            weights = trial
            best_risk = risk
            step = _newton_step(positive_risk, negative_risk)
            expected_decrease = (
                risk
                - positive_risk[0]
                - positive_risk[GRADIENT] @ step
                - max(negative_risk[0] + negative_risk[GRADIENT] @ step, 0)
            )
        else:
            step = step / 2
            expected_decrease = expected_decrease / 2
    return tuple(weights.tolist())


def _newton_step(positive_risk: np.ndarray, negative_risk: np.ndarray) -> np.ndarray:
    """Compute the Newton step with the largest multiplier (up to 1) on ``negative_risk`` that keeps it non-negative."""
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        multiplier = (low + high) / 2
        risk = positive_risk + multiplier * negative_risk
        step = -np.linalg.solve(
            risk[HESSIAN].reshape(NUM_WEIGHTS, NUM_WEIGHTS), risk[GRADIENT]
        )
        low, high = (
            (multiplier, high)
            if negative_risk[0] + negative_risk[GRADIENT] @ step > 0
            else (low, multiplier)
        )
    return step


def _mean_losses(examples: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Return the risks of labelling trusted documents positive, trusted documents negative, and the corpus negative."""

    def sum_partition_losses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, 1 + RISK_VECTOR_SIZE))
        for batch in batches:
            features = (
                batch["features"]
                .flatten()
                .to_numpy()
                .reshape(-1, NUM_WEIGHTS)
                .astype(float)
            )
            trusted_features = features[batch["trusted"].to_numpy(False)]
            sums += [
                _summed_loss(signed, weights)
                for signed in (-trusted_features, trusted_features, features)
            ]
        yield pa.record_batch({"place": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = examples.mapInArrow(sum_partition_losses, "place long, part double")
    totals = np.array(
        [
            total
            for _, total in sorted(partial_sums.groupBy("place").sum("part").collect())
        ]
    ).reshape(3, -1)
    return totals[:, 1:] / totals[:, :1]


def _summed_loss(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the row count, followed by the sum of ``log(1 + exp(row . weights))``, its gradient and its Hessian."""
    margins = features @ weights
    losses = np.logaddexp(0, margins)
    probs = np.exp(margins - losses)
    hessian = (features.T * probs * (1 - probs)) @ features
    return np.concatenate(
        [[len(features), losses.sum()], probs @ features, hessian.ravel()]
    )
