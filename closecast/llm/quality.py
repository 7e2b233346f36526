"""A text quality classifier: pooled random-indexing vectors, a two-layer MLP and temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from closecast.llm.batches import (
    batch_udf,
    limit_arrow_batch_size,
    matrix_to_lists,
    lists_to_matrix,
)
from closecast.llm.learning import Weights, descend, sigmoid
from closecast.llm.random_indexing import DIMENSIONS, N_POOLED_FEATURES, WordVectors

MAX_EXAMPLES = 30_000
QUALITY_THRESHOLD = 0.3

_HIDDEN_UNITS = 32
_STEPS = 2000
_BATCH_ROWS = 256
_RATE = 0.01
_DECAY = 1e-4

# Give each scalar feature the same weight as a whole pooled vector, whose many dimensions would otherwise dominate.
_FEATURE_WEIGHTS = np.where(
    np.arange(N_POOLED_FEATURES) < 2 * DIMENSIONS, 1, DIMENSIONS**0.5
)

# Hold out every fifth example from training to calibrate the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


class MlpClassifier:
    """A two-layer MLP over standardised pooled features, trained with cross-entropy loss.

    Without training examples, every logit is 0.
    """

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, seed: int):
        rng = np.random.default_rng(seed)
        n_features = inputs.shape[1]
        self.centre = inputs.mean(axis=0) if len(inputs) else np.zeros(n_features)
        self.scale = (
            (inputs.std(axis=0) + 1e-3) / _FEATURE_WEIGHTS
            if len(inputs)
            else np.ones(n_features)
        )
        self.weights = {
            "hidden": rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS)),
            "hidden_bias": np.zeros(_HIDDEN_UNITS),
            "output": np.zeros(_HIDDEN_UNITS),
            "output_bias": np.zeros(1),
        }

        def compute_batch_gradients() -> Weights:
            indices = rng.integers(len(inputs), size=_BATCH_ROWS)
            return self._gradients(inputs[indices], targets[indices])

        if len(inputs):
            targets = _smooth_labels(labels)
            descend(self.weights, compute_batch_gradients, _STEPS, _RATE)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._layers(inputs)[-1]

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        standardised = (inputs - self.centre) / self.scale
        hidden = np.tanh(
            standardised @ self.weights["hidden"] + self.weights["hidden_bias"]
        )
        return (
            standardised,
            hidden,
            hidden @ self.weights["output"] + self.weights["output_bias"],
        )

    def _gradients(self, inputs: np.ndarray, targets: np.ndarray) -> Weights:
        standardised, hidden, logits = self._layers(inputs)
        errors = (sigmoid(logits) - targets) / len(inputs)
        hidden_errors = np.outer(errors, self.weights["output"]) * (1 - hidden**2)
        return {
            "hidden": standardised.T @ hidden_errors + _DECAY * self.weights["hidden"],
            "hidden_bias": hidden_errors.sum(axis=0),
            "output": errors @ hidden + _DECAY * self.weights["output"],
            "output_bias": errors.sum(keepdims=True),
        }


def _smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Apply Platt's label smoothing to keep logits finite. Classes with fewer examples are smoothed more."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    return labels * (n_positive + 1) / (n_positive + 2) + (1 - labels) / (
        n_negative + 2
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature (logit divisor) that maximises the likelihood of the labels, or 1 if there are none."""
    if not len(labels):
        return 1.0
    targets = _smooth_labels(labels)
    return float(
        min(
            _TEMPERATURES,
            key=lambda t: (np.logaddexp(0, logits / t) - targets * logits / t).sum(),
        )
    )


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: MlpClassifier
    temperature: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ) -> QualityModel:
        """Fit word vectors on all of ``docs`` and the classifier on ``labels`` (``doc_id``, ``quality`` 0 or 1).

        At most ``max_examples`` labelled documents are sampled by hash, and only their pooled vectors are collected to
        the driver. Null labels and labels without a matching document are ignored, and multiple labels for one document
        are averaged. With no labels, every text scores 0.5.
        """
        vectors = WordVectors.fit(docs, seed)
        doc_labels = (
            labels.filter(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
        )
        sample_key = xxhash64("doc_id", lit(seed))
        sampled = (
            doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
            .orderBy(sample_key)
            .limit(max_examples)
        )
        pool_udf = batch_udf("array<float>")(
            lambda texts: matrix_to_lists(vectors.pool(texts))
        )
        examples = (
            docs.select("doc_id", "text")
            .join(broadcast(sampled), "doc_id")
            .select(sample_key.alias("draw"), "label", pool_udf("text").alias("pooled"))
            .groupBy("draw", "label")
            .agg(F.max("pooled").alias("pooled"))
            .toArrow()
            .sort_by("draw")
        )
        inputs = lists_to_matrix(examples["pooled"], N_POOLED_FEATURES)
        targets = examples["label"].to_numpy()
        is_holdout = np.arange(1, len(targets) + 1) % _CALIBRATION_STRIDE == 0
        network = MlpClassifier(inputs[~is_holdout], targets[~is_holdout], seed)
        return cls(
            vectors,
            network,
            fit_temperature(network.logits(inputs[is_holdout]), targets[is_holdout]),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each full text is high quality. Nulls are scored as empty strings."""
        return sigmoid(self.network.logits(self.vectors.pool(texts)) / self.temperature)

    def score(self, text: Column | str) -> Column:
        return batch_udf("double")(lambda texts: pa.array(self.probabilities(texts)))(
            text
        )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for every row, including duplicates.

    Nulls are scored as empty strings, empty input gives empty output, and other columns are ignored regardless of name.
    """
    scored = limit_arrow_batch_size(docs).select(
        "doc_id", model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, keeping all columns."""
    return limit_arrow_batch_size(docs).filter(model.score("text") >= threshold)
