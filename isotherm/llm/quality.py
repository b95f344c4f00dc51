"""Quality classifier built on pooled word vectors, a two-layer network and temperature scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from isotherm.llm.frames import evaluate_once, clean_text, with_results
from isotherm.llm.learning import (
    Adam,
    TrainingConfig,
    resolve_labels,
    sample_labelled_texts,
    sigmoid,
)
from isotherm.llm.random_indexing import POOLED_FEATURE_SIZES, WordVectors

HIDDEN_UNITS = 32
RATE, DECAY, INPUT_NOISE = 0.01, 0.1, 0.1

# Hold out every nth example from training to calibrate the temperature.
CALIBRATION_STRIDE = 5


def score_quality(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Add ``score``, the calibrated probability of label 1 given each document's full text.

    ``labels`` holds ``doc_id`` and ``label`` for a subset of ``docs``. Word vectors are trained on
    all documents, and the network on a labelled sample whose size is limited by ``training``.

    Scores depend only on the text, so duplicates get the same score. Null and empty texts are
    scored as the zero vector. With no labels, every score is 0.5. Empty input returns an empty
    DataFrame.
    """
    vectors = WordVectors.learn(docs)
    texts, sample_labels = sample_labelled_texts(docs, labels, training)
    network = Network.fit(vectors.pool(texts), sample_labels, training)
    label_counts = dict(resolve_labels(labels).groupBy("label").count().collect())
    prior_odds = (label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(vectors.pool(texts), prior_odds).round(6))

    rows, score = evaluate_once(docs, score_texts(clean_text()))
    return with_results(rows, score=score)


@dataclass
class Network:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, training: TrainingConfig
    ) -> "Network":
        rng = np.random.default_rng(training.seed)
        n_features = features.shape[1]
        samples = features if len(features) else np.zeros((1, n_features))
        hidden_weights = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
        layers = [
            hidden_weights,
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        ]
        # Scale each pooled feature group to the same total variance, regardless of its dimension.
        scale = (samples.std(0) + 1e-3) * np.repeat(
            np.sqrt(POOLED_FEATURE_SIZES), POOLED_FEATURE_SIZES
        )
        network = cls(samples.mean(0), scale, layers)

        is_held_out = np.arange(1, len(labels) + 1) % CALIBRATION_STRIDE == 0
        x_train = network._standardise(features[~is_held_out])
        y_train = labels[~is_held_out]
        optimiser = Adam(layers, RATE, DECAY)
        for batch in training.batches(y_train):
            x_noisy = x_train[batch] + rng.normal(
                0, INPUT_NOISE, (len(batch), n_features)
            )
            hidden, logits = network._forward(x_noisy)
            grad_logits = (sigmoid(logits) - y_train[batch]) / len(batch)
            grad_hidden = np.outer(grad_logits, layers[2]) * (hidden > 0)
            optimiser.step(
                [
                    x_noisy.T @ grad_hidden,
                    grad_hidden.sum(0),
                    grad_logits @ hidden,
                    grad_logits.sum(),
                ]
            )

        _, logits = network._forward(network._standardise(features[is_held_out]))
        network.temperature = fit_temperature(logits, labels[is_held_out])
        return network

    def probabilities(self, features: np.ndarray, prior_odds: float) -> np.ndarray:
        """Predict probabilities, using ``prior_odds`` to correct for class-balanced training."""
        _, logits = self._forward(self._standardise(features))
        return sigmoid(logits / self.temperature + np.log(prior_odds))

    def _standardise(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.scale

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss for class-balanced ``logits``.

    Targets are smoothed as in Platt scaling, so perfectly separable labels do not drive the
    temperature to zero. Returns 1 if either class is missing.
    """
    n_negative, n_positive = np.bincount(labels, minlength=2)
    if not n_negative or not n_positive:
        return 1.0
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    temperatures = np.geomspace(0.1, 10, 201)
    scaled = logits / temperatures[:, None] + np.log(n_positive / n_negative)
    return float(
        temperatures[(np.logaddexp(0, scaled) - targets * scaled).sum(1).argmin()]
    )
