"""Shared classifier training utilities: bounded sampling of labelled texts, and an optimiser."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from isotherm.llm.frames import clean_text
from isotherm.llm.minmax import MinMaxHash
from isotherm.llm.words import chunk_texts
from isotherm.operators.grouping import aggregate
from isotherm.sources.storage import materialize


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and hyperparameters for training a classifier.

    Only the sampled texts are collected to the driver. Each label gets at most half of
    ``max_examples``. Texts are never truncated, and their total size is capped at ``max_bytes``.
    """

    max_examples: int = 8_000
    max_bytes: int = 12 << 20
    steps: int = 400
    batch_size: int = 48
    seed: int = 0

    def batches(self, labels: np.ndarray) -> Iterator[np.ndarray]:
        """Yield example indices for each step, sampling both labels with equal probability."""
        rng = np.random.default_rng(self.seed)
        weights = 1 / np.bincount(labels)[labels]
        for _ in range(self.steps if len(labels) else 0):
            yield rng.choice(len(labels), self.batch_size, p=weights / weights.sum())


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring other values. Conflicts resolve to 1."""
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(label) IN (0, 1)")
    return aggregate(valid_labels, ["doc_id"], "max(int(label)) AS label")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[pa.Array, np.ndarray]:
    """Sample texts and their labels by text hash, keeping one example per group of duplicates."""
    text_hash = xxhash64(clean_text(), lit(config.seed))
    texts = docs.select("doc_id", text_hash.alias("draw"), clean_text().alias("text"))
    text_sizes = texts.selectExpr("doc_id", "draw", "octet_length(text) AS size")
    text_sizes = text_sizes.join(resolve_labels(labels), "doc_id")
    candidates = aggregate(text_sizes, ["draw", "size"], "max(label) AS label")
    candidates = materialize(candidates).filter(col("size") <= config.max_bytes)
    negatives, positives = (
        candidates.filter(col("label") == label)
        .orderBy("draw")
        .limit(config.max_examples // 2)
        for label in (0, 1)
    )
    # Interleave the labels so the byte limit trims the majority class first.
    rank_expr = "row_number() OVER (PARTITION BY label ORDER BY draw) AS turn"
    ranked = negatives.union(positives).selectExpr("*", rank_expr)
    selected = ranked.selectExpr(
        "draw", "label", "sum(size) OVER (ORDER BY turn, label) AS so_far"
    )
    selected = selected.filter(col("so_far") <= config.max_bytes)
    sample_df = (
        texts.join(broadcast(selected), "draw")
        .select("draw", "label", "text")
        .distinct()
    )
    sample = sample_df.toArrow().sort_by("draw")
    sample_texts = sample["text"].combine_chunks()
    sample_labels = sample["label"].to_numpy()
    keep_mask = _near_dedup_mask(sample_texts, sample_labels)
    return sample_texts.filter(keep_mask), sample_labels[keep_mask]


def _near_dedup_mask(
    texts: pa.Array, labels: np.ndarray, sketch_size: int = 8
) -> np.ndarray:
    """Return a mask that excludes near-duplicates of earlier texts with the same label.

    Texts are compared by bottom-k sketches of their shingle hashes. Without this, a classifier
    would overfit to the incidental words of a heavily duplicated example.
    """
    shingle_sets = (
        shingles
        for chunk in chunk_texts(texts)
        for shingles in MinMaxHash().sets(chunk)
    )
    seen = (set(), set())
    keep_mask = np.ones(len(texts), bool)
    for i, (shingles, label) in enumerate(zip(shingle_sets, labels)):
        sketch = set(shingles[:sketch_size].tolist())
        keep_mask[i] = 2 * len(sketch & seen[label]) < sketch_size
        seen[label].update(sketch)
    return keep_mask


class Adam:
    """In-place Adam optimiser (Kingma and Ba, ICLR 2015) with decoupled weight decay."""

    def __init__(
        self,
        parameters: Sequence[np.ndarray],
        learning_rate: float,
        weight_decay: float = 0.0,
    ):
        self.parameters = parameters
        self.rate = learning_rate
        self.decay = weight_decay
        self.steps = 0
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self.steps += 1
        bias_correction = (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        states = zip(self.parameters, self.means, self.squares)
        for (param, mean, mean_sq), grad in zip(states, gradients):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.001 * (grad**2 - mean_sq)
            param -= self.rate * (
                bias_correction * mean / (np.sqrt(mean_sq) + 1e-8) + self.decay * param
            )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
