"""A small convolutional text classifier in NumPy.

Based on the multichannel (static and trainable) model in Kim, "Convolutional neural networks for
sentence classification" (EMNLP 2014). Both channel types use feature hashing, so no vocabulary is
needed. The static channels hold the log-count ratios of each word and its stems, which lets max
pooling find the few discriminative words in a long text from the first training step.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from isotherm.llm.learning import Adam, TrainingConfig, sigmoid
from isotherm.llm.words import WITHOUT_PUNCTUATION, chunk_texts, mix64, split_words

FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

# Activations kept per filter by k-max pooling, to distinguish an isolated word from repeated use.
POOLING_TOP_K = 3

# Word forms to hash: the full word (None) and stems of these lengths in bytes.
STEM_LENGTHS = (None, 6, 4)
COUNT_TABLE_SIZE = 1 << 20
TRAINED_ROWS, TRAINED_CHANNELS = 1 << 18, 5
CHANNELS = len(STEM_LENGTHS) + TRAINED_CHANNELS

# All filters are stored at the maximum width. This mask limits each one to its actual width.
FILTER_MASK = (
    np.arange(MAX_FILTER_WIDTH * CHANNELS)
    < CHANNELS * np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)

# Additive smoothing: each word form gets a pseudocount equivalent to this many average texts.
SMOOTHING = 4.0
FILTER_RATE, EMBEDDING_RATE = 0.01, 0.1

# Per-word static channel values and indices into the trainable embedding table.
Inputs = tuple[np.ndarray, np.ndarray]


@dataclass
class ConvolutionalClassifier:
    """Text CNN with hashed embeddings, multi-width filters, max pooling and a logistic output."""

    counts: np.ndarray
    shares: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> Self:
        """Train on ``texts``. With no training data, the model always predicts 0.5."""
        model = cls._untrained(texts, labels, config.seed)
        examples = list(map(model._inputs, _iter_word_form_indices(texts), labels))
        optimizer = Adam(
            [model.filters, model.biases, model.weights, model.intercept], FILTER_RATE
        )
        for batch in config.batches(labels):
            model._learn([examples[i] for i in batch], labels[batch], optimizer)
        return model

    def scores(self, texts: pa.Array) -> pa.Array:
        """Predict the probability of label 1 for each text, without truncating it."""
        pooled = []
        for chunk in chunk_texts(texts):
            form_indices, offsets = _hash_word_forms(chunk)
            windows, _, offsets = self._embed(*self._inputs(form_indices), offsets)
            pooled.append(self._pool(windows, offsets)[1])
        return pa.array(self._output(np.concatenate(pooled)).round(6))

    @classmethod
    def _untrained(cls, texts: pa.Array, labels: np.ndarray, seed: int) -> Self:
        """Initialise an untrained model with per-label document frequencies for each word form."""
        counts = np.zeros((COUNT_TABLE_SIZE, 2), np.float32)
        for form_indices, label in zip(_iter_word_form_indices(texts), labels):
            counts[form_indices.ravel(), label] += 1
        totals = counts.sum(0) + 1

        rng = np.random.default_rng(seed)
        filters = rng.normal(0, 0.2, FILTER_MASK.shape) * FILTER_MASK
        embeddings = rng.normal(0, 0.02, (TRAINED_ROWS, TRAINED_CHANNELS)).astype(
            np.float32
        )
        embeddings[0] = 0
        biases = np.zeros(len(filters))
        weights = np.zeros((POOLING_TOP_K, len(filters)))
        # Initialise the first filters as identity filters, one per static channel.
        filters[: len(STEM_LENGTHS)] = np.eye(
            len(STEM_LENGTHS), MAX_FILTER_WIDTH * CHANNELS
        )
        shares = totals / totals.sum()
        return cls(counts, shares, embeddings, filters, biases, weights, np.zeros(1))

    def _learn(
        self, examples: Sequence[Inputs], labels: np.ndarray, optimizer: Adam
    ) -> None:
        """Run one gradient step on the log loss. Only windows chosen by pooling get a gradient."""
        log_ratios, embedding_ids = zip(*examples)
        offsets = np.cumsum([0, *map(len, embedding_ids)])
        windows, embedding_ids, offsets = self._embed(
            np.vstack(log_ratios), np.vstack(embedding_ids), offsets
        )
        top_indices, pooled = self._pool(windows, offsets)

        logit_grads = (self._output(pooled) - labels) / len(labels)
        conv_grads = logit_grads[:, None, None] * self.weights * (pooled > 0)
        input_grads = (conv_grads[..., None] * self.filters).reshape(
            *top_indices.shape, MAX_FILTER_WIDTH, 1, CHANNELS
        )
        active_ids = embedding_ids[top_indices[..., None] + np.arange(MAX_FILTER_WIDTH)]
        np.subtract.at(
            self.embeddings,
            active_ids,
            EMBEDDING_RATE * input_grads[..., len(STEM_LENGTHS) :],
        )
        self.embeddings[0] = 0
        filter_grads = (
            np.einsum("tkf,tkfc->fc", conv_grads, windows[top_indices]) * FILTER_MASK
        )
        optimizer.step(
            [
                filter_grads,
                conv_grads.sum((0, 1)),
                np.tensordot(logit_grads, pooled, 1),
                logit_grads.sum(),
            ]
        )

    def _inputs(
        self, form_indices: np.ndarray, training_label: int | None = None
    ) -> Inputs:
        """Look up the log-count ratios and embedding indices for each word.

        Each count is the minimum of two hashed counters, as in a count-min sketch. Training texts
        use leave-one-out counts so that their features resemble those of unseen texts.
        """
        counts = np.minimum(
            *(self.counts.take(form_indices[..., i], axis=0) for i in (0, 1))
        )
        if training_label is not None:
            counts[..., training_label] -= 1
        negative, positive = (
            counts[..., label] / self.shares[label] + SMOOTHING for label in (0, 1)
        )
        return np.log(positive / negative), form_indices[:, 0] % TRAINED_ROWS

    def _embed(
        self, log_ratios: np.ndarray, embedding_ids: np.ndarray, offsets: np.ndarray
    ):
        """Build sliding windows of word vectors, zero-padded so that no window spans two texts."""
        pad_positions = np.repeat(offsets, MAX_FILTER_WIDTH - 1)
        log_ratios, embedding_ids = (
            np.insert(array, [*pad_positions, len(array)], 0, axis=0)
            for array in (log_ratios, embedding_ids)
        )
        embedded = np.add(
            *(self.embeddings.take(ids, axis=0) for ids in embedding_ids.T)
        )
        windows = sliding_window_view(
            np.hstack([log_ratios, embedded]).ravel(), MAX_FILTER_WIDTH * CHANNELS
        )
        return (
            windows[::CHANNELS],
            embedding_ids,
            offsets + (MAX_FILTER_WIDTH - 1) * np.arange(len(offsets)),
        )

    def _pool(
        self, windows: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k window indices and their ReLU activations for each text and filter."""
        responses = self.filters.astype(np.float32) @ np.ascontiguousarray(windows).T
        top_indices = np.zeros(
            (len(offsets) - 1, POOLING_TOP_K, len(responses)), np.intp
        )
        for rank in range(POOLING_TOP_K):
            for text_index, (start, end) in enumerate(pairwise(offsets)):
                top_indices[text_index, rank] = start + responses[:, start:end].argmax(
                    1
                )
            responses[np.arange(len(responses)), top_indices[:, rank]] = -np.inf
        top_responses = np.einsum("tkfc,fc->tkf", windows[top_indices], self.filters)
        return top_indices, np.maximum(top_responses + self.biases, 0)

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid((pooled * self.weights).sum((1, 2)) + self.intercept)


def _iter_word_form_indices(texts: pa.Array) -> Iterator[np.ndarray]:
    for chunk in chunk_texts(texts):
        yield from np.split(*_hash_word_forms(chunk))[1:-1]


def _hash_word_forms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two count table indices per form of each word, and the word offsets of each text."""
    words = split_words(pc.utf8_lower(texts), WITHOUT_PUNCTUATION)
    hashes = [
        mix64(words.hashes(stem_length) + np.uint64(stem_length or 0))
        for stem_length in STEM_LENGTHS
    ]
    hash_pairs = (
        np.stack(hashes, axis=1).view(np.uint32).reshape(-1, len(STEM_LENGTHS), 2)
    )
    return hash_pairs & (COUNT_TABLE_SIZE - 1), words.bounds
