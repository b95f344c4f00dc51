"""Word vectors by random indexing (Sahlgren, "An introduction to random indexing", 2005).

Every token has a sparse random *index vector*. Its word vector is the sum of the index vectors of
its context tokens across the corpus. Tokens are hashed into a fixed-size table, and the sums are
integers, so partial aggregates can be merged in any order.

Each word produces two tokens: the word itself and its *word shape*, defined by the classes of its
first and last characters. The shape provides a vector even for words that occur only once.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.frames import clean_text
from isotherm.llm.words import Words, chunk_texts, mix64, split_words

ROWS, DIMENSIONS = 1 << 16, 32
CONTEXT_RADIUS = 2

# Each entry defines one character class. All other bytes map to class 0.
CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
BYTE_TO_CLASS = np.array(
    [
        sum(n * (chr(b) in chars) for n, chars in enumerate(CHARACTER_CLASSES, 1))
        for b in range(256)
    ]
)
NUM_WORD_SHAPES = (len(CHARACTER_CLASSES) + 1) ** 2

# Sizes of the four feature groups in a pooled vector.
POOLED_FEATURE_SIZES = (DIMENSIONS, DIMENSIONS, 1, 1)


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with a unit vector per token index, or zeros for unseen indices."""

    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame) -> "WordVectors":
        """Train on all words in ``docs``. Only the fixed-size table is collected to the driver."""
        dim_cols = [f"d{dimension}" for dimension in range(DIMENSIONS)]
        schema = ", ".join(f"{name} long" for name in ["row", *dim_cols])
        partial_sums = docs.select(clean_text()).mapInArrow(
            _sum_context_vectors, schema
        )
        sums = (
            partial_sums.groupBy("row")
            .agg(*(F.sum(name).cast("float") for name in dim_cols))
            .toArrow()
        )
        rows, *columns = (column.to_numpy() for column in sums.sort_by("row").columns)
        # Frequent context tokens are common to all words, so mean-centre to keep the differences.
        unit_vectors = _l2_normalise(np.column_stack(columns))
        table = np.zeros((ROWS, DIMENSIONS), np.float32)
        table[rows] = _l2_normalise(
            unit_vectors - unit_vectors.sum(0) / max(len(rows), 1)
        )
        return cls(table)

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Mean-pool vectors and adjacent-token cosine similarity per text, for words and shapes."""
        pooled = []
        for chunk in chunk_texts(texts):
            words = split_words(chunk)
            vectors = self.table.take(
                np.column_stack(_get_token_indices(words)), axis=0
            )
            similarities = np.einsum("wkd,wkd->wk", vectors[:-1], vectors[1:])
            for start, end in pairwise(words.bounds.tolist()):
                mean = vectors[start:end].sum(0).ravel() / max(end - start, 1)
                doc_similarities = similarities[start : max(start, end - 1)]
                pooled.append(
                    np.append(
                        mean, doc_similarities.sum(0) / max(len(doc_similarities), 1)
                    )
                )
        return np.array(pooled, np.float64).reshape(-1, sum(POOLED_FEATURE_SIZES))


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute partial context sums for a partition. Each index vector has one +1 and one -1."""
    hashes = (
        mix64(np.arange(1, ROWS + 1, dtype=np.uint64)).view(np.uint32).astype(np.intp)
    )
    positive_dims = hashes[::2] % DIMENSIONS
    negative_dims = (positive_dims + 1 + hashes[1::2] % (DIMENSIONS - 1)) % DIMENSIONS
    sums = np.zeros(ROWS * DIMENSIONS, np.int64)
    for chunk in (chunk for batch in batches for chunk in chunk_texts(batch[0])):
        words = split_words(chunk)
        token_indices = _get_token_indices(words)
        for distance in range(1, CONTEXT_RADIUS + 1):
            starts = words.window_starts(distance + 1)
            for left, right in (
                (rows[starts], rows[starts + distance]) for rows in token_indices
            ):
                for offsets, context in (
                    (left * DIMENSIONS, right),
                    (right * DIMENSIONS, left),
                ):
                    np.add.at(sums, offsets + positive_dims[context], 1)
                    np.add.at(sums, offsets + negative_dims[context], -1)
    table = sums.reshape(ROWS, DIMENSIONS)
    rows = np.flatnonzero(table.any(1))
    columns = {
        f"d{dimension}": table[rows, dimension] for dimension in range(DIMENSIONS)
    }
    yield pa.record_batch({"row": rows, **columns})


def _get_token_indices(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table indices of each word and its shape."""
    first_class = BYTE_TO_CLASS[words.data[words.starts]]
    last_class = BYTE_TO_CLASS[words.data[words.ends - 1]]
    word_indices = NUM_WORD_SHAPES + (words.hashes() % (ROWS - NUM_WORD_SHAPES)).astype(
        np.intp
    )
    return word_indices, first_class * (len(CHARACTER_CLASSES) + 1) + last_class


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
