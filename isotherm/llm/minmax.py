"""Shingle sets and their min-max hash signatures.

See Ji, Li, Yan, Tian and Zhang, "Min-max hash for Jaccard similarity" (ICDM 2013).
"""

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

from isotherm.llm.words import (
    GOLDEN_GAMMA,
    LOWER_CASE,
    limit_duplicates,
    chunk_texts,
    mix64,
    split_words,
    hash_windows,
)


@dataclass(frozen=True)
class MinMaxHash:
    """Converts texts to shingle sets, and shingle sets to LSH band keys.

    Each permutation yields two signature values, its minimum and its maximum. Each matches between
    two sets with probability equal to their Jaccard similarity. The two are negatively correlated,
    so the estimate has lower variance than standard MinHash with twice as many permutations. With
    the defaults, the false negative rate at similarity 0.75 is about five in a million.
    """

    shingle_words: int = 5
    bands: int = 32
    permutations_per_band: int = 2
    seed: int = 0

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, lowercasing A-Z."""
        shingle_sets = []
        for chunk in chunk_texts(texts):
            words = split_words(chunk, LOWER_CASE)
            hashes = words.hashes()
            shingles = hash_windows(hashes, self.shingle_words)
            for start, end in pairwise(words.bounds.tolist()):
                if end - start >= self.shingle_words:
                    shingle_sets.append(
                        limit_duplicates(shingles[start : end - self.shingle_words + 1])
                    )
                else:
                    text_hash = hash_windows(hashes[start:end], max(end - start, 1))
                    shingle_sets.append(mix64(text_hash + np.uint64(end - start)))
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return (min, max) signatures of shape (sets, permutations, 2). Empty sets get zeros."""
        n_permutations = self.bands * self.permutations_per_band
        coefficients = np.random.default_rng(self.seed).integers(
            0, 1 << 32, (n_permutations, 2), np.uint32
        )
        padded_sets = [
            shingles if len(shingles) else np.zeros(1, np.uint64)
            for shingles in shingle_sets
        ]
        shingles = np.concatenate(padded_sets).astype(np.uint32)
        set_starts = np.cumsum([0, *map(len, padded_sets[:-1])])
        signatures = np.empty((len(shingle_sets), n_permutations, 2), np.uint32)
        for i, (multiplier, offset) in enumerate(coefficients):
            permuted = shingles * (multiplier | 1)
            permuted += offset
            signatures[:, i, 0] = np.minimum.reduceat(permuted, set_starts)
            signatures[:, i, 1] = np.maximum.reduceat(permuted, set_starts)
        signatures[[len(shingles) == 0 for shingles in shingle_sets]] = 0
        return signatures

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each text's 128-bit shingle set digest, set size and one LSH bucket per band."""
        return pa.concat_arrays([self._sketch(chunk) for chunk in chunk_texts(texts)])

    def overlaps(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Count the shingles shared by each pair of texts."""
        counts = []
        for left_chunk in chunk_texts(left):
            right_chunk = right[len(counts) : len(counts) + len(left_chunk)]
            pairs = zip(self.sets(left_chunk), self.sets(right_chunk))
            counts += [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
        return pa.array(counts, pa.int64())

    def _sketch(self, texts: pa.Array) -> pa.StructArray:
        shingle_sets = self.sets(texts)
        bands = (
            self.signatures(shingle_sets)
            .view(np.uint64)
            .reshape(len(shingle_sets), self.bands, -1)
        )
        band_keys = np.arange(self.bands, dtype=np.uint64)
        for packed_min_max in np.moveaxis(bands, 2, 0):
            band_keys = mix64(band_keys * GOLDEN_GAMMA + packed_min_max)
        fields = {
            "node": pa.array(
                [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ]
            ),
            "size": pa.array([len(shingles) for shingles in shingle_sets]),
            "buckets": pa.array(list(band_keys.view(np.int64))),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))
