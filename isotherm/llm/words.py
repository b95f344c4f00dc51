"""Splitting and hashing the words of many texts at once, for use inside tasks."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in chunks of about this size, which keeps a task's arrays small.
CHUNK_BYTES = 1 << 19

# An odd constant with well-spread bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Byte translations, applied before a text is split at its spaces.
PRESERVE_CASE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
LOWER_CASE = PRESERVE_CASE.lower()
WITHOUT_PUNCTUATION = LOWER_CASE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
)


@dataclass(frozen=True)
class Words:
    """The words of several texts, laid end to end.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at byte ``origins[t]`` and has the
    words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def positions(self) -> np.ndarray:
        """Each word's number within its own text."""
        return concat_ranges(self.counts())

    def window_starts(self, width: int) -> np.ndarray:
        """The words at which ``width`` consecutive words of one text begin."""
        fitting = np.maximum(self.counts() - width + 1, 0)
        return np.repeat(self.bounds[:-1], fitting) + concat_ranges(fitting)

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``stem_bytes``."""
        lengths = self.ends - self.starts
        if stem_bytes is not None:
            lengths = np.minimum(lengths, stem_bytes)
        octets = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(octets[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long = np.flatnonzero(lengths > 8)
        extra = (lengths[long] - 1) // 8
        word = np.repeat(long, extra)
        offset = 8 * (concat_ranges(extra) + 1)
        tails = octets[self.starts[word] + offset]
        tails &= LOW_BYTE_MASKS[np.minimum(lengths[word] - offset, 8)]
        np.add.at(hashes, word, mix64(mix64(tails) + offset.astype(np.uint64)))
        return hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA


def split_words(texts: pa.Array, translation: bytes = PRESERVE_CASE) -> Words:
    """Split ``texts``, none of which is null."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(
        b" ".join([b"", *encoded, b" " * 8]).translate(translation), np.uint8
    )
    inside = data != ord(" ")
    starts, ends = (
        (np.flatnonzero(inside[1:] != inside[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    origins = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    return Words(data, starts, ends, origins, np.searchsorted(starts, origins))


def chunk_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of whole texts, of about ``CHUNK_BYTES`` each. There is at least one."""
    chunk = np.cumsum(pc.binary_length(texts).to_numpy() + 1) // CHUNK_BYTES
    for first, last in pairwise([0, *np.flatnonzero(np.diff(chunk)) + 1, len(texts)]):
        yield texts[first:last]


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive ``hashes``, built from its two halves."""
    if width == 1:
        return hashes
    halves = hash_windows(hashes, (width + 1) // 2)
    shift = width // 2
    return mix64(halves[:-shift] * GOLDEN_GAMMA + halves[shift:])


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection of 64-bit integers that looks random."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """``0 .. count - 1`` for each of ``counts``, end to end."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def limit_duplicates(values: np.ndarray, copies: int = 1) -> np.ndarray:
    """``values`` in order, with no more than so many ``copies`` of each."""
    ordered = np.sort(values)
    keep = np.ones(len(ordered), bool)
    keep[copies:] = ordered[copies:] != ordered[:-copies]
    return ordered[keep]


def hash_isin(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """``numpy.isin`` by a hash table, which is much faster for scattered 64-bit values."""
    return pc.is_in(pa.array(values), pa.array(wanted)).to_numpy(zero_copy_only=False)
