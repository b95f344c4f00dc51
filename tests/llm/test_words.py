import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from isotherm.llm.words import (
    CHUNK_BYTES,
    limit_duplicates,
    chunk_texts,
    split_words,
    hash_windows,
)
from tests.llm.corpora import words

TEXTS = st.lists(st.text("ab\0é \n\x0b\x1c\x85", max_size=60), max_size=6)


@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = split_words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in words(text)]
    assert tokenized.counts().tolist() == [len(words(text)) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    variants = ["x" * position + "y" + "x" * (39 - position) for position in range(40)]
    variants += ["x" * 8 + "a" * 8 + "b" * 8, "x" * 8 + "b" * 8 + "a" * 8]
    assert len(set(split_words(pa.array(variants)).hashes())) == len(variants)


@given(st.lists(st.sampled_from("ab"), max_size=50), st.integers(1, 12))
def test_window_hashes_match_iff_windows_are_equal(tokens, width):
    hashes = hash_windows(
        split_words(pa.array([" ".join(tokens)])).hashes(), width
    ).tolist()
    windows = [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_chunking_preserves_text_boundaries_and_order():
    texts = [
        "a",
        "b" * 3 * CHUNK_BYTES,
        "",
        "c" * (CHUNK_BYTES // 2),
        "d" * CHUNK_BYTES,
    ]
    chunks = [chunk.to_pylist() for chunk in chunk_texts(pa.array(texts))]
    assert len(chunks) == 3 and sum(chunks, []) == texts


def test_limits_duplicates_per_value():
    assert limit_duplicates(np.array([3, 1, 3, 3, 2, 2]), 2).tolist() == [1, 2, 2, 3, 3]
