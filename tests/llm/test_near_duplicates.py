import random
from itertools import combinations

import numpy as np
import pytest

from isotherm.llm import near_duplicates as module
from isotherm.llm.minmax import MinMaxHash
from isotherm.llm.near_duplicates import near_duplicates
from isotherm.llm.queries import near_duplicate_groups, read_table
from tests.llm import corpora
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_prose,
    normalize_rows,
    words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def compute_shingles(text):
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def brute_force_components(texts):
    shingles, labels = [compute_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 4 * overlap >= 3 * len(shingles[a] | shingles[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingles[n]), labels[n], labels[n] == n) for n in range(len(texts))]


def make_near_duplicates(seed, count):
    """Generate texts by editing earlier ones, with similarities on both sides of the threshold."""
    rng = random.Random(seed)
    texts = [generate_prose(seed, 60).split()]
    for _ in range(count - 1):
        variant = list(rng.choice(texts))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            variant[rng.randrange(60)] = rng.choice("xyz")
        texts.append(variant)
    return [" ".join(text) for text in rng.sample(texts, count)]


def test_query_matches_brute_force(spark, sources):
    texts = collect_by_doc_id(read_table(spark, sources["medium"], "documents"), "text")
    result = near_duplicate_groups(spark, sources["medium"])
    assert sorted(result.collect()) == brute_force_components(texts)


def test_incrementally_edited_texts_match_brute_force(spark):
    texts = make_near_duplicates(1, 200)
    result = near_duplicates(documents(spark, texts)).select(*RESULT_COLUMNS)
    assert sorted(result.collect()) == brute_force_components(texts)


def test_oversized_bucket_preserves_components_across_passes(spark, monkeypatch):
    monkeypatch.setattr(module, "PAIRS_PER_MEMBER", 0.3)
    texts = make_near_duplicates(2, 150)
    result = near_duplicates(documents(spark, texts)).select(*RESULT_COLUMNS)
    assert sorted(result.collect()) == brute_force_components(texts)


def test_similarity_threshold_case_folding_and_short_texts(spark):
    texts = ["a b c d e f g", "A B c d e f g h", "p q r s t u", "p q r s t u v"]
    texts += ["Hi  there", "hi\nthere", "hi there you", "É", "é", "", "", None]
    result = near_duplicates(documents(spark, texts))
    assert collect_by_doc_id(result, "component_id") == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
    ]


def test_large_groups_and_common_passages_need_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_confirmed = module._DuplicateLinker._confirmed

    def count_and_confirm(linker, pairs_df):
        pair_counts.append(pairs_df.distinct().count())
        return original_confirmed(linker, pairs_df)

    monkeypatch.setattr(module._DuplicateLinker, "_confirmed", count_and_confirm)
    texts = [f"{generate_prose('copied', 80)} own{number}" for number in range(1500)]
    texts += [
        f"{generate_prose('common', 60)} {generate_prose(number, 25)}"
        for number in range(1500)
    ]
    component_ids = collect_by_doc_id(
        near_duplicates(documents(spark, texts)), "component_id"
    )
    assert component_ids == [0] * 1500 + list(range(1500, 3000))
    assert sum(pair_counts) < 3 * len(texts)


def test_handles_edge_case_rows(spark):
    rows = [*corpora.make_edge_case_rows(), (None, generate_prose("twice"), None, None)]
    docs_df = corpora.with_conflicting_columns(corpora.table(spark, rows))
    expected = [
        (doc_id, len(compute_shingles(text)), doc_id, True)
        for doc_id, text, *_ in rows[:-1]
    ]
    result = near_duplicates(docs_df).select(*RESULT_COLUMNS).collect()
    assert normalize_rows(result) == normalize_rows([*expected, (None, 116, 12, False)])


def test_handles_empty_table(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    shingle_hashes = (
        np.random.default_rng(0).integers(0, 2**63, (4000, 4)).astype(np.uint64)
    )
    hasher = MinMaxHash(bands=4)
    left, right = (
        hasher.signatures(list(part))
        for part in (shingle_hashes[:, :3], shingle_hashes[:, 1:])
    )
    estimates = (left == right).mean((1, 2))
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.8 * 0.5 * 0.5 / left[0].size
