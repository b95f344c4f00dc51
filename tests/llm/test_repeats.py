import random
from collections import Counter
from hashlib import sha256

import pytest

from isotherm.llm.queries import read_table, repeated_passages
from isotherm.llm.repeats import remove_repeated_spans
from tests.llm import corpora
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_prose,
    normalize_rows,
    words,
)
from tests.plans import plan_of


def brute_force_remove_repeats(texts, width):
    tokenized = [words(text) for text in texts]
    windows = [
        [tuple(w[pos : pos + width]) for pos in range(len(w) - width + 1)]
        for w in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for tokens, doc_windows in zip(tokenized, windows):
        removed = {
            pos + i
            for pos, window in enumerate(doc_windows)
            if counts[window] > 1
            for i in range(width)
        }
        yield len(tokens), len(removed), [
            word for pos, word in enumerate(tokens) if pos not in removed
        ]


def assert_equals_brute_force(result, rows, width):
    expected = zip(rows, brute_force_remove_repeats([row[1] for row in rows], width))
    actual = [
        (r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in result.collect()
    ]
    assert normalize_rows(actual) == normalize_rows(
        (row[0], *values) for row, values in expected
    )


def test_query_matches_brute_force(spark, sources):
    docs = read_table(spark, sources["medium"], "documents").collect()
    reference = brute_force_remove_repeats([doc.text for doc in docs], 35)
    expected = [
        (
            doc.doc_id,
            n_words,
            n_removed,
            sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc, (n_words, n_removed, remaining_words) in zip(docs, reference)
    ]
    result = repeated_passages(spark, sources["medium"]).drop("spans")
    assert sorted(result.collect()) == sorted(expected)


@pytest.mark.parametrize("width", [1, 2, 7, 10])
def test_two_word_vocabulary_matches_brute_force_across_shards(spark, width):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(60)]
    result = remove_repeated_spans(
        documents(spark, texts), width, shard_bytes=100, bucket_bytes=200
    )
    assert_equals_brute_force(result, list(enumerate(texts)), width)


def test_detects_full_window_at_any_offset_and_ignores_shorter_repeats(spark):
    texts = []
    for offset in range(19):
        for length in (35, 34):
            passage = generate_prose((offset, length), length)
            texts += [
                f"{generate_prose(len(texts), offset)} {passage} x",
                f"y {passage}",
            ]
    assert (
        collect_by_doc_id(remove_repeated_spans(documents(spark, texts)), "n_removed")
        == [35, 35, 0, 0] * 19
    )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    texts = ["x\ta b c d e\n\ny  z", "a b c", "c d e", "a b", "c q"]
    result = (
        remove_repeated_spans(documents(spark, texts), 3).orderBy("doc_id").collect()
    )
    assert [row.spans for row in result] == [[(1, 6)], [(0, 3)], [(0, 3)], [], []]
    assert [row.text for row in result] == ["x\ty  z", "", "", "a b", "c q"]


def test_removes_passage_shared_by_all_documents(spark):
    texts = [
        f"own{number} {generate_prose('common', 40)} end{number}"
        for number in range(3000)
    ]
    assert set(
        collect_by_doc_id(remove_repeated_spans(documents(spark, texts)), "n_removed")
    ) == {40}


def test_duplicate_rows_exceeding_shard_size_are_searched_once_and_still_match_others(
    spark,
):
    duplicate_text = generate_prose("copied", 50)
    rows = [
        (1, duplicate_text, "en", "web"),
        (None, "too short", "en", "web"),
        (None,) * 4,
    ] * 400
    rows += [
        (2, f"before {duplicate_text} after", "en", "web"),
        *corpora.make_edge_case_rows(),
    ]
    docs_df = corpora.with_conflicting_columns(corpora.table(spark, rows))
    result = remove_repeated_spans(docs_df, shard_bytes=5000)
    assert "MapInArrow" in plan_of(result)
    assert_equals_brute_force(result, rows, 35)


def test_handles_edge_case_rows(spark):
    assert_equals_brute_force(
        remove_repeated_spans(corpora.make_edge_case_documents(spark)),
        corpora.make_edge_case_rows(),
        35,
    )


def test_handles_empty_table(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
