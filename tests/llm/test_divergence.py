import math
from collections import Counter

import pytest
from pyspark.sql.functions import array_remove, col, explode, lit

from isotherm.llm.divergence import (
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from isotherm.llm.queries import quality_rules, read_table
from tests.llm import corpora
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    junk,
    generate_prose,
    normalize_rows,
    words,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_base_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def references(spark):
    rows = [
        (n, generate_prose(n, 300, lang), lang, "web")
        for n in range(20)
        for lang in ("en", "de")
    ]
    return build_language_references(corpora.table(spark, rows))


def test_query_matches_brute_force_and_agrees_with_labels(spark, sources):
    source = sources["medium"]
    results_by_id = {row.doc_id: row for row in quality_rules(spark, source).collect()}
    for doc in read_table(spark, source, "documents").collect():
        assert tuple(
            results_by_id[doc.doc_id][name] for name in BASE_COLUMNS
        ) == brute_force_base_metrics(doc.text)
    labels = read_table(spark, source, "labels").collect()
    labelled_results = [(results_by_id[row.doc_id], row.quality) for row in labels]
    label_matches = [
        row.kept == quality for row, quality in labelled_results if not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_handles_edge_case_rows(spark):
    docs_df = corpora.make_edge_case_documents(spark)
    result_df = evaluate_quality(docs_df, build_language_references(docs_df))
    expected = [
        (row[0], *brute_force_base_metrics(row[1]))
        for row in corpora.make_edge_case_rows()
    ]
    rows = result_df.select("doc_id", *BASE_COLUMNS, "kept").collect()
    assert normalize_rows(rows) == normalize_rows(
        (*row, not row[-1]) for row in expected
    )
    corpora.assert_native_plan(result_df)


def test_base_rules_at_boundary_values(spark):
    block = generate_prose("block", 15)
    texts = [
        generate_prose(1, 19),
        generate_prose(1, 20),
        f"{block} {generate_prose(2, 70)} {block}",
    ]
    texts += [
        f"{block} {generate_prose(2, 69)} {block}",
        "a\n \na\n \na\r\n\n\n<#>",
        "la " * 20_000,
    ]
    result_df = evaluate_quality(documents(spark, texts), references(spark)).orderBy(
        "doc_id"
    )
    rows = result_df.select(*BASE_COLUMNS).collect()
    assert rows == [brute_force_base_metrics(text) for text in texts]
    assert [row.base_failed for row in rows] == [True, False, False, True, True, True]


def test_divergence_filter_rejects_junk_and_foreign_language_text(spark):
    texts = [
        generate_prose("good"),
        junk(0),
        junk(1),
        junk(2),
        generate_prose("foreign", 400, "de"),
    ]
    result_df = evaluate_quality(documents(spark, texts), references(spark))
    assert collect_by_doc_id(result_df, "kept") == [True, False, False, False, False]
    assert not any(collect_by_doc_id(result_df, "base_failed"))


def test_rejects_valid_texts_with_wrong_language_label(spark, sources):
    docs_df = read_table(spark, sources["medium"], "documents").select(
        "doc_id", "text", "lang"
    )
    references_df = build_language_references(docs_df)
    valid_df = evaluate_quality(docs_df, references_df).filter(
        "kept AND word_distance IS NOT NULL"
    )
    other_langs = array_remove(lit(["de", "en", "es", "fr"]), col("lang"))
    mislabelled_df = valid_df.select(
        "doc_id", "text", explode(other_langs).alias("lang")
    )
    kept_flags = collect_by_doc_id(
        evaluate_quality(mislabelled_df, references_df), "kept"
    )
    assert len(kept_flags) > 1000 and sum(kept_flags) <= 0.1 * len(kept_flags)


def test_rejects_out_of_vocabulary_text_regardless_of_length(spark, sources):
    references_df = build_language_references(
        read_table(spark, sources["medium"], "documents")
    )
    # Synthetic keyword lists.
    texts = [" ".join(corpora.CONTENT_WORDS[:length]) for length in (50, 200, 1500)]
    for row in evaluate_quality(documents(spark, texts), references_df).collect():
        assert row.word_distance > 0.5 and not row.kept and not row.base_failed


def test_pools_words_until_target_coverage_is_reached(spark):
    docs_df = documents(spark, ["a a a a b b b c c c d d e e f f g h i j"])
    (reference,) = build_language_references(docs_df, common_words=1).collect()
    assert (reference.common_words, reference.pooled_words) == (["a"], ["b", "c"])
    assert reference.pooled_share == pytest.approx(6 / 20)


def test_skips_divergence_for_short_texts_and_unknown_languages(spark):
    rows = [
        (0, " ".join("ABCDEFGHIJKLMNOPQRSTUV"), "en", None),
        (1, junk(0), "xx", None),
    ]
    result_df = evaluate_quality(corpora.table(spark, rows), references(spark))
    actual = result_df.select("character_distance", "word_distance", "kept").collect()
    assert actual == [(None, None, True)] * 2


def test_reference_frequencies_use_total_word_count(spark):
    docs_df = documents(spark, ["the cat, the dog | | | |", "a the a THE"])
    (reference,) = build_language_references(docs_df, common_words=2).collect()
    assert reference.common_words == ["the", "a"]
    assert reference.word_shares == pytest.approx([3 / 12, 2 / 12])
    assert sum(reference.character_shares) == pytest.approx(1)


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs)
    )
    assert list(distances_df.first()) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        evaluate_quality(empty_df, build_language_references(empty_df)).collect() == []
    )
