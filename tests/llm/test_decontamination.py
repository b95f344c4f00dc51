"""Tests for benchmark contamination detection. All questions are synthetic."""

import re

import pytest

from isotherm.llm import decontamination
from isotherm.llm.decontamination import (
    NUMBER_WORDS,
    MatchingConfig,
    find_contamination,
)
from isotherm.llm.queries import benchmark_leaks, read_table
from tests.llm import corpora
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_prose,
    table,
    normalize_rows,
)

TEMPLATE = (
    "{} walks {} {} to the old straße market and meets {} there. Afterwards {} walks"
    " {} {} back along the river. How far did she walk in all?"
)
QUESTION = TEMPLATE.format("Alice", "3", "miles", "Bob", "Alice", "3", "miles")
NUMERIC_QUESTION = "Sum 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"


def benchmark(spark, items=((7, QUESTION), (8, NUMERIC_QUESTION))):
    return table(spark, list(items), "item_id long, text string")


def collect_leaks(spark, passages, config=MatchingConfig()):
    texts = [
        f"{generate_prose(n)} {passage} {generate_prose(-n)}"
        for n, passage in enumerate(passages, 1)
    ]
    return collect_by_doc_id(
        find_contamination(documents(spark, texts), benchmark(spark), config), "leak"
    )


def test_query_flags_documents_containing_benchmark_items(spark, sources):
    def normalize_text(text):
        return f" {' '.join(re.findall(r'\w+', text.upper()))} "

    source = sources["medium"]
    items = [
        (item_id, normalize_text(text))
        for item_id, text in read_table(spark, source, "benchmark").collect()
    ]
    texts = map(
        normalize_text,
        collect_by_doc_id(read_table(spark, source, "documents"), "text"),
    )
    expected = [
        sorted(item_id for item_id, item_text in items if item_text in text)
        for text in texts
    ]
    assert (
        any(expected)
        and collect_by_doc_id(benchmark_leaks(spark, source), "item_ids") == expected
    )


def test_verbatim_match_tolerates_case_punctuation_and_single_typo(spark):
    passages = [
        QUESTION,
        QUESTION.lower(),
        QUESTION.upper(),
        QUESTION.replace(" ", " | \n"),
    ]
    passages += [QUESTION.replace("Alice", "Alcie", 1), NUMERIC_QUESTION]
    assert collect_leaks(spark, passages) == ["verbatim"] * 6


def test_reparameterised_match_requires_consistent_substitutions(spark):
    variants = {
        ("Zoë", "1,200.5", "km", "Omar", "Zoë", "twelve", "km"): "reparameterised",
        ("Zoë", "5", "km", "Omar", "Uma", "5", "km"): None,
        ("Zoë", "5", "km", "Zoë", "Zoë", "5", "km"): None,
        ("Zoë", "5", "km", "Omar", "Zoë", "5", "hours"): None,
    }
    assert collect_leaks(
        spark, [TEMPLATE.format(*slots) for slots in variants]
    ) == list(variants.values())


def test_multiword_name_or_number_fills_one_slot(spark):
    variants = {
        ("Mary Ann", "twenty-five", "km", "Jean-Luc", "Mary Ann", "3/4", "km"): 1.0,
        (
            "Ana Maria Lopez",
            "2 million",
            "m",
            "Omar",
            "Ana Maria Lopez",
            "six",
            "m",
        ): 1.0,
        ("Zoë", "one hundred forty two", "km", "Omar Said", "Zoë", "5", "km"): 1.0,
        ("Mary Ann", "5", "km", "Omar", "Uma Devi", "5", "km"): 0.0,
    }
    texts = [
        f"{generate_prose(1)} {TEMPLATE.format(*slots)} {generate_prose(2)}"
        for slots in variants
    ]
    result_df = find_contamination(documents(spark, texts), benchmark(spark))
    assert collect_by_doc_id(result_df, "coverage") == list(variants.values())


def test_verbatim_match_has_full_coverage_regardless_of_name_separators(spark):
    item = "Did Mary Ann give Bob, Carl and Jean-Luc twenty-five of the pears that she got from Sue"
    copies = [
        item,
        item.replace(",", ""),
        re.sub("[ -]", "\n", item),
        f"{item}? Answer: no",
    ]
    result_df = find_contamination(
        documents(spark, copies), benchmark(spark, [(1, item)])
    )
    assert (
        normalize_rows(result_df.select("leak", "coverage").collect())
        == [("verbatim", 1.0)] * 4
    )


def test_title_case_text_and_number_sequences_do_not_collapse_into_one_slot(spark):
    items = [
        "which river runs through the oldest town of the north",
        " ".join(NUMBER_WORDS[:12]),
    ]
    docs_df = documents(
        spark, [items[0].title(), items[1], "Aa " * 50_000 + "million " * 50_000]
    )
    result_df = find_contamination(docs_df, benchmark(spark, enumerate(items)))
    assert collect_by_doc_id(result_df, "item_ids") == [[0], [1], []]


def test_bind_numbers_requires_consistent_number_substitutions(spark):
    passages = [
        TEMPLATE.format("Zoë", "5", "km", "Omar", "Zoë", distance, "km")
        for distance in "56"
    ]
    assert collect_leaks(spark, passages, MatchingConfig(bind_numbers=True)) == [
        "reparameterised",
        None,
    ]


def test_ignores_short_overlaps_and_unrelated_numbers(spark):
    passages = [" ".join(QUESTION.split()[:length]) for length in (12, 13)]
    passages.append("Total " + " ".join(map(str, range(40, 70))))
    assert collect_leaks(spark, passages) == [None, "verbatim", None]


@pytest.mark.parametrize("limit", [0, decontamination.MAX_BROADCAST_KEYS])
def test_items_shorter_than_ngram_window_require_full_match(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_KEYS", limit)
    film_item = "Who directed Moon Raft Episode Four in 1977?"
    moon_item = "name the largest moon"
    copies = [film_item, film_item.lower(), film_item.upper(), moon_item, QUESTION]
    non_matches = ["name the largest", "Omar directed Two in 1980."]
    texts = [
        f"{generate_prose(1)} {passage} {generate_prose(2)}"
        for passage in copies + non_matches
    ] + [moon_item]
    benchmark_df = benchmark(spark, enumerate([film_item, moon_item, QUESTION]))
    result_df = find_contamination(documents(spark, texts), benchmark_df).orderBy(
        "doc_id"
    )
    expected = [([item_id], 1.0, "verbatim") for item_id in (0, 0, 0, 1, 2)]
    expected += [([], 0.0, None)] * 2 + [([1], 1.0, "verbatim")]
    assert result_df.select("item_ids", "coverage", "leak").collect() == expected
    corpora.assert_native_plan(result_df)


def test_detects_leaks_when_benchmark_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_KEYS", 0)
    assert collect_leaks(spark, [QUESTION, "nothing"]) == ["verbatim", None]


def test_shuffle_join_matches_broadcast_join(spark, monkeypatch):
    names = ("Zoë", "Uma")
    variants = [
        TEMPLATE.format("Zoë", "5", "km", "Omar", name, "6", "km") for name in names
    ]
    texts = (
        [QUESTION] * 40
        + variants
        + [f"{QUESTION} {generate_prose(1)} {QUESTION}", NUMERIC_QUESTION]
    )
    rows = corpora.make_edge_case_rows() + [
        (n % 7 or None, text, "en", "web") for n, text in enumerate(texts)
    ]
    docs_df = corpora.with_conflicting_columns(table(spark, rows))
    expected = find_contamination(docs_df, benchmark(spark)).collect()
    assert sum(row.contaminated for row in expected) == len(texts) - 1
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_KEYS", 0)
    assert normalize_rows(
        find_contamination(docs_df, benchmark(spark)).collect()
    ) == normalize_rows(expected)


def test_handles_edge_case_rows(spark):
    trailing_leak_text = f"{generate_prose('far', 30_000)} {QUESTION}"
    contaminated_rows = [
        (None, QUESTION, None, None),
        (13, trailing_leak_text, "en", "web"),
    ] * 2
    docs_df = corpora.with_conflicting_columns(
        table(spark, corpora.make_edge_case_rows() + contaminated_rows)
    )
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, QUESTION),
        (7, QUESTION),
        (7, QUESTION),
    ]
    result_df = find_contamination(
        docs_df, corpora.with_conflicting_columns(benchmark(spark, items))
    )
    expected = [
        (row[0], False, [], 0.0)
        for row in corpora.make_edge_case_rows()
        if row[1] != "one"
    ]
    expected += [
        (row[0], True, [3], 1.0)
        for row in corpora.make_edge_case_rows()
        if row[1] == "one"
    ]
    expected += [(row[0], True, [7], 1.0) for row in contaminated_rows]
    rows = result_df.select("doc_id", "contaminated", "item_ids", "coverage").collect()
    assert normalize_rows(rows) == normalize_rows(expected)
    corpora.assert_native_plan(result_df)


@pytest.mark.parametrize(("texts", "items"), [([], [(7, QUESTION)]), ([QUESTION], [])])
def test_handles_empty_corpus_or_benchmark(spark, texts, items):
    result_df = find_contamination(documents(spark, texts), benchmark(spark, items))
    assert collect_by_doc_id(result_df, "contaminated") == [False] * len(texts)
