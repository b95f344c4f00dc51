"""Tests for PII sanitisation. All addresses, numbers, names and illnesses are synthetic."""

import math
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm import frames, sanitisation
from isotherm.llm.identifiers import find_identifiers
from isotherm.llm.queries import personal_data, read_table
from isotherm.llm.sanitisation import SanitisationPolicy, compute_disclosures, sanitise
from tests.llm import corpora
from tests.llm.corpora import collect_by_doc_id, documents, normalize_rows


def passes_luhn(digits):
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def brute_force_identifiers(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    validators = {
        "email": lambda value, digits: True,
        "ip": lambda value, digits: max(map(int, value.split("."))) <= 255,
        "card": lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        "phone": lambda value, digits: 10 <= len(digits) <= 15,
    }
    spans = [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text)
        if validators[kind](match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [*"a.@+- (é7٣", "@b.c", "1.2", ".255", ".256", "000"]
TEXT_FRAGMENTS += ["4111 1111", "1111-1111", "+1 555 0100"]

# "Quillon" and "Xq" always co-occur with the same email address, whereas "quiet" is common.
PII_TEXTS = [
    "Write to Quillon, ann@example.com, Xq",
    "Xq says: ANN@example.com is Quillon",
]
PII_TEXTS += [
    f"Write to us, says quiet note {number}, it is free" for number in range(30)
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == brute_force_identifiers(text)


def test_long_character_runs_take_linear_time():
    assert find_identifiers("a" * 500_000 + " @b.c " + "9" * 500_000 + ".1.1.1") == []


def test_query_matches_brute_force(spark, sources):
    result = {
        row.doc_id: row for row in personal_data(spark, sources["medium"]).collect()
    }
    unchanged_flags = []
    for doc in read_table(spark, sources["medium"], "documents").collect():
        row, spans = result[doc.doc_id], brute_force_identifiers(doc.text)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(formatted_spans) <= set(row.spans.split(","))
        unchanged_flags += [] if spans else [row.spans == ""]
    assert sum(unchanged_flags) >= 0.99 * len(unchanged_flags)
    assert any("generalised" in row.spans for row in result.values())


def test_redacts_identifiers_including_overlaps(spark):
    texts = [
        "§\N{THERMOMETER} 192.0.2.1, +1 (555) 555-0100.",
        "4111111111111111@example.com!",
    ]
    result = sanitise(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in result] == [
        "§\N{THERMOMETER} [IP], [PHONE].",
        "[EMAIL]!",
    ]
    assert result[0].spans == [("ip", 3, 12), ("phone", 14, 31)]
    assert result[1].spans == [("email", 0, 28), ("card", 0, 16)]


def test_disclosure_is_fraction_of_entity_information_content(spark):
    scores = dict(
        compute_disclosures(documents(spark, [*PII_TEXTS[:-2], "Xq", "xq"])).collect()
    )
    assert scores["quillon"] == pytest.approx(1)
    assert scores["xq"] == pytest.approx(math.log(8) / math.log(16))
    assert scores["qui*"] == pytest.approx(math.log(32 / 30) / math.log(16))
    assert scores["write"] < 0 and "note" not in scores


@pytest.mark.parametrize("limit", [0, frames.BROADCAST_BYTES])
def test_quasi_identifiers_are_generalised_or_removed_in_all_documents(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    result = sanitise(
        documents(spark, [*PII_TEXTS, "Ask quillon."]),
        SanitisationPolicy(max_disclosure=0.8),
    )
    redacted = ["Write to Qui*, [EMAIL], [REMOVED]", "[REMOVED] says: [EMAIL] is Qui*"]
    assert collect_by_doc_id(result, "text") == [*redacted, *PII_TEXTS[2:], "Ask qui*."]


@pytest.mark.parametrize("limit", [0, frames.BROADCAST_BYTES])
def test_redacts_recurring_name_far_from_its_email_address(spark, monkeypatch, limit):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    gap = "it is free " * 20
    texts = [f"Zorvath {gap}ann@example.com"] * 2 + [f"ann@example.com {gap}Zorvath"]
    texts += [f"Yelmor {gap}bob@example.com"] * 2
    redacted = (
        [f"Zor* {gap}[EMAIL]"] * 2
        + [f"[EMAIL] {gap}Zor*"]
        + [f"Yelmor {gap}[EMAIL]"] * 2
    )
    clean_texts = [f"{text} zorn" for text in PII_TEXTS[2:]]
    assert (
        collect_by_doc_id(sanitise(documents(spark, texts + clean_texts)), "text")
        == redacted + clean_texts
    )


@pytest.mark.parametrize("known", [0, 5])
def test_max_harmless_terms_does_not_affect_results(spark, monkeypatch, known):
    docs_df = documents(spark, [*PII_TEXTS, *corpora.EDGE_CASE_TEXTS])
    expected = normalize_rows(sanitise(docs_df).collect())
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(sanitisation, "MAX_HARMLESS_TERMS", known)
    assert normalize_rows(sanitise(docs_df).collect()) == expected


def test_redacts_protected_term_and_correlated_terms(spark):
    texts = ["Zorbitis is why quintavir", "quintavir is for zorbitis", *PII_TEXTS[2:]]
    result = sanitise(
        documents(spark, texts), SanitisationPolicy(protected=frozenset({"zorbitis"}))
    )
    redacted = ["[PROTECTED] is [REMOVED] qui*", "qui* is [REMOVED] [PROTECTED]"]
    assert collect_by_doc_id(result, "text") == [*redacted, *PII_TEXTS[2:]]


@pytest.mark.parametrize("texts", [[PII_TEXTS[0]] * 3 + PII_TEXTS[2:], PII_TEXTS[:2]])
def test_no_quasi_identifiers_from_duplicate_texts_or_entity_in_all_documents(
    spark, texts
):
    spans = collect_by_doc_id(
        sanitise(documents(spark, texts), SanitisationPolicy(min_texts=2)), "spans"
    )
    assert {span.kind for doc_spans in spans for span in doc_spans} == {"email"}


def test_edge_case_rows_are_unchanged(spark):
    result = (
        sanitise(corpora.make_edge_case_documents(spark))
        .select("doc_id", "text", "spans")
        .collect()
    )
    assert normalize_rows(result) == normalize_rows(
        (*row[:2], []) for row in corpora.make_edge_case_rows()
    )


def test_handles_empty_table(spark):
    assert sanitise(documents(spark, [])).collect() == []
