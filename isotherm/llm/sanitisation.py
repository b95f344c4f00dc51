"""Redaction of personal data and of the terms from which it could be inferred.

This follows Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization" (JASIST 2016), using the corpus as the attacker's background knowledge. A protected
entity ``c`` has information content ``-log p(c)``, of which a term ``t`` reveals the pointwise
mutual information ``log p(c | t) / p(c)``. The fraction revealed is the term's *disclosure*: 1 if
the term always co-occurs with the entity, and 0 if the two are independent.
"""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Set
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    lit,
    size,
    xxhash64,
)

from isotherm.llm.frames import (
    fits_broadcast,
    lookup_join,
    evaluate_once,
    row_digest,
    clean_text,
    with_results,
)
from isotherm.llm.identifiers import Span, find_identifiers, normalise_identifier
from isotherm.operators.grouping import aggregate
from isotherm.operators.skew import salted_join
from isotherm.sources.storage import materialize

TERM_PATTERN = re.compile(r"\w+")
SANITISED_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, text string"
)
SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
COUNTS_SCHEMA = pa.schema(
    {"entity": "int64", "term": "string", "witness": "int64", "n": "int64"}
)

# A task flushes its partial counts once it has buffered more than this many entries.
MAX_PENDING_COUNTS = 250_000

# Limits on the most frequent safe terms sent to tasks: number of terms and bytes per term.
MAX_HARMLESS_TERMS = 250_000
MAX_HARMLESS_BYTES = 64


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for which entities are protected and how much a term may disclose about them.

    Entities are direct identifiers plus the lower-case words in ``protected``. A term co-occurs
    with an entity if it is within ``reach`` terms on either side. A co-occurrence counts once it
    appears in ``min_texts`` distinct texts. The safe value is 1, since a rare name may appear only
    once, next to its owner's address. A term that shares two or more distinct texts with an entity
    co-occurs with it in all of them, regardless of distance.
    """

    protected: frozenset[str] = frozenset()
    max_disclosure: float = 0.95
    reach: int = 10
    min_texts: int = 1
    stem_length: int = 3

    def generalise(self, term: str) -> str:
        return f"{term[: self.stem_length]}*"


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Redact ``text`` and add ``spans``, the ranges of the original text that were replaced.

    Entities become ``[EMAIL]``, ``[IP]``, ``[CARD]``, ``[PHONE]`` or ``[PROTECTED]``. In every
    document, a term that exceeds the disclosure limit for any entity is ``generalised`` to its
    stem, or ``removed`` if the stem also exceeds the limit. Spans are sorted by start offset.

    Null texts and texts with nothing to redact are unchanged and have no spans. Ids are ignored.
    Duplicate rows count as separate documents but as one distinct text. An entity present in every
    document carries no information, so no term discloses it. Empty input returns an empty result.
    """
    counts = _count_documents(docs, policy)
    risky_df = _compute_disclosures_from_counts(docs, counts, policy)
    risky_df = materialize(
        risky_df.filter(col("disclosure") > policy.max_disclosure).select("term")
    )
    if fits_broadcast(risky_df):
        df, broadcast_terms = docs, frozenset(risky_df.toArrow()["term"].to_pylist())
        doc_terms_col = lit(None).cast("array<string>")
    else:
        safe_terms, broadcast_terms = (
            _collect_top_safe_terms(counts, risky_df),
            frozenset(),
        )
        df, doc_terms_col = _join_risky_terms(docs, risky_df, safe_terms, policy)

    @arrow_udf(SANITISED_SCHEMA)
    def redact(texts: pa.Array, doc_terms: pa.Array) -> pa.Array:
        results = [
            _redact_text(
                text.as_py(), broadcast_terms or set(terms.as_py() or ()), policy
            )
            for text, terms in zip(texts, doc_terms)
        ]
        return pa.array(
            results, pa.struct([("spans", SPANS_TYPE), ("text", pa.string())])
        )

    df, result = evaluate_once(df, redact(clean_text(), doc_terms_col))
    return with_results(
        df, text=coalesce(result["text"], "text"), spans=result["spans"]
    )


def compute_disclosures(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the maximum ``disclosure`` per ``term`` or stem across all entities in ``docs``."""
    return _compute_disclosures_from_counts(
        docs, _count_documents(docs, policy), policy
    )


def _count_documents(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Compute the document frequency ``n`` of each ``entity``, ``term`` and entity-term pair."""
    partial_counts = docs.select(clean_text()).mapInArrow(
        lambda batches: _count_occurrences(batches, policy),
        "entity long, term string, witness long, n long",
    )
    agg_exprs = ("sum(n) AS n", "count(DISTINCT witness) AS texts")
    counts = aggregate(partial_counts, ["entity", "term"], *agg_exprs)
    return materialize(counts.filter(f"n >= {policy.min_texts}"))


def _compute_disclosures_from_counts(
    docs: DataFrame, counts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    pairs = counts.filter(f"texts >= {max(policy.min_texts, 1)}").select(
        "entity", "term", "n"
    )
    pairs = pairs.unionByName(_count_recurring_pairs(docs, policy))
    terms = counts.filter("entity IS NULL").selectExpr("term", "n AS n_term")
    entities = counts.filter("term IS NULL").selectExpr("entity", "n AS n_entity")
    pairs = salted_join(
        materialize(salted_join(pairs, terms, ["term"])), entities, ["entity"]
    )
    information_content = f"ln({docs.count()} / n_entity)"
    disclosure = (
        f"max(1 + try_divide(ln(n / n_term), {information_content})) AS disclosure"
    )
    return aggregate(pairs, ["term"], disclosure)


def _count_recurring_pairs(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Compute the document frequency ``n`` of entity-term pairs found in multiple distinct texts.

    Entities that occur in exactly the same texts have the same disclosure, so only one
    representative is kept. This avoids a cross product of entities and terms for address lists.
    """

    @arrow_udf("array<long>")
    def extract_entities(texts: pa.Array) -> pa.Array:
        digests = [
            list(_extract_entity_digests(text.as_py(), policy)) for text in texts
        ]
        return pa.array(digests, pa.list_(pa.int64()))

    is_recurring = f"texts >= {max(policy.min_texts, 2)}"
    texts, entities = evaluate_once(
        docs.select(clean_text().alias("text")), extract_entities("text")
    )
    texts = texts.filter(size(entities) > 0)
    texts = materialize(
        with_results(texts, witness=xxhash64("text"), entities=entities)
    )
    mentions = texts.selectExpr("witness", "explode(entities) AS entity")
    mentions = materialize(
        aggregate(mentions, ["entity", "witness"], "count(*) AS copies")
    )

    entity_stats = aggregate(
        mentions, ["entity"], "count(*) AS texts", "bit_xor(witness) AS witnesses"
    )
    recurring = aggregate(
        entity_stats.filter(is_recurring),
        ["texts", "witnesses"],
        "min(entity) AS entity",
    )
    mentions = materialize(salted_join(mentions, materialize(recurring), ["entity"]))

    text_hashes = mentions.select("witness").distinct()
    texts, matched_row = lookup_join(texts, text_hashes, witness=col("witness"))
    texts = texts.filter(matched_row.isNotNull()).select("witness", "text").distinct()
    terms = texts.select(
        "witness", explode(_extract_terms(col("text"), policy)).alias("term")
    )
    pairs = salted_join(materialize(terms), mentions, ["witness"])
    pairs = aggregate(
        pairs, ["entity", "term"], "sum(copies) AS n", "count(*) AS texts"
    )
    return materialize(pairs.filter(is_recurring).drop("texts"))


def _extract_terms(
    text: Column, policy: SanitisationPolicy, exclude: Set[str] = frozenset()
) -> Column:
    @arrow_udf("array<string>")
    def extract_vocabulary(texts: pa.Array) -> pa.Array:
        terms = [
            list(_build_vocabulary(text.as_py(), policy) - exclude) for text in texts
        ]
        return pa.array(terms, pa.list_(pa.string()))

    return extract_vocabulary(text)


def _collect_top_safe_terms(counts: DataFrame, risky_df: DataFrame) -> frozenset[str]:
    terms = counts.filter(
        f"entity IS NULL AND octet_length(term) <= {MAX_HARMLESS_BYTES}"
    )
    ranked = terms.join(risky_df, "term", "left_anti").orderBy(desc("n"), "term")
    return frozenset(
        ranked.limit(MAX_HARMLESS_TERMS).select("term").toArrow()["term"].to_pylist()
    )


def _join_risky_terms(
    docs: DataFrame,
    risky_df: DataFrame,
    safe_terms: Set[str],
    policy: SanitisationPolicy,
) -> tuple[DataFrame, Column]:
    """Look up each document's risky terms with a join when there are too many to broadcast.

    The known ``safe_terms`` make up most of a text, so they are filtered out before the join.
    """
    vocabulary = _extract_terms(clean_text(), policy, safe_terms)
    terms = docs.select(row_digest(), explode(vocabulary)).toDF("row", "term")
    matched_terms = salted_join(materialize(terms), risky_df, ["term"])
    terms_per_row = aggregate(matched_terms, ["row"], "collect_set(term) AS terms")
    df, matched_row = lookup_join(docs, terms_per_row, row=row_digest())
    return df, matched_row["terms"]


def _count_occurrences(
    batches: Iterator[pa.RecordBatch], policy: SanitisationPolicy
) -> Iterator[pa.RecordBatch]:
    """Yield partial document counts for each term, entity and co-occurring entity-term pair.

    Entities are emitted only as digests. For a pair, ``witness`` identifies the source text.
    """
    term_counts, context_counts = Counter(), Counter()

    def flush() -> Iterator[pa.RecordBatch]:
        nulls = [None] * len(term_counts)
        yield pa.record_batch(
            [nulls, list(term_counts), nulls, list(term_counts.values())], COUNTS_SCHEMA
        )
        if context_counts:
            yield pa.record_batch(
                [*map(list, zip(*context_counts)), list(context_counts.values())],
                COUNTS_SCHEMA,
            )
        term_counts.clear()
        context_counts.clear()

    for text in (text.as_py() for batch in batches for text in batch[0]):
        term_counts.update(_build_vocabulary(text, policy))
        if mentions := _find_mentions(text, policy):
            context_counts.update(_extract_contexts(text, mentions, policy))
        if len(term_counts) + len(context_counts) > MAX_PENDING_COUNTS:
            yield from flush()
    yield from flush()


def _extract_contexts(
    text: str, mentions: list[Span], policy: SanitisationPolicy
) -> set[tuple]:
    words = list(_find_terms_outside_spans(text, mentions))
    starts = [word.start() for word in words]
    contexts = set()
    text_digest = _digest(text) if policy.min_texts > 1 else 0
    for mention in mentions:
        entity = _digest(normalise_identifier(text, mention))
        index = bisect_left(starts, mention.start)
        contexts.add((entity, None, None))
        for word in words[max(index - policy.reach, 0) : index + policy.reach]:
            term = word[0].lower()
            contexts |= {
                (entity, term, text_digest),
                (entity, policy.generalise(term), text_digest),
            }
    return contexts


def _redact_text(
    text: str, risky_terms: Set[str], policy: SanitisationPolicy
) -> tuple[list[Span], str | None]:
    """Return the redacted spans and the redacted text. The text is ``None`` if unchanged."""
    spans = _find_mentions(text, policy)
    if risky_terms and not risky_terms.isdisjoint(
        map(str.lower, TERM_PATTERN.findall(text))
    ):
        for word in list(_find_terms_outside_spans(text, spans)):
            if (term := word[0].lower()) in risky_terms:
                can_generalise = (
                    len(term) > policy.stem_length
                    and policy.generalise(term) not in risky_terms
                )
                spans.append(
                    Span("generalised" if can_generalise else "removed", *word.span())
                )
        spans.sort(key=lambda span: span.start)

    parts, cursor = [], 0
    for kind, start, end in spans:
        if end > cursor:
            stem = policy.generalise(text[start:end])
            parts += [
                text[cursor:start],
                stem if kind == "generalised" else f"[{kind.upper()}]",
            ]
            cursor = end
    return spans, "".join([*parts, text[cursor:]]) if spans else None


def _find_mentions(text: str, policy: SanitisationPolicy) -> list[Span]:
    spans = find_identifiers(text)
    words = list(_find_terms_outside_spans(text, spans)) if policy.protected else []
    spans += (
        Span("protected", *w.span()) for w in words if w[0].lower() in policy.protected
    )
    return sorted(spans, key=lambda span: span.start)


def _extract_entity_digests(text: str, policy: SanitisationPolicy) -> set[int]:
    return {
        _digest(normalise_identifier(text, mention))
        for mention in _find_mentions(text, policy)
    }


def _find_terms_outside_spans(text: str, spans: list[Span]) -> Iterator[re.Match]:
    mask = bytearray(len(text))
    for span in spans:
        mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return (
        word for word in TERM_PATTERN.finditer(text) if mask.find(1, *word.span()) < 0
    )


def _build_vocabulary(text: str, policy: SanitisationPolicy) -> set[str]:
    terms = set(map(str.lower, TERM_PATTERN.findall(text)))
    return terms.union(
        map(policy.generalise, {term[: policy.stem_length] for term in terms})
    )


def _digest(value: str) -> int:
    return int.from_bytes(blake2b(value.encode(), digest_size=8).digest(), signed=True)
