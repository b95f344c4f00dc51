"""Toxicity scoring with a convolutional classifier and per-language thresholds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit

from isotherm.llm.convolution import ConvolutionalClassifier
from isotherm.llm.frames import (
    fits_broadcast,
    lookup_join,
    evaluate_once,
    clean_text,
    with_results,
)
from isotherm.llm.learning import TrainingConfig, resolve_labels, sample_labelled_texts
from isotherm.operators.grouping import aggregate
from isotherm.operators.skew import salted_join
from isotherm.sources.storage import materialize


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    default_threshold: float = 0.7,
    min_labels: int = 20,
) -> DataFrame:
    """Add a full-text toxicity ``score``, the language's ``threshold`` and a ``toxic`` flag.

    ``labels`` has a ``doc_id`` and a ``label`` for a subset of ``docs``. The classifier is fitted
    on a sample capped by ``training``, and the thresholds on all labelled documents. Scores depend
    only on the text, so duplicates get the same score. Null text is scored as an empty string.

    A null ``lang`` is treated as its own language. Languages with fewer than ``min_labels``
    examples of either class use ``default_threshold``. A score equal to the threshold is toxic.
    Without labels every score is 0.5. Empty input returns an empty result.
    """
    model = ConvolutionalClassifier.fit(
        *sample_labelled_texts(docs, labels, training), training
    )
    score_expr = arrow_udf(lambda texts: model.scores(texts), "double")(clean_text())
    labelled_scores = score_labelled_docs(docs, labels, score_expr)
    thresholds = fit_language_thresholds(labelled_scores, default_threshold, min_labels)

    df, matched_row = lookup_join(docs, thresholds, col("doc_id"), lang=col("lang"))
    df, score = evaluate_once(df, score_expr)
    threshold: Column = coalesce(matched_row["threshold"], lit(default_threshold))
    return with_results(df, score=score, threshold=threshold, toxic=score >= threshold)


def score_labelled_docs(
    docs: DataFrame, labels: DataFrame, score_expr: Column
) -> DataFrame:
    """Return ``lang``, ``label`` and ``score`` for each labelled document without shuffling text.

    If the labels fit in a broadcast, only the labelled texts are scored. Otherwise all texts are
    scored in their existing partitions, and only the scores are joined.
    """
    resolved_labels = materialize(resolve_labels(labels))
    score = score_expr.alias("score")
    texts = docs.select("doc_id", "lang", "text").filter("doc_id IS NOT NULL")
    if fits_broadcast(resolved_labels):
        return texts.join(broadcast(resolved_labels), "doc_id").select(
            "lang", "label", score
        )
    scores = materialize(texts.select("doc_id", "lang", score))
    return salted_join(scores, resolved_labels, ["doc_id"]).select(
        "lang", "label", "score"
    )


def fit_language_thresholds(
    labelled_scores: DataFrame, default: float, min_labels: int
) -> DataFrame:
    """Find the ``threshold`` per ``lang``, in steps of 0.01, that minimises misclassifications.

    Ties are broken in favour of the threshold closest to ``default``.
    """
    count_exprs = ("sum(label) AS toxic", "sum(1 - label) AS clean")
    histogram = aggregate(
        labelled_scores, ["lang", "floor(score * 100) AS bin"], *count_exprs
    )
    candidates = aggregate(
        histogram.selectExpr("*", "explode(sequence(5, 95)) AS cut"),
        ["lang", "cut"],
        "sum(IF(bin >= cut, clean, toxic)) AS errors",
        "least(sum(toxic), sum(clean)) AS rarer",
    )
    best_threshold = f"min_by(cut, struct(errors, abs(cut / 100 - {default}), cut)) / 100 AS threshold"
    return aggregate(
        candidates.filter(f"rarer >= {min_labels}"), ["lang"], best_threshold
    )
