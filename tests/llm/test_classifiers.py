"""Tests for the toxicity and quality classifiers. The insults are made-up words."""

import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isotherm.llm import queries, toxicity
from isotherm.llm.convolution import ConvolutionalClassifier
from isotherm.llm.learning import TrainingConfig, sample_labelled_texts, sigmoid
from isotherm.llm.quality import fit_temperature, score_quality
from isotherm.llm.random_indexing import DIMENSIONS, WordVectors
from isotherm.llm.toxicity import (
    score_labelled_docs,
    fit_language_thresholds,
    score_toxicity,
)
from tests.llm import corpora
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    junk,
    labels,
    generate_prose,
    table,
)
from tests.plans import get_shuffled_columns

INSULTS = ["grobnik", "zwarf", "plunkett"]


def make_text_with_phrases(seed, phrases, length=60):
    rng = random.Random(seed)
    words = generate_prose(seed, length).split()
    for phrase in phrases:
        words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def make_toxic_text(seed):
    return make_text_with_phrases(seed, random.Random(seed).choices(INSULTS, k=2))


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 3, 1),
        (queries.quality_scores, "quality", 4, 2),
    ],
    ids=["toxicity", "quality"],
)
def test_query_accuracy_on_held_out_fold(spark, sources, query, label, folds, fold):
    source = sources["large"]
    predictions = {row.doc_id: row for row in query(spark, source).collect()}
    assert len(predictions) == queries.read_table(spark, source, "documents").count()
    for row in predictions.values():
        assert row.held_out == (crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    training_labels = queries.read_training_labels(spark, source, label).collect()
    assert not any(predictions[row.doc_id].held_out for row in training_labels)

    all_labels = queries.read_table(spark, source, "labels").collect()
    for true_label in (0, 1):
        rows = [
            predictions[row.doc_id] for row in all_labels if row[label] == true_label
        ]
        assert (
            np.mean([row.predicted == true_label for row in rows if row.held_out])
            >= 0.9
        )


def test_detects_insults_at_end_of_long_text(spark):
    train_texts = [
        make_toxic_text(n) if n % 4 == 0 else generate_prose(n, 60) for n in range(200)
    ]
    test_texts = [
        generate_prose("long", 30_000),
        f"{generate_prose('long', 30_000)} GROBNIK! Zwarf.",
        "",
        None,
    ]
    scored_df = score_toxicity(
        documents(spark, train_texts + test_texts), labels(spark, [1, 0, 0, 0] * 50)
    )
    assert collect_by_doc_id(scored_df, "toxic")[200:] == [False, True, False, False]


def test_wider_convolution_filters_learn_word_order():
    texts = [
        make_text_with_phrases(n, ["go away"] if n % 2 else ["away go"], 6)
        for n in range(700)
    ]
    targets = np.arange(700) % 2
    model = ConvolutionalClassifier.fit(
        pa.array(texts[:500]), targets[:500], TrainingConfig()
    )
    scores = model.scores(pa.array(texts[500:])).to_numpy()
    assert np.mean((scores >= 0.5) == targets[500:]) >= 0.95
    unbatched_scores = [
        model.scores(pa.array([text]))[0].as_py() for text in texts[500:520]
    ]
    assert unbatched_scores == pytest.approx(scores[:20], abs=1e-5)


def test_fits_best_threshold_nearest_default_per_language(spark):
    scores = {
        "low": (0.1, 0.405),
        "high": (0.805, 0.99),
        "clear": (0.1, 0.9),
        None: (0.1, 0.305),
    }
    rows = [
        (lang, label, pair[label]) for lang, pair in scores.items() for label in (0, 1)
    ] * 3
    labelled_df = table(
        spark, [*rows, ("rare", 1, 0.2)], "lang string, label int, score double"
    )
    thresholds = dict(
        fit_language_thresholds(labelled_df, default=0.7, min_labels=3).collect()
    )
    assert thresholds == {"low": 0.4, "high": 0.81, "clear": 0.7, None: 0.3}


@pytest.mark.parametrize("few", [True, False], ids=["few labels", "many labels"])
def test_label_join_does_not_shuffle_text_column(spark, monkeypatch, few):
    monkeypatch.setattr(toxicity, "fits_broadcast", lambda _: few)
    rows = [(1, "hot", "en", "web")] * 300 + [
        (2, "rare", None, None),
        (3, "x", "en", "web"),
    ]
    docs_df = corpora.with_conflicting_columns(
        table(spark, [*rows, (None, "x", "en", "web")])
    )
    scored_df = score_labelled_docs(docs_df, labels(spark, [0, 1, 0]), F.length("text"))
    assert not any("text" in columns for columns in get_shuffled_columns(scored_df))
    assert corpora.normalize_rows(scored_df.collect()) == [("en", 1, 3)] * 300 + [
        (None, 0, 4)
    ]


def test_quality_classifier_detects_every_junk_type(spark):
    texts = [junk(n // 3) if n % 3 == 0 else generate_prose(n) for n in range(360)]
    scores = collect_by_doc_id(
        score_quality(documents(spark, texts), labels(spark, [0, 1, 1] * 80)), "score"
    )
    assert [score >= 0.7 for score in scores[240:]] == [False, True, True] * 40


def test_word_vectors_capture_context_similarity_regardless_of_partitioning(spark):
    texts = [f"my furry {pet} sleeps here" for pet in ("cat", "dog")] + [
        "prices of oil rose fast"
    ]
    docs_df = documents(spark, texts + [generate_prose(n) for n in range(20)])
    vectors = WordVectors.learn(docs_df)
    cat, dog, oil = vectors.pool(pa.array(["cat", "dog", "oil"]))[:, :DIMENSIONS]
    assert cat @ dog > 0.99 and cat @ oil < 0.6
    assert np.array_equal(
        vectors.table, WordVectors.learn(docs_df.repartition(5)).table
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)
    assert fit_temperature(logits[:5], np.ones(5, int)) == 1


def test_sampling_respects_limits_and_removes_near_duplicates(spark):
    texts = [generate_prose(n, 50) for n in range(60)] + [
        f"{generate_prose('copied', 90)} {n}" for n in range(40)
    ]
    docs_df = documents(spark, texts)
    labels_df = labels(spark, [0] * 60 + [1] * 40)
    sampled_texts, targets = sample_labelled_texts(
        docs_df, labels_df, TrainingConfig(max_examples=20)
    )
    assert np.bincount(targets).tolist() == [10, 1] and set(
        sampled_texts.to_pylist()
    ) < set(texts)
    sampled_texts, _ = sample_labelled_texts(
        docs_df, labels_df, TrainingConfig(max_bytes=2000)
    )
    assert 0 < len("".join(sampled_texts.to_pylist()).encode()) <= 2000


@pytest.mark.parametrize("operator", [score_toxicity, score_quality])
def test_handles_edge_case_rows(spark, operator):
    training_labels = [
        (0, 0),
        (1, None),
        (3, 7),
        (10, 1),
        (12, 0),
        (12, 1),
        (13, 1),
        (None, 1),
        (99, 0),
    ]
    training_labels = table(spark, training_labels, "doc_id long, label int")
    result_df = operator(
        corpora.make_edge_case_documents(spark),
        training_labels,
        TrainingConfig(steps=3, batch_size=4),
    )
    rows = result_df.select("text", "score").collect()
    assert len(rows) == len(corpora.make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    text_score_pairs = {(row.text or "", row.score) for row in rows}
    assert len(text_score_pairs) == len(dict(text_score_pairs))


@pytest.mark.parametrize("operator", [score_toxicity, score_quality])
@pytest.mark.parametrize(
    "texts", [[], [None, "some text"]], ids=["no documents", "no labels"]
)
def test_returns_neutral_scores_without_training_data(spark, operator, texts):
    result_df = operator(documents(spark, texts), labels(spark, []))
    assert collect_by_doc_id(result_df, "score") == [0.5] * len(texts)
