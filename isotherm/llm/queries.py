"""Queries that run each corpus operator on a source directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from isotherm.llm.chat import build_speaker_examples
from isotherm.llm.decontamination import find_contamination
from isotherm.llm.divergence import evaluate_quality, build_language_references
from isotherm.llm.extraction import extract_main_text
from isotherm.llm.frames import extract_words
from isotherm.llm.identifiers import IDENTIFIER_KINDS
from isotherm.llm.mixing import mix_sources
from isotherm.llm.near_duplicates import near_duplicates
from isotherm.llm.quality import score_quality
from isotherm.llm.repeats import remove_repeated_spans
from isotherm.llm.sanitisation import sanitise
from isotherm.llm.toxicity import score_toxicity

# Mixing weights, assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)

# Decision threshold: scores at or above this value are predicted as 1.
DECISION_SCORE = 0.7

# Maps each label to (number of folds, index of the fold excluded from training).
HELD_OUT_FOLDS = {"toxic": (3, 1), "quality": (4, 2)}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def read_training_labels(spark: SparkSession, source: str, label_col: str) -> DataFrame:
    """Read ``label_col`` from the ``labels`` table, excluding its held-out fold."""
    labels = read_table(spark, source, "labels").filter(~_is_held_out(label_col))
    return labels.select("doc_id", col(label_col).alias("label"))


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word counts, distances from its language reference and keep flag."""
    docs = read_table(spark, source, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs, build_language_references(docs)).drop("text", "lang")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove 35-word repeats and return per-document counts and a hash of the remaining words."""
    kept_sha256 = sha2(array_join(extract_words(col("text")), " "), 256).alias(
        "kept_sha256"
    )
    deduplicated = remove_repeated_spans(read_table(spark, source, "documents"))
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256, "spans")


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return near_duplicates(docs).drop("text", "n_rows")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words sampled from each document and the shard of each piece."""
    docs = read_table(spark, source, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(docs, SOURCE_WEIGHTS).documents
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "pieces"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity and apply the global and per-language thresholds."""
    docs = read_table(spark, source, "documents")
    scored = score_toxicity(docs, read_training_labels(spark, source, "toxic"))
    return scored.select(*_prediction_columns("toxic"), "threshold", "toxic")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = read_table(spark, source, "documents")
    scored = score_quality(docs, read_training_labels(spark, source, "quality"))
    return scored.select(*_prediction_columns("quality"))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans: identifiers and terms that could reveal them."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitise(read_table(spark, source, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def chat_perspectives(spark: SparkSession, source: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with loss masks."""
    return build_speaker_examples(read_table(spark, source, "conversations"))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Whether each document holds benchmark items, as they are or with other parameters."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, source, "benchmark")).drop("text")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_table(spark, source, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def _is_held_out(label_col: str) -> Column:
    n_folds, held_out_fold = HELD_OUT_FOLDS[label_col]
    return crc32(col("doc_id").cast("string")) % n_folds == held_out_fold


def _prediction_columns(label_col: str) -> list[Column]:
    predicted = (col("score") >= DECISION_SCORE).cast("int").alias("predicted")
    return [
        col("doc_id"),
        _is_held_out(label_col).alias("held_out"),
        col("score"),
        predicted,
    ]
