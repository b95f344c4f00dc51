"""Five-stage pipeline that builds a mixed training corpus from raw documents.

Each stage processes the full output of the previous one and is materialized before the next runs.
No stage truncates long texts, and empty input produces empty output. All stages except the last
pass extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from isotherm.llm.decontamination import find_contamination
from isotherm.llm.mixing import mix_sources
from isotherm.llm.near_duplicates import near_duplicates
from isotherm.llm.queries import SOURCE_WEIGHTS, read_table, read_training_labels
from isotherm.llm.sanitisation import sanitise
from isotherm.llm.toxicity import score_toxicity
from isotherm.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score at or above the threshold for their language.

    Null text is scored as an empty string, and a null language is treated as its own language.
    Each row is scored on its own text, even if its id is null or duplicated.
    """
    scored_df = score_toxicity(
        _wrap_documents(docs), read_training_labels(spark, sf_dir, "toxic")
    )
    return scored_df.filter("NOT toxic").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate group.

    Null and blank texts never match other documents, so they are retained for each id. A row with
    a null id is kept only if every id in its group is null. Rows with the same id and text are
    reduced to a single row.
    """
    retained_df = near_duplicates(_wrap_documents(docs)).filter("kept")
    duplicates_df = retained_df.filter("n_rows > 1").selectExpr(
        "doc_id", "document.text", "document"
    )
    deduped_df = duplicates_df.dropDuplicates(["doc_id", "text"]).select("document")
    return (
        retained_df.filter("n_rows = 1")
        .select("document")
        .union(deduped_df)
        .select("document.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item.

    Null and empty texts stay. Each row is judged by its own text, so repeated rows go together.
    """
    checked_df = find_contamination(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return checked_df.filter("NOT contaminated").select("document.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers, and terms that could reveal them, from each text.

    All rows are kept, including duplicates. Texts with nothing to redact, including nulls, are
    unchanged. ``n_chars`` is recomputed for redacted texts.
    """
    text = col("text")
    n_chars = when(size("spans") > 0, length(text)).otherwise(col("document.n_chars"))
    redacted = col("document").withField("text", text).withField("n_chars", n_chars)
    return (
        sanitise(_wrap_documents(docs))
        .withColumn("document", redacted)
        .select("document.*")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the sources into equal-sized blocks and return the passages assigned to each shard.

    A null source sorts last, and null or empty texts produce no passages. Duplicate rows are
    treated as separate documents. Allocation ties go to the earlier source.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).passages()


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, writing each result to shared scratch as Parquet.

    Each stage's operator defines how nulls, duplicate rows and empty tables are handled. Extra
    columns reach the last stage unchanged, regardless of their names.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``document`` to avoid name collisions."""
    return docs.select("doc_id", "text", "lang", struct("*").alias("document"))
