"""Small test corpora. All data is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = "doc_id long, text string, lang string, source string"

FUNCTION_WORDS = {
    "en": "the of and to a in is it".split(),
    "de": "der die und in den von".split(),
}
SYLLABLES = "ba ke li mo nu pa re si to vu dé ga".split()
CONTENT_WORDS = ["".join(parts) for parts in product(SYLLABLES, repeat=3)]

# The operators' output and intermediate column names, plus some names that need quoting.
CONFLICTING_COLUMN_NAMES = """
    score threshold toxic label kept n_words base_failed size taken pieces target lane number order
    row node component_id n_shingles spans term key tokens at contaminated coverage shard col part
    host group digest speaker assistant document Score a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00 \N{NO-BREAK SPACE} \N{THERMOMETER}İß x y",
]


def generate_prose(seed: object, length: int = 120, lang: str = "en") -> str:
    """Generate sentences of function words and pseudowords. Different seeds share no passages."""
    rng, sentences = random.Random(str(seed)), []
    for start in range(0, length, 10):
        vocabularies = (FUNCTION_WORDS[lang], CONTENT_WORDS, CONTENT_WORDS)
        words = [
            rng.choice(rng.choice(vocabularies)) for _ in range(min(10, length - start))
        ]
        sentences.append(" ".join(words).capitalize() + ".")
    return " ".join(sentences)


def junk(seed: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, pipe-delimited or repetitive."""
    words = generate_prose(f"junk {seed}").split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}###" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(20)),
    ][seed % 4]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "en"
) -> DataFrame:
    return table(
        spark, [(doc_id, text, lang, "web") for doc_id, text in enumerate(texts)]
    )


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = SCHEMA
) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(2)


def labels(spark: SparkSession, values: Iterable[int | None]) -> DataFrame:
    return table(spark, list(enumerate(values)), "doc_id long, label int")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column, blank and very long texts, and duplicate rows and IDs."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (10, generate_prose("long", 30_000), "en", "books"),
        (11, "x" * 300_000, "en", "books"),
    ]
    rows += [(12, generate_prose("twice"), "en", "web")] * 2
    rows += [
        (13, generate_prose("first"), None, None),
        (13, generate_prose("second"), "en", "web"),
    ]
    return [
        *rows,
        (None, generate_prose("nameless"), "en", "web"),
        (None, None, None, None),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(table(spark, make_edge_case_rows()))


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda r: r[0])
    ]


def normalize_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan)
