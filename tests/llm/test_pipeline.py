"""Tests for the corpus pipeline. The toxic terms and the email address are synthetic."""

from collections import Counter

import corpus_pipeline
from isotherm.llm import cli
from isotherm.sources.storage import materialize
from tests.llm import corpora
from tests.llm.corpora import generate_prose, table

BENCHMARK_ITEM = generate_prose("benchmark item", 30)


def write_source(spark, source_dir, rows):
    tables = {
        "documents": table(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "benchmark": table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"),
        "labels": spark.range(100, 300).selectExpr(
            "id AS doc_id", "int(id % 4 = 0) AS toxic"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(source_dir / f"{name}.parquet"))
    return tables["documents"]


def test_each_stage_handles_target_rows_and_passes_edge_cases_through(spark, tmp_path):
    texts = {
        n: generate_prose(n, 60) + " grobnik zwarf" * (n % 4 == 0)
        for n in range(100, 301)
    }
    texts |= {401: f"{texts[101]} more", 402: f"{generate_prose(402)} {BENCHMARK_ITEM}"}
    texts[403] = "It is ann@example.com"
    rows = corpora.make_edge_case_rows() + [
        (n, text, "en", f"site{n % 3}") for n, text in texts.items()
    ]
    docs_df = write_source(spark, tmp_path, rows)
    conflicting_columns = ("toxic", "kept", "spans", "document")
    docs_df = docs_df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in conflicting_columns)
    )

    schema = docs_df.dtypes
    ids = [row[0] for row in rows]
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == schema
        remaining_ids = [row.doc_id for row in docs_df.select("doc_id").collect()]
        dropped_ids.append(sorted((Counter(ids) - Counter(remaining_ids)).elements()))
        assert len(ids) - len(remaining_ids) == len(dropped_ids[-1])
        ids = remaining_ids
    assert dropped_ids == [list(range(100, 301, 4)), [12, 401], [402], []]
    redacted = docs_df.filter("doc_id = 403").first()
    assert (redacted.text, redacted.n_chars, redacted.spans) == (
        "It is [EMAIL]",
        13,
        "extra",
    )

    passages = corpus_pipeline.mix(spark, docs_df, str(tmp_path)).collect()
    total_words = sum(len(corpora.words(row.text)) for row in docs_df.collect())
    assert (
        abs(sum(passage.n_words for passage in passages) - total_words)
        < 0.02 * total_words
    )
    assert {passage.doc_id for passage in passages} <= set(ids)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_source(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_runs_query(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    write_source(
        spark, tmp_path, [(n, generate_prose("same"), "en", "web") for n in range(2)]
    )
    cli.main(
        [
            "repeated_passages",
            "--source",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert corpora.collect_by_doc_id(
        spark.read.parquet(str(tmp_path / "out")), "n_removed"
    ) == [120, 120]
