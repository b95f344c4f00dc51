"""Helpers for inspecting physical plans, including those of a job's intermediate writes."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Allow a single-partition shuffle only after a partial aggregate reduces each partition to one row.
SINGLE_PARTITION_PATTERN = (
    r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys=\[\], functions=\[partial_)"
)
UNSCALABLE_PLAN_PATTERN = re.compile(
    f"CartesianProduct|NestedLoopJoin|EvalPython|{SINGLE_PARTITION_PATTERN}"
)

WATCHER = "tests.watcher"
_written: dict[str, list[DataFrame]] = {}
_write_parquet = DataFrameWriter.parquet


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watched_session(
    spark: SparkSession,
) -> Iterator[tuple[SparkSession, list[DataFrame]]]:
    """Yield a new session and a list capturing each DataFrame it or its streams write to Parquet."""
    session = spark.newSession()
    watcher_id = uuid4().hex
    session.conf.set(WATCHER, watcher_id)
    DataFrameWriter.parquet = _capture_and_write
    yield session, _written.setdefault(watcher_id, [])
    del _written[watcher_id]


def get_shuffled_columns(rows: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle."""
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", _explain_formatted(rows))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def get_pushed_filters(rows: DataFrame, column: str) -> str:
    """Return the filters pushed down to the scans that read ``column``."""
    pattern = rf"PushedFilters: (.*)\nReadSchema: .*\b{column}:"
    return " ".join(re.findall(pattern, _explain_formatted(rows)))


def count_scanned_rows(rows: DataFrame) -> int:
    """Execute ``rows`` and return its Parquet scan's output row count, before post-scan filters."""
    rows.collect()
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def _explain_formatted(rows: DataFrame) -> str:
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(rows._jdf.queryExecution(), "formatted")


def _capture_and_write(writer: DataFrameWriter, *arguments, **options) -> None:
    if watcher_id := writer._df.sparkSession.conf.get(WATCHER, None):
        _written[watcher_id].append(writer._df)
    _write_parquet(writer, *arguments, **options)
