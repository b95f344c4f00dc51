"""Changelogs with last-write-wins semantics per key, ordered by batch number.

Compaction periodically snapshots a log's latest rows to its ``_compacted`` folder, which other
readers ignore. Reads start from the latest snapshot, so the number of files opened stays bounded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators.grouping import get_latest_per_key
from isotherm.sources.batches import adopt_batches, list_batch_numbers, write_batch
from isotherm.sources.storage import Folder, together

COMPACTED_DIR = "_compacted"

# Every COMPACT_EVERY batches, logs with more than MAX_IDLE_PARTS segments are compacted.
COMPACT_EVERY, MAX_IDLE_PARTS = 16, 4


def read_latest_changes(
    spark: SparkSession,
    logs: Sequence[Folder],
    schema: str,
    keys: Sequence[str],
    before_batch: int | None = None,
    key_filter: str = "true",
) -> DataFrame:
    """Return the latest change per key, considering only batches before ``before_batch`` if set.

    ``key_filter`` is applied before deduplication, so it must depend only on the key.
    """
    segments_per_log = (
        (
            _list_log_segments(log, before_batch)
            if (log / COMPACTED_DIR).exists()
            else [log]
        )
        for log in logs
    )
    changes = read_log_segments(
        spark,
        [segment for segments in segments_per_log for segment in segments],
        schema,
    ).filter(key_filter)
    changes = (
        changes if before_batch is None else changes.filter(f"batch < {before_batch}")
    )
    return get_latest_per_key(
        changes, keys, ["batch", *(["present"] if "present" in changes.columns else [])]
    )


def is_compaction_due(batch: int) -> bool:
    return (batch + 1) % COMPACT_EVERY == 0


def compact(
    spark: SparkSession,
    logs: Sequence[Folder],
    schema: str,
    keys: Sequence[str],
    batch: int,
) -> None:
    """Idempotently snapshot each log that has too many segments, up to and including ``batch``."""

    def compact_log(log: Folder) -> None:
        snapshot = read_latest_changes(spark, [log], schema, keys, batch + 1).drop(
            "batch"
        )
        with log.staging() as staging:
            write_batch(snapshot, staging, batch)
            adopt_batches(staging, log / COMPACTED_DIR)

    with together(spark) as submit:
        for log in logs:
            if len(_list_log_segments(log, batch + 1)) > MAX_IDLE_PARTS:
                submit(compact_log, log)


def read_log_segments(
    spark: SparkSession, segments: Sequence[Folder], schema: str
) -> DataFrame:
    """Read ``segments`` recursively, adding a ``batch`` column parsed from the file path."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    batch_expr = (
        r"bigint(regexp_extract(_metadata.file_path, r'batch=(\d+)/[^/]+$')) AS batch"
    )
    df = reader.parquet(*(segment.path for segment in segments)).selectExpr(
        "*", batch_expr
    )
    return df if segments else df.limit(0)


def _list_log_segments(log: Folder, before_batch: int | None) -> list[Folder]:
    """List the latest snapshot before ``before_batch``, if any, and all batches it doesn't cover."""
    snapshots = [
        n
        for n in list_batch_numbers(log / COMPACTED_DIR)
        if before_batch is None or n < before_batch
    ]
    deltas = (
        log / f"batch={n}"
        for n in list_batch_numbers(log)
        if not snapshots or n > max(snapshots)
    )
    return (
        [log / COMPACTED_DIR / f"batch={max(snapshots)}", *deltas]
        if snapshots
        else list(deltas)
    )
