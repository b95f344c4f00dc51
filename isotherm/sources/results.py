"""Result topics in an output folder: one changelog of keyed JSON records per report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from isotherm.operators.grouping import get_latest_per_key, union_by_name
from isotherm.reports import TOPIC_PREFIX, Report
from isotherm.sources.batches import list_batch_numbers
from isotherm.sources.changes import (
    compact,
    is_compaction_due,
    read_latest_changes,
    read_log_segments,
)
from isotherm.sources.storage import OWNER_FILE, Folder
from isotherm.sources.topics import publish

# Records store typed values alongside the JSON: the row count n, and temp for non-count metrics.
RESULT_RECORDS_SCHEMA = "report int, record_key string, field string, n bigint, temp double, record_value string"
RESULT_KEY_COLUMNS = ("report", "record_key", "field")
TOPIC_EXPR = f"concat('{TOPIC_PREFIX}', report) AS topic"


class ResultTopics:
    """Reads and writes the result topics of ``reports`` in ``folder`` as a group."""

    def __init__(self, folder: Folder, reports: Sequence[Report]):
        self.folder = folder
        self.names = [report.topic for report in reports]

    def export(self, records: DataFrame) -> DataFrame:
        """Publish ``records`` as a full snapshot and return the published batch.

        Previously exported keys that are missing from ``records`` get a tombstone (a null value).

        Raises:
            ValueError: If a streaming job owns the folder, since it assigns its own batch numbers.
        """
        if (self.folder / OWNER_FILE).exists():
            raise ValueError(f"{self.folder.path} belongs to a streaming job")
        batch = (
            max(list_batch_numbers(self.folder, f"{TOPIC_PREFIX}*/batch="), default=-1)
            + 1
        )
        if batch:
            tombstones = self.current().selectExpr("topic", *RESULT_KEY_COLUMNS)
            records = get_latest_per_key(
                union_by_name(records, tombstones), RESULT_KEY_COLUMNS, ["record_value"]
            )
        publish(records, self.folder, batch)
        self.compact_if_due(batch)
        segments = [
            segment
            for log in self._logs()
            if (segment := log / f"batch={batch}").exists()
        ]
        return read_log_segments(
            self.folder.spark, segments, RESULT_RECORDS_SCHEMA
        ).selectExpr("*", TOPIC_EXPR)

    def compact_if_due(self, batch: int) -> None:
        if is_compaction_due(batch):
            compact(
                self.folder.spark,
                self._logs(),
                RESULT_RECORDS_SCHEMA,
                RESULT_KEY_COLUMNS,
                batch,
            )

    def read(self) -> DataFrame:
        """Return the full history of published updates, with ``topic`` and ``batch`` columns."""
        return read_log_segments(
            self.folder.spark, self._logs(), RESULT_RECORDS_SCHEMA
        ).selectExpr("*", TOPIC_EXPR)

    def current(self) -> DataFrame:
        """Return the latest update for each report, key and field, excluding deleted keys."""
        latest = read_latest_changes(
            self.folder.spark, self._logs(), RESULT_RECORDS_SCHEMA, RESULT_KEY_COLUMNS
        )
        return latest.filter("record_value IS NOT NULL").selectExpr("*", TOPIC_EXPR)

    def _logs(self) -> list[Folder]:
        existing_topics = set(self.names) & set(self.folder.glob(f"{TOPIC_PREFIX}*"))
        return [self.folder / name for name in sorted(existing_topics)]
