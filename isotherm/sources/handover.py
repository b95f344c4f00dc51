"""File-based queues for passing data between streaming queries.

A file stream lists its whole folder on every trigger. Spark archives processed files, so these
folders hold only pending ones and the listing cost stays constant however long a job runs.
"""

from pyspark.sql import DataFrame

from isotherm.sources.storage import Folder
from isotherm.sources.tables import Table

WAITING, TAKEN = "waiting", "taken"


class RowQueue:
    """A queue of row batches with exactly-once delivery."""

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder
        self._written = Table(folder / "written", schema)

    def put(self, df: DataFrame, batch: int) -> None:
        """Enqueue a batch. Its emptied folder remains as a marker that makes retries idempotent."""
        self._written.append(df, batch)
        batch_dir = self._written.folder / f"batch={batch}"
        waiting_dir = (self.folder / WAITING).create()
        for name in batch_dir.glob("part-*"):
            (batch_dir / name).move_to(waiting_dir / name)

    def stream(self) -> DataFrame:
        return _read_queue_stream(self.folder, "parquet", self._written.schema)


class NumberQueue:
    """A queue of integers, such as completed batch numbers."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def put(self, number: int) -> None:
        (self.folder / WAITING).add_file(f"{number}.csv", str(number))

    def stream(self) -> DataFrame:
        return _read_queue_stream(self.folder, "csv", "number bigint")


def _read_queue_stream(folder: Folder, file_format: str, schema: str) -> DataFrame:
    archive_options = {
        "cleanSource": "archive",
        "sourceArchiveDir": (folder / TAKEN).path,
    }
    waiting_dir = (folder / WAITING).create()
    return folder.spark.readStream.load(
        waiting_dir.path, file_format, schema, **archive_options
    )
