"""Parquet tables with idempotent writes that can be retried without losing or duplicating rows.

Data is never overwritten or deleted, so a failed run cannot corrupt a table.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from functools import lru_cache
from math import inf

from pyspark.sql import DataFrame

from isotherm.functions.clock import DAY, bucket, to_micros
from isotherm.operators.grouping import aggregate
from isotherm.operators.stretches import Stretches
from isotherm.sources.batches import (
    adopt_batches,
    list_batch_numbers,
    generate_batch_number,
    write_batch,
)
from isotherm.sources.changes import compact, is_compaction_due, read_latest_changes
from isotherm.sources.schemas import column_names
from isotherm.sources.storage import Folder

EPOCH = date(1970, 1, 1)

# For streaming reads: new batches per partition that trigger a min/max scan, and partitions cached.
MEASURE_EVERY, REMEMBERED_DAYS = 8, 16


class Table:
    """An append-only table that any Parquet reader can open.

    Args:
        folder: The table location.
        schema: The table schema as a DDL string.
        dated_by: An optional timestamp column. Rows are partitioned by its UTC date and sorted by
            its value, which enables partition pruning and Parquet page skipping.
    """

    def __init__(self, folder: Folder, schema: str, dated_by: str | None = None):
        self.folder = folder
        self.schema = schema
        self.dated_by = dated_by
        self.columns = column_names(schema)
        self._batch_prefix = "day=*/batch=" if dated_by else "batch="
        self._batch_times = lru_cache(REMEMBERED_DAYS)(lambda partition_path: {})

    def append(
        self, df: DataFrame, batch: int | None, rebalance: bool = True, **options: str
    ) -> None:
        """Append ``df`` as batch number ``batch``, unless that batch already exists.

        If ``batch`` is None, each row's ``batch`` column is used. Date-partitioned tables are
        rebalanced by day to avoid small files. Disabling ``rebalance`` skips the shuffle, so each
        task writes one sorted file per day in its input. ``options`` are passed to Spark's writer.
        """
        df = df.selectExpr(*self.columns, *(["batch"] if batch is None else []))
        if self.dated_by:
            df = df.selectExpr("*", f"{_partition_date_expr(self.dated_by)} AS day")
            df = df.hint("rebalance", "day") if rebalance else df
        partition_cols = ["day"] if self.dated_by else []
        with self.folder.staging() as staging:
            write_batch(df, staging, batch, partition_cols, self.dated_by, **options)
            adopt_batches(staging, self.folder)

    @contextmanager
    def taking(self, df: DataFrame, condition: str) -> Iterator[DataFrame]:
        """Append rows matching ``condition`` to a date-partitioned table and yield the rest.

        A single write produces both sets, so ``df`` is computed once and needs no caching.
        """
        day_expr = f"IF({condition}, {_partition_date_expr(self.dated_by)}, DATE '{EPOCH}') AS day"
        df = df.selectExpr(*self.columns, f"{condition} AS taken", day_expr).hint(
            "rebalance", "day"
        )
        with self.folder.staging() as staging:
            write_batch(
                df, staging, generate_batch_number(), ["taken", "day"], self.dated_by
            )
            adopt_batches(staging / "taken=true", self.folder)
            yield Table(staging / "taken=false", self.schema, self.dated_by).read()

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows whose key is not in the table. Assumes equal keys have equal timestamps."""
        if not self.folder.has("*=*"):
            return df
        existing = self.read_near(df) if self.dated_by else self.read()
        return df.join(existing, list(keys), "left_anti")

    def insert_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        self.append(self.missing(df, keys), generate_batch_number())

    def read(
        self, days: Iterable[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``days`` and to batches below ``before``."""
        return self.read_numbered(days, before).drop("batch")

    def read_numbered(
        self, days: Iterable[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but include the ``batch`` column."""
        df = self._scan(self.parts(days))
        return df if before is None else df.filter(f"batch < {before}")

    def read_near(
        self,
        df: DataFrame,
        tolerance: timedelta = timedelta(0),
        before: int | None = None,
    ) -> DataFrame:
        """Read a superset of the rows within ``tolerance`` of any timestamp in ``df``.

        Streaming jobs pass their micro-batch number as ``before``. Only earlier batches that may
        contain matching timestamps are then scanned, however many batches the partition has.
        """
        days, time_ranges = self._touched(df, tolerance)
        folders = self.parts(days)
        if before is not None:
            folders = [
                folder
                for day in folders
                for folder in self._batches_near(day, time_ranges, before)
            ]
        return (
            self._scan(folders)
            .drop("batch")
            .filter(time_ranges.condition(self.dated_by))
        )

    def read_batch(self, *batches: int) -> DataFrame:
        """Read the given batches without listing the files of other batches."""
        pattern = f"{self._batch_prefix}{{{','.join(map(str, batches))}}}"
        return self._scan(
            [self.folder / pattern] if self.folder.has(pattern) else []
        ).drop("batch")

    def stream(self, **options: object) -> DataFrame:
        """Read the table as a stream that picks up new batches as they are appended."""
        reader = self.folder.spark.readStream.schema(self.schema).options(**options)
        return reader.option("recursiveFileLookup", True).parquet(
            self.folder.create().path
        )

    def batches(self) -> set[int]:
        """Return the numbers of all batches written so far."""
        return list_batch_numbers(self.folder, self._batch_prefix)

    def days(self) -> list[date]:
        return [
            date.fromisoformat(name.removeprefix("day="))
            for name in self.folder.glob("day=*")
        ]

    def parts(self, days: Iterable[date] | None) -> list[Folder]:
        """Return the partition folders for ``days``, or the table root if ``days`` is None."""
        if days is None:
            return [self.folder] if self.folder.exists() else []
        return [self.folder / f"day={day}" for day in days]

    def locate(
        self, df: DataFrame, tolerance: timedelta = timedelta(0)
    ) -> tuple[list[date], str]:
        """Return partition dates and a time filter covering rows within ``tolerance`` of ``df``."""
        days, time_ranges = self._touched(df, tolerance)
        return days, time_ranges.condition(self.dated_by)

    def days_from(self, df: DataFrame, ts_col: str) -> list[date]:
        """Return the partition dates on or after the date of the earliest ``ts_col`` in ``df``."""
        if not (stored_days := self.days()):
            return []
        (min_day,) = df.selectExpr(f"min({_partition_date_expr(ts_col)})").first()
        return [day for day in stored_days if min_day is not None and day >= min_day]

    def _touched(
        self, df: DataFrame, tolerance: timedelta
    ) -> tuple[list[date], Stretches]:
        stored_days = self.days()
        time_ranges = (
            Stretches.near(df, tolerance, self.dated_by)
            if stored_days
            else Stretches([])
        )
        return [
            day for day in stored_days if time_ranges.touch(*_get_partition_bounds(day))
        ], time_ranges

    def _batches_near(
        self, partition: Folder, time_ranges: Stretches, before: int
    ) -> list[Folder]:
        """Prune batches by min/max timestamp. Batches are immutable, so their bounds are cached."""
        folders = {
            n: partition / f"batch={n}"
            for n in sorted(list_batch_numbers(partition))
            if n < before
        }
        bounds = self._batch_times(partition.path)
        ts_col = self.dated_by
        uncached = [folder for n, folder in folders.items() if n not in bounds]
        if len(uncached) >= MEASURE_EVERY:
            bounds_expr = (
                f"array(unix_micros(min({ts_col})), unix_micros(max({ts_col})))"
            )
            df = self._scan(uncached).filter(f"{ts_col} IS NOT NULL")
            bounds.update(aggregate(df, ["batch"], bounds_expr).collect())
        return [
            folder
            for n, folder in folders.items()
            if time_ranges.touch(*bounds.get(n, (-inf, inf)))
        ]

    def _scan(self, folders: Sequence[Folder]) -> DataFrame:
        reader = self.folder.spark.read.schema(f"{self.schema}, batch bigint")
        if not folders:
            # limit(0) tells the optimizer that the relation is empty, so it prunes the branch.
            return reader.parquet().limit(0)
        df = reader.option("basePath", self.folder.path).parquet(
            *(folder.path for folder in folders)
        )
        return df.selectExpr(*self.columns, "batch")


class SnapshotTable:
    """A table that is fully replaced on each write. Its folder holds only the current snapshot.

    Previous versions are archived in the sibling folder ``_replaced``, which Parquet readers skip.
    """

    PREFIX = "version-"

    def __init__(self, folder: Folder):
        self.folder = folder
        parent, _, name = folder.path.rpartition("/")
        self._history = Folder(folder.spark, parent) / "_replaced" / name

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table contents with ``df`` and return the stored snapshot."""
        with self.replacing() as staging:
            df.write.parquet(staging.path)
        return self.folder.spark.read.schema(df.schema).parquet(self.folder.path)

    @contextmanager
    def replacing(self) -> Iterator[Folder]:
        """Yield a staging folder that replaces the table if the block succeeds."""
        with self._history.staging() as staging:
            yield staging
            if self.folder.exists():
                self.folder.move_to(
                    self._history / f"{self.PREFIX}{self._last_replaced() + 1}"
                )
            staging.move_to(self.folder)

    def read(self) -> DataFrame:
        """Read the current snapshot, or the previous one if a replacement was interrupted."""
        if not self.folder.exists():
            return self.previous()
        return self.folder.spark.read.parquet(self.folder.path)

    def previous(self) -> DataFrame:
        version = self._history / f"{self.PREFIX}{self._last_replaced()}"
        return self.folder.spark.read.parquet(version.path)

    def _last_replaced(self) -> int:
        names = self._history.glob(f"{self.PREFIX}*")
        return max((int(name.removeprefix(self.PREFIX)) for name in names), default=0)


class KeyedTable:
    """A table with one row per key, stored as a changelog with last-write-wins semantics.

    If ``dated_by`` is set, that column's value must never change for a given key.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        dated_by: str | None = None,
    ):
        self.changes = Table(folder, f"{schema}, present boolean", dated_by)
        self.keys = list(keys)

    def upsert(
        self, df: DataFrame, batch: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, and delete keys that are in ``replacing`` but not in ``df``."""
        changes = df.selectExpr("*", "true AS present")
        if replacing is not None:
            changes = changes.unionByName(replacing.selectExpr("*", "false AS present"))
        self.changes.append(changes, batch)
        if is_compaction_due(batch):
            compact(
                df.sparkSession, self._logs(None), self.changes.schema, self.keys, batch
            )

    def read(
        self,
        days: Iterable[date] | None = None,
        before: int | None = None,
        condition: str = "true",
    ) -> DataFrame:
        """Read the current rows, optionally limited to ``days`` and to batches below ``before``."""
        spark = self.changes.folder.spark
        schema = self.changes.schema
        latest = read_latest_changes(
            spark, self._logs(days), schema, self.keys, before, condition
        )
        return latest.filter("present").drop("batch", "present")

    def read_near(
        self,
        df: DataFrame,
        tolerance: timedelta = timedelta(0),
        before: int | None = None,
    ) -> DataFrame:
        """Read a superset of the current rows within ``tolerance`` of any timestamp in ``df``."""
        days, condition = self.changes.locate(df, tolerance)
        return self.read(days, before, condition)

    def _logs(self, days: Iterable[date] | None) -> list[Folder]:
        """Return the changelog folders. Each date partition is a separate changelog."""
        use_all_partitions = days is None and self.changes.dated_by
        return self.changes.parts(self.changes.days() if use_all_partitions else days)


def _partition_date_expr(ts_col: str) -> str:
    """Return SQL for the UTC date of ``ts_col``, clamped between ``date.min`` and ``date.max``."""
    min_day, max_day = ((limit - EPOCH).days for limit in (date.min, date.max))
    return f"date_from_unix_date(int(least(greatest({bucket(ts_col, DAY)}, {min_day}), {max_day})))"


def _get_partition_bounds(day: date) -> tuple[float, float]:
    """Return the inclusive bounds of the ``day`` partition in epoch microseconds."""
    start = to_micros(day - EPOCH)
    return -inf if day == date.min else start, (
        inf if day == date.max else start + to_micros(DAY) - 1
    )
