"""Helpers for Hadoop-compatible file systems and scratch space shared by all executors."""

import os
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, cached_property
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Marker file identifying the streaming job that owns an output folder.
OWNER_FILE = "_job.txt"

# Writer options for full topic copies. Small row groups let readers split files into small tasks.
BULK_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 << 20)}

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A path wrapper for file system operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def create(self) -> "Folder":
        self._fs.mkdirs(self._hadoop_path)
        return self

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches the glob ``pattern``."""
        return bool(self._fs.globStatus((self / pattern)._hadoop_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted base names of all entries that match ``pattern``."""
        statuses = self._fs.globStatus((self / pattern)._hadoop_path) or []
        return sorted(status.getPath().getName() for status in statuses)

    def move_to(self, target: "Folder") -> None:
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def set_modified(self, mtime_ms: int) -> None:
        self._fs.setTimes(self._hadoop_path, mtime_ms, -1)

    def add_file(self, name: str, text: str) -> None:
        """Atomically create a small file in this folder if it does not already exist."""
        if not (self / name).exists():
            with self.staging() as staged_file:
                staged_file.write_text(text)
                staged_file.move_to(self / name)

    def write_text(self, text: str) -> None:
        """Create a small file at this path. Fails if the file already exists."""
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a unique staging path that Spark's readers ignore, and delete it on exit."""
        folder = self / f"_staging-{uuid4().hex}"
        try:
            yield folder
        finally:
            self._fs.delete(folder._hadoop_path, True)

    def temporary(self) -> "Folder":
        """Create a subfolder, deleted when its :func:`scratch_scope` or the application exits."""
        folder = (self / f"isotherm-{uuid4().hex}").create()
        if (scope := _scratch_scope.get()) is None:
            self._fs.deleteOnExit(folder._hadoop_path)
        else:
            scope.callback(self._fs.delete, folder._hadoop_path, True)
        return folder

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def create_scratch_folder(spark: SparkSession) -> Folder:
    """A new temporary folder under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        root = f"file://{_get_local_scratch_dir().name}"
    return Folder(spark, root).temporary()


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the scratch root for local mode. It is deleted when the interpreter exits."""
    return tempfile.TemporaryDirectory(prefix="isotherm-", ignore_cleanup_errors=True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's scratch folders on exit, so long-running services do not leak them."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def resolve_output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Create and return a job's ``output`` folder, or a scratch folder if none is given."""
    return (
        create_scratch_folder(spark)
        if output is None
        else Folder(spark, output).create()
    )


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write ``rows`` to shared scratch space with the given writer ``options`` and read them back.

    This truncates the lineage in a way that tolerates executor loss. Downstream reads benefit
    from column pruning, and Spark gets accurate size statistics for choosing a join strategy.
    """
    path = (create_scratch_folder(rows.sparkSession) / "rows").path
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame, **options: str) -> list[DataFrame]:
    """:func:`materialize` independent DataFrames concurrently to avoid idling on stragglers."""
    spark = dfs[0].sparkSession
    folder = create_scratch_folder(spark)
    paths = [(folder / f"rows-{index}").path for index in range(len(dfs))]
    with together(spark) as submit:
        for df, path in zip(dfs, paths):
            submit(df.write.options(**options).parquet, path)
    return [spark.read.schema(df.schema).parquet(path) for df, path in zip(dfs, paths)]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until exit. Lineage is preserved, so lost blocks can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def together(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a ``submit(write_fn, *args)`` function that runs independent writes concurrently.

    On exit, wait for all writes to finish and raise the first failure. The writes inherit the
    caller's job group, so stopping a streaming query also cancels them.
    """
    inherit_properties = inheritable_thread_target(spark)
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:
        yield lambda write_fn, *args: futures.append(
            pool.submit(inherit_properties(write_fn), *args)
        )
    for future in futures:
        future.result()
