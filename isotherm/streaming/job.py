"""Shared streaming job infrastructure: output folder, checkpoints and query lifecycle."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta
from threading import Event, Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from isotherm.sources import kafka, topics
from isotherm.sources.storage import (
    OWNER_FILE,
    cached,
    resolve_output_folder,
    scratch_scope,
)

# Default query options, applied only if the session has not set them.
QUERY_DEFAULTS = {
    # State grows with the number of stations, so it is kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Faster to write than the INT96 default.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

FILE_RATE_LIMIT_OPTIONS = ("maxfilespertrigger", "maxbytespertrigger")

CHECKPOINTS_DIR = "_checkpoints"
HEALTH_CHECK_SECONDS = 0.5

_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job. These may change between restarts.

    Attributes:
        every: The trigger interval. ``None`` processes all available data and returns.
        stop: Set this event to stop a job that runs with ``every``.
        reader: Options for the Spark source, such as ``maxFilesPerTrigger``.
        forward_to: A Kafka address that receives a copy of every published record.
        late_every: With ``every``, the trigger interval for matching late records against history.
            This is the maximum delay before the pair reports include a late record.
    """

    every: timedelta | None = None
    stop: Event = field(default_factory=Event)
    reader: dict[str, str] = field(default_factory=dict)
    forward_to: str | None = None
    late_every: timedelta = timedelta(hours=6)


class StreamJob:
    """One or more streaming queries, each of which may read the output of earlier ones.

    An output folder belongs to one job with one set of ``settings``. Resuming with different
    settings raises an error, as it would mix incompatible results.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: str,
        output: str | None,
        options: StreamOptions | None,
        *settings: object,
    ):
        self.spark = spark
        self.source = source
        self.options = options or StreamOptions()
        self.folder = resolve_output_folder(spark, output)
        self.cores = spark.sparkContext.defaultParallelism
        reader_options = self.options.reader
        self.file_limits = {
            key: reader_options[key]
            for key in reader_options
            if key.lower() in FILE_RATE_LIMIT_OPTIONS
        }
        self._stages: list[tuple[DataStreamWriter, dict[str, str]]] = []
        self._claim_folder(" ".join([name, *map(str, settings)]))

    def topic(self, topic: topics.Topic, all_files: bool = False) -> DataFrame:
        """Stream the raw records of an input topic. ``all_files`` disables the file rate limits."""
        excluded_options = self.file_limits if all_files else {}
        reader_options = {
            key: value
            for key, value in self.options.reader.items()
            if key not in excluded_options
        }
        return topics.stream_topic(self.spark, self.source, topic, reader_options)

    def add_stage(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
        at_most_every: timedelta = timedelta(0),
        conf: dict[str, str] | None = None,
    ) -> None:
        """Add a query that passes each micro-batch to ``write_batch``, which must be idempotent.

        ``conf`` overrides the session's Spark options for this query only.
        """
        checkpoint_path = (self.folder / CHECKPOINTS_DIR / name).path
        writer = stream_df.writeStream.outputMode(mode).foreachBatch(
            scratch_scope()(write_batch)
        )
        writer = writer.queryName(f"{name} to {self.folder.path}")
        if self.options.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            interval_ms = max(self.options.every, at_most_every) // timedelta(
                milliseconds=1
            )
            writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
        self._stages.append(
            (writer.option("checkpointLocation", checkpoint_path), conf or {})
        )

    def publish(self, records_df: DataFrame, batch_id: int) -> None:
        """Append records to their topics exactly once, and to Kafka at least once if configured."""
        if self.options.forward_to is None:
            topics.publish(records_df, self.folder, batch_id)
            return
        with cached(records_df):
            topics.publish(records_df, self.folder, batch_id)
            kafka.write_to_kafka(records_df, self.options.forward_to)

    def run(self) -> None:
        """Run all stages. If one fails, the others are stopped and its error is raised."""
        queries: list[StreamingQuery] = []
        try:
            for writer, conf in self._stages:
                queries.append(self._start(writer, conf))
                if self.options.every is None:
                    queries[-1].awaitTermination()
            if self.options.every is None:
                return
            while not self.options.stop.wait(HEALTH_CHECK_SECONDS):
                if terminated := [query for query in queries if not query.isActive]:
                    terminated[0].awaitTermination()
                    return
        finally:
            for query in queries:
                query.stop()

    def _start(self, writer: DataStreamWriter, conf: dict[str, str]) -> StreamingQuery:
        defaults = dict(QUERY_DEFAULTS)
        if self.spark.sparkContext.master.startswith("local"):
            # On one machine, the default 200 state store partitions cost many seconds per batch.
            defaults["spark.sql.shuffle.partitions"] = str(self.cores)
        with _QUERY_START_LOCK, _temporary_session_options(self.spark, defaults, conf):
            return writer.start()

    def _claim_folder(self, owner: str) -> None:
        # Without checkpoints, batch ids restart at 0 and new batches would be treated as retries.
        if not (self.folder / CHECKPOINTS_DIR).exists() and self.folder.has("*/*=*"):
            raise ValueError(
                f"{self.folder.path} has tables but no checkpoints; use a new folder"
            )
        self.folder.add_file(OWNER_FILE, owner)
        if (current_owner := (self.folder / OWNER_FILE).read_text()) != owner:
            raise ValueError(
                f"{self.folder.path} holds the output of {current_owner}, not of {owner}"
            )
        (self.folder / CHECKPOINTS_DIR).create()


@contextmanager
def _temporary_session_options(
    spark: SparkSession, defaults: dict[str, str], chosen: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the ``chosen`` overrides, and ``defaults`` for any unset options.

    A query copies the session options when it starts, so they can be restored afterwards.
    """
    missing_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    original_conf = {
        key: spark.conf.get(key, None) for key in missing_defaults | chosen
    }
    for key, value in (missing_defaults | chosen).items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
