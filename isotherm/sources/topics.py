"""Topics of keyed JSON records, backed by Parquet folders or Kafka."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from isotherm.sources import kafka, schemas
from isotherm.sources.batches import adopt_batches, generate_batch_number, write_batch
from isotherm.sources.storage import BULK_WRITE_OPTIONS, Folder, materialize, together
from isotherm.sources.tables import Table

# By default, the file source ignores new files modified more than a week before the latest file.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


@dataclass(frozen=True)
class Topic:
    """An input topic.

    Attributes:
        name: The name used in the quarantine table and, as ``<name>.parquet``, in input folders.
        wire_name: The name used by producers and consumers, both in Kafka and in folders.
        schema: The schema of the raw records.
        redelivers: Whether an identical row, including ``seq``, can be delivered more than once.
    """

    name: str
    wire_name: str
    schema: str
    redelivers: bool = False

    def path(self, folder: str) -> str:
        """Return this topic's path within an input folder."""
        return f"{folder}/{self.name}.parquet"

    def found_in(self, spark: SparkSession, source: str) -> Folder:
        """Locate this topic in ``source``, preferring the input table over published job output."""
        table = Folder(spark, self.path(source))
        published = Folder(spark, source) / self.wire_name
        return published if not table.exists() and published.exists() else table

    def published_in(self, folder: Folder) -> Table:
        """Return the table of records published to this topic in an output folder."""
        return Table(folder / self.wire_name, schemas.RECORDS_SCHEMA)


FEED = Topic(
    "station_feed",
    "dbInfo_weather_station",
    schemas.FEED_RECORDS_SCHEMA,
    redelivers=True,
)
READINGS = Topic("reading_records", "standard-weather", schemas.RECORDS_SCHEMA)
ALERTS = Topic("alert_records", "weather-alerts", schemas.RECORDS_SCHEMA)


def is_kafka(source: str) -> bool:
    return str(source).startswith(kafka.SCHEME)


def source_partition_expr(source: str) -> str:
    """Return SQL for a record's source partition, within which ``seq`` gives the arrival order."""
    return f"int(pmod(seq, {kafka.MAX_PARTITIONS}))" if is_kafka(source) else "int(0)"


def read_topic(spark: SparkSession, source: str, topic: Topic) -> DataFrame:
    """Read all retained records of ``topic``. ``source`` is a folder or ``kafka://host:port``."""
    if is_kafka(source):
        records = kafka.subscribe(spark.read, source, topic.wire_name)
        return records.selectExpr(*schemas.column_names(topic.schema))
    reader = spark.read.schema(topic.schema).option("recursiveFileLookup", True)
    return reader.parquet(topic.found_in(spark, source).path)


def stream_topic(
    spark: SparkSession,
    source: str,
    topic: Topic,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``topic`` as a stream, with Spark reader ``options`` such as ``maxFilesPerTrigger``."""
    if is_kafka(source):
        records = kafka.subscribe(spark.readStream, source, topic.wire_name, options)
        return records.selectExpr(*schemas.column_names(topic.schema))
    reader = spark.readStream.schema(topic.schema).options(
        **FILE_STREAM_OPTIONS | (options or {})
    )
    return reader.parquet(topic.found_in(spark, source).path)


def copy_to_inbox(
    spark: SparkSession, source: str, input_dir: str, condition: str
) -> None:
    """Append the readings and alerts in ``source`` that match ``condition`` to ``input_dir``."""
    with together(spark) as submit:
        for topic in (READINGS, ALERTS):
            records = read_topic(spark, source, topic).filter(condition)
            submit(
                records.write.mode("append").options(**BULK_WRITE_OPTIONS).parquet,
                topic.path(input_dir),
            )


def publish(records: DataFrame, folder: Folder, batch: int) -> None:
    """Append each record to the table in ``folder`` named by its ``topic`` column.

    A single Spark job writes all topics. Topics that already contain ``batch`` are skipped.
    """
    with folder.staging() as staging:
        write_batch(records, staging, batch, ["topic"])
        for name in staging.glob("topic=*"):
            adopt_batches(staging / name, folder / name.removeprefix("topic="))


def append_records(
    records: DataFrame, topic: Topic, folder: Folder, broker_url: str | None = None
) -> None:
    """Append ``records`` to ``topic`` in ``folder``, and to Kafka if ``broker_url`` is given.

    Kafka is written first to guarantee at-least-once delivery even if the job fails midway.
    """
    if broker_url:
        records = materialize(records)
        kafka.write_to_kafka(records, broker_url)
    topic.published_in(folder).append(records, generate_batch_number())
