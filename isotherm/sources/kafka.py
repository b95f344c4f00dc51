"""Conversion between Kafka rows and raw records. Requires Spark's Kafka connector at runtime."""

from pyspark.sql import DataFrame
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from isotherm.sources.schemas import SENSOR_FIELDS

FORMAT = "kafka"
SCHEME = "kafka://"

# Offsets are only unique within a partition, so seq stores the partition number in its low bits.
MAX_PARTITIONS = 1 << 16

# Spark's Kafka sink cannot set a record's timestamp, so the event time is stored in this header.
RECORD_TIME_HEADER = "record-time-micros"


def subscribe(
    reader: DataFrameReader | DataStreamReader,
    broker_url: str,
    topic: str,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Load ``topic`` from ``kafka://host:port[,...]``, from the earliest offset by default."""
    defaults = {
        "kafka.bootstrap.servers": broker_url.removeprefix(SCHEME),
        "subscribe": topic,
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    return from_kafka(
        reader.format(FORMAT).options(**defaults | (options or {})).load()
    )


def write_to_kafka(records: DataFrame, broker_url: str) -> None:
    """Write each record to the Kafka topic in its ``topic`` column, with at-least-once delivery."""
    writer = to_kafka(records).write.format(FORMAT).mode("append")
    writer.option("kafka.bootstrap.servers", broker_url.removeprefix(SCHEME)).save()


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka rows to raw records, parsing sensor fields from the payload of feed records."""
    header = f"get(filter(headers, h -> h.key = '{RECORD_TIME_HEADER}'), 0).value"
    payload = f"from_json(string(value), 'payload struct<{SENSOR_FIELDS}>').payload"
    return df.selectExpr(
        f"offset * {MAX_PARTITIONS} + partition AS seq",
        "string(key) AS record_key",
        "string(value) AS record_value",
        f"coalesce(timestamp_micros(try_cast(string({header}) AS BIGINT)), timestamp) AS ts",
        "timestamp AS arrived_at",
        f"{payload}.sensor_temp AS sensor_temp",
        f"{payload}.sensor_state AS sensor_state",
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema, storing ``ts`` in a header if present."""
    columns = ["topic", "record_key AS key", "record_value AS value"]
    if "ts" in records.columns:
        header = f"struct('{RECORD_TIME_HEADER}' AS key, binary(string(unix_micros(ts))) AS value)"
        columns.append(f"array({header}) AS headers")
    return records.selectExpr(*columns)
