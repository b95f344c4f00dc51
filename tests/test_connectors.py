"""Tests for Kafka I/O (using a fake connector) and the JDBC catalog (using embedded Derby)."""

from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
    WriterCommitMessage,
)

from isotherm.operators.lateness import compute_lags
from isotherm.operators.records import get_valid_records, check_feed
from isotherm.plans.derive import publish_alerts, publish_readings
from isotherm.plans.reports import red_alert_min_temp_by_station
from isotherm.sources import kafka, topics
from isotherm.sources.catalog import read_catalog
from isotherm.streaming.reports import stream_all_results

BROKER = "kafka://broker.invalid:9092"


def make_fake_kafka_source(source: str, sink_dir: Path) -> type[DataSource]:
    """Build a fake Kafka connector that reads topics from ``source`` and writes to ``sink_dir``.

    The classes are local so that they are pickled by value, not by reference, for Spark's workers.
    """
    topic_paths = {
        topic.wire_name: topic.path(source)
        for topic in (topics.READINGS, topics.ALERTS)
    }

    class Consumer:
        def __init__(self, options):
            assert options["kafka.bootstrap.servers"] == "broker.invalid:9092"
            self.path = topic_paths[options["subscribe"]]

        def partitions(self, *offsets):
            return [InputPartition(0)]

        def read(self, partition):
            for row in pq.read_table(self.path).to_pylist():
                key = row["record_key"].encode()
                value = row["record_value"].encode()
                yield key, value, 0, row["seq"], row["ts"], None

    class BatchConsumer(Consumer, DataSourceReader):
        pass

    class StreamConsumer(Consumer, DataSourceStreamReader):
        def initialOffset(self):
            return {"offset": 0}

        def latestOffset(self):
            return {"offset": 1}

    class Producer(DataSourceArrowWriter):
        def write(self, batches):
            for batch in batches:
                pq.write_table(pa.table(batch), sink_dir / f"{uuid4()}.parquet")
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            return (
                "key binary, value binary, partition int, offset bigint, timestamp timestamp,"
                " headers array<struct<key string, value binary>>"
            )

        def reader(self, schema):
            return BatchConsumer(self.options)

        def streamReader(self, schema):
            return StreamConsumer(self.options)

        def writer(self, schema, overwrite):
            return Producer()

    return FakeKafkaDataSource


def to_consumer_rows(produced_df):
    """Convert Kafka sink rows to the rows a consumer would read."""
    return produced_df.selectExpr(
        "binary(key) AS key",
        "binary(value) AS value",
        "headers",
        "3 AS partition",
        "9L AS offset",
        "timestamp_seconds(500) AS timestamp",
    )


def test_kafka_round_trip_preserves_event_time(spark):
    record_df = spark.sql(
        "SELECT 't' AS topic, '7' AS record_key, 'é' AS record_value, timestamp_micros(123) AS ts"
    )
    result_df = kafka.from_kafka(to_consumer_rows(kafka.to_kafka(record_df)))
    time_exprs = ("unix_micros(ts)", "unix_seconds(arrived_at)")
    assert result_df.selectExpr("record_key", "record_value", *time_exprs).first() == (
        "7",
        "é",
        123,
        500,
    )


def test_external_records_get_kafka_timestamp_and_unique_seq(spark):
    value = '{"payload":{"id":1,"name":"A","location":"B","sensor_temp":2.5,"sensor_state":"red"}}'
    consumed_df = spark.range(4).selectExpr(
        "binary(NULL) AS key",
        f"binary('{value}') AS value",
        "CAST(NULL AS array<struct<key string, value binary>>) AS headers",
        "int(id % 2) AS partition",
        "id DIV 2 AS offset",
        "timestamp_seconds(id) AS timestamp",
    )
    polls_df = get_valid_records(check_feed(kafka.from_kafka(consumed_df))).orderBy(
        "seq"
    )
    result_df = polls_df.selectExpr(
        "unix_seconds(ts)", "station_id", "sensor_temp", "sensor_state"
    )
    assert result_df.collect() == [(second, 1, 2.5, "red") for second in range(4)]
    assert polls_df.select("seq").distinct().count() == 4


def test_skewed_partitions_with_in_order_records_have_zero_lag(spark):
    consumed_df = spark.range(200).selectExpr(
        "binary(NULL) AS key",
        "binary(NULL) AS value",
        "CAST(NULL AS array<struct<key string, value binary>>) AS headers",
        "int(id % 20 = 0) AS partition",
        "IF(id % 20 = 0, id DIV 20, id) AS offset",
        "timestamp_seconds(id * 60) AS timestamp",
    )
    lags_df = compute_lags(
        {"topic": kafka.from_kafka(consumed_df)}, topics.source_partition_expr(BROKER)
    )
    assert [row.lag_micros for row in lags_df.collect()] == [0] * 200


@pytest.mark.parametrize("job", [publish_readings, publish_alerts])
def test_batch_publishers_send_each_record_once(
    spark, sources, tmp_path, monkeypatch, job
):
    (sink_dir := tmp_path / "sent").mkdir()
    connector = make_fake_kafka_source(sources["awkward"], sink_dir)
    spark.dataSource.register(connector)
    monkeypatch.setattr(kafka, "FORMAT", connector.name())
    for _ in range(2):
        published_df = job(spark, sources["awkward"], str(tmp_path / "out"), BROKER)
    values = sorted(row.record_value for row in published_df.collect())
    assert values and sorted(pq.read_table(sink_dir)["value"].to_pylist()) == values


@pytest.mark.parametrize("size", [0, 100])
def test_jdbc_catalog_read_is_partitioned_by_id_range(spark, size):
    url = f"jdbc:derby:memory:catalog{size};create=true"
    stations_df = spark.range(size).selectExpr(
        "int(id * 3) AS ID", "concat('Station ', id) AS NAME", "'North' AS LOCATION"
    )
    stations_df.coalesce(1).write.jdbc(url, "weather_stations")

    catalog_df = read_catalog(spark, url)
    assert (
        catalog_df.schema.toDDL() == "station_id BIGINT,station STRING,location STRING"
    )
    assert sorted(catalog_df.collect()) == stations_df.collect()
    assert catalog_df.rdd.getNumPartitions() == (16 if size else 1)
