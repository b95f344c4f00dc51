"""Batch jobs that derive readings and alerts from the retained station feed and publish them."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators.derive import (
    ON_ARRIVAL,
    SENSOR_STATE,
    SENSOR_TEMP,
    alert_records,
    reading_records,
    to_alerts,
    to_readings,
)
from isotherm.operators.records import deduplicate_by_seq
from isotherm.sources import topics
from isotherm.sources.inputs import load_feed
from isotherm.sources.storage import Folder, resolve_output_folder


def derive_readings(
    spark: SparkSession, source: str, temp: str = SENSOR_TEMP
) -> DataFrame:
    """Derive one typed reading per poll with a finite ``temp``, which may be any SQL expression."""
    return to_readings(deduplicate_by_seq(load_feed(spark, source)), temp)


def derive_alerts(
    spark: SparkSession, source: str, state: str = SENSOR_STATE, date: str = ON_ARRIVAL
) -> DataFrame:
    """Derive one typed alert per poll with a state. ``state`` and ``date`` are SQL expressions."""
    return to_alerts(deduplicate_by_seq(load_feed(spark, source)), state, date)


def publish_readings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    forward_to: str | None = None,
    temp: str = SENSOR_TEMP,
) -> DataFrame:
    """Append unpublished derived readings to the reading topic in ``output`` as keyed JSON.

    ``forward_to`` is a Kafka address that also receives the records.
    """
    records = reading_records(derive_readings(spark, source, temp))
    return _publish(
        records, topics.READINGS, resolve_output_folder(spark, output), forward_to
    )


def publish_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    forward_to: str | None = None,
    state: str = SENSOR_STATE,
    date: str = ON_ARRIVAL,
) -> DataFrame:
    """Append unpublished derived alerts to the alert topic in ``output`` as keyed JSON.

    ``forward_to`` is a Kafka address that also receives the records.
    """
    records = alert_records(derive_alerts(spark, source, state, date))
    return _publish(
        records, topics.ALERTS, resolve_output_folder(spark, output), forward_to
    )


def _publish(
    records: DataFrame, topic: topics.Topic, folder: Folder, forward_to: str | None
) -> DataFrame:
    topic_table = topic.published_in(folder)
    topics.append_records(
        topic_table.missing(records, ["seq"]), topic, folder, forward_to
    )
    return topic_table.read()
