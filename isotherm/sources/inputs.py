"""Typed inputs for the batch jobs, parsed from the topics in ``source`` or read from its tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from isotherm.functions.temperature import in_operating_range
from isotherm.operators.alerts import flag_alerts
from isotherm.operators.records import (
    get_valid_records,
    check_alerts,
    check_feed,
    check_readings,
)
from isotherm.rules import DEFAULT_RULES, Rules
from isotherm.sources import topics, warehouse
from isotherm.sources.storage import Folder
from isotherm.sources.tables import Table


@dataclass(frozen=True)
class InputSpec:
    """A raw topic, the function that parses and validates its records, and their target table."""

    topic: topics.Topic
    check: Callable[[DataFrame], DataFrame]
    table: Callable[[Folder], Table]

    def checked(self, spark: SparkSession, source: str) -> DataFrame:
        """Return every raw record with its parsed fields and its rejection reason, if any."""
        return self.check(topics.read_topic(spark, source, self.topic))

    def valid(self, spark: SparkSession, source: str) -> DataFrame:
        """Return valid typed records, falling back to the stored table if the topic is missing."""
        if (
            not topics.is_kafka(source)
            and not self.topic.found_in(spark, source).exists()
        ):
            table = self.table(Folder(spark, source))
            if table.folder.exists():
                return table.read()
        return get_valid_records(self.checked(spark, source))


FEED = InputSpec(topics.FEED, check_feed, warehouse.feed_table)
READINGS = InputSpec(topics.READINGS, check_readings, warehouse.readings_table)
ALERTS = InputSpec(topics.ALERTS, check_alerts, warehouse.alerts_table)


def load_readings(spark: SparkSession, source: str) -> DataFrame:
    """Load all valid readings, including resent ones and those without a station id."""
    return READINGS.valid(spark, source)


def load_working_readings(spark: SparkSession, source: str) -> DataFrame:
    """Load the valid readings whose temperature is within the sensor operating range."""
    return load_readings(spark, source).filter(in_operating_range("temp"))


def load_alerts(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load all valid alerts, with ``is_red`` and ``is_recent`` flags."""
    return flag_alerts(ALERTS.valid(spark, source), rules)


def load_feed(spark: SparkSession, source: str) -> DataFrame:
    """Load all valid polls. Rows may be redelivered; use ``deduplicate_by_seq`` if that matters."""
    return FEED.valid(spark, source)
