"""DDL schemas for the raw inputs and typed tables."""

import re

# Raw inputs. seq is the record's offset in its topic, ts is the event time, and arrived_at is the
# ingestion time according to the receiver's clock.
CATALOG_SCHEMA = "id bigint, name string, location string"
RECORDS_SCHEMA = "seq bigint, record_key string, record_value string, ts timestamp, arrived_at timestamp"
SENSOR_FIELDS = "sensor_temp double, sensor_state string"
FEED_RECORDS_SCHEMA = f"{RECORDS_SCHEMA}, {SENSOR_FIELDS}"

# Typed tables.
STATIONS_SCHEMA = "station_id bigint, station string, location string"
FEED_SCHEMA = f"seq bigint, ts timestamp, arrived_at timestamp, {STATIONS_SCHEMA}, {SENSOR_FIELDS}"
READINGS = f"seq bigint, ts timestamp, arrived_at timestamp, {STATIONS_SCHEMA}, temp double, temp_text string"
ALERTS = f"seq bigint, ts timestamp, arrived_at timestamp, {STATIONS_SCHEMA}, type string, date timestamp_ntz"
PAIRS_SCHEMA = (
    f"alert_seq bigint, reading_seq bigint, {STATIONS_SCHEMA}, temp double, type string, "
    "ts timestamp, date timestamp_ntz, is_recent boolean"
)
REJECTS_SCHEMA = (
    "source string, seq bigint, reason string, record_key string, record_value string, "
    "ts timestamp, arrived_at timestamp"
)


def column_names(schema: str) -> list[str]:
    """Return the top-level column names of a DDL schema. Nested structs are not supported."""
    return [column.split()[0] for column in re.sub("<.*?>", "", schema).split(",")]
