"""Derive readings and alerts from station feed polls, and serialise typed rows as keyed JSON."""

from pyspark.sql import DataFrame

from isotherm.functions.clock import format_iso_timestamp, to_utc_ntz
from isotherm.functions.temperature import is_finite, format_one_decimal
from isotherm.sources import topics

INHERITED_COLUMNS = ("seq", "ts", "arrived_at", "station_id", "station", "location")

# Default SQL expressions for a poll's temperature, alert type and alert date.
SENSOR_TEMP = "sensor_temp"
SENSOR_STATE = "sensor_state"
ON_ARRIVAL = to_utc_ntz("arrived_at")


def to_readings(feed: DataFrame, temp_expr: str = SENSOR_TEMP) -> DataFrame:
    """Return a reading, rounded to one decimal, per poll where the SQL ``temp_expr`` is finite."""
    temp_expr = f"double({temp_expr})"
    formatted = feed.filter(is_finite(temp_expr)).selectExpr(
        *INHERITED_COLUMNS, f"{format_one_decimal(temp_expr)} AS temp_text"
    )
    return formatted.selectExpr(
        *INHERITED_COLUMNS, "double(temp_text) + 0D AS temp", "temp_text"
    )


def to_alerts(
    feed: DataFrame, state_expr: str = SENSOR_STATE, date_expr: str = ON_ARRIVAL
) -> DataFrame:
    """Return one alert per poll where the SQL ``state_expr`` is not null.

    ``date_expr`` is SQL for either a wall-clock time or an instant. Instants are converted to UTC.
    """
    alerts = feed.filter(f"({state_expr}) IS NOT NULL")
    is_instant = alerts.selectExpr(date_expr).dtypes[0][1] == "timestamp"
    date_expr = (
        to_utc_ntz(date_expr) if is_instant else f"CAST({date_expr} AS TIMESTAMP_NTZ)"
    )
    return alerts.selectExpr(
        *INHERITED_COLUMNS, f"string({state_expr}) AS type", f"{date_expr} AS date"
    )


def reading_records(readings: DataFrame) -> DataFrame:
    """Serialise typed readings as records for the readings topic."""
    return _build_records(
        readings, topics.READINGS, "station, location, temp_text AS temperature"
    )


def alert_records(alerts: DataFrame) -> DataFrame:
    """Serialise typed alerts as records for the alerts topic."""
    return _build_records(
        alerts,
        topics.ALERTS,
        f"station, location, type, {format_iso_timestamp('date')} AS date",
    )


def with_envelope(stations: DataFrame) -> DataFrame:
    """Add ``record_value``: the station as JSON in the feed's envelope, including null fields."""
    payload = "struct(station_id AS id, station AS name, location) AS payload"
    envelope = f"to_json(struct({payload}), map('ignoreNullFields', 'false'))"
    return stations.selectExpr("*", f"{envelope} AS record_value")


def _build_records(df: DataFrame, topic: topics.Topic, value_fields: str) -> DataFrame:
    """Build records keyed by station id, keeping ``ts`` so a poll's reading and alert match."""
    return df.selectExpr(
        f"'{topic.wire_name}' AS topic",
        "seq",
        "string(station_id) AS record_key",
        f"to_json(struct({value_fields})) AS record_value",
        "ts",
        "arrived_at",
    )
