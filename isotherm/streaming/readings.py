"""Streaming tables of readings: deduplicated, by station id, and by location and hour."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.functions.clock import HOUR, bucket_start
from isotherm.operators.grouping import aggregate
from isotherm.operators.incremental import merge_with_stored, exclude_stored_rows
from isotherm.operators.matching import HAS_STATION_ID
from isotherm.operators.records import (
    get_valid_records,
    check_readings,
    get_rejected_records,
    clear_valid_raw_json,
)
from isotherm.operators.tallies import SUMMARY_COLUMNS, tally, stats_schema
from isotherm.rules import DEFAULT_RULES
from isotherm.sources import schemas, topics
from isotherm.sources.catalog import read_catalog
from isotherm.sources.storage import cached, materialize, together
from isotherm.sources.tables import KeyedTable, Table
from isotherm.sources.warehouse import quarantine_table
from isotherm.streaming.arrivals import (
    IS_ALERT,
    IS_READING,
    IS_VALID,
    validate_arrivals,
)
from isotherm.streaming.job import StreamJob, StreamOptions

DISTINCT_READINGS_SCHEMA = (
    "station_id bigint, ts timestamp, station string, location string, "
    "temp_text string, temp double"
)
STATION_STATS_SCHEMA = (
    "station_id bigint, in_catalog boolean, station string, location string, "
    "reading_count bigint, min_temp double, max_temp double, avg_temp double"
)
STATION_BOARD_SCHEMA = f"{schemas.STATIONS_SCHEMA}, temp double, reading_ts timestamp, type string, alert_ts timestamp"


def stream_dedupe_readings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Append readings to ``distinct_readings``, dropping duplicates however late they arrive."""
    job = StreamJob(spark, "distinct readings", source, output, options)
    table = Table(
        job.folder / "distinct_readings", DISTINCT_READINGS_SCHEMA, dated_by="ts"
    )
    quarantine = quarantine_table(job.folder)

    def append_deduplicated(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), together(spark) as submit:
            submit(
                quarantine.append,
                get_rejected_records(batch_df, topics.READINGS.name),
                batch_id,
            )
            readings_df = (
                get_valid_records(batch_df).selectExpr(*table.columns).distinct()
            )
            table.append(
                exclude_stored_rows(readings_df, table, table.columns, batch_id),
                batch_id,
            )

    validated_df = clear_valid_raw_json(check_readings(job.topic(topics.READINGS)))
    job.add_stage("dedupe", validated_df, append_deduplicated)
    job.run()
    return table.read()


def stream_catalog_station_stats(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Maintain ``station_stats``, keyed by station id to tolerate duplicate or changed names.

    A row is enriched from the current catalog only when that station's statistics change.
    """
    job = StreamJob(spark, "station statistics", source, output, options)
    table = KeyedTable(
        job.folder / "station_stats", STATION_STATS_SCHEMA, ["station_id"]
    )

    def enrich_and_upsert(updates_df: DataFrame, batch_id: int) -> None:
        catalog_df = read_catalog(spark, catalog or source).selectExpr(
            "*", "true AS is_listed"
        )
        updates_df = materialize(updates_df)
        catalog_df = catalog_df.join(updates_df, "station_id", "left_semi")
        enriched_df = updates_df.join(catalog_df, "station_id", "left")
        table.upsert(
            enriched_df.selectExpr("*", "is_listed IS TRUE AS in_catalog"), batch_id
        )

    readings_df = get_valid_records(check_readings(job.topic(topics.READINGS))).filter(
        HAS_STATION_ID
    )
    stats_df = tally(readings_df, ["station_id"]).selectExpr(
        "station_id", *SUMMARY_COLUMNS
    )
    job.add_stage("statistics", stats_df, enrich_and_upsert, mode="update")
    job.run()
    return table.read()


def stream_station_current_state(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Maintain ``station_board`` with each station's latest reading and alert by event time."""
    job = StreamJob(spark, "station board", source, output, options)
    table = KeyedTable(
        job.folder / "station_board", STATION_BOARD_SCHEMA, ["station_id"]
    )
    records_df = validate_arrivals(
        job.topic(topics.READINGS), job.topic(topics.ALERTS), DEFAULT_RULES
    )
    latest_df = aggregate(
        records_df.filter(f"{IS_VALID} AND {HAS_STATION_ID}"),
        ["station_id"],
        f"max(IF({IS_READING}, struct(ts, seq, station, location, temp), NULL)) AS reading",
        f"max(IF({IS_ALERT}, struct(ts, seq, type), NULL)) AS alert",
    )
    current_state_df = latest_df.selectExpr(
        "station_id",
        "reading.station",
        "reading.location",
        "reading.temp",
        "reading.ts AS reading_ts",
        "alert.type",
        "alert.ts AS alert_ts",
    )
    job.add_stage("board", current_state_df, table.upsert, mode="update")
    job.run()
    return table.read()


def stream_hourly_temp_by_location(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Maintain ``hourly_temperatures`` per location. Late readings update their event-time hour.

    Hourly windows are never finalized, so aggregates are stored in the table to avoid unbounded
    state store growth.
    """
    job = StreamJob(spark, "hourly temperatures", source, output, options)
    table = KeyedTable(
        job.folder / "hourly_temperatures",
        f"location string, hour_start timestamp, {stats_schema()}",
        ["location", "hour_start"],
        dated_by="hour_start",
    )

    def upsert_hourly_stats(batch_df: DataFrame, batch_id: int) -> None:
        with cached(tally(batch_df, table.keys)) as hourly_stats_df:
            table.upsert(merge_with_stored(hourly_stats_df, table, batch_id), batch_id)

    readings_df = get_valid_records(check_readings(job.topic(topics.READINGS)))
    hour_start_expr = f"{bucket_start('ts', HOUR)} AS hour_start"
    job.add_stage(
        "hours",
        readings_df.selectExpr("location", hour_start_expr, "temp"),
        upsert_hourly_stats,
    )
    job.run()
    return table.read().selectExpr(*table.keys, *SUMMARY_COLUMNS)
