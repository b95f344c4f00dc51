"""Retention for the readings table: bound its size while preserving the metrics derived from it."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from isotherm.functions.clock import DAY, bucket_start, start_of_day
from isotherm.operators.grouping import aggregate, union_by_name
from isotherm.operators.tallies import (
    SUMMARY_COLUMNS,
    merge_stats,
    stats_schema,
    init_stats,
)
from isotherm.rules import DEFAULT_RULES, Rules
from isotherm.sources import schemas
from isotherm.sources.batches import adopt_batches
from isotherm.sources.inputs import READINGS
from isotherm.sources.intake import ingest_new_records
from isotherm.sources.storage import resolve_output_folder
from isotherm.sources.tables import Table
from isotherm.sources.topics import source_partition_expr, read_topic

SUMMARY_KEY = ("ts", *schemas.column_names(schemas.STATIONS_SCHEMA))
SUMMARY_SCHEMA = f"ts timestamp, {schemas.STATIONS_SCHEMA}, {stats_schema()}, part int, last_seq bigint"


def expire_old_readings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    retention: timedelta = 7 * DAY,
) -> DataFrame:
    """Ingest new readings, and replace those older than ``retention`` with daily summaries.

    Readings expire in whole UTC days. Each stored batch of an expired day is summarized separately
    in ``daily_readings`` before it is moved from ``readings`` to the ``_expired`` archive, so an
    interrupted run is safe to retry. Each summary records its maximum ``seq`` as a high-water mark,
    which distinguishes late readings from those already counted. Returns the daily and raw tiers.
    """
    folder = resolve_output_folder(spark, output)
    daily_table = Table(folder / "daily_readings", SUMMARY_SCHEMA, dated_by="ts")
    day_expr = bucket_start("ts", DAY)
    partition_expr = source_partition_expr(source)

    # One row per day and topic partition, so this is small enough to broadcast.
    high_water_marks = aggregate(
        daily_table.read(), ["ts AS day", "part"], "max(last_seq) AS last_seq"
    )
    is_summarized = expr(
        f"{day_expr} = day AND {partition_expr} = part AND seq <= last_seq"
    )
    records = read_topic(spark, source, READINGS.topic)
    unsummarized = records.join(broadcast(high_water_marks), is_summarized, "left_anti")
    readings = ingest_new_records(READINGS, unsummarized, folder)

    cutoff_date = start_of_day(rules.now() - retention).date()
    expired_days = [day for day in readings.days() if day < cutoff_date]
    group_keys = [
        "batch",
        f"{day_expr} AS ts",
        f"{partition_expr} AS part",
        *SUMMARY_KEY[1:],
    ]
    expired_stats = init_stats(readings.read_numbered(expired_days))
    daily_table.append(
        merge_stats(expired_stats, group_keys, "max(seq) AS last_seq"), batch=None
    )
    archive = READINGS.table(folder / "_expired")
    for expired_dir, archive_dir in zip(
        readings.parts(expired_days), archive.parts(expired_days)
    ):
        adopt_batches(expired_dir, archive_dir)

    tiers = union_by_name(
        merge_stats(daily_table.read(), SUMMARY_KEY).selectExpr("*", "'daily' AS tier"),
        init_stats(readings.read()).selectExpr("*", "'raw' AS tier"),
    )
    return tiers.selectExpr("tier", "seq", *SUMMARY_KEY, *SUMMARY_COLUMNS)
