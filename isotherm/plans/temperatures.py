"""Temperature statistics over time, per station and per location."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from isotherm.functions.clock import (
    DAY,
    HOUR,
    bucket,
    bucket_start,
    days_ago,
    instant,
    to_micros,
    utc_day,
)
from isotherm.operators.clipping import compute_sigma_clipped_means
from isotherm.operators.grouping import aggregate
from isotherm.operators.incremental import merge_with_stored
from isotherm.operators.surroundings import with_trailing_totals
from isotherm.operators.tallies import (
    BASIC_MEASURES,
    MEASURES,
    SUMMARY_COLUMNS,
    tally,
    stats_schema,
)
from isotherm.operators.timeline import Timeline, running
from isotherm.sources.inputs import load_readings, load_working_readings
from isotherm.sources.storage import Folder, cached, resolve_output_folder
from isotherm.sources.tables import KeyedTable, Table

# Default boundaries between incremental loads, in days ago.
LOAD_BREAK_DAYS = (20, 10)
LOADED_READINGS_SCHEMA = "seq bigint, arrived_at timestamp, ts timestamp, station string, temp double, load int"


def station_running_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute the running values of reports 1, 3 and 10 after each reading, in arrival order."""
    readings = load_readings(spark, source).selectExpr("seq", "station", "temp")
    running_aggs = {
        m: running(MEASURES[m].merge, MEASURES[m].of_one_reading)
        for m in BASIC_MEASURES
    }
    history = Timeline.of(readings, ["station"], ["seq"]).add(**running_aggs).rows()
    return history.selectExpr("seq", "station", *SUMMARY_COLUMNS)


def station_trailing_avg_temp(
    spark: SparkSession, source: str, span: timedelta = 2 * HOUR
) -> DataFrame:
    """Compute the per-station moving average over the ``span`` up to and including each reading."""
    totals = with_trailing_totals(load_readings(spark, source), span)
    metric_exprs = ("n AS reading_count", "total / n AS avg_temp")
    return totals.selectExpr("seq", "station_id", "ts", *metric_exprs)


def daily_temp_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily statistics per station, with subtotals per location, per day and overall."""
    readings = load_readings(spark, source)
    station_stats = tally(readings, [f"{utc_day('ts')} AS day", "location", "station"])
    level = "CASE grouping_id() WHEN 0 THEN 'station' WHEN 1 THEN 'location' WHEN 3 THEN 'day' END"
    rollup = station_stats.rollup("day", "location", "station").agg(
        expr(f"coalesce({level}, 'total') AS level"),
        *(expr(f"{MEASURES[m].merge}({m}) AS {m}") for m in BASIC_MEASURES),
    )
    return rollup.filter("n > 0").selectExpr(
        "level", "day", "location", "station", *SUMMARY_COLUMNS
    )


def hottest_stations_by_location(
    spark: SparkSession, source: str, top: int = 3
) -> DataFrame:
    """Return the ``top`` stations per location by peak temperature, earliest peak first on ties."""
    peaks = aggregate(
        load_working_readings(spark, source),
        ["location", "station"],
        "max(temp) AS max_temp",
        "min_by(ts, struct(-temp, ts)) AS peak_ts",
    )
    # Spark pushes the rank limit below the shuffle, so large locations do not cause skew.
    rank_expr = "row_number() OVER (PARTITION BY location ORDER BY max_temp DESC, peak_ts, station)"
    ranked = peaks.selectExpr(
        "location", f"{rank_expr} AS position", "* EXCEPT (location)"
    )
    return ranked.filter(f"position <= {top}")


def hourly_temp_series_by_location(
    spark: SparkSession, source: str, longest_gap: timedelta = DAY
) -> DataFrame:
    """Compute hourly mean temperatures per location, interpolating gaps up to ``longest_gap``."""
    hourly_means = aggregate(
        load_working_readings(spark, source),
        ["location", f"{bucket('ts', HOUR)} AS hour"],
        "count(*) AS n",
        "avg(temp) AS mean",
    )
    # Each window partition has one row per hour, regardless of the location's reading volume.
    lead_expr = "lead(struct(hour, mean)) OVER (PARTITION BY location ORDER BY hour)"
    gap_hours = "(upcoming.hour - hour)"
    hour_offsets = (
        f"sequence(0, IF({gap_hours} <= {longest_gap // HOUR}, {gap_hours} - 1, 0))"
    )
    return (
        hourly_means.selectExpr("*", f"{lead_expr} AS upcoming")
        .selectExpr("*", f"explode({hour_offsets}) AS step")
        .selectExpr(
            "location",
            f"timestamp_micros((hour + step) * {to_micros(HOUR)}) AS hour_start",
            "IF(step = 0, n, 0) AS reading_count",
            f"IF(step = 0, mean, mean + (upcoming.mean - mean) * step / {gap_hours}) AS avg_temp",
        )
    )


def clipped_avg_temp_by_station(
    spark: SparkSession, source: str, deviations: float = 3.0
) -> DataFrame:
    """Compute each station's mean temperature, sigma-clipping until no outliers remain."""
    return compute_sigma_clipped_means(
        load_readings(spark, source), "station", deviations
    )


def merge_daily_station_stats(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    load_breaks: Sequence[datetime] | None = None,
) -> DataFrame:
    """Build the ``daily_station_stats`` table in incremental loads, split by arrival time.

    The ``loaded_readings`` table tracks the readings in each batch. A later run first completes any
    interrupted batch, then merges only the new readings of each load, as an additional batch.
    """
    folder = resolve_output_folder(spark, output)
    stats_table = daily_stats_table(folder)
    load_log = Table(folder / "loaded_readings", LOADED_READINGS_SCHEMA)
    if batch := max(load_log.batches(), default=0):
        merge_daily_load(stats_table, load_log.read_batch(batch), batch)

    readings = load_readings(spark, source)
    boundaries = map(days_ago, LOAD_BREAK_DAYS) if load_breaks is None else load_breaks
    for load_number, (start, end) in enumerate(
        pairwise([None, *boundaries, None]), start=1
    ):
        arrival_filter = f"arrived_at >= {instant(start)}" if start else "true"
        arrival_filter += f" AND arrived_at < {instant(end)}" if end else ""
        new_readings = readings.filter(arrival_filter).join(
            load_log.read().filter(arrival_filter), "seq", "left_anti"
        )
        load_log.append(
            new_readings.selectExpr("*", f"{load_number} AS load"), batch + 1
        )
        if batch + 1 in load_log.batches():
            batch += 1
            merge_daily_load(stats_table, load_log.read_batch(batch), batch)
    day_expr = f"{utc_day('day_start')} AS day"
    return stats_table.read().selectExpr(
        "station", day_expr, *SUMMARY_COLUMNS, "last_load"
    )


def daily_stats_table(folder: Folder) -> KeyedTable:
    """Return the table of statistics keyed by station and UTC day."""
    schema = f"station string, day_start timestamp, {stats_schema()}, last_load int"
    return KeyedTable(
        folder / "daily_station_stats", schema, ["station", "day_start"], "day_start"
    )


def merge_daily_load(table: KeyedTable, readings: DataFrame, batch: int) -> None:
    """Idempotently merge one batch of readings from a single ``load`` into the daily statistics.

    Raises:
        ValueError: If ``batch`` is new but a higher-numbered batch has already been applied.
    """
    applied = table.changes.batches()
    if batch not in applied and batch < max(applied, default=batch):
        raise ValueError(
            f"batch {batch} comes too late: batch {max(applied)} is already applied"
        )
    group_keys = [
        "station",
        f"{bucket_start('ts', DAY)} AS day_start",
        "load AS last_load",
    ]
    with cached(tally(readings, group_keys)) as stats:
        table.upsert(
            merge_with_stored(stats, table, batch, "max(last_load) AS last_load"), batch
        )
