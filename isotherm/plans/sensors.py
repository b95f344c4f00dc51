"""Sensor health checks: inactivity, outages, faults, stuck values, bias and drift."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from isotherm.functions.clock import (
    DAY,
    HOUR,
    bucket,
    instant,
    to_micros,
    micros_between,
    seconds_between,
)
from isotherm.functions.temperature import in_operating_range
from isotherm.operators.grouping import aggregate, union_by_name
from isotherm.operators.matching import HAS_STATION_ID
from isotherm.operators.skew import with_group_totals
from isotherm.operators.timeline import Timeline, following, previous, running
from isotherm.rules import DEFAULT_RULES, Rules
from isotherm.sources.catalog import read_catalog
from isotherm.sources.inputs import load_readings, load_working_readings
from isotherm.sources.storage import materialize


def silent_stations(
    spark: SparkSession,
    source: str,
    rules: Rules = DEFAULT_RULES,
    silence: timedelta = DAY,
    catalog: str | None = None,
) -> DataFrame:
    """Find catalog stations with no valid reading after ``rules.as_of - silence``."""
    last_seen = aggregate(
        load_readings(spark, source), ["station_id"], "max(ts) AS last_ts"
    )
    stations = read_catalog(spark, catalog or source).join(
        last_seen, "station_id", "left"
    )
    return stations.filter(
        f"last_ts IS NULL OR last_ts <= {instant(rules.now() - silence)}"
    )


def reading_gaps(
    spark: SparkSession, source: str, longer_than: timedelta = DAY
) -> DataFrame:
    """Find outages: gaps between a station's consecutive readings that exceed ``longer_than``.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and
    last timestamps need to be sorted.
    """
    bucket_bounds = aggregate(
        load_readings(spark, source).filter(HAS_STATION_ID),
        ["station_id", f"{bucket('ts', longer_than)} AS period"],
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
    )
    return (
        bucket_bounds.selectExpr(
            "station_id",
            "lag(last_ts) OVER (PARTITION BY station_id ORDER BY period) AS gap_start",
            "first_ts AS gap_end",
        )
        .filter(f"{micros_between('gap_start', 'gap_end')} > {to_micros(longer_than)}")
        .selectExpr("*", f"{seconds_between('gap_start', 'gap_end')} AS gap_seconds")
    )


def suspect_readings(
    spark: SparkSession, source: str, jump: float = 10.0, within: timedelta = HOUR
) -> DataFrame:
    """Flag values outside the operating range as ``out_of_range``, isolated outliers as ``spike``.

    A spike is more than ``jump`` degrees above, or below, both adjacent readings, each of which
    must be at most ``within`` away in time.
    """
    readings = load_readings(spark, source).selectExpr(
        "seq", "station_id", "ts", "temp"
    )
    readings = materialize(readings)
    out_of_range = readings.filter(f"NOT {in_operating_range('temp')}")
    in_range = readings.filter(f"{HAS_STATION_ID} AND {in_operating_range('temp')}")

    point_expr = "struct(ts, temp)"
    timeline = Timeline.of(in_range, ["station_id"], ["ts", "seq"], stored=True)
    max_gap = f"greatest({micros_between('before.ts', 'ts')}, {micros_between('ts', 'after.ts')})"
    delta_above = "temp - greatest(before.temp, after.temp)"
    delta_below = "least(before.temp, after.temp) - temp"
    spikes = (
        timeline.add(before=previous(point_expr), after=following(point_expr))
        .rows()
        .filter(
            f"before IS NOT NULL AND after IS NOT NULL AND {max_gap} <= {to_micros(within)}"
        )
        .filter(f"round(greatest({delta_above}, {delta_below}), 6) > {jump}D")
    )
    return union_by_name(
        out_of_range.selectExpr("*", "'out_of_range' AS flag"),
        spikes.selectExpr(*readings.columns, "'spike' AS flag"),
    )


def stuck_sensors(
    spark: SparkSession, source: str, shortest: timedelta = DAY, fewest_times: int = 5
) -> DataFrame:
    """Find runs of consecutive readings in which a station's temperature does not change.

    A run must span at least ``shortest`` and have at least ``fewest_times`` distinct timestamps.
    """
    readings = load_readings(spark, source).filter(HAS_STATION_ID)
    readings = readings.selectExpr("station_id", "ts", "seq", "temp")
    with_run_ids = (
        Timeline.of(readings, ["station_id"], ["ts", "seq"])
        .add(
            last_temp=previous("temp"),
            last_ts=previous("ts"),
            next_temp=following("temp"),
        )
        .add(run=running("sum", "int(last_temp IS DISTINCT FROM temp)"))
    )
    runs = aggregate(
        with_run_ids.rows().filter(
            f"temp IN (last_temp, next_temp) OR {fewest_times} < 2"
        ),
        ["station_id", "run", "temp"],
        "min(ts) AS start_ts",
        "max(ts) AS end_ts",
        "count(*) AS reading_count",
        "count_if(last_temp = temp AND last_ts = ts) AS repeats",
    )
    return (
        runs.filter(f"reading_count - repeats >= {fewest_times}")
        .filter(f"{micros_between('start_ts', 'end_ts')} >= {to_micros(shortest)}")
        .selectExpr("station_id", "start_ts", "end_ts", "temp", "reading_count")
    )


def station_bias_by_location(spark: SparkSession, source: str) -> DataFrame:
    """Compute each station's mean hourly temperature offset from the others in its location."""
    hourly_means = aggregate(
        load_working_readings(spark, source).filter(HAS_STATION_ID),
        ["location", f"{bucket('ts', HOUR)} AS hour", "station_id"],
        "avg(temp) AS own",
    )
    with_location_totals = with_group_totals(
        hourly_means,
        ["location", "hour"],
        "station_id",
        stations=("sum", "1"),
        together=("sum", "own"),
    )
    return aggregate(
        with_location_totals.filter("stations > 1"),
        ["location", "station_id"],
        "count(*) AS hour_count",
        "avg(own - (together - own) / (stations - 1)) AS bias",
    )


def temp_trend_by_station(
    spark: SparkSession, source: str, shortest: timedelta = DAY
) -> DataFrame:
    """Compute each station's least-squares temperature trend in degrees per day.

    The slope is null if the station's readings span less than ``shortest``.
    """
    slope_expr = f"regr_slope(temp, unix_micros(ts) / {to_micros(DAY)})"
    has_min_span = f"{micros_between('min(ts)', 'max(ts)')} >= {to_micros(shortest)}"
    return aggregate(
        load_working_readings(spark, source).filter(HAS_STATION_ID),
        ["station_id"],
        "count(*) AS reading_count",
        "avg(temp) AS avg_temp",
        f"IF({has_min_span}, {slope_expr}, NULL) AS slope_per_day",
    )
