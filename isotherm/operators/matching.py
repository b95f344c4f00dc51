"""Match alerts with readings from the same station within an event-time window.

A hot station's pair count grows quadratically with its rate, so only :func:`join_within_window`
and :func:`join_streams` produce pairs, for jobs that output them. Everything else sorts both
sides together and computes running totals, at a cost that is linear in the input.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from isotherm.functions.clock import (
    MICROSECOND,
    bucket,
    buckets_within,
    to_micros,
    micros_between,
    shift,
)
from isotherm.operators.grouping import aggregate, fan_out, union_by_name
from isotherm.operators.skew import salted_join
from isotherm.operators.stretches import Stretches
from isotherm.operators.tallies import BASIC_MEASURES, init_stats
from isotherm.operators.timeline import Timeline, running
from isotherm.sources.schemas import PAIRS_SCHEMA, column_names
from isotherm.sources.storage import BULK_WRITE_OPTIONS, materialize, materialize_all

HAS_STATION_ID = "station_id IS NOT NULL"

READING_COLUMNS = (
    "station_id",
    "ts",
    "seq AS reading_seq",
    "station",
    "location",
    "temp",
)
ALERT_COLUMNS = (
    "station_id",
    "ts AS alert_ts",
    "seq AS alert_seq",
    "type",
    "date",
    "is_recent",
)

# The streaming join gives a station one salt (lane) per LANE_READINGS readings in its largest time
# bucket, estimated from a sample. This only affects partitioning, and covers the hottest stations.
LANE_READINGS, SAMPLES_PER_LANE = 2_000, 20
MAX_LANES, MAX_BUSY_STATIONS = 1024, 256


def count_events_in_window(
    probes: DataFrame,
    events: DataFrame,
    window: timedelta,
    counts: dict[str, str],
    keys: Sequence[str] = ("station_id",),
) -> DataFrame:
    """Add to each probe row the count of ``events`` with the same ``keys`` within ``window`` of it.

    ``counts`` maps each new column to the condition that an event must meet. An event increments
    the count at the start of its window and decrements it just after the end, and a probe reads
    the running sum. Sums are partitioned by time bucket. A skewed bucket is split further, if
    necessary between probes with the same timestamp, so probes must have a ``seq``.
    """
    bucket_width = 2 * window + MICROSECOND
    event_counts_df = aggregate(
        events.filter(_matches_any_condition(counts)),
        [*keys, f"{shift('ts', -window)} AS _from"],
        *(f"count_if({condition}) AS _{name}" for name, condition in counts.items()),
    )
    # Skew detection takes several passes. Deltas and buckets are cheap, so they are recomputed.
    probes, event_counts_df = materialize_all(
        probes, event_counts_df, **BULK_WRITE_OPTIONS
    )
    # A window spans at most two buckets. Incrementing in both lets each bucket start from zero.
    first_bucket = bucket("_from", bucket_width)
    increment = "1 AS _step, _from AS ts"
    decrement = f"-1 AS _step, {shift('_from', bucket_width)} AS ts"
    deltas = [f"{increment}, {first_bucket} AS _bucket"]
    deltas += [
        f"{delta}, {first_bucket} + 1 AS _bucket" for delta in (increment, decrement)
    ]
    bucketed_df = probes.selectExpr("*", f"{bucket('ts', bucket_width)} AS _bucket")
    combined_df = union_by_name(
        bucketed_df, fan_out(event_counts_df, deltas).drop("_from")
    )
    # Deltas have a null seq, so they sort before probes with the same timestamp.
    timeline = Timeline.of(combined_df, [*keys, "_bucket"], ["ts", "seq"], stored=True)
    running_sums = {
        name: running("sum", f"coalesce(_step * _{name}, 0)") for name in counts
    }
    return (
        timeline.add(**running_sums)
        .rows()
        .filter("_step IS NULL")
        .selectExpr(*probes.columns, *counts)
    )


def compute_match_stats(
    readings: DataFrame,
    alerts: DataFrame,
    window: timedelta,
    counts: dict[str, str],
    by: Sequence[str] = (),
    measures: Sequence[str] = BASIC_MEASURES,
    keys: Sequence[str] = ("station_id",),
) -> DataFrame:
    """Return per-reading stats with the ``by`` columns and the ``counts`` of matching alerts.

    Scaling the stats by one of the counts gives the stats of the corresponding pairs.
    """
    text_columns = [] if set(measures) <= set(BASIC_MEASURES) else ["temp_text"]
    input_columns = [name for name in ("seq", "temp", *text_columns) if name not in by]
    probes = readings.selectExpr(*keys, "ts", *by, *input_columns)
    return init_stats(
        count_events_in_window(probes, alerts, window, counts, keys), measures
    ).drop(*input_columns)


def match_paired(
    readings: DataFrame,
    alerts: DataFrame,
    window: timedelta,
    counts: dict[str, str],
    **options,
) -> DataFrame:
    """Run :func:`compute_match_stats` after dropping readings far from every counted alert.

    ``alerts`` is scanned twice, so it should be backed by files.
    """
    filtered_alerts = alerts.filter(_matches_any_condition(counts))
    return compute_match_stats(
        near(readings, filtered_alerts, window),
        filtered_alerts,
        window,
        counts,
        **options,
    )


def match_retained(
    readings: DataFrame,
    alerts: DataFrame,
    window: timedelta,
    counts: dict[str, str],
    **options,
) -> DataFrame:
    """Run :func:`match_paired` on full topics, parsing readings only in time ranges with alerts."""
    flags = {name: f"is_{name}" for name in counts}
    flag_exprs = (f"{counts[name]} AS {flag}" for name, flag in flags.items())
    alerts = materialize(
        alerts.filter(_matches_any_condition(counts)).selectExpr(
            "station_id", "ts", *flag_exprs
        )
    )
    readings = readings.filter(Stretches.near(alerts, window).condition())
    return match_paired(readings, alerts, window, flags, **options)


def near(df: DataFrame, events: DataFrame, window: timedelta) -> DataFrame:
    """Prefilter ``df`` to rows within ``window`` of a same-station event, allowing false positives."""
    bucket_width = 2 * window + MICROSECOND
    first_buckets_df = events.selectExpr(
        "station_id", f"{bucket(shift('ts', -window), bucket_width)} AS _first"
    )
    # Exploding the buckets only after the aggregate leaves Spark free to split a skewed join.
    buckets_df = first_buckets_df.distinct().selectExpr(
        "station_id", "explode(array(_first, _first + 1)) _cell"
    )
    bucketed_df = df.selectExpr("*", f"{bucket('ts', bucket_width)} AS _cell")
    return bucketed_df.join(buckets_df, ["station_id", "_cell"], "left_semi").select(
        *df.columns
    )


def unmatched_alerts(
    alerts: DataFrame, readings: DataFrame, window: timedelta
) -> DataFrame:
    """Return the alerts that match no reading, including all those with a null station id."""
    counts_df = count_events_in_window(alerts, readings, window, {"backers": "true"})
    return counts_df.filter("backers = 0").drop("backers")


def join_within_window(
    readings: DataFrame,
    alerts: DataFrame,
    window: timedelta,
    reading_columns: Sequence[str] = READING_COLUMNS,
    alert_columns: Sequence[str] = ALERT_COLUMNS,
    keys: Sequence[str] = ("station_id",),
) -> DataFrame:
    """Return one row per alert and matching reading, with the given columns from each side.

    Adding a time bucket to the join key distributes a hot station, and compares each alert with
    only two buckets of readings. Each reading is in exactly one bucket, so no pair is duplicated.
    """
    bucket_width = 2 * window + MICROSECOND
    readings, alerts = materialize_all(
        readings.filter(HAS_STATION_ID).selectExpr(*reading_columns),
        alerts.filter(HAS_STATION_ID).selectExpr(*alert_columns),
    )
    candidates_df = salted_join(
        readings.selectExpr("*", f"{bucket('ts', bucket_width)} AS _bucket"),
        alerts.selectExpr(
            "*",
            f"explode({buckets_within('alert_ts', window, bucket_width)}) AS _bucket",
        ),
        [*keys, "_bucket"],
    )
    return candidates_df.filter(_is_within_window(window)).drop("_bucket")


def find_hot_stations(readings: DataFrame, window: timedelta) -> dict[int, int]:
    """Return the salt count for each station whose ``readings`` skew a :func:`join_streams` bucket."""
    sample_df = readings.filter(HAS_STATION_ID).sample(
        SAMPLES_PER_LANE / LANE_READINGS, seed=0
    )
    bucket_expr = f"{bucket('ts', _stream_bucket_width(window))} AS _bucket"
    bucket_salts_df = aggregate(
        sample_df,
        ["station_id", bucket_expr],
        f"ceil(count(*) / {SAMPLES_PER_LANE}) AS n",
    )
    salts_df = aggregate(
        bucket_salts_df.filter("n > 1"),
        ["station_id"],
        f"least(max(n), {MAX_LANES}) AS lanes",
    )
    return dict(salts_df.orderBy(desc("lanes"), "station_id").take(MAX_BUSY_STATIONS))


def join_streams(
    readings: DataFrame,
    alerts: DataFrame,
    window: timedelta,
    watermark_delay: timedelta,
    num_salts: int,
    hot_stations: Mapping[int, int],
) -> DataFrame:
    """Join two streams, evicting each record once the streams are ``watermark_delay`` past it.

    Streaming joins get no adaptive skew handling, so the join key has a salt as well as a time
    bucket. Each reading gets one of its station's salts and each alert is replicated to all of
    them. A station has ``num_salts`` salts, unless ``hot_stations`` gives it more. Neither
    argument may change for the lifetime of the join state.
    """
    if num_salts < 1:
        raise ValueError(f"lanes must be positive, not {num_salts}")
    salt_overrides = ", ".join(
        f"{station}L, {n}" for station, n in hot_stations.items() if n > num_salts
    )
    station_salts = (
        f"coalesce(map({salt_overrides})[station_id], {num_salts})"
        if salt_overrides
        else num_salts
    )
    bucket_width = _stream_bucket_width(window)
    delay_threshold = f"{-(-to_micros(watermark_delay) // 1000)} milliseconds"
    # Spark's initial watermark is the Unix epoch, so anything older would be dropped as late.
    event_time = "greatest(ts, timestamp_millis(1))"
    readings = readings.filter(HAS_STATION_ID).selectExpr(
        *READING_COLUMNS,
        f"{event_time} AS _read_at",
        f"{bucket('ts', bucket_width)} AS _bucket",
        f"pmod(hash(seq), {station_salts}) AS _lane",
    )
    alerts = alerts.filter(HAS_STATION_ID).selectExpr(
        *ALERT_COLUMNS,
        f"{event_time} AS _raised_at",
        f"explode({buckets_within('ts', window, bucket_width)}) AS _bucket",
        f"explode(sequence(0, {station_salts} - 1)) AS _lane",
    )
    # The event-time range condition tells Spark when it can evict a record from state.
    interval = f"make_interval(0, 0, 0, 0, 0, 0, {window.total_seconds():.6f})"
    join_condition = expr(
        "r.station_id = a.station_id AND r._bucket = a._bucket AND r._lane = a._lane"
        f" AND _read_at >= _raised_at - {interval} AND _read_at <= _raised_at + {interval}"
        f" AND {_is_within_window(window)}"
    )
    pairs = (
        readings.withWatermark("_read_at", delay_threshold)
        .alias("r")
        .join(
            alerts.withWatermark("_raised_at", delay_threshold).alias("a"),
            join_condition,
        )
    )
    return pairs.drop(col("a.station_id")).selectExpr(*column_names(PAIRS_SCHEMA))


def _stream_bucket_width(window: timedelta) -> timedelta:
    return 4 * window + MICROSECOND


def _matches_any_condition(counts: dict[str, str]) -> str:
    return f"{HAS_STATION_ID} AND ({' OR '.join(f'({condition})' for condition in counts.values())})"


def _is_within_window(window: timedelta) -> str:
    return f"abs({micros_between('alert_ts', 'ts')}) <= {to_micros(window)}"
