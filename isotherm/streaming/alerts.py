"""Streaming alert jobs: alert-reading pairs, bursts, sliding one-hour stats and unmatched alerts."""

import json
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from isotherm.functions.clock import (
    HOUR,
    MINUTE,
    bucket,
    buckets_within,
    format_iso_timestamp,
    to_micros,
    shift,
    to_utc_ntz,
)
from isotherm.operators.alerts import flag_alerts
from isotherm.operators.grouping import aggregate, union_by_name
from isotherm.operators.incremental import merge_with_stored
from isotherm.operators.lateness import default_watermark_delay
from isotherm.operators.matching import (
    HAS_STATION_ID,
    find_hot_stations,
    join_streams,
    near,
    unmatched_alerts,
)
from isotherm.operators.records import get_valid_records, check_alerts
from isotherm.operators.sessions import merge_sessions
from isotherm.operators.tallies import merge_stats, scale_stats, stats_schema
from isotherm.rules import DEFAULT_RULES, Rules
from isotherm.sources import schemas, topics
from isotherm.sources.storage import cached
from isotherm.sources.tables import KeyedTable
from isotherm.sources.warehouse import pairs_table
from isotherm.streaming.arrivals import (
    IS_ALERT,
    IS_READING,
    IS_VALID,
    Journal,
    Past,
    stream_topic_arrivals,
)
from isotherm.streaming.backlog import stream_in_time_order
from isotherm.streaming.job import StreamJob, StreamOptions

PAIR_INPUT_SCHEMA = (
    f"source string, seq bigint, ts timestamp, {schemas.STATIONS_SCHEMA}, temp double, type string, "
    "date timestamp_ntz, is_recent boolean"
)
BURSTS_SCHEMA = (
    "station_id bigint, start_ts timestamp, end_ts timestamp, alert_count bigint"
)
UNMATCHED_ALERTS_SCHEMA = (
    f"seq bigint, ts timestamp, {schemas.STATIONS_SCHEMA}, type string"
)

# Persists the salt bucket counts of hot stations across runs of the stream-stream join.
SALT_BUCKETS_FILE = "_lanes.json"

LAST_HOUR_TOPIC = "red-alert-last-hour"
LAST_HOUR_SLIDE = 15 * MINUTE
LAST_HOUR_METRICS = ("n AS pair_count", "highest AS max_temp", "total / n AS avg_temp")


def stream_alert_reading_pairs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    options: StreamOptions | None = None,
    patience: timedelta | None = None,
    lanes: int = 1,
    file_rows: int = 100_000,
    state_partitions: int | None = None,
) -> DataFrame:
    """Join the alert and reading streams with bounded state, appending to the ``pairs`` table.

    ``patience`` is the watermark delay: records at least that far behind their topic may be
    dropped, and ``backfill_late_pairs`` recovers the missed pairs. A backlog is processed in
    event-time order, in micro-batches of ``file_rows`` rows per core.

    Hot stations are salted to spread skewed load across tasks, at the cost of replicating their
    alerts once per salt bucket. The first run determines each station's bucket count. ``lanes``
    is the minimum for all stations, so increase it if stations are expected to become hot later.

    State defaults to one partition per core, matching a micro-batch's one file per core. Each join
    task reports metrics for all partitions, so micro-batch overhead is quadratic in their count.
    The count is fixed on the first run, so set ``state_partitions`` if the cluster may scale up.
    """
    job = StreamJob(
        spark, "ordered pairs", source, output, options, rules, f"lanes>={lanes}"
    )
    valid_records = stream_topic_arrivals(job, rules, all_files=True).filter(
        f"{IS_VALID} AND {HAS_STATION_ID}"
    )
    records = stream_in_time_order(job, valid_records, PAIR_INPUT_SCHEMA, file_rows)
    readings = records.filter(IS_READING)
    alerts = records.filter(IS_ALERT)
    patience = default_watermark_delay(rules.window) if patience is None else patience
    table = pairs_table(job.folder)
    salt_buckets = _get_initial_salt_buckets(job, source, rules.window)
    pairs = join_streams(readings, alerts, rules.window, patience, lanes, salt_buckets)
    conf = {"spark.sql.shuffle.partitions": str(state_partitions or job.cores)}
    job.add_stage("match", pairs, table.append, conf=conf)
    job.run()
    return table.read().drop("ts", "date", "is_recent")


def _get_initial_salt_buckets(
    job: StreamJob, source: str, window: timedelta
) -> dict[int, int]:
    """Return salt bucket counts for hot stations, computed once without parsing JSON payloads."""
    if not (job.folder / SALT_BUCKETS_FILE).exists():
        records = topics.read_topic(job.folder.spark, source, topics.READINGS)
        keys = records.selectExpr("try_cast(record_key AS bigint) AS station_id", "ts")
        job.folder.add_file(
            SALT_BUCKETS_FILE, json.dumps(list(find_hot_stations(keys, window).items()))
        )
    return dict(json.loads((job.folder / SALT_BUCKETS_FILE).read_text()))


def stream_unmatched_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Maintain ``unmatched_alerts``: alerts with no matching reading, which pair reports omit.

    An unmatched alert is inserted on arrival and deleted if a matching reading arrives later.
    """
    job = StreamJob(spark, "unmatched alerts", source, output, options, rules.window)
    journal = Journal(job.folder, rules.window)
    table = KeyedTable(
        job.folder / "unmatched_alerts", UNMATCHED_ALERTS_SCHEMA, ["seq"], dated_by="ts"
    )

    def update_unmatched_alerts(batch_df: DataFrame, batch: int) -> None:
        new_records = journal.record(batch_df, batch)
        readings = new_records.filter(IS_READING)
        stored = table.read_near(readings, rules.window, before=batch)
        affected = near(stored, readings, rules.window)
        candidate_alerts = union_by_name(
            affected, new_records.filter(IS_ALERT).selectExpr(*affected.columns)
        )
        candidate_readings = union_by_name(
            readings, journal.recall(new_records, batch).readings
        )
        table.upsert(
            unmatched_alerts(candidate_alerts, candidate_readings, rules.window),
            batch,
            replacing=affected,
        )

    records = stream_topic_arrivals(job, rules)
    job.add_stage("decide", records.filter(IS_VALID), update_unmatched_alerts)
    job.run()
    return table.read()


def stream_red_alert_bursts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    options: StreamOptions | None = None,
    gap: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Maintain ``red_alert_bursts``: per-station sessions of red alerts at most ``gap`` apart.

    A late alert may extend a stored burst or merge two. Bursts are partitioned by end date, so a
    micro-batch skips partitions that end more than ``gap`` before its earliest alert.
    """
    job = StreamJob(spark, "bursts", source, output, options, rules.alert_type, gap)
    keys = ["station_id", "start_ts", "end_ts"]
    table = KeyedTable(
        job.folder / "red_alert_bursts", BURSTS_SCHEMA, keys, dated_by="end_ts"
    )

    def update_bursts(batch_df: DataFrame, batch: int) -> None:
        with cached(merge_sessions(batch_df, gap)) as new_bursts:
            cutoffs = aggregate(
                new_bursts,
                ["station_id"],
                f"{shift('min(start_ts)', -gap)} AS earliest",
            )
            stored = table.read(
                table.changes.days_from(cutoffs, "earliest"), before=batch
            )
            affected = (
                stored.join(cutoffs, "station_id")
                .filter("end_ts >= earliest")
                .drop("earliest")
            )
            table.upsert(
                merge_sessions(union_by_name(new_bursts, affected), gap),
                batch,
                replacing=affected,
            )

    alerts = flag_alerts(
        get_valid_records(check_alerts(job.topic(topics.ALERTS))), rules
    )
    alert_sessions = alerts.filter(f"is_red AND {HAS_STATION_ID}").selectExpr(
        "station_id", "ts AS start_ts", "ts AS end_ts", "1L AS alert_count"
    )
    job.add_stage("bursts", alert_sessions, update_bursts)
    job.run()
    return table.read()


def stream_last_hour_red_temp_by_location(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Aggregate temperatures near red alerts by location over 1-hour windows sliding by 15 minutes.

    Each pair falls in the four windows containing its alert's timestamp, so old alerts age out.
    Totals are stored in ``red_alert_windows`` and changes are published to ``red-alert-last-hour``.
    """
    job = StreamJob(
        spark, "last hour", source, output, options, rules.alert_type, rules.window
    )
    journal = Journal(job.folder, rules.window)
    table = KeyedTable(
        job.folder / "red_alert_windows",
        f"location string, window_start timestamp, {stats_schema()}",
        ["location", "window_start"],
        dated_by="window_start",
    )

    def update_windows(batch_df: DataFrame, batch: int) -> None:
        new_records = journal.record(batch_df, batch)
        with cached(
            _aggregate_sliding_windows(
                new_records, journal.recall(new_records, batch), rules.window
            )
        ) as windows:
            table.upsert(merge_with_stored(windows, table, batch), batch)
        job.publish(_build_window_records(table.changes.read_batch(batch)), batch)

    records = stream_topic_arrivals(job, rules)
    filtered_records = records.filter(
        f"{IS_VALID} AND {HAS_STATION_ID} AND ({IS_READING} OR is_red)"
    )
    job.add_stage("windows", filtered_records, update_windows)
    job.run()
    return table.read().selectExpr(*table.keys, *LAST_HOUR_METRICS)


def _aggregate_sliding_windows(
    new_records: DataFrame, history: Past, window: timedelta
) -> DataFrame:
    """Aggregate the pairs completed by ``new_records`` per location and sliding window.

    The alert's 15-minute bucket is added to the join key, and each reading is exploded into every
    bucket within ``window`` of its timestamp.
    """

    def add_time_bucket(alerts: DataFrame) -> DataFrame:
        return alerts.selectExpr("*", f"{bucket('ts', LAST_HOUR_SLIDE)} AS quarter")

    def explode_time_buckets(readings: DataFrame) -> DataFrame:
        buckets_expr = buckets_within("ts", window, LAST_HOUR_SLIDE)
        return readings.selectExpr("*", f"explode({buckets_expr}) AS quarter")

    matched = Past(
        explode_time_buckets(history.readings), add_time_bucket(history.alerts)
    ).match_new(
        explode_time_buckets(new_records.filter(IS_READING)),
        add_time_bucket(new_records.filter(IS_ALERT)),
        window,
        counts={"reds": "is_red"},
        by=["location"],
        keys=["station_id", "quarter"],
    )
    start_buckets = f"explode(sequence(quarter - {HOUR // LAST_HOUR_SLIDE - 1}, quarter)) AS first_quarter"
    window_start = f"timestamp_micros(first_quarter * {to_micros(LAST_HOUR_SLIDE)}) AS window_start"
    pairs = scale_stats(matched, "reds").selectExpr("*", start_buckets)
    return merge_stats(pairs, ["location", window_start])


def _build_window_records(totals: DataFrame) -> DataFrame:
    key = (
        f"location, {format_iso_timestamp(to_utc_ntz('window_start'))} AS window_start"
    )
    return totals.selectExpr(
        f"'{LAST_HOUR_TOPIC}' AS topic",
        f"to_json(struct({key})) AS record_key",
        f"to_json(struct({key}, {', '.join(LAST_HOUR_METRICS)})) AS record_value",
    )
