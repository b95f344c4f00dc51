"""Data quality reports for the topics: rejected, resent, late and missing records."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.functions.clock import utc_day
from isotherm.operators.grouping import aggregate, union_by_name
from isotherm.operators.lateness import compute_lags
from isotherm.operators.matching import HAS_STATION_ID
from isotherm.operators.records import get_valid_records
from isotherm.operators.skew import balanced_aggregate
from isotherm.sources.inputs import (
    ALERTS,
    FEED,
    READINGS,
    load_alerts,
    load_feed,
    load_readings,
)
from isotherm.sources.topics import source_partition_expr, read_topic

# A resent record has the same content key but a new seq. Hashing the value reduces shuffle size.
CONTENT_KEY_EXPR = (
    "struct(record_key, unhex(sha2(record_value, 256)) AS digest, ts) AS content"
)

# Exclusive upper bound of each lag band, in seconds. The default watermark delay is 21 seconds.
LAG_BANDS = {"under_21s": 21, "under_1h": 3600, "under_1d": 86400}


def ingest_quality_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Count received, rejected and resent records per topic and arrival day."""
    day = f"{utc_day('arrived_at')} AS day"
    dfs = []
    for spec in (FEED, READINGS, ALERTS):
        name = f"'{spec.topic.name}' AS source"
        records = spec.checked(spark, source).selectExpr(
            name, day, "seq", "reason", "1L AS copies"
        )
        messages = read_topic(spark, source, spec.topic).selectExpr(
            CONTENT_KEY_EXPR, "seq", day
        )
        if spec.topic.redelivers:
            keys = ["source", "day", "seq", "reason"]
            seqs = messages.select("seq")
            records = balanced_aggregate(
                records, keys, "count(*) AS copies", placed_by=seqs
            )
        deduplicated = balanced_aggregate(
            messages,
            ["content"],
            "min_by(day, seq) AS day",
            placed_by=messages.select("content"),
        )
        dfs += [records, deduplicated.selectExpr(name, "day", "true AS is_original")]
    return aggregate(
        union_by_name(*dfs),
        ["source", "day"],
        "sum(copies) AS row_count",
        "count(seq) AS record_count",
        "count(reason) AS rejected_count",
        "count(seq) - count(is_original) AS resent_count",
    )


def late_record_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile reading and alert lateness to help tune the streaming join's watermark delay."""
    topics = {
        spec.topic.name: read_topic(spark, source, spec.topic)
        for spec in (READINGS, ALERTS)
    }
    lags = compute_lags(topics, source_partition_expr(source))
    bands = " ".join(
        f"WHEN seconds < {bound} THEN '{name}'" for name, bound in LAG_BANDS.items()
    )
    return aggregate(
        lags.selectExpr("source", "lag_micros / 1e6 AS seconds"),
        [
            "source",
            f"CASE WHEN seconds = 0 THEN 'in_order' {bands} ELSE 'longer' END AS band",
        ],
        "count(*) AS record_count",
        "max(seconds) AS max_lag_seconds",
    )


def resend_inflation_by_station(spark: SparkSession, source: str) -> DataFrame:
    """Compare each station's counts and mean temperature before and after deduplicating resends."""
    readings, alerts = (
        balanced_aggregate(
            get_valid_records(
                spec.checked(spark, source).selectExpr("*", CONTENT_KEY_EXPR)
            ),
            ["content", "station", *fields],
            f"count(*) AS {count_col}",
            placed_by=read_topic(spark, source, spec.topic).selectExpr(
                CONTENT_KEY_EXPR
            ),
        )
        for spec, fields, count_col in (
            (READINGS, ["temp"], "readings"),
            (ALERTS, [], "alerts"),
        )
    )
    return aggregate(
        union_by_name(readings, alerts),
        ["station"],
        "coalesce(sum(readings), 0) AS reading_count",
        "count(readings) AS distinct_readings",
        "coalesce(sum(alerts), 0) AS alert_count",
        "count(alerts) AS distinct_alerts",
        "sum(temp * readings) / sum(readings) AS avg_temp",
        "avg(temp) AS distinct_avg_temp",
    )


def feed_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return polls that are missing a reading or alert with the same station id and timestamp."""
    events = union_by_name(
        load_feed(spark, source).selectExpr("station_id", "ts", "true AS is_poll"),
        load_readings(spark, source).selectExpr(
            "station_id", "ts", "true AS is_reading"
        ),
        load_alerts(spark, source).selectExpr("station_id", "ts", "true AS is_alert"),
    )
    presence_flags = aggregate(
        events.filter(HAS_STATION_ID),
        ["station_id", "ts"],
        "any(is_poll) AS is_poll",
        "any(is_reading) IS TRUE AS has_reading",
        "any(is_alert) IS TRUE AS has_alert",
    )
    return presence_flags.filter("is_poll AND NOT (has_reading AND has_alert)").drop(
        "is_poll"
    )
