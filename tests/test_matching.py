"""Check each matching operator against a brute-force comparison of alerts and readings."""

import random
from datetime import timedelta

import pytest

from isotherm.operators.matching import (
    join_within_window,
    match_retained,
    compute_match_stats,
    unmatched_alerts,
)
from isotherm.operators.stretches import MAX_RANGES, Stretches
from isotherm.operators.surroundings import with_nearby_readings
from isotherm.operators.tallies import merge_stats, scale_stats

WINDOWS = [
    timedelta(0),
    timedelta(microseconds=3),
    timedelta(seconds=10),
    timedelta(hours=1),
]


def make_match_test_data(spark, window):
    """Return readings, alerts and expected matches around the epoch, at and near window bounds."""
    window_micros = window // timedelta(microseconds=1)
    rng = random.Random(window_micros)

    def generate_events(num_rows):
        rows = [
            (
                seq,
                rng.choice([1, 1, 1, 2, 3, None]),
                rng.randint(-12, 12) * window_micros // 2 + rng.randint(-1, 1),
                float(rng.randint(-9, 9)),
            )
            for seq in range(num_rows)
        ]
        df = spark.createDataFrame(
            rows, "seq long, station_id long, micros long, temp double"
        )
        return rows, df.selectExpr(
            "seq", "station_id", "timestamp_micros(micros) AS ts", "temp"
        )

    (reading_rows, readings_df), (alert_rows, alerts_df) = generate_events(
        150
    ), generate_events(80)
    matches_by_alert = {
        alert_seq: [
            (abs(reading_time - alert_time), seq, temp)
            for seq, station_id, reading_time, temp in reading_rows
            if station_id is not None
            and station_id == alert_station_id
            and abs(reading_time - alert_time) <= window_micros
        ]
        for alert_seq, alert_station_id, alert_time, _ in alert_rows
    }
    return readings_df, alerts_df.drop("temp"), matches_by_alert


@pytest.mark.parametrize("window", WINDOWS, ids=str)
def test_join_within_window_returns_each_pair_once(spark, window):
    readings_df, alerts_df, matches_by_alert = make_match_test_data(spark, window)
    pairs_df = join_within_window(
        readings_df,
        alerts_df,
        window,
        ["*"],
        ["station_id", "ts AS alert_ts", "seq AS alert_seq"],
    )
    expected = [
        (alert_seq, seq)
        for alert_seq, matches in matches_by_alert.items()
        for _, seq, _ in matches
    ]
    assert sorted(pairs_df.select("alert_seq", "seq").collect()) == sorted(expected)


@pytest.mark.parametrize("window", WINDOWS, ids=str)
def test_counts_matching_alerts_per_reading(spark, window):
    readings_df, alerts_df, matches_by_alert = make_match_test_data(spark, window)
    count_conditions = {"every": "true", "early": "seq < 40"}
    rows = compute_match_stats(
        readings_df, alerts_df, window, count_conditions, by=["seq"]
    ).collect()

    def find_alerts(seq):
        return [
            alert_seq
            for alert_seq, matches in matches_by_alert.items()
            if seq in [match[1] for match in matches]
        ]

    expected = [
        (s, len(find_alerts(s)), sum(a < 40 for a in find_alerts(s)))
        for s in range(150)
    ]
    assert sorted((row.seq, row.every, row.early) for row in rows) == expected

    matched_df = match_retained(
        readings_df, alerts_df, window, count_conditions, by=["seq"]
    ).filter("every > 0")
    expected_matched = [row for row in expected if row[1]]
    assert (
        sorted(matched_df.select("seq", "every", "early").collect()) == expected_matched
    )


@pytest.mark.parametrize("window", WINDOWS, ids=str)
def test_aggregates_nearby_readings_per_alert(spark, window):
    readings_df, alerts_df, matches_by_alert = make_match_test_data(spark, window)
    rows = with_nearby_readings(alerts_df, readings_df, window).collect()

    assert sorted(row.seq for row in rows) == sorted(matches_by_alert)
    for row in rows:
        temps = [temp for _, _, temp in matches_by_alert[row.seq]]
        summary = (row.n, row.total, row.lowest, row.highest)
        expected = (
            (len(temps), sum(temps), min(temps), max(temps)) if temps else (None,) * 4
        )
        assert summary == expected
        assert row.nearest == min(matches_by_alert[row.seq], default=None)


@pytest.mark.parametrize("window", WINDOWS, ids=str)
def test_unmatched_alerts_returns_alerts_without_matching_readings(spark, window):
    readings_df, alerts_df, matches_by_alert = make_match_test_data(spark, window)
    unmatched_seqs = sorted(
        row.seq for row in unmatched_alerts(alerts_df, readings_df, window).collect()
    )
    assert unmatched_seqs == [
        alert_seq for alert_seq, matches in matches_by_alert.items() if not matches
    ]


@pytest.mark.parametrize("window", WINDOWS[2:], ids=str)
def test_counts_ten_billion_pairs_without_materializing_them(spark, window):
    events_df = spark.range(100_000).selectExpr(
        "id AS seq", "1L AS station_id", "timestamp_micros(id) AS ts", "2D AS temp"
    )
    matched_df = compute_match_stats(events_df, events_df, window, {"alerts": "true"})
    assert merge_stats(scale_stats(matched_df, "alerts"), []).first().n == 10**10
    assert (
        merge_stats(with_nearby_readings(events_df.drop("temp"), events_df, window), [])
        .first()
        .n
        == 10**10
    )


@pytest.mark.parametrize("ts", ["timestamp_micros(id)", "timestamp_micros(0)"])
def test_skewed_time_bucket_is_spread_across_partitions(spark, ts):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    burst_df = session.range(40_000).selectExpr(
        "id AS seq", "1L AS station_id", f"{ts} ts", "2D temp"
    )
    matched_df = compute_match_stats(
        burst_df, burst_df.filter("seq < 3"), WINDOWS[2], {"alerts": "true"}
    )
    by_partition = matched_df.selectExpr(
        "spark_partition_id() AS task", "alerts"
    ).groupBy("task")
    pair_counts = [row[1] for row in by_partition.sum("alerts").collect()]
    assert sum(pair_counts) == 120_000 and max(pair_counts) < sum(pair_counts) / 3


def test_time_range_filter_is_capped_at_max_ranges_without_dropping_rows(spark):
    df = spark.range(100).selectExpr("timestamp_seconds(id * id * 3600) AS ts")
    condition = Stretches.near(df, timedelta(seconds=1)).condition()
    assert condition.count(" OR ") == MAX_RANGES - 1
    assert df.filter(condition).count() == 100
    shifted_df = df.selectExpr("timestamp_seconds(unix_seconds(ts) - 2) AS ts")
    assert shifted_df.filter(condition).count() == 100 - MAX_RANGES
