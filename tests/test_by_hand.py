"""Boundary tests that compare job output on small inputs with hand-calculated results."""

from datetime import date

import pytest

from isotherm.plans import alerts, catalog, quality, retention, sensors, temperatures
from tests.comparing import assert_same_rows
from tests.networks import Network, at

DAY, TICK = 86400, 1e-6


def check(spark, tmp_path, job, network, expected, *columns):
    result = job(spark, network.write(tmp_path)).select(*columns or "*").toArrow()
    actual = [tuple(row.values()) for row in result.to_pylist()]
    assert_same_rows(
        [_normalize_row(row) for row in actual],
        [_normalize_row(row) for row in expected],
    )


def _normalize_row(row):
    return tuple(
        value.isoformat() if isinstance(value, date) else value for value in row
    )


def test_red_alert_episodes(spark, tmp_path):
    network = Network()
    for seconds, alert_type in [
        (0, "red"),
        (10, "red"),
        (20, "RED"),
        (30, "green"),
        (30, "red"),
    ]:
        network.alert(1, at(seconds), alert_type)
    for seconds, temperature in [(-TICK, 50), (0, 7), (20 - TICK, 5), (20, 40)]:
        network.reading(1, at(seconds), temperature)
    expected = [(1, 1, at(0), at(20), 2, 7.0), (5, 1, at(30), None, 1, None)]
    check(spark, tmp_path, alerts.red_alert_episodes, network, expected)


def test_readings_with_alert_state(spark, tmp_path):
    network = Network()
    for key, alert_type in [(1, "red"), (1, "green"), (None, "red")]:
        network.alert(key, at(0), alert_type)
    for key, seconds in [(1, -TICK), (1, 0), (1, 9 * DAY), (2, 5), (None, 5)]:
        network.reading(key, at(seconds), 1)
    expected = [(1, None), (2, "green"), (3, "green"), (4, None), (5, None)]
    job = alerts.readings_with_alert_state
    check(spark, tmp_path, job, network, expected, "reading_seq", "type")


def test_alert_type_transitions(spark, tmp_path):
    network = Network()
    for key, seconds, alert_type in [
        (1, 30, "green"),
        (1, 0, "red"),
        (2, 0, "red"),
        (2, 0, "green"),
    ]:
        network.alert(key, at(seconds), alert_type)
    network.alert(1, at(31), "green", location="South")
    expected = [("North", "red", "green", 2, 15.0), ("South", "green", "green", 1, 1.0)]
    check(spark, tmp_path, alerts.alert_type_transitions, network, expected)


def test_concurrent_red_stations(spark, tmp_path):
    network = Network()
    # 20s: station 1 clears as 3 turns red. 40s: station 2 relocates. 70s: green supersedes red.
    changes = [
        (1, 0, "red"),
        (2, 10, "red"),
        (1, 20, "green"),
        (3, 20, "red"),
        (1, 30, "red"),
    ]
    changes += [(1, 50, "green"), (1, 60, "red"), (4, 70, "red"), (4, 70, "green")]
    for key, seconds, alert_type in [*changes, (None, 5, "red")]:
        network.alert(key, at(seconds), alert_type)
    network.alert(2, at(40), location="South")
    expected = [
        ("North", at(10), at(50), 3, at(30)),
        ("North", at(60), None, 2, at(60)),
    ]
    check(spark, tmp_path, alerts.concurrent_red_stations, network, expected)


def test_station_clock_skew(spark, tmp_path):
    network, cutoff = Network(), -3600
    skews = [(1, cutoff, 1), (1, cutoff + 4, -4), (1, 0, 2), (1, 0, 90), (2, 0, 7)]
    for key, seconds, skew in skews:
        network.alert(
            key, at(seconds), date=at(seconds + skew).replace(tzinfo=None).isoformat()
        )
    expected = [(1, 4, 1.5, 1, 1), (2, 1, 7.0, 0, 0)]
    check(spark, tmp_path, alerts.station_clock_skew, network, expected)


def test_station_history(spark, tmp_path):
    network = Network()
    for seconds, name in [(20, "A"), (0, "A"), (5, "A"), (20, "B"), (30, "A")]:
        network.poll(1, at(seconds), name)
    network.rows["station_feed"].append(network.rows["station_feed"][0])
    expected = [
        (1, 1, "A", "North", at(0), at(20), 3),
        (1, 2, "B", "North", at(20), at(30), 1),
        (1, 3, "A", "North", at(30), None, 1),
    ]
    check(spark, tmp_path, catalog.station_history, network, expected)


def test_catalog_mismatches(spark, tmp_path):
    network = Network()
    network.station(1, "Alpha", "North")
    network.station(2, None, "North")
    cases = [(1, "alpha", "North", "name"), (1, "Alpha", "North ", "location")]
    cases += [
        (1, "B", "South", "both"),
        (2, "Alpha", "North", "name"),
        (3, "A", "B", "unknown_id"),
    ]
    for key, name, location, _ in [
        *cases,
        (1, "Alpha", "North", None),
        (None, "A", "B", None),
    ]:
        network.reading(key, at(0), 1, name, location)
    columns = ("station_id", "station", "location", "problem")
    check(spark, tmp_path, catalog.catalog_mismatches, network, cases, *columns)


def test_silent_stations(spark, tmp_path):
    network, cutoff = Network(), 3600 - DAY
    for key, seconds, temperature in [
        (1, cutoff, 1),
        (2, cutoff + TICK, 1),
        (3, 0, "n/a"),
    ]:
        network.station(key, "Alpha", "North")
        network.reading(key, at(seconds), temperature)
    expected = [(1, at(cutoff)), (3, None)]
    check(
        spark,
        tmp_path,
        sensors.silent_stations,
        network,
        expected,
        "station_id",
        "last_ts",
    )


def test_suspect_readings(spark, tmp_path):
    network = Network()
    for key, peak, gap in [
        (1, 10.1, 3600),
        (2, 10, 3600),
        (3, 30, 3600 + TICK),
        (4, 51.1, 1),
    ]:
        for seconds, temperature in [(-gap, 0), (0, peak), (1, 0)]:
            network.reading(key, at(seconds), temperature)
    network.reading(1, at(0.5), -10.1)
    expected = [
        (1, 10.1, "spike"),
        (4, 51.1, "out_of_range"),
        (1, -10.1, "out_of_range"),
    ]
    columns = ("station_id", "temp", "flag")
    check(spark, tmp_path, sensors.suspect_readings, network, expected, *columns)


def test_stuck_sensors(spark, tmp_path):
    network = Network()
    runs = {1: [0, 1, 2, 2, 3, DAY], 2: [0, 1, 2, 3, DAY - TICK], 3: [0, 1, 2, 2, DAY]}
    for key, offsets in (runs | {4: runs[1]}).items():
        for seconds in offsets:
            network.reading(key, at(seconds), "7,0" if seconds else "7")
    network.reading(4, at(1.5), "7.1")
    check(
        spark, tmp_path, sensors.stuck_sensors, network, [(1, at(0), at(DAY), 7.0, 6)]
    )


def test_station_bias_by_location(spark, tmp_path):
    network = Network()
    readings = [(1, 0, 8), (1, 1, 12), (2, 0, 4), (3, 3599, 1), (3, 3600, 40)]
    for key, seconds, temperature in readings:
        network.reading(key, at(seconds), temperature)
    network.reading(2, at(2), 999.9)
    expected = [("North", 1, 1, 7.5), ("North", 2, 1, -1.5), ("North", 3, 1, -6.0)]
    check(spark, tmp_path, sensors.station_bias_by_location, network, expected)


def test_temp_trend_by_station(spark, tmp_path):
    network = Network()
    for key, span in [(1, DAY), (2, DAY - TICK)]:
        for seconds, temperature in [
            (0, 10),
            (span / 2, 14),
            (span, 12),
            (2 * DAY, 99),
        ]:
            network.reading(key, at(seconds), temperature)
    expected = [(1, 3, 12.0, 2.0), (2, 3, 12.0, None)]
    check(spark, tmp_path, sensors.temp_trend_by_station, network, expected)


def test_ingest_quality_by_day(spark, tmp_path):
    network, midnight = Network(), 3600
    for temperature, arrival in [
        ("1", midnight - TICK),
        ("1", midnight),
        ("n/a", midnight),
    ]:
        network.reading(1, at(0), temperature, arrived_at=at(arrival))
    network.poll(1, at(0))
    network.rows["station_feed"] *= 2
    expected = [
        ("reading_records", date(2024, 1, 30), 1, 1, 0, 0),
        ("reading_records", date(2024, 1, 31), 2, 2, 1, 1),
        ("station_feed", date(2024, 1, 30), 2, 1, 0, 0),
    ]
    check(spark, tmp_path, quality.ingest_quality_by_day, network, expected)


def test_late_record_profile(spark, tmp_path):
    network = Network()
    for lag in (5, 0, 0, 21 - TICK, 21, 3600, DAY):
        network.reading(1, at(-lag), "n/a")
    buckets = [("in_order", 3, 0.0), ("under_21s", 1, 21 - TICK), ("under_1h", 1, 21.0)]
    buckets += [("under_1d", 1, 3600.0), ("longer", 1, 86400.0)]
    expected = [("reading_records", *bucket) for bucket in buckets]
    check(spark, tmp_path, quality.late_record_profile, network, expected)


def test_resend_inflation_by_station(spark, tmp_path):
    network = Network()
    readings = [(1, 0, "9"), (1, 0, "9"), (1, 0, "9.0"), (1, TICK, "9"), (None, 0, "1")]
    for key, seconds, temperature in readings:
        network.reading(key, at(seconds), temperature)
    for _ in range(2):
        network.alert(None, at(0), station="Beta")
    expected = [("Alpha", 5, 4, 0, 0, 7.4, 7.0), ("Beta", 0, 0, 2, 1, None, None)]
    check(spark, tmp_path, quality.resend_inflation_by_station, network, expected)


def test_daily_temp_rollup(spark, tmp_path):
    network, midnight = Network(), 3600
    for seconds, temperature, name in [
        (0, 1, "A"),
        (midnight - TICK, 3, "B"),
        (midnight, 8, "A"),
    ]:
        network.reading(1, at(seconds), temperature, name)
    first_day = date(2024, 1, 30)
    second_day = date(2024, 1, 31)
    expected = [("station", first_day, "A", 1.0), ("station", first_day, "B", 3.0)]
    expected += [(level, first_day, None, 2.0) for level in ("location", "day")]
    expected += [(level, second_day, None, 8.0) for level in ("location", "day")]
    expected += [("station", second_day, "A", 8.0), ("total", None, None, 4.0)]
    columns = ("level", "day", "station", "avg_temp")
    check(spark, tmp_path, temperatures.daily_temp_rollup, network, expected, *columns)


@pytest.mark.parametrize("key", [1, None])
def test_expire_old_readings(spark, tmp_path, key):
    network, cutoff = Network(), 3600 - 7 * DAY
    for seconds, temperature in [(cutoff - DAY, 1), (cutoff - TICK, 999), (cutoff, 5)]:
        network.reading(key, at(seconds), temperature)
    expected = [
        ("daily", None, at(cutoff - DAY), key, "Alpha", "North", 2, 1.0, 999.0, 500.0),
        ("raw", 3, at(cutoff), key, "Alpha", "North", 1, 5.0, 5.0, 5.0),
    ]
    check(spark, tmp_path, retention.expire_old_readings, network, expected)
