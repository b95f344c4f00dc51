from datetime import UTC, date, datetime, timedelta, timezone

import numpy as np

from isotherm.functions import clock, temperature


def evaluate(spark, expression, values):
    df = spark.createDataFrame(list(enumerate(values)), "i int, x double")
    return [row[1] for row in sorted(df.selectExpr("i", expression).collect())]


def test_format_one_decimal_rounds_exact_value_half_even(spark):
    values = [n / 100 for n in range(-1500, 5500, 5)] + [
        n / 16 for n in range(-160, 816)
    ]
    values += [-0.0, -0.04, 1234567.25]
    assert evaluate(spark, temperature.format_one_decimal("x"), values) == [
        f"{x:.1f}" for x in values
    ]


def test_format_one_decimal_preserves_all_digits_of_large_values(spark):
    values = [
        1e23,
        -1e23,
        2.0**53 - 1,
        2.0**53,
        2.0**53 + 2,
        2.0**63,
        2.0**100 - 2.0**47,
    ]
    values += [1.7976931348623157e308] + [1.1**n for n in range(200, 7400, 97)]
    assert evaluate(spark, temperature.format_one_decimal("x"), values) == [
        f"{x:.1f}" for x in values
    ]


def test_to_fahrenheit_float_matches_float32_arithmetic(spark):
    values = [n / 10 for n in range(-200, 1000)]
    expected = np.array(values, dtype=np.float32) * 9 / 5 + 32
    assert (
        evaluate(spark, temperature.to_fahrenheit_float("x"), values)
        == expected.tolist()
    )


def test_band_start_rounds_down_and_clamps_to_outer_bands(spark):
    bands = {
        -1e300: -15,
        -10.1: -15,
        -10.0: -10,
        -0.1: -5,
        0.0: 0,
        54.9: 50,
        55.0: 55,
        1e300: 55,
    }
    assert evaluate(spark, temperature.band_start("x"), list(bands)) == list(
        bands.values()
    )


def test_pre_epoch_timestamps_are_interpreted_in_utc(spark):
    ts = clock.instant(datetime(1969, 12, 31, 23, 59, 59, 500000))
    row = spark.sql(
        f"SELECT {clock.utc_day(ts)}, {clock.utc_hour_of_day(ts)}, {clock.bucket(ts, clock.HOUR)},"
        f" {clock.format_iso_timestamp(clock.to_utc_ntz(ts))}"
    ).first()
    assert tuple(row) == (date(1969, 12, 31), 23, -1, "1969-12-31T23:59:59.5")


def test_timezone_aware_datetime_is_converted_to_utc():
    noon_utc = datetime(2024, 1, 1, 12, tzinfo=UTC)
    local_time = noon_utc.astimezone(timezone(timedelta(hours=5)))
    assert clock.timestamp_ntz_literal(local_time) == clock.timestamp_ntz_literal(
        noon_utc.replace(tzinfo=None)
    )
