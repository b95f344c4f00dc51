"""Tests for raw record validation. The corrupt records here are synthetic."""

import json
from datetime import datetime
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.operators.records import (
    get_valid_records,
    check_alerts,
    check_feed,
    check_readings,
)
from isotherm.sources.topics import READINGS, read_topic
from tests.networks import compact_json

VALID_READING_JSON = '{"station":"A","location":"B","temperature":"1"}'


def checked(spark, check, records):
    """Validate ``(key, value)`` records with ``check`` and return the rows in input order."""
    rows = [(seq, key, value) for seq, (key, value) in enumerate(records)]
    df = spark.createDataFrame(rows, "seq long, record_key string, record_value string")
    return sorted(check(df).collect())


def test_parses_and_validates_temperatures(spark):
    valid = {
        '"12,5"': (12.5, "12,5"),
        '" -7.25 "': (-7.25, " -7.25 "),
        '"+3,06E+01"': (30.6, "+3,06E+01"),
        '".5"': (0.5, ".5"),
        '"5."': (5.0, "5."),
        '"1500"': (1500.0, "1500"),
        '"-0,0"': (0.0, "-0,0"),
        r'"\u0031"': (1.0, "1"),
        "18.50": (18.5, "18.50"),
        " 1e2 ": (100.0, "1e2"),
        "-0": (0.0, "-0"),
    }
    invalid_strings = ["1,204.5", "", " ", "NaN", "Infinity", "1e999", "1d", "0x1p3"]
    invalid_strings += ["1 2", "\t1", "1\n", "١"]
    invalid = [*map(json.dumps, invalid_strings), "true", "[1]", "1e999"]
    values = [
        f'{{"station":"A","location":"B","temperature":{t}}}'
        for t in [*valid, *invalid]
    ]
    rows = checked(spark, check_readings, [("1", value) for value in values])

    assert [row.reason for row in rows] == [None] * len(valid) + [
        "bad_temperature"
    ] * len(invalid)
    assert repr([(r.temp, r.temp_text) for r in rows[: len(valid)]]) == repr(
        list(valid.values())
    )


def test_parses_and_validates_record_keys(spark):
    valid = {None: None} | {
        str(number): number for number in (7, -7, 0, 2**63 - 1, -(2**63))
    }
    invalid = [
        "",
        "null",
        "st-1",
        " 7",
        "7 ",
        "7\n",
        "+7",
        "7.0",
        "7L",
        "-",
        str(2**63),
        "٧",
    ]
    rows = checked(
        spark, check_readings, [(key, VALID_READING_JSON) for key in [*valid, *invalid]]
    )

    assert [row.reason for row in rows] == [None] * len(valid) + ["bad_id"] * len(
        invalid
    )
    assert [row.station_id for row in rows[: len(valid)]] == list(valid.values())


@pytest.mark.parametrize("check", [check_readings, check_alerts, check_feed])
def test_rejects_values_that_are_not_a_single_json_object(spark, check):
    values = [
        None,
        "",
        " ",
        "null",
        "42",
        '"text"',
        "[]",
        f"[{VALID_READING_JSON}]",
        "heartbeat",
        VALID_READING_JSON[:-1],
    ]
    values += [
        VALID_READING_JSON + suffix
        for suffix in (
            "x",
            "}",
            "]",
            ",",
            VALID_READING_JSON,
            f",{VALID_READING_JSON}",
            ",{}]",
        )
    ]
    for marker in ("true", f'"{sha256(VALID_READING_JSON.encode()).hexdigest()}"'):
        values.append(f'{VALID_READING_JSON},{{"end of record":{marker}}}] junk')
    rows = checked(spark, check, [("1", value) for value in values])
    assert [row.reason for row in rows] == ["bad_json"] * len(values)


def test_reject_reason_is_first_failed_check(spark):
    reasons = {
        ("x", "{"): "bad_json",
        ("x", '{"station":"A","temperature":"x"}'): "missing_field",
        ("x", '{"station":"A","location":"B","temperature":"x"}'): "bad_id",
        ("1", "{}"): "missing_field",
        ("1", '{"Station":"A","location":"B","temperature":"1"}'): "missing_field",
        ("1", '{"station":"A","location":null,"temperature":"1"}'): "missing_field",
        (
            "1",
            '{"unit":{"station":"A"},"location":"B","temperature":"1"}',
        ): "missing_field",
        ("1", '{"station":"","location":"","temperature":"1"}'): None,
        ("1", f" \n{VALID_READING_JSON}\t"): None,
    }
    assert [row.reason for row in checked(spark, check_readings, reasons)] == list(
        reasons.values()
    )


def test_parses_and_validates_dates(spark):
    valid = {
        "2024-01-01T10:15": datetime(2024, 1, 1, 10, 15),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500000),
        "2024-01-01T10:15:30.123456789": datetime(2024, 1, 1, 10, 15, 30, 123456),
    }
    invalid = ["", "now", "2023-02-29T00:00", "2024-01-01T24:00", "2024-01-01T10:15:60"]
    invalid += [
        "2024-01-01 10:15",
        "2024-1-1T10:15",
        "2024-01-01T10:15.5",
        "2024-01-01T10:15:30.",
    ]
    invalid += ["2024-01-01T10:15:30.1234567890", "2024-01-01T10:15\n"]
    values = (
        compact_json({"station": "A", "location": "B", "type": "", "date": date})
        for date in [*valid, *invalid]
    )
    rows = checked(spark, check_alerts, [(None, value) for value in values])

    assert [row.reason for row in rows] == [None] * len(valid) + ["bad_date"] * len(
        invalid
    )
    assert [row.date for row in rows[: len(valid)]] == list(valid.values())


def test_feed_ids_must_be_json_integers(spark):
    reasons = {"7": None, str(-(2**63)): None, "null": "missing_field"}
    reasons |= dict.fromkeys(
        ['"7"', "7.0", "7e0", "true", "[7]", "{}", str(2**63)], "bad_id"
    )
    values = [
        f'{{"payload":{{"id":{text},"name":"A","location":"B"}}}}' for text in reasons
    ]
    rows = checked(spark, check_feed, [("ignored", value) for value in values])

    assert [row.reason for row in rows] == list(reasons.values())
    assert [row.station_id for row in rows[:2]] == [7, -(2**63)]


def test_feed_payload_must_be_json_object(spark):
    payload = '{"id":7,"name":"A","location":"B"}'
    values = [
        f'{{"payload":{text}}}'
        for text in ("null", "7", f"[{payload}]", json.dumps(payload))
    ]
    rows = checked(spark, check_feed, [(None, value) for value in [payload, *values]])
    assert {row.reason for row in rows} == {"missing_field"}


EDGE_CASE_FRAGMENTS = st.sampled_from(
    ['"', "\\", '","location":"', '"temperature":5,', "}", "\n", "é"]
)
TEXTS = st.text() | st.lists(EDGE_CASE_FRAGMENTS, max_size=4).map("".join)


@pytest.mark.alone
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=30, max_size=30))
def test_arbitrary_text_round_trips_through_compact_and_spaced_json(spark, labels):
    payloads = [
        {"station": station, "location": location, "temperature": "1"}
        for station, location in labels
    ]
    records = [
        ("1", serialize(payload))
        for serialize in (compact_json, json.dumps)
        for payload in payloads
    ]
    rows = checked(spark, check_readings, records)
    assert [(row.station, row.location) for row in rows] == labels * 2


def test_filters_are_pushed_down_without_reparsing_json(spark, sources):
    readings_df = get_valid_records(
        check_readings(read_topic(spark, sources["small"], READINGS))
    )
    filtered_df = readings_df.filter("temp > 3 AND station != '' AND seq > 5").select(
        "location"
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()

    assert plan.count("from_json(") == 1
    assert "GreaterThan(seq,5)" in plan
    assert "arrived_at" not in plan
