"""Check that batch jobs that write output are idempotent and can consume each other's output."""

import json
from datetime import datetime, timedelta

import pytest

from isotherm.jobs import all_jobs
from isotherm.operators.records import (
    get_valid_records,
    check_alerts,
    check_feed,
    check_readings,
)
from isotherm.plans import (
    catalog,
    derive,
    ingest,
    pairs,
    quality,
    reports,
    retention,
    temperatures,
)
from isotherm.rules import Rules
from isotherm.sources.inputs import load_readings
from isotherm.sources.storage import Folder
from isotherm.sources.warehouse import quarantine_table, readings_table
from isotherm.streaming.application import run_application, run_from_catalog
from isotherm.streaming.recovery import recover_lost_polls
from isotherm.streaming.reports import stream_all_results
from tests.comparing import assert_matches_sql
from tests.networks import Network, at, make_edge_case_network

INCREMENTAL_JOBS = [
    "ingest_station_feed",
    "ingest_readings",
    "ingest_alerts",
    "ingest_rejects",
    "repair_rejected_readings",
    "publish_readings",
    "merge_feed_into_catalog",
    "alert_reading_pairs",
    "merge_daily_station_stats",
    "expire_old_readings",
]


@pytest.mark.parametrize("name", INCREMENTAL_JOBS)
def test_rerun_is_incremental_and_idempotent(spark, tmp_path, name):
    job = all_jobs()[name]
    network = make_edge_case_network(seed=3, size=300)
    source, output = tmp_path / "in", tmp_path / "out"
    job(spark, network.write(source, share=0.5), str(output))
    job(spark, network.write(source), str(output))
    files_before = sorted(output.rglob("*.parquet"))

    assert_matches_sql(job(spark, str(source), str(output)), job, str(source))
    assert sorted(output.rglob("*.parquet")) == files_before


def test_analyses_run_on_ingested_tables(spark, sources, tmp_path):
    raw_path = sources["awkward"]
    warehouse_path = str(tmp_path)
    for job in (
        ingest.ingest_station_feed,
        ingest.ingest_readings,
        ingest.ingest_alerts,
    ):
        job(spark, raw_path, warehouse_path)

    rejected_df = (
        quarantine_table(Folder(spark, warehouse_path)).read().drop("arrived_at")
    )
    assert_matches_sql(rejected_df, ingest.ingest_rejects, raw_path)
    for job in (reports.station_report, quality.feed_reconciliation):
        assert_matches_sql(job(spark, warehouse_path), job, raw_path)


def test_each_reading_is_either_stored_or_quarantined_after_repair(
    spark, sources, tmp_path
):
    repaired_df = ingest.repair_rejected_readings(
        spark, sources["awkward"], str(tmp_path)
    )
    stored_df = readings_table(Folder(spark, tmp_path)).read().select("seq")
    unrepaired_df = ingest.read_unrepaired_records(spark, str(tmp_path)).select("seq")
    raw_df = spark.read.parquet(f"{sources['awkward']}/reading_records.parquet").select(
        "seq"
    )

    assert not repaired_df.isEmpty()
    assert repaired_df.select("seq").exceptAll(stored_df).isEmpty()
    assert sorted(stored_df.union(unrepaired_df).collect()) == sorted(raw_df.collect())


def test_late_arriving_poll_does_not_overwrite_newer_catalog_entry(spark, tmp_path):
    for folder, seconds, name in [("first", 60, "New name"), ("second", 0, "Old name")]:
        network = Network()
        network.station(1, "Listed name", "North")
        network.poll(1, at(seconds), name)
        source = network.write(tmp_path / folder)
        merged_df = catalog.merge_feed_into_catalog(
            spark, source, str(tmp_path / "out")
        )
    assert merged_df.collect() == [(1, "New name", "North", "updated")]


def test_daily_merge_is_idempotent_and_rejects_out_of_order_loads(
    spark, sources, tmp_path
):
    job = temperatures.merge_daily_station_stats
    source = sources["awkward"]
    job(spark, source, str(tmp_path))
    assert_matches_sql(job(spark, source, str(tmp_path)), job, source)

    table = temperatures.daily_stats_table(Folder(spark, tmp_path))
    with pytest.raises(ValueError, match="too late"):
        temperatures.merge_daily_load(table, load_readings(spark, source), 0)


@pytest.mark.parametrize("second_id", [1, None])
def test_rejects_catalog_with_duplicate_or_null_ids(spark, tmp_path, second_id):
    network = Network()
    network.station(1, "Alpha", "North")
    network.station(second_id, "Beta", "North")
    with pytest.raises(ValueError, match="filled and unique"):
        catalog.station_catalog(
            spark, network.write(tmp_path / "in"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_published_catalog_parses_as_feed(spark, sources):
    stations_df = catalog.station_catalog(spark, sources["awkward"])
    for row in stations_df.collect():
        payload = {"id": row.station_id, "name": row.station, "location": row.location}
        assert json.loads(row.record_value) == {"payload": payload}

    polls_df = get_valid_records(check_feed(stations_df.select("record_value")))
    usable_df = stations_df.filter("usable").select(polls_df.columns)
    assert sorted(polls_df.collect()) == sorted(usable_df.collect())


@pytest.mark.parametrize(
    ("typed", "publish", "check"),
    [
        (derive.derive_readings, derive.publish_readings, check_readings),
        (derive.derive_alerts, derive.publish_alerts, check_alerts),
    ],
    ids=["readings", "alerts"],
)
def test_published_records_round_trip(spark, sources, typed, publish, check):
    parsed_df = get_valid_records(check(publish(spark, sources["awkward"])))
    assert sorted(parsed_df.collect()) == sorted(
        typed(spark, sources["awkward"]).collect()
    )


def test_pairs_are_recomputed_when_rules_change(spark, sources, tmp_path):
    job = pairs.alert_reading_pairs
    source = sources["awkward"]
    for previous_rules in (
        Rules(as_of=datetime(2024, 1, 12)),
        Rules(window=timedelta(seconds=60)),
    ):
        job(spark, source, str(tmp_path), previous_rules)
        assert_matches_sql(job(spark, source, str(tmp_path)), job, source)
    stored_df = spark.read.parquet(str(tmp_path / "pairs"))
    assert stored_df.columns[-2:] == ["day", "batch"]
    assert_matches_sql(stored_df.drop("day", "batch"), job, source)


def test_ingests_records_with_out_of_order_seq(spark, tmp_path):
    network, output = Network(), str(tmp_path / "out")
    for seq, temperature in ((5, "1"), (3, "2"), (4, "n/a")):
        network.reading(1, at(0), temperature, seq=seq)
        stored_df = ingest.ingest_readings(
            spark, network.write(tmp_path / "in"), output
        )
    assert sorted(stored_df.select("seq", "temp").collect()) == [(3, 2), (5, 1)]
    assert [
        row.seq for row in ingest.read_unrepaired_records(spark, output).collect()
    ] == [4]


def test_rerun_completes_interrupted_expiry(spark, sources, tmp_path, monkeypatch):
    job = retention.expire_old_readings
    source = sources["awkward"]
    calls = []
    original_adopt_batches = retention.adopt_batches

    def fail_on_third_call(*folders):
        calls.append(folders)
        if len(calls) == 3:
            raise OSError("lost")
        original_adopt_batches(*folders)

    monkeypatch.setattr(retention, "adopt_batches", fail_on_third_call)
    with pytest.raises(OSError, match="lost"):
        job(spark, source, str(tmp_path), retention=timedelta(days=12))
    result_df = job(spark, source, str(tmp_path))
    assert_matches_sql(result_df, job, source)
    stored_df = spark.read.parquet(str(tmp_path / "readings"))
    assert stored_df.count() == result_df.filter("tier = 'raw'").count()


SENSOR_EXPRESSIONS = {"temp": "station_id * 1.5", "state": "'red'", "date": "ts"}


def write_small_catalog(folder):
    network = Network()
    network.station(2, "Alpha", "North")
    network.station(3, None, "North")
    return network.write(folder)


def figures(results_df):
    return {(row.report, row.field): row.n or row.temp for row in results_df.collect()}


def test_application_runs_on_published_catalog(spark, tmp_path):
    source = write_small_catalog(tmp_path / "in")
    feed_path = str(tmp_path / "feed")
    for seconds in (0, 0, 5):
        catalog.station_catalog(spark, source, feed_path, poll_time=at(seconds))
    metrics = figures(
        run_application(spark, feed_path, str(tmp_path / "out"), **SENSOR_EXPRESSIONS)
    )
    assert (metrics[1, "count"], metrics[11, "averageTemp"]) == (2, 3.0)
    rejected_rows = quarantine_table(Folder(spark, tmp_path / "out")).read().collect()
    assert [row.reason for row in rejected_rows] == ["missing_field"] * 2


def test_new_catalog_poll_updates_reports_incrementally(spark, tmp_path):
    source = write_small_catalog(tmp_path / "in")
    output = str(tmp_path / "out")
    for poll_times in ([at(0)], [at(0), at(60)]):
        metrics = figures(
            run_from_catalog(
                spark, source, output, poll_times=poll_times, **SENSOR_EXPRESSIONS
            )
        )
        assert metrics[1, "count"] == metrics[6, "count"] == len(poll_times)


def test_reports_run_on_published_topics(spark, sources, tmp_path):
    for job in (derive.publish_readings, derive.publish_alerts):
        job(spark, sources["awkward"], str(tmp_path))
    for job in (stream_all_results, reports.backfill_all_results):
        assert_matches_sql(
            job(spark, str(tmp_path)), run_application, sources["awkward"]
        )


def test_lost_poll_recovery_is_idempotent(spark, tmp_path):
    network, output = Network(), tmp_path / "out"
    network.poll(1, at(0), sensor_temp=4.25, sensor_state="red")
    network.poll(1, at(0), sensor_temp=-9.0)
    network.poll(1, at(60), sensor_temp=30.0, sensor_state=None)
    network.reading(1, at(60), "31")
    network.alert(1, at(0))
    for _ in range(2):
        files_before = sorted(output.rglob("*.parquet"))
        metrics = figures(
            recover_lost_polls(spark, network.write(tmp_path / "in"), str(output))
        )
        metric_keys = [(1, "count"), (6, "count"), (3, "maxTemp"), (9, "minTemp")]
        assert [metrics[key] for key in metric_keys] == [2, 1, 31, 4.2]
    assert sorted(output.rglob("*.parquet")) == files_before
