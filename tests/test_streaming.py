"""Tests for streaming jobs across restarts, crashes, late data and multiple micro-batches."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from isotherm.plans.pairs import alert_reading_pairs, backfill_late_pairs
from isotherm.plans.reports import (
    WIDE_RULES,
    publish_results,
    wide_window_alert_results,
)
from isotherm.reports import ALL_REPORTS, PAIR_REPORTS
from isotherm.rules import Rules
from isotherm.sources import topics
from isotherm.sources.results import ResultTopics
from isotherm.sources.storage import Folder
from isotherm.sources.tables import Table
from isotherm.sources.warehouse import pairs_table, quarantine_table
from isotherm.streaming import StreamOptions
from isotherm.streaming.alerts import (
    stream_alert_reading_pairs,
    stream_red_alert_bursts,
    stream_unmatched_alerts,
)
from isotherm.streaming.application import run_application
from isotherm.streaming.job import StreamJob
from isotherm.streaming.reports import stream_alert_count_by_type, stream_all_results
from tests.comparing import assert_matches_sql, query_valid_records
from tests.networks import Network, at, make_edge_case_network

RESUMABLE_JOBS = [
    "run_application",
    "stream_all_results",
    "stream_derive_readings",
    "stream_station_stats",
    "stream_alert_count_by_type",
    "stream_red_alert_min_temp_by_station",
    "stream_recent_on_arrival_results",
    "stream_dedupe_readings",
    "stream_catalog_station_stats",
    "stream_station_current_state",
    "stream_hourly_temp_by_location",
    "stream_unmatched_alerts",
    "stream_red_alert_bursts",
    "stream_last_hour_red_temp_by_location",
]


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between write and commit."""
    for commits_dir in output_dir.glob("_checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda entry: int(entry.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_wide_window_join_matches_across_micro_batches(spark, tmp_path):
    network = make_edge_case_network(seed=4, size=200)
    for fraction in (0.5, 1):
        input_dir = network.write(tmp_path / "in", fraction)
        stream_all_results(spark, input_dir, str(tmp_path / "out"), WIDE_RULES)

    current_df = ResultTopics(Folder(spark, tmp_path / "out"), PAIR_REPORTS).current()
    actual = current_df.selectExpr(
        "report", "record_key AS group_key", "temp", "n AS pair_count"
    )
    assert_matches_sql(actual, wide_window_alert_results, input_dir)


@pytest.mark.alone
def test_application_runs_until_stop_is_requested(spark, tmp_path):
    network = Network()
    output = Folder(spark, tmp_path / "out")
    network.poll(1, at(0), sensor_temp=4.0, sensor_state=None)
    input_dir = network.write(tmp_path / "in")
    options = StreamOptions(every=timedelta(milliseconds=200))

    def wait_for(condition):
        deadline = time.monotonic() + 180
        while ResultTopics(output, ALL_REPORTS).read().filter(condition).isEmpty():
            assert not future.done() and time.monotonic() < deadline
            time.sleep(1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            run_application, spark, input_dir, output.path, options=options
        )
        try:
            wait_for("report = 1 AND n = 1")
            network.poll(1, at(10), sensor_temp=None, sensor_state="red")
            network.write(tmp_path / "in")
            wait_for("report = 9 AND temp = 4")
        finally:
            options.stop.set()

    assert future.result().filter("report = 1").first().n == 1
    assert not spark.streams.active
    reasons = sorted(quarantine_table(output).read().select("seq", "reason").collect())
    assert reasons == [(1, "no_state"), (2, "no_temperature")]


@pytest.mark.alone
def test_stage_failure_stops_all_queries(spark, sources):
    job = StreamJob(
        spark, "doomed", sources["small"], None, StreamOptions(timedelta(seconds=1))
    )
    job.add_stage("healthy", job.topic(topics.ALERTS), lambda df, batch_id: None)
    job.add_stage(
        "failing", job.topic(topics.ALERTS), lambda df, batch_id: df.select("absent")
    )
    with pytest.raises(StreamingQueryException, match="absent"):
        job.run()
    assert not spark.streams.active


def test_resume_rejects_different_job_or_rules(spark, sources, tmp_path):
    stream_all_results(spark, sources["empty"], str(tmp_path))
    with pytest.raises(ValueError, match="holds the output"):
        stream_all_results(
            spark, sources["empty"], str(tmp_path), Rules(alert_type="amber")
        )
    with pytest.raises(ValueError, match="holds the output"):
        stream_alert_count_by_type(spark, sources["empty"], str(tmp_path))
    with pytest.raises(ValueError, match="belongs to a streaming job"):
        publish_results(spark, sources["empty"], str(tmp_path))


def test_stream_rejects_existing_tables_without_checkpoints(spark, sources, tmp_path):
    publish_results(spark, sources["by hand"], str(tmp_path))
    with pytest.raises(ValueError, match="no checkpoints"):
        stream_all_results(spark, sources["by hand"], str(tmp_path))


def test_stream_join_evicts_old_state_and_backfill_adds_late_pairs(spark, tmp_path):
    network, output = Network(), str(tmp_path / "out")
    batches = [
        ([100], [89, 90, 100]),
        ([100, 1000], [95, 110, 111, 1000]),
        ([1001], [105, 991]),
    ]
    for alert_times, reading_times in batches:
        for seconds in alert_times:
            network.alert(1, at(seconds))
        for seconds in reading_times:
            network.reading(1, at(seconds), seconds)
        input_dir = network.write(tmp_path / "in")
        pairs = stream_alert_reading_pairs(spark, input_dir, output)

    # Only the reading at 105 arrived more than 21 seconds behind its topic's max event time.
    assert sorted(row.temp for row in pairs.collect()) == sorted(
        [90, 95, 100, 110, 991, 1000] * 2
    )
    state_reader = spark.read.format("statestore").option("joinSide", "left")
    state_rows = (
        state_reader.load(f"{output}/_checkpoints/match").select("value.temp").collect()
    )
    assert sorted(row.temp for row in state_rows) == [991, 1000]

    for _ in range(2):
        late_pairs = backfill_late_pairs(spark, input_dir, output)
        assert [row.temp for row in late_pairs.collect()] == [105, 105]
    assert_matches_sql(
        pairs_table(Folder(spark, output)).read(), alert_reading_pairs, input_dir
    )


def test_salting_applies_only_to_hot_stations_and_survives_restart(spark, tmp_path):
    network, output = Network(), str(tmp_path / "out")
    for alert_time, hot_reading_count in [(1, 7_000), (2, 8_000)]:
        for station_id, reading_count in [(-1, hot_reading_count), (2, 3)]:
            network.alert(station_id, at(alert_time))
            for index in range(reading_count):
                network.reading(station_id, at(index / 1e6), 20)
        input_dir = network.write(tmp_path / "in")
        stream_alert_reading_pairs(spark, input_dir, output)
    assert_matches_sql(
        pairs_table(Folder(spark, output)).read(), alert_reading_pairs, input_dir
    )

    reader = spark.read.format("statestore").option("joinSide", "right")
    state_df = reader.load(f"{output}/_checkpoints/match").select(
        "value.station_id", "value._lane"
    )
    salt_counts = dict(state_df.distinct().groupBy("station_id").count().collect())
    assert 3 <= salt_counts[-1] <= 5 and salt_counts[2] == 1


@pytest.mark.parametrize("chosen", [None, 3])
def test_stream_join_state_partitions_are_independent_of_session_config(
    spark, tmp_path, chosen
):
    cores = spark.sparkContext.defaultParallelism
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(cores + 5))
    network, output = Network(), tmp_path / "out"
    network.alert(1, at(0))
    network.reading(1, at(5), 20)
    input_dir = network.write(tmp_path / "in")
    partition_kwargs = {"state_partitions": chosen} if chosen else {}
    pairs = stream_alert_reading_pairs(
        session, input_dir, str(output), **partition_kwargs
    )

    assert [row.temp for row in pairs.collect()] == [20]
    assert len(list(output.glob("_checkpoints/match/state/0/[0-9]*"))) == (
        chosen or cores
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == str(cores + 5)


@pytest.mark.parametrize("reader", [{}, {"maxFilesPerTrigger": "6"}], ids=str)
def test_backlog_is_joined_with_bounded_state_regardless_of_file_mtimes(
    spark, sources, tmp_path, reader
):
    for topic in (topics.READINGS, topics.ALERTS):
        records = (
            pq.read_table(topic.path(sources["small"])).sort_by("seq").combine_chunks()
        )
        topic_dir = Path(topic.path(tmp_path))
        topic_dir.mkdir()
        for index, record_batch in enumerate(
            records.to_batches(len(records) // 12 + 1)
        ):
            pq.write_table(pa.table(record_batch), topic_dir / f"{index}.parquet")
            os.utime(topic_dir / f"{index}.parquet", (index * 5 % 12 + 1,) * 2)

    output = tmp_path / "out"
    file_rows = 600 // max(spark.sparkContext.defaultParallelism, 6)
    emitted_rows = stream_alert_reading_pairs(
        spark,
        str(tmp_path),
        str(output),
        options=StreamOptions(reader=reader),
        file_rows=file_rows,
    ).collect()
    actual = {row[:2] for row in emitted_rows}
    late_pairs = {
        row[:2] for row in backfill_late_pairs(spark, str(tmp_path)).collect()
    }
    expected = set(
        query_valid_records(
            sources["small"], "SELECT alert_seq, reading_seq FROM pairs"
        )
    )
    assert len(actual) == len(emitted_rows)
    assert expected - late_pairs <= actual <= expected

    checkpoint = output / "_checkpoints" / "match"
    state_reader = spark.read.format("statestore").option("joinSide", "left")
    batch_ids = [entry.name for entry in (checkpoint / "commits").glob("[0-9]*")]
    state_sizes = [
        state_reader.option("batchId", b).load(str(checkpoint)).count()
        for b in batch_ids
    ]
    ((reading_count,),) = query_valid_records(
        sources["small"], "SELECT count(*) FROM readings"
    )
    assert 0 < max(state_sizes) < reading_count / 3


def test_late_alert_merges_two_existing_bursts(spark, tmp_path):
    network = Network()
    midnight = 3600
    burst_sizes = []
    for alert_times in ([midnight - 600, midnight + 600], [midnight]):
        for seconds in alert_times:
            network.alert(1, at(seconds))
        input_dir = network.write(tmp_path / "in")
        bursts = stream_red_alert_bursts(spark, input_dir, str(tmp_path / "out"))
        burst_sizes.append([row.alert_count for row in bursts.collect()])
    assert burst_sizes == [[1, 1], [3]]


def test_late_reading_from_previous_day_removes_unmatched_alert(spark, tmp_path):
    network = Network()
    midnight = 3600
    output = str(tmp_path / "out")
    network.alert(1, at(midnight + 5))
    assert (
        stream_unmatched_alerts(spark, network.write(tmp_path / "in"), output).count()
        == 1
    )
    network.reading(1, at(midnight - 5), "1")
    assert (
        stream_unmatched_alerts(spark, network.write(tmp_path / "in"), output).count()
        == 0
    )
