"""Check shuffles, scans and predicate pushdown in the query plans of expensive jobs."""

import re

import pytest

from isotherm.jobs import all_jobs
from tests.networks import Network, at
from tests.plans import (
    plan_of,
    get_pushed_filters,
    get_shuffled_columns,
    watched_session,
)


def capture_job_dataframes(spark, sources, name):
    with watched_session(spark) as (session, written_dfs):
        result_df = all_jobs()[name](session, sources["awkward"])
    return [*written_dfs, result_df]


@pytest.mark.parametrize(
    "name",
    [
        "red_alert_min_temp_by_station",
        "recent_alert_max_temp_by_location",
        "red_alert_min_temp",
        "recent_red_alert_avg_temp_by_station",
    ],
)
def test_readings_are_filtered_by_time_and_station_before_any_shuffle(
    spark, sources, name
):
    dfs = capture_job_dataframes(spark, sources, name)
    (scan_df,) = [df for df in dfs if "reading_records" in str(df.inputFiles())]
    assert "GreaterThanOrEqual(ts" in get_pushed_filters(scan_df, "record_value")
    assert "LeftSemi" in plan_of(scan_df)
    assert not any("temp" in columns for columns in get_shuffled_columns(scan_df))


@pytest.mark.parametrize(
    "name",
    ["backfill_late_pairs", "ingest_quality_by_day", "resend_inflation_by_station"],
)
def test_raw_json_is_not_shuffled(spark, sources, name):
    shuffles = [
        columns
        for df in capture_job_dataframes(spark, sources, name)
        for columns in get_shuffled_columns(df)
    ]
    assert shuffles and not any("record_value" in columns for columns in shuffles)


@pytest.mark.parametrize(
    "name", ["ingest_quality_by_day", "resend_inflation_by_station"]
)
def test_deduplication_skips_map_side_aggregation(spark, tmp_path, name):
    network = Network()
    for seconds in range(50):
        network.reading(1, at(seconds), 20)
        network.alert(1, at(seconds))
    plan = plan_of(all_jobs()[name](spark, network.write(tmp_path)))
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(.*\b(?:content|seq|_grouping).*\n(.*)", plan
    )
    assert shuffle_inputs and not any("Aggregate" in node for node in shuffle_inputs)


@pytest.mark.parametrize(
    "name", ["ingest_readings", "ingest_alerts", "ingest_station_feed"]
)
def test_ingest_reads_topic_once_without_caching(spark, sources, name):
    dfs = capture_job_dataframes(spark, sources, name)
    assert sum(sources["awkward"] in str(df.inputFiles()) for df in dfs) == 1
    assert not any("InMemoryRelation" in plan_of(df) for df in dfs)


def test_watched_session_captures_streaming_writes(spark, sources):
    dfs = capture_job_dataframes(spark, sources, "stream_all_results")
    assert any("Window" in plan_of(df) for df in dfs)


def test_backlog_is_written_to_journal_without_shuffle_or_raw_fields(
    spark, sources, tmp_path
):
    with watched_session(spark) as (session, written_dfs):
        all_jobs()["stream_all_results"](session, sources["awkward"], str(tmp_path))
    (journal_df,) = [df for df in written_dfs if {"is_late", "day"} <= set(df.columns)]
    assert get_shuffled_columns(journal_df) == []
    assert not any("_step" in df.columns for df in written_dfs)

    valid_df = spark.read.parquet(str(tmp_path / "journal")).filter("reason IS NULL")
    assert valid_df.select("record_key", "arrived_at").distinct().collect() == [
        (None, None)
    ]
