"""Check the eleven reports on ``make_example_network`` data against hand-calculated results."""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from isotherm.functions.clock import PINNED_TIME_ENV_VAR
from isotherm.plans import reports as jobs
from isotherm.reports import ALL_REPORTS
from isotherm.rules import Rules
from isotherm.sources.results import ResultTopics
from isotherm.sources.storage import Folder
from isotherm.sources.tables import SnapshotTable
from isotherm.streaming.reports import (
    stream_all_results,
    stream_recent_alert_max_temp_by_location,
)
from tests.comparing import assert_same_rows
from tests.networks import Network, at

RULES = Rules(as_of=datetime(2024, 1, 1, 12))

EXPECTED_TABLES = {
    1: [("Alpha", 4), ("Beta", 1), ("Delta", 1), ("Gamma", 1)],
    2: [("North", 4), ("South", 1), ("West", 1), ("East", 1)],
    3: [
        ("Alpha", -9.8, 40.0),
        ("Beta", 30.0, 30.0),
        ("Delta", 0.0, 0.0),
        ("Gamma", -5.5, -5.5),
    ],
    4: [
        ("North", 14.36, 86),
        ("South", 32, 32),
        ("West", 104, 104),
        ("East", 22.1, 22.1),
    ],
    5: [("Alpha", 2), ("Beta", 1), ("Delta", 1), ("Gamma", 1)],
    6: [("green", 1), ("red", 4)],
    7: [("Alpha", 10.0), ("Gamma", -5.5)],
    8: [("North", 30.0)],
    9: [("red", -5.5)],
    10: [("Alpha", 15.05), ("Beta", 30.0), ("Delta", 0.0), ("Gamma", -5.5)],
    11: [("Alpha", (10 + 20 + 20) / 3)],
}
EXPECTED_RECORD_SUBSET = {
    ("results-requirement-1", "Alpha", '{"station":"Alpha","count":4}'),
    ("results-requirement-2", "East", '{"location":"East","count":1}'),
    ("results-requirement-3", "Gamma", '{"station":"Gamma","minTemp":"-5.5"}'),
    ("results-requirement-3", "Alpha", '{"station":"Alpha","maxTemp":"40.0"}'),
    (
        "results-requirement-4",
        "North",
        '{"location":"North","minTemperature":"14.359999"}',
    ),
    ("results-requirement-4", "North", '{"location":"North","maxTemperature":"86.0"}'),
    ("results-requirement-5", "Alpha", '{"station":"Alpha","count":2}'),
    ("results-requirement-6", "green", '{"type":"green","count":1}'),
    ("results-requirement-7", "Alpha", '{"station":"Alpha","minTemperature":"10,0"}'),
    ("results-requirement-8", "North", '{"location":"North","maxTemp":"30.0"}'),
    ("results-requirement-9", "red", '{"minTemp":"-5,5"}'),
    ("results-requirement-10", "Beta", '{"station":"Beta","averageTemp":"30.0"}'),
    (
        "results-requirement-11",
        "Alpha",
        '{"station":"Alpha","averageTemp":"16.666666666666668"}',
    ),
}


def test_backfill_writes_each_report_and_overwrites_previous_output(
    spark, sources, tmp_path
):
    source = sources["by hand"]
    jobs.backfill_all_results(
        spark, source, str(tmp_path), Rules(window=timedelta(hours=9))
    )
    jobs.backfill_all_results(spark, source, str(tmp_path), RULES)

    reports_dir = Folder(spark, tmp_path) / "reports"
    for report in ALL_REPORTS:
        rows = spark.read.parquet((reports_dir / report.name).path).collect()
        assert_same_rows([tuple(row) for row in rows], EXPECTED_TABLES[report.number])
        assert pq.read_table((reports_dir / report.name).path).num_rows == len(rows)
    rejected_rows = SnapshotTable(reports_dir / "quarantine").read().collect()
    assert [row.reason for row in rejected_rows] == ["bad_temperature"]


@pytest.mark.parametrize("job", [jobs.publish_results, stream_all_results])
def test_published_records_match_consumer_format(spark, sources, tmp_path, job):
    source = sources["by hand"]
    job(spark, source, str(tmp_path), RULES)

    records = {
        (report.topic, row.record_key, row.record_value)
        for report in ALL_REPORTS
        for row in spark.read.parquet(str(tmp_path / report.topic)).collect()
    }
    assert records >= EXPECTED_RECORD_SUBSET
    assert len(records) == sum(
        len(row) - 1 for rows in EXPECTED_TABLES.values() for row in rows
    )


def test_republishing_supersedes_previous_results(spark, sources, tmp_path):
    source = sources["by hand"]
    jobs.publish_results(spark, source, str(tmp_path), Rules(window=timedelta(hours=9)))
    published_df = jobs.publish_results(spark, source, str(tmp_path), RULES)

    current_df = ResultTopics(Folder(spark, tmp_path), ALL_REPORTS).current()
    assert published_df.count() == current_df.count()
    assert current_df.filter("report = 9").first().temp == -5.5


def test_reports_apply_custom_rules(spark, sources):
    source = sources["by hand"]

    def run(job, **overrides):
        return sorted(
            map(
                tuple,
                job(spark, source, Rules(as_of=RULES.as_of, **overrides)).collect(),
            )
        )

    assert run(jobs.red_alert_min_temp, alert_type="green") == [("green", 30.0)]
    assert run(jobs.red_alert_min_temp, alert_type="it's \\ absent") == []
    assert run(jobs.red_alert_min_temp, window=timedelta(seconds=10.001)) == [
        ("red", -9.8)
    ]
    avg_temp_job = jobs.recent_red_alert_avg_temp_by_station
    assert run(avg_temp_job, window=timedelta(0)) == [("Alpha", 10.0)]
    assert run(avg_temp_job, lookback=timedelta(hours=1)) == [("Alpha", 20.0)]


def test_rules_reject_negative_window():
    with pytest.raises(ValueError, match="negative"):
        Rules(window=timedelta(seconds=-1))


@pytest.mark.parametrize(
    "job",
    [jobs.recent_alert_max_temp_by_location, stream_recent_alert_max_temp_by_location],
)
def test_lookback_uses_current_time_by_default(spark, tmp_path, monkeypatch, job):
    monkeypatch.delenv(PINNED_TIME_ENV_VAR)
    network = Network()
    for hours, location in ((1, "Recent"), (3, "Old")):
        event_time = datetime.now(UTC) - timedelta(hours=hours)
        network.alert(1, event_time)
        network.reading(1, event_time, "5", location=location)
    assert job(spark, network.write(tmp_path)).select("location").collect() == [
        ("Recent",)
    ]


def test_drift_reports_stale_streaming_results(spark, tmp_path):
    network, output = Network(), str(tmp_path / "out")
    network.reading(1, at(0), " -9,8")
    network.alert(1, at(5), "green")
    stream_all_results(spark, source := network.write(tmp_path / "in"), output)
    assert jobs.published_result_drift(spark, source, output).collect() == []

    network.alert(1, at(60), "amber")
    drift_df = jobs.published_result_drift(
        spark, network.write(tmp_path / "in"), output
    )
    assert sorted(drift_df.collect()) == [
        (5, "Alpha", "count", 1, 2),
        (6, "amber", "count", None, 1),
    ]
