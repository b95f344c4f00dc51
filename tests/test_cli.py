import inspect
from datetime import datetime, timedelta

import pytest

from isotherm import cli
from isotherm.functions.clock import PINNED_TIME_ENV_VAR
from isotherm.jobs import all_jobs
from isotherm.rules import Rules
from isotherm.sources.storage import Folder
from isotherm.sources.tables import SnapshotTable


def parse_job_arguments(*argv):
    return cli.get_job_arguments(
        cli.build_parser().parse_args([*argv, "--source", "in"])
    )


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *argv: cli.main([str(arg) for arg in argv])


def test_every_job_requires_only_source_argument():
    parser = cli.build_parser()
    assert "run_application" in parser.format_help()
    for name, job in all_jobs().items():
        args = parser.parse_args([name, "--source", "in"])
        inspect.signature(job).bind("spark", **cli.get_job_arguments(args))


def test_parses_arguments_into_rules_and_stream_options():
    job_args = parse_job_arguments(
        *"run_application --window 1.5m --lookback 7d --as-of 2024-05-01T06:00 --every 30s".split(),
        *"--reader maxFilesPerTrigger=9 --alert-type amber".split(),
    )
    as_of = datetime(2024, 5, 1, 6)
    assert job_args["rules"] == Rules(
        timedelta(seconds=90), timedelta(days=7), as_of, "amber"
    )
    assert job_args["options"].every == timedelta(seconds=30)
    assert job_args["options"].reader == {"maxFilesPerTrigger": "9"}


def test_as_of_defaults_to_none_for_streaming_and_now_for_batch(monkeypatch):
    monkeypatch.delenv(PINNED_TIME_ENV_VAR)
    assert parse_job_arguments("stream_all_results")["rules"].as_of is None
    assert parse_job_arguments("recent_red_alerts")["rules"].as_of.year > 2024


def test_rejects_duration_without_unit(capsys):
    with pytest.raises(SystemExit):
        parse_job_arguments("red_alert_min_temp", "--window", "10")
    assert "invalid duration" in capsys.readouterr().err


def test_result_is_printed_or_written_to_output(spark, run, sources, tmp_path, capsys):
    run("alert_count_by_type", "--source", sources["small"])
    assert "alert_count" in capsys.readouterr().out

    job_name = "hottest_stations_by_location"
    run(job_name, "--source", sources["small"], "--top", 1, "--output", tmp_path)
    stored_df = SnapshotTable(Folder(spark, tmp_path / job_name)).read()
    assert {row.position for row in stored_df.collect()} == {1}
