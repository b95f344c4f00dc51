"""End-to-end streaming pipeline: station feed to readings and alerts, then to all reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from isotherm.functions.clock import current_time
from isotherm.functions.temperature import is_finite
from isotherm.operators.derive import (
    ON_ARRIVAL,
    SENSOR_STATE,
    SENSOR_TEMP,
    alert_records,
    reading_records,
    to_alerts,
    to_readings,
)
from isotherm.operators.grouping import union_by_name
from isotherm.operators.incremental import exclude_stored_rows
from isotherm.operators.records import (
    get_valid_records,
    check_alerts,
    check_feed,
    check_readings,
    deduplicate_by_seq,
    get_rejected_records,
)
from isotherm.operators.reporting import to_result_metrics
from isotherm.plans.catalog import station_catalog
from isotherm.reports import ALL_REPORTS
from isotherm.rules import DEFAULT_RULES, Rules
from isotherm.sources import topics
from isotherm.sources.results import ResultTopics
from isotherm.sources.storage import cached, together
from isotherm.sources.tables import Table
from isotherm.sources.warehouse import quarantine_table
from isotherm.streaming.arrivals import validate_arrivals
from isotherm.streaming.job import StreamJob, StreamOptions
from isotherm.streaming.reports import add_report_stages


@dataclass(frozen=True)
class Derivation:
    """A transform from valid polls to ``records``, with its quarantine predicate and ``reason``."""

    records: Callable[[DataFrame], DataFrame]
    fails: str
    reason: str


def build_reading_derivation(temp: str) -> Derivation:
    reject_condition = f"NOT {is_finite(f'double({temp})')}"
    return Derivation(
        lambda polls_df: reading_records(to_readings(polls_df, temp)),
        reject_condition,
        "no_temperature",
    )


def build_alert_derivation(state: str, date: str) -> Derivation:
    reject_condition = f"({state}) IS NULL"
    return Derivation(
        lambda polls_df: alert_records(to_alerts(polls_df, state, date)),
        reject_condition,
        "no_state",
    )


def run_application(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    options: StreamOptions | None = None,
    temp: str = SENSOR_TEMP,
    state: str = SENSOR_STATE,
    date: str = ON_ARRIVAL,
) -> DataFrame:
    """Publish a reading and an alert per poll, and incrementally update all eleven reports.

    The first query derives and publishes the records. Downstream queries stream the published
    topics just as they would an external producer's. ``temp``, ``state`` and ``date`` are SQL
    expressions over the poll columns, so the feed only needs id, name and location.
    """
    job = StreamJob(
        spark, "application", source, output, options, rules, temp, state, date
    )
    return _run_service(
        job,
        rules,
        [build_reading_derivation(temp), build_alert_derivation(state, date)],
    )


def run_from_catalog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    options: StreamOptions | None = None,
    temp: str = SENSOR_TEMP,
    state: str = SENSOR_STATE,
    date: str = ON_ARRIVAL,
    poll_times: Sequence[datetime] | None = None,
) -> DataFrame:
    """Poll the catalog into the feed topic, now or at ``poll_times``, and run the pipeline on it.

    The catalog has no measurements, so pass ``temp``, ``state`` and ``date`` as SQL expressions
    over ``station_id``, ``station``, ``location`` and ``ts``. Rerunning with the same ``output``
    adds the new polls to the existing reports.
    """
    job = StreamJob(
        spark, "catalog service", source, output, options, rules, temp, state, date
    )
    for poll_time in poll_times or [current_time()]:
        station_catalog(
            spark, source, job.folder.path, job.options.forward_to, poll_time
        )
    job.source = job.folder.path
    return _run_service(
        job,
        rules,
        [build_reading_derivation(temp), build_alert_derivation(state, date)],
    )


def stream_derive_readings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions | None = None,
    temp: str = SENSOR_TEMP,
) -> DataFrame:
    """Publish one reading per feed poll, keyed by station id, and return the decoded readings."""
    job = StreamJob(spark, "derive readings", source, output, options, temp)
    _add_derivation_stage(job, [build_reading_derivation(temp)])
    job.run()
    return check_readings(topics.READINGS.published_in(job.folder).read()).selectExpr(
        "seq",
        "ts",
        "record_key",
        "station",
        "location",
        "temp_text AS temperature",
        "record_value",
    )


def stream_derive_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions | None = None,
    state: str = SENSOR_STATE,
    date: str = ON_ARRIVAL,
) -> DataFrame:
    """Publish one dated alert per poll, keyed by station id, and return the decoded alerts."""
    job = StreamJob(spark, "derive alerts", source, output, options, state, date)
    _add_derivation_stage(job, [build_alert_derivation(state, date)])
    job.run()
    return check_alerts(topics.ALERTS.published_in(job.folder).read()).selectExpr(
        "seq", "ts", "record_key", "station", "location", "type", "date", "record_value"
    )


def _run_service(
    job: StreamJob, rules: Rules, derivations: Sequence[Derivation]
) -> DataFrame:
    _add_derivation_stage(job, derivations)
    readings_df, alerts_df = (
        topic.published_in(job.folder).stream()
        for topic in (topics.READINGS, topics.ALERTS)
    )
    add_report_stages(
        job, ALL_REPORTS, validate_arrivals(readings_df, alerts_df, rules), rules
    )
    job.run()
    return to_result_metrics(ResultTopics(job.folder, ALL_REPORTS).current())


def _add_derivation_stage(job: StreamJob, derivations: Sequence[Derivation]) -> None:
    """Add the derive stage, deduplicating the at-least-once feed by seq against ``seen_polls``."""
    seen_polls = Table(
        job.folder / "seen_polls", "seq bigint, ts timestamp", dated_by="ts"
    )
    quarantine = quarantine_table(job.folder)
    checks_sql = ", ".join(
        f"IF({derivation.fails}, '{derivation.reason}', NULL)"
        for derivation in derivations
    )
    reasons_expr = (
        f"IF(reason IS NULL, array_compact(array({checks_sql})), array(reason))"
    )

    def derive_batch(batch_df: DataFrame, batch_id: int) -> None:
        with (
            cached(deduplicate_by_seq(batch_df)) as polls_df,
            cached(
                exclude_stored_rows(polls_df, seen_polls, ["seq"], batch_id)
            ) as new_df,
            together(job.spark) as submit,
        ):
            rejected_df = new_df.selectExpr(
                "* EXCEPT (reason)", f"explode({reasons_expr}) AS reason"
            )
            submit(seen_polls.append, new_df, batch_id)
            submit(
                quarantine.append,
                get_rejected_records(rejected_df, topics.FEED.name),
                batch_id,
            )
            job.publish(
                union_by_name(
                    *(
                        derivation.records(get_valid_records(new_df))
                        for derivation in derivations
                    )
                ),
                batch_id,
            )

    job.add_stage("derive", check_feed(job.topic(topics.FEED)), derive_batch)
