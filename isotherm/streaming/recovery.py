"""Backfill the reading and alert topics from the retained feed."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators.derive import (
    alert_records,
    reading_records,
    to_alerts,
    to_readings,
)
from isotherm.operators.grouping import get_latest_per_key
from isotherm.operators.incremental import filter_unseen_records
from isotherm.operators.records import get_valid_records
from isotherm.operators.reporting import to_result_metrics
from isotherm.reports import ALL_REPORTS
from isotherm.rules import DEFAULT_RULES, Rules
from isotherm.sources import topics
from isotherm.sources.inputs import ALERTS, READINGS, load_feed
from isotherm.sources.results import ResultTopics
from isotherm.sources.storage import materialize
from isotherm.sources.warehouse import quarantine_table
from isotherm.streaming.arrivals import stream_topic_arrivals
from isotherm.streaming.job import StreamJob, StreamOptions
from isotherm.streaming.reports import add_report_stages


def recover_lost_polls(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Backfill missing readings and alerts from the feed, and update all reports.

    Retained records are copied to the two topics in ``output``. The feed is deduplicated to the
    first poll per station and timestamp, and any derived records missing from those topics are
    appended and also sent to ``options.forward_to``. Backfilled records get a ``seq`` below every
    retained one, so they cannot collide with future records. The reports then stream the
    backfilled topics.
    """
    job = StreamJob(spark, "recovery", source, output, options, rules)
    polls_df = materialize(
        get_latest_per_key(load_feed(spark, source), ["station_id", "ts"], ["~seq"])
    )
    for raw_input, derived_df, encode in (
        (READINGS, to_readings(polls_df), reading_records),
        (ALERTS, to_alerts(polls_df), alert_records),
    ):
        output_topic = raw_input.topic.published_in(job.folder)
        retained_df = topics.read_topic(spark, source, raw_input.topic)
        topics.append_records(
            filter_unseen_records(retained_df, output_topic.read()),
            raw_input.topic,
            job.folder,
        )

        missing_df = derived_df.join(
            get_valid_records(raw_input.check(output_topic.read())),
            ["station_id", "ts"],
            "left_anti",
        )
        (min_seq,) = output_topic.read().selectExpr("least(min(seq), 0)").first()
        backfill_df = materialize(missing_df).selectExpr(
            "* EXCEPT (seq)", f"{min_seq - 1} - monotonically_increasing_id() AS seq"
        )
        topics.append_records(
            encode(backfill_df), raw_input.topic, job.folder, job.options.forward_to
        )

    job.source = job.folder.path
    records_df = stream_topic_arrivals(job, rules)
    add_report_stages(job, ALL_REPORTS, records_df, rules, quarantine_table(job.folder))
    job.run()
    return to_result_metrics(ResultTopics(job.folder, ALL_REPORTS).current())
