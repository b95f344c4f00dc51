"""Incrementally maintain reports from the reading and alert topics, and publish their updates.

Running aggregates are kept in Spark's state store without a watermark, so late records are never
dropped. Each micro-batch publishes one update per changed key to the report's topic.

Spark does not support an unwindowed aggregation after a stream-stream join, so the pair reports
use three queries. The first writes each micro-batch's partial aggregates to the ``increments``
folder, and the third streams that folder and merges them. The first only matches on-time records,
whose matches are in the last few minutes of the journal. Late records can span days, so the second
query matches them on a longer trigger interval, scanning history once for many micro-batches.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from isotherm import reports
from isotherm.operators.grouping import aggregate
from isotherm.operators.matching import HAS_STATION_ID
from isotherm.operators.records import get_valid_records, check_alerts, check_readings
from isotherm.operators.reporting import (
    STATS_KEYS,
    get_required_measures,
    to_result_metrics,
    build_result_records,
    aggregate_pairs,
    aggregate_records,
    aggregate_reports,
)
from isotherm.operators.tallies import merge_stats, stats_schema
from isotherm.reports import ALL_REPORTS, PAIR_ALERT_FILTERS, ReportInput, Report
from isotherm.rules import DEFAULT_RULES, Rules
from isotherm.sources import topics
from isotherm.sources.handover import NumberQueue, RowQueue
from isotherm.sources.results import ResultTopics
from isotherm.sources.storage import together
from isotherm.sources.tables import Table
from isotherm.sources.warehouse import quarantine_table
from isotherm.streaming.arrivals import (
    IS_ALERT,
    IS_ON_TIME,
    IS_READING,
    IS_VALID,
    Journal,
    stream_topic_arrivals,
)
from isotherm.streaming.job import StreamJob, StreamOptions

# Keep input partitions small: a task writing a backlog to the journal sorts its entire input.
SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


def stream_all_results(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Maintain all eleven reports in one job. Invalid records go to ``quarantine``."""
    job = StreamJob(spark, "all reports", source, output, options, rules)
    records_df = stream_topic_arrivals(job, rules)
    add_report_stages(job, ALL_REPORTS, records_df, rules, quarantine_table(job.folder))
    job.run()
    return to_result_metrics(ResultTopics(job.folder, ALL_REPORTS).current())


def stream_reading_count_by_station(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Report 1: maintain the reading count per station."""
    return _run_and_pivot_reports(
        spark, source, output, options, [reports.READING_COUNT_BY_STATION]
    )


def stream_reading_count_by_location(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Report 2: maintain the reading count per location."""
    return _run_and_pivot_reports(
        spark, source, output, options, [reports.READING_COUNT_BY_LOCATION]
    )


def stream_temp_range_by_station(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Report 3: maintain the minimum and maximum temperature per station."""
    return _run_and_pivot_reports(
        spark, source, output, options, [reports.TEMP_RANGE_BY_STATION]
    )


def stream_temp_range_f_by_location(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Report 4: maintain the Fahrenheit temperature range per location, published as floats."""
    json_columns = {
        "published_min_f": ("minTemperature", "float"),
        "published_max_f": ("maxTemperature", "float"),
    }
    return _run_and_pivot_reports(
        spark,
        source,
        output,
        options,
        [reports.TEMP_RANGE_F_BY_LOCATION],
        **json_columns,
    )


def stream_alert_count_by_station(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Report 5: maintain the alert count per station."""
    return _run_and_pivot_reports(
        spark, source, output, options, [reports.ALERT_COUNT_BY_STATION]
    )


def stream_alert_count_by_type(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Report 6: maintain the alert count per type."""
    return _run_and_pivot_reports(
        spark, source, output, options, [reports.ALERT_COUNT_BY_TYPE]
    )


def stream_red_alert_min_temp_by_station(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Report 7: maintain each station's minimum temperature matched to a red alert."""
    report = reports.RED_ALERT_MIN_TEMP_BY_STATION
    text_field = ("minTemperature", "string")
    return _run_and_pivot_reports(
        spark, source, output, options, [report], rules, published_text=text_field
    )


def stream_recent_alert_max_temp_by_location(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Report 8: maintain each location's maximum temperature matched to a recent alert."""
    report = reports.RECENT_ALERT_MAX_TEMP_BY_LOCATION
    text_field = ("maxTemp", "string")
    return _run_and_pivot_reports(
        spark, source, output, options, [report], rules, published_text=text_field
    )


def stream_red_alert_min_temp(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Report 9: maintain the network-wide minimum temperature matched to a red alert."""
    report = reports.RED_ALERT_MIN_TEMP
    text_field = ("minTemp", "string")
    return _run_and_pivot_reports(
        spark, source, output, options, [report], rules, published_text=text_field
    )


def stream_avg_temp_by_station(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Report 10: maintain the average temperature per station."""
    return _run_and_pivot_reports(
        spark, source, output, options, [reports.AVG_TEMP_BY_STATION]
    )


def stream_recent_red_alert_avg_temp_by_station(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Report 11: maintain each station's average of temperatures matched to recent red alerts."""
    report = reports.RECENT_RED_ALERT_AVG_TEMP_BY_STATION
    return _run_and_pivot_reports(spark, source, output, options, [report], rules)


def stream_station_stats(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Reports 1, 3 and 10: maintain each station's count, range and average in one query."""
    station_reports = [
        reports.READING_COUNT_BY_STATION,
        reports.TEMP_RANGE_BY_STATION,
        reports.AVG_TEMP_BY_STATION,
    ]
    return _run_and_pivot_reports(spark, source, output, options, station_reports)


def stream_recent_on_arrival_results(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    options: StreamOptions | None = None,
) -> DataFrame:
    """Run reports 8 and 11 with alert recency evaluated at arrival time, not ``rules.as_of``."""
    rules = replace(rules, as_of=None)
    recent_alert_reports = [
        reports.RECENT_ALERT_MAX_TEMP_BY_LOCATION,
        reports.RECENT_RED_ALERT_AVG_TEMP_BY_STATION,
    ]
    results_df = _run_reports(
        spark, source, output, options, recent_alert_reports, rules
    ).current()
    return results_df.selectExpr(
        "report", "record_key AS group_key", "temp", "n AS pair_count"
    )


def add_report_stages(
    job: StreamJob,
    selected_reports: Sequence[Report],
    records_df: DataFrame,
    rules: Rules,
    quarantine: Table | None = None,
) -> None:
    """Add the three queries that maintain ``selected_reports`` from ``records_df`` to ``job``.

    A file backlog is written to the journal by the tasks that read it, which avoids a full
    shuffle. Live micro-batches are too small for one file per task, and Kafka partitions may be
    too large for one task to sort, so both are repartitioned by day first.
    """
    repartition = job.options.every is not None or topics.is_kafka(job.source)
    journal = Journal(job.folder, rules.window)
    schema = f"report int, group_key string, {stats_schema(get_required_measures(selected_reports))}"
    increment_queue = RowQueue(job.folder / "increments", schema)
    batch_id_queue = NumberQueue(job.folder / "journal_batches")

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = journal.record(batch_df, batch_id, repartition)
        valid_df = batch_df.filter(IS_VALID)

        def match_on_time(
            readings: DataFrame, alerts: DataFrame, *args, **options
        ) -> DataFrame:
            history = journal.recall(valid_df.filter(IS_ON_TIME), batch_id, IS_ON_TIME)
            on_time_dfs = (df.filter(IS_ON_TIME) for df in (readings, alerts))
            return history.match_new(*on_time_dfs, *args, **options)

        with together(job.spark) as submit:
            if quarantine:
                submit(quarantine.append, batch_df.filter(f"NOT {IS_VALID}"), batch_id)
            increment_queue.put(
                aggregate_reports(
                    selected_reports,
                    *_split_readings_and_alerts(valid_df),
                    rules,
                    match_on_time,
                ),
                2 * batch_id,
            )
        if batch_id:
            batch_id_queue.put(batch_id)

    def aggregate_late_pairs(batch_ids_df: DataFrame, batch_id: int) -> None:
        min_batch_id, max_batch_id = batch_ids_df.selectExpr(
            "min(number)", "max(number)"
        ).first()
        if min_batch_id is None:
            return
        valid_df = journal.table.read_batch(
            *range(min_batch_id, max_batch_id + 1)
        ).filter(IS_VALID)
        pair_reports = [report for report in selected_reports if report.is_over_pairs]
        stats_df = aggregate_pairs(
            pair_reports,
            *_split_readings_and_alerts(valid_df),
            rules,
            journal.recall(valid_df, min_batch_id).match_late,
        )
        increment_queue.put(stats_df, 2 * batch_id + 1)

    job.add_stage(
        "tally",
        records_df,
        aggregate_batch,
        conf=None if repartition else SMALL_PARTITION_CONF,
    )
    job.add_stage(
        "late",
        batch_id_queue.stream(),
        aggregate_late_pairs,
        at_most_every=job.options.late_every,
    )
    _add_publishing_stage(
        job, selected_reports, merge_stats(increment_queue.stream(), STATS_KEYS)
    )


def _split_readings_and_alerts(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return records_df.filter(IS_READING), records_df.filter(IS_ALERT)


def _add_publishing_stage(
    job: StreamJob, selected_reports: Sequence[Report], stats_df: DataFrame
) -> None:
    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        job.publish(batch_df, batch_id)
        ResultTopics(job.folder, selected_reports).compact_if_due(batch_id)

    job.add_stage(
        "publish",
        build_result_records(selected_reports, stats_df),
        publish_batch,
        mode="update",
    )


def _run_reports(
    spark: SparkSession,
    source: str,
    output: str | None,
    options: StreamOptions | None,
    selected_reports: Sequence[Report],
    rules: Rules,
) -> ResultTopics:
    """Run ``selected_reports`` using only the queries and topics they need."""
    job_name = f"reports {[report.number for report in selected_reports]}"
    job = StreamJob(spark, job_name, source, output, options, rules)
    inputs = {report.over for report in selected_reports}
    if inputs == {ReportInput.READINGS}:
        readings_df = get_valid_records(check_readings(job.topic(topics.READINGS)))
        _add_publishing_stage(
            job, selected_reports, aggregate_records(selected_reports, readings_df)
        )
    elif inputs == {ReportInput.ALERTS}:
        alerts_df = get_valid_records(check_alerts(job.topic(topics.ALERTS)))
        _add_publishing_stage(
            job, selected_reports, aggregate_records(selected_reports, alerts_df)
        )
    else:
        alert_filter = " OR ".join(
            PAIR_ALERT_FILTERS[report.over] for report in selected_reports
        )
        record_filter = (
            f"{IS_VALID} AND {HAS_STATION_ID} AND ({IS_READING} OR {alert_filter})"
        )
        add_report_stages(
            job,
            selected_reports,
            stream_topic_arrivals(job, rules).filter(record_filter),
            rules,
        )
    job.run()
    return ResultTopics(job.folder, selected_reports)


def _run_and_pivot_reports(
    spark: SparkSession,
    source: str,
    output: str | None,
    options: StreamOptions | None,
    selected_reports: Sequence[Report],
    rules: Rules = DEFAULT_RULES,
    **json_columns: tuple[str, str],
) -> DataFrame:
    """Run reports that share a grouping key, and pivot their latest published metrics to columns.

    ``json_columns`` maps extra column names to a field of the published JSON and its cast type.
    """

    def build_pivot_expr(field: str, value_col: str) -> str:
        return f"max({value_col}) FILTER (WHERE field = '{field}')"

    metric_exprs = (
        f"{build_pivot_expr(metric.field, 'temp' if metric.statistic.text else 'n')} AS {metric.column}"
        for report in selected_reports
        for metric in report.figures
    )
    json_exprs = (
        f"{data_type}(get_json_object({build_pivot_expr(field, 'record_value')}, '$.{field}')) AS {column}"
        for column, (field, data_type) in json_columns.items()
    )
    results_df = _run_reports(
        spark, source, output, options, selected_reports, rules
    ).current()
    return aggregate(
        results_df,
        [f"record_key AS {selected_reports[0].group}"],
        *metric_exprs,
        *json_exprs,
    )
