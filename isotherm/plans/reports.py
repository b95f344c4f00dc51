"""Batch jobs for the eleven reports: individual and combined views, backfill and JSON export.

Results are grouped by station *name*, so ids that share a name are aggregated together, but alerts
and readings are joined on station *id*. Resent records are not deduplicated.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from isotherm import reports
from isotherm.functions.temperature import to_fahrenheit
from isotherm.operators.alerts import flag_alerts
from isotherm.operators.grouping import aggregate, union_by_name
from isotherm.operators.matching import match_paired, compute_match_stats
from isotherm.operators.records import (
    get_valid_records,
    get_rejected_records,
    clear_valid_raw_json,
)
from isotherm.operators.reporting import (
    build_report_table,
    to_result_metrics,
    build_result_records,
    aggregate_pairs,
    aggregate_records,
    aggregate_reports,
)
from isotherm.operators.surroundings import with_nearby_readings
from isotherm.operators.tallies import merge_stats
from isotherm.reports import ALL_REPORTS, PAIR_REPORTS, ReportInput, Report
from isotherm.rules import DEFAULT_RULES, Rules
from isotherm.sources import kafka
from isotherm.sources.inputs import ALERTS, READINGS, load_alerts, load_readings
from isotherm.sources.results import ResultTopics
from isotherm.sources.storage import (
    BULK_WRITE_OPTIONS,
    Folder,
    materialize,
    materialize_all,
    resolve_output_folder,
    together,
)
from isotherm.sources.tables import SnapshotTable

WIDE_RULES = Rules(window=timedelta(hours=1), lookback=timedelta(weeks=1))

# Temperatures are considered equal if they differ by at most TOLERANCE * (1 + abs(value)).
TOLERANCE = 1e-6


def reading_count_by_station(spark: SparkSession, source: str) -> DataFrame:
    """Report 1: the number of readings per station."""
    return _build_report(spark, source, reports.READING_COUNT_BY_STATION)


def reading_count_by_location(spark: SparkSession, source: str) -> DataFrame:
    """Report 2: the number of readings per location."""
    return _build_report(spark, source, reports.READING_COUNT_BY_LOCATION)


def temp_range_by_station(spark: SparkSession, source: str) -> DataFrame:
    """Report 3: the minimum and maximum temperature per station."""
    return _build_report(spark, source, reports.TEMP_RANGE_BY_STATION)


def temp_range_f_by_location(spark: SparkSession, source: str) -> DataFrame:
    """Report 4: the minimum and maximum temperature per location, in Fahrenheit."""
    return _build_report(spark, source, reports.TEMP_RANGE_F_BY_LOCATION)


def alert_count_by_station(spark: SparkSession, source: str) -> DataFrame:
    """Report 5: the number of alerts of any type per station."""
    return _build_report(spark, source, reports.ALERT_COUNT_BY_STATION)


def alert_count_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Report 6: the number of alerts per type."""
    return _build_report(spark, source, reports.ALERT_COUNT_BY_TYPE)


def red_alert_min_temp_by_station(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report 7: the minimum temperature per station within red alert windows."""
    return _build_report(spark, source, reports.RED_ALERT_MIN_TEMP_BY_STATION, rules)


def recent_alert_max_temp_by_location(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report 8: the maximum temperature per location within recent alert windows of any type."""
    return _build_report(
        spark, source, reports.RECENT_ALERT_MAX_TEMP_BY_LOCATION, rules
    )


def red_alert_min_temp(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report 9: the network-wide minimum temperature within red alert windows, if any."""
    return _build_report(spark, source, reports.RED_ALERT_MIN_TEMP, rules)


def avg_temp_by_station(spark: SparkSession, source: str) -> DataFrame:
    """Report 10: the mean temperature per station."""
    return _build_report(spark, source, reports.AVG_TEMP_BY_STATION)


def recent_red_alert_avg_temp_by_station(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report 11: the mean temperature per station over all (recent red alert, reading) pairs."""
    return _build_report(
        spark, source, reports.RECENT_RED_ALERT_AVG_TEMP_BY_STATION, rules
    )


def backfill_all_results(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild all reports from the retained topics, overwriting the tables under ``reports/``.

    Each topic is parsed once. Invalid records are written to ``reports/quarantine``.
    """
    folder = resolve_output_folder(spark, output) / "reports"
    checked = (
        clear_valid_raw_json(spec.checked(spark, source)) for spec in (READINGS, ALERTS)
    )
    readings, alerts = materialize_all(*checked)
    rejected = union_by_name(
        get_rejected_records(readings, READINGS.topic.name),
        get_rejected_records(alerts, ALERTS.topic.name),
    )
    flagged = flag_alerts(get_valid_records(alerts), rules)
    stats = materialize(
        aggregate_reports(ALL_REPORTS, get_valid_records(readings), flagged, rules)
    )
    with together(spark) as submit:
        submit(SnapshotTable(folder / "quarantine").replace, rejected)
        for report in ALL_REPORTS:
            submit(
                SnapshotTable(folder / report.name).replace,
                build_report_table(report, stats),
            )
    return to_result_metrics(build_result_records(ALL_REPORTS, stats))


def publish_results(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    forward_to: str | None = None,
) -> DataFrame:
    """Export the current state of all reports to their topics, as keyed JSON records.

    Each export appends a new batch to the topics. If ``forward_to`` is set, the records are also
    written to that Kafka address.
    """
    result_topics = ResultTopics(resolve_output_folder(spark, output), ALL_REPORTS)
    records = result_topics.export(_build_all_result_records(spark, source, rules))
    if forward_to:
        kafka.write_to_kafka(records, forward_to)
    return records.filter("record_value IS NOT NULL").selectExpr(
        "topic", "record_key", "field", "coalesce(temp, n) AS figure", "record_value"
    )


def published_result_drift(
    spark: SparkSession,
    source: str,
    published: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the metrics that differ between a live job's latest output and a batch rebuild.

    ``published`` is the live job's output folder, by default ``source``, and is never modified.
    Metrics are parsed from the JSON that consumers see. A key missing from one side is null there.
    """
    live_records = ResultTopics(
        Folder(spark, published or source), ALL_REPORTS
    ).current()
    value_text = (
        "replace(from_json(record_value, 'map<string, string>')[field], ',', '.')"
    )
    is_float = f"report = {reports.TEMP_RANGE_F_BY_LOCATION.number}"
    metric_expr = f"IF({is_float}, double(float({value_text})), double({value_text}))"
    key_exprs = ("report", "record_key AS group_key", "field")
    rebuilt_metrics = _build_all_result_records(spark, source, rules).selectExpr(
        *key_exprs, f"{metric_expr} AS rebuilt"
    )
    published_metrics = live_records.selectExpr(
        *key_exprs, f"{metric_expr} AS published"
    )
    joined = published_metrics.join(
        rebuilt_metrics, ["report", "group_key", "field"], "full"
    )
    tolerance = f"IF(field = 'count', 0, {TOLERANCE} * (1 + abs(rebuilt)))"
    return joined.filter(
        f"(published = rebuilt OR abs(published - rebuilt) <= {tolerance}) IS NOT TRUE"
    )


def wide_window_alert_results(
    spark: SparkSession, source: str, rules: Rules = WIDE_RULES
) -> DataFrame:
    """Compute reports 7, 8, 9 and 11 and pair counts with a 1-hour window and 1-week lookback."""
    readings = load_readings(spark, source)
    alerts = load_alerts(spark, source, rules)
    stats = aggregate_pairs(PAIR_REPORTS, readings, alerts, rules, as_sent=False)
    when_clauses = (
        f"WHEN {report.number} THEN {report.figures[0].statistic.value}"
        for report in PAIR_REPORTS
    )
    temp_expr = f"CASE report {' '.join(when_clauses)} END AS temp"
    return stats.selectExpr("report", "group_key", temp_expr, "n AS pair_count")


def station_report(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Combine reports 1, 3, 5, 7, 10 and 11 into one row per station name."""
    alerts = load_alerts(spark, source, rules)
    alerts = materialize(
        alerts.selectExpr("station_id", "ts", "station", "is_red", "is_recent")
    )
    alert_filters = {"reds": "is_red", "recent_reds": "is_red AND is_recent"}
    match_stats = compute_match_stats(
        load_readings(spark, source), alerts, rules.window, alert_filters, ["station"]
    )
    recent_red_total = "sum(total * recent_reds) FILTER (WHERE recent_reds > 0)"
    return aggregate(
        union_by_name(match_stats, alerts.selectExpr("station", "true AS is_alert")),
        ["station"],
        "coalesce(sum(n), 0) AS reading_count",
        "count(is_alert) AS alert_count",
        "min(lowest) AS min_temp",
        "max(highest) AS max_temp",
        "sum(total) / sum(n) AS avg_temp",
        "min(lowest) FILTER (WHERE reds > 0) AS red_min_temp",
        f"try_divide({recent_red_total}, sum(n * recent_reds)) AS recent_red_avg_temp",
    )


def location_report(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Combine reports 2, 4 and 8 and the station count into one row per location."""
    readings = load_readings(spark, source)
    alerts = load_alerts(spark, source, rules)
    return aggregate(
        compute_match_stats(
            readings, alerts, rules.window, {"recents": "is_recent"}, ["location"]
        ),
        ["location"],
        "sum(n) AS reading_count",
        "count(DISTINCT station_id) AS station_count",
        f"{to_fahrenheit('min(lowest)')} AS min_f",
        f"{to_fahrenheit('max(highest)')} AS max_f",
        "max(IF(recents > 0, highest, NULL)) AS recent_max_temp",
    )


def alert_type_report(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute alert counts and temperature statistics of matching readings per alert type."""
    alerts = load_alerts(spark, source, rules).selectExpr(
        "seq", "station_id", "ts", "type", "is_recent"
    )
    stats_by_type = merge_stats(
        with_nearby_readings(alerts, load_readings(spark, source), rules.window),
        ["type"],
        "count(*) AS alert_count",
        "count_if(is_recent) AS recent_count",
        "count(n) AS matched_count",
    )
    return stats_by_type.selectExpr(
        "type",
        "alert_count",
        "recent_count",
        "matched_count",
        "coalesce(n, 0) AS pair_count",
        "lowest AS min_temp",
        "highest AS max_temp",
        "total / n AS avg_temp",
    )


def _build_all_result_records(
    spark: SparkSession, source: str, rules: Rules
) -> DataFrame:
    readings, alerts = materialize_all(
        load_readings(spark, source).drop("arrived_at"),
        load_alerts(spark, source, rules).drop("arrived_at", "seq", "date"),
        **BULK_WRITE_OPTIONS,
    )
    stats = aggregate_reports(ALL_REPORTS, readings, alerts, rules, match_paired)
    return build_result_records(ALL_REPORTS, stats)


def _build_report(
    spark: SparkSession, source: str, report: Report, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    if report.over is ReportInput.READINGS:
        stats = aggregate_records([report], load_readings(spark, source))
    elif report.over is ReportInput.ALERTS:
        stats = aggregate_records([report], load_alerts(spark, source))
    else:
        readings = load_readings(spark, source)
        alerts = load_alerts(spark, source, rules)
        stats = aggregate_pairs([report], readings, alerts, rules, as_sent=False)
    return build_report_table(report, stats)
