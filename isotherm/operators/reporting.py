"""Compute any subset of the reports in :mod:`isotherm.reports` and format the results.

The intermediate format is *report stats*: one row per ``report`` and ``group_key`` with the measures
of :mod:`isotherm.operators.tallies`. Reports with the same input and group share one aggregation,
and all reports over pairs share one matching pass.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from isotherm.operators.grouping import fan_out, union_by_name
from isotherm.operators.matching import HAS_STATION_ID, match_retained
from isotherm.operators.tallies import (
    BASIC_MEASURES,
    MEASURES,
    merge_stats,
    scale_stats,
    tally,
)
from isotherm.reports import (
    PAIR_ALERT_FILTERS,
    TOPIC_PREFIX,
    Metric,
    ReportInput,
    Report,
)
from isotherm.rules import Rules

STATS_KEYS = ("report", "group_key")


def get_required_measures(reports: Sequence[Report]) -> list[str]:
    """Return the names of the measures that ``reports`` require."""
    metrics = (metric for report in reports for metric in report.figures)
    required = {name for metric in metrics for name in metric.statistic.measures}
    return [name for name in MEASURES if name == "n" or name in required]


def aggregate_records(reports: Sequence[Report], records: DataFrame) -> DataFrame:
    """Compute stats for ``reports`` that all have the same input, either readings or alerts."""
    report_dfs = []
    for group in sorted({report.group for report in reports}):
        group_reports = [report for report in reports if report.group == group]
        stats_df = tally(
            records, [f"{group} AS group_key"], get_required_measures(group_reports)
        )
        report_dfs.append(
            fan_out(
                stats_df, (f"{report.number} AS report" for report in group_reports)
            )
        )
    return union_by_name(*report_dfs)


def aggregate_pairs(
    reports: Sequence[Report],
    readings: DataFrame,
    alerts: DataFrame,
    rules: Rules,
    match_fn: Callable[..., DataFrame] = match_retained,
    as_sent: bool = True,
) -> DataFrame:
    """Compute stats for ``reports`` over pairs. A reading counts once per matching alert.

    ``as_sent`` preserves the original text of the min and max temperatures. Only publishing needs
    it, and disabling it is cheaper.
    """
    matched_df = match_fn(
        readings.filter(HAS_STATION_ID),
        alerts,
        rules.window,
        counts={
            report.over.value: PAIR_ALERT_FILTERS[report.over] for report in reports
        },
        by=sorted({report.group for report in reports if not report.is_network_wide}),
        measures=[
            name
            for name in get_required_measures(reports)
            if as_sent or name in BASIC_MEASURES
        ],
    )
    projections = (
        f"{report.number} AS report, {report.group} AS group_key, {report.over.value} AS times"
        for report in reports
    )
    per_report_df = fan_out(
        matched_df.withColumn("type", lit(rules.alert_type)), projections
    )
    return merge_stats(scale_stats(per_report_df, "times"), STATS_KEYS)


def aggregate_reports(
    reports: Sequence[Report],
    readings: DataFrame,
    alerts: DataFrame,
    rules: Rules,
    match_fn: Callable[..., DataFrame] = match_retained,
) -> DataFrame:
    """Compute stats for any ``reports`` from typed readings and flagged alerts."""
    report_dfs = []
    for report_input, records in (
        (ReportInput.READINGS, readings),
        (ReportInput.ALERTS, alerts),
    ):
        if record_reports := [
            report for report in reports if report.over is report_input
        ]:
            report_dfs.append(aggregate_records(record_reports, records))
    if pair_reports := [report for report in reports if report.is_over_pairs]:
        report_dfs.append(
            aggregate_pairs(pair_reports, readings, alerts, rules, match_fn)
        )
    return union_by_name(*report_dfs)


def build_report_table(report: Report, stats_df: DataFrame) -> DataFrame:
    """Return one report as a typed table with its group key and one column per metric."""
    return stats_df.filter(f"report = {report.number}").selectExpr(
        f"group_key AS {report.group}",
        *(f"{metric.statistic.value} AS {metric.column}" for metric in report.figures),
    )


def build_result_records(reports: Sequence[Report], stats_df: DataFrame) -> DataFrame:
    """Build the keyed JSON records to publish, one per metric, with their target ``topic``."""
    cases = " ".join(
        f"WHEN {report.number} THEN array({', '.join(_build_record_struct(report, m) for m in report.figures)})"
        for report in reports
    )
    return stats_df.selectExpr(
        f"concat('{TOPIC_PREFIX}', report) AS topic",
        "report",
        "group_key AS record_key",
        "n",
        f"inline(CASE report {cases} END)",
    )


def to_result_metrics(records: DataFrame) -> DataFrame:
    """Convert result records to long format, with counts in ``n`` and temperatures in ``temp``."""
    return records.selectExpr(
        "report",
        "record_key AS group_key",
        "field",
        "IF(temp IS NULL, n, NULL) AS n",
        "temp",
    )


def _build_record_struct(report: Report, metric: Metric) -> str:
    statistic = metric.statistic
    json_fields = [] if report.is_network_wide else [f"group_key AS {report.group}"]
    json_fields.append(f"{statistic.text or statistic.value} AS {metric.field}")
    temp_expr = statistic.value if statistic.text else "double(NULL)"
    json_expr = f"to_json(struct({', '.join(json_fields)}))"
    return f"struct('{metric.field}' AS field, {temp_expr} AS temp, {json_expr} AS record_value)"
