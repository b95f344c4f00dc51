"""Alert listings and per-station alert state over time."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from isotherm.functions.clock import instant, seconds_between, to_utc_ntz
from isotherm.operators.grouping import aggregate, fan_out, union_by_name
from isotherm.operators.matching import HAS_STATION_ID
from isotherm.operators.timeline import Timeline, previous, running
from isotherm.rules import DEFAULT_RULES, Rules
from isotherm.sources.inputs import load_alerts, load_readings

LISTING_COLUMNS = ("seq", "ts", "station_id", "station", "location")


def red_alerts(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return alerts whose type exactly matches ``rules.alert_type``."""
    return (
        load_alerts(spark, source, rules)
        .filter("is_red")
        .selectExpr(*LISTING_COLUMNS, "date")
    )


def recent_alerts(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return alerts of any type dated after ``rules.as_of - rules.lookback``."""
    return (
        load_alerts(spark, source, rules)
        .filter("is_recent")
        .selectExpr(*LISTING_COLUMNS, "type", "date")
    )


def recent_red_alerts(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return alerts that are both red and recent, for on-call monitoring."""
    alerts = load_alerts(spark, source, rules)
    return alerts.filter("is_red AND is_recent").selectExpr(*LISTING_COLUMNS, "date")


def readings_with_alert_state(spark: SparkSession, source: str) -> DataFrame:
    """As-of join each reading to its station's latest alert at or before the reading time."""
    alerts = load_alerts(spark, source).selectExpr(
        "station_id",
        "ts",
        "seq",
        "struct(seq AS alert_seq, ts AS alert_ts, type) AS alert",
    )
    timeline = _build_event_timeline(alerts, load_readings(spark, source))
    return (
        timeline.add(in_force=running("last", "alert"))
        .rows()
        .filter("is_reading")
        .selectExpr("seq AS reading_seq", "station_id", "ts", "temp", "in_force.*")
    )


def red_alert_episodes(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each station's red-alert episodes with start time, clear time and peak temperature."""
    alerts = load_alerts(spark, source, rules).selectExpr(
        "station_id", "ts", "seq", "is_red"
    )
    timeline = _build_event_timeline(
        alerts, load_readings(spark, source).filter(HAS_STATION_ID)
    )
    clear_flag = "int(is_red IS FALSE)"
    events = timeline.add(
        on_red=running("last", "is_red"), cleared=running("sum", clear_flag)
    ).rows()

    # Number episodes by the count of prior clearing alerts, so each includes the one that ends it.
    episodes = aggregate(
        events.filter("on_red OR NOT is_red"),
        ["station_id", f"cleared - {clear_flag} AS episode"],
        "min(struct(ts, seq)) FILTER (WHERE is_red) AS opening",
        "min(ts) FILTER (WHERE NOT is_red) AS cleared_ts",
        "count_if(is_red) AS alert_count",
        "max(temp) AS max_temp",
    )
    return episodes.filter("alert_count > 0").selectExpr(
        "opening.seq AS first_seq",
        "station_id",
        "opening.ts AS start_ts",
        "cleared_ts",
        "alert_count",
        "max_temp",
    )


def alert_type_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Summarize station alert type transitions by location (count, mean gap) to show flapping."""
    alerts = load_alerts(spark, source).filter(HAS_STATION_ID)
    alerts = alerts.selectExpr("station_id", "ts", "seq", "location", "type")
    timeline = Timeline.of(alerts, ["station_id"], ["ts", "seq"])
    return aggregate(
        timeline.add(before=previous("struct(ts, type)"))
        .rows()
        .filter("before IS NOT NULL"),
        ["location", "before.type AS from_type", "type AS to_type"],
        "count(*) AS transition_count",
        f"avg({seconds_between('before.ts', 'ts')}) AS avg_gap_seconds",
    )


def concurrent_red_stations(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES, fewest: int = 2
) -> DataFrame:
    """Return periods when at least ``fewest`` stations in a location were on red alert at once.

    Each alert contributes +1/-1 deltas to a running count per location, which avoids a self-join.
    """
    alerts = load_alerts(spark, source, rules).filter(HAS_STATION_ID)
    alerts = alerts.selectExpr(
        "station_id", "ts", "seq", "struct(location, is_red) AS state"
    )
    transitions = Timeline.of(alerts, ["station_id"], ["ts", "seq"]).add(
        before=previous("state")
    )
    deltas = fan_out(
        transitions.rows(), ["state AS side, 1 AS step", "before AS side, -1 AS step"]
    )
    net_deltas = aggregate(
        deltas.filter("side.is_red"), ["side.location", "ts"], "sum(step) AS step"
    )
    start_flag = f"int(on_red >= {fewest} AND on_red - step < {fewest})"
    timeline = Timeline.of(net_deltas, ["location"], ["ts"]).add(
        on_red=running("sum", "step")
    )
    red_counts = timeline.add(period=running("sum", start_flag)).rows()
    return aggregate(
        red_counts.filter(f"greatest(on_red, on_red - step) >= {fewest}"),
        ["location", "period"],
        "min(ts) AS start_ts",
        f"min(ts) FILTER (WHERE on_red < {fewest}) AS end_ts",
        "max(on_red) AS peak_stations",
        "min_by(ts, struct(-on_red, ts)) AS peak_ts",
    ).drop("period")


def station_clock_skew(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each station's median clock skew and count alerts misclassified as recent or old.

    Positive skew means the station's clock is ahead. The median is exact and is computed from
    cumulative counts, so a hot station does not have to be processed in a single task.
    """
    recent_by_ts = f"ts > {instant(rules.now() - rules.lookback)}"
    skew_histogram = aggregate(
        load_alerts(spark, source, replace(rules, as_of=rules.now())).filter(
            HAS_STATION_ID
        ),
        ["station_id", f"timestampdiff(MICROSECOND, {to_utc_ntz('ts')}, date) AS skew"],
        "count(*) AS n",
        f"count_if(is_recent AND NOT {recent_by_ts}) AS admitted",
        f"count_if({recent_by_ts} AND NOT is_recent) AS missed",
    )
    running_counts = {
        "up_to": running("sum", "n"),
        "down_to": running("sum", "n", backward=True),
    }
    is_median = "up_to - n <= down_to AND down_to - n <= up_to"
    return aggregate(
        Timeline.of(skew_histogram, ["station_id"], ["skew"])
        .add(**running_counts)
        .rows(),
        ["station_id"],
        "sum(n) AS alert_count",
        f"avg(skew / 1e6) FILTER (WHERE {is_median}) AS median_skew_seconds",
        "sum(admitted) AS wrongly_recent_count",
        "sum(missed) AS wrongly_old_count",
    )


def _build_event_timeline(alerts: DataFrame, readings: DataFrame) -> Timeline:
    """Union alerts and readings into a per-station timeline. Alerts sort first on ties."""
    events = union_by_name(
        alerts.filter(HAS_STATION_ID).selectExpr("*", "false AS is_reading"),
        readings.selectExpr("station_id", "ts", "seq", "temp", "true AS is_reading"),
    )
    return Timeline.of(events, ["station_id"], ["ts", "is_reading", "seq"])
