"""Alert-reading pairs and the reports derived from them.

A pair is an alert and a reading with the same station id, at most ``rules.window`` apart in
event time. Both bounds are inclusive.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from isotherm.functions.clock import to_micros
from isotherm.functions.temperature import band_start
from isotherm.operators.grouping import aggregate
from isotherm.operators.lateness import default_watermark_delay, compute_lags
from isotherm.operators.matching import (
    ALERT_COLUMNS,
    READING_COLUMNS,
    join_within_window,
    match_retained,
    compute_match_stats,
)
from isotherm.operators.surroundings import with_nearby_readings
from isotherm.rules import DEFAULT_RULES, Rules
from isotherm.sources.inputs import ALERTS, READINGS, load_alerts, load_readings
from isotherm.sources.storage import OWNER_FILE, materialize, resolve_output_folder
from isotherm.sources.tables import SnapshotTable, Table
from isotherm.sources.topics import source_partition_expr, read_topic
from isotherm.sources.warehouse import pairs_table

PAIR_KEY = ("alert_seq", "reading_seq")

# Records the source and rules that the pairs table was built from.
ORIGIN_FILE = "_origin.txt"


def alert_reading_pairs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Join alerts to readings over the full history and write the result to the ``pairs`` table.

    If the table was built from the same source and rules, only missing pairs are inserted.
    Otherwise it is overwritten.

    Raises:
        ValueError: If ``output`` is owned by a streaming job.
    """
    folder = resolve_output_folder(spark, output)
    rules = rules.with_clock_read()
    if (folder / OWNER_FILE).exists():
        raise ValueError(f"{folder.path} belongs to a streaming job")
    readings = load_readings(spark, source)
    alerts = load_alerts(spark, source, rules)
    pairs = join_within_window(readings, alerts, rules.window)
    table = pairs_table(folder)
    origin = f"{source} {rules}"
    origin_file = table.folder / ORIGIN_FILE
    if origin_file.exists() and origin_file.read_text() == origin:
        table.insert_missing(pairs, PAIR_KEY)
    else:
        with SnapshotTable(table.folder).replacing() as staging:
            Table(staging, table.schema, table.dated_by).insert_missing(pairs, PAIR_KEY)
            staging.add_file(ORIGIN_FILE, origin)
    return table.read()


def backfill_late_pairs(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    watermark_delay: timedelta | None = None,
) -> DataFrame:
    """Find pairs the streaming join may have dropped and insert the missing ones into ``pairs``.

    A record is late if it lags its topic by at least ``watermark_delay``. To complete the table,
    run this on the output of ``stream_alert_reading_pairs`` once that stream has caught up.
    """
    min_lag = to_micros(
        default_watermark_delay(rules.window)
        if watermark_delay is None
        else watermark_delay
    )
    topics = {
        spec.topic.name: read_topic(spark, source, spec.topic)
        for spec in (READINGS, ALERTS)
    }
    late_records = compute_lags(topics, source_partition_expr(source)).filter(
        f"lag_micros >= {min_lag}"
    )
    late_records = materialize(
        late_records.selectExpr("source", "seq", "true AS is_late")
    )
    valid_dfs = (load_readings(spark, source), load_alerts(spark, source, rules))
    readings, alerts = (
        df.join(late_records.filter(f"source = '{name}'"), "seq", "left").fillna(
            {"is_late": False}
        )
        for name, df in zip(topics, valid_dfs)
    )
    # Join all readings to late alerts, but only late readings to on-time alerts.
    # This avoids generating pairs of two on-time records, which are the vast majority.
    late_key_expr = (
        "explode(IF(is_late, array(true, false), array(true))) AS alert_late"
    )
    late_pairs = join_within_window(
        readings,
        alerts,
        rules.window,
        [*READING_COLUMNS, "is_late AS reading_late", late_key_expr],
        [*ALERT_COLUMNS, "is_late AS alert_late"],
        keys=["station_id", "alert_late"],
    )
    late_pairs = materialize(late_pairs)
    pairs_table(resolve_output_folder(spark, output)).insert_missing(
        late_pairs, PAIR_KEY
    )
    return late_pairs.selectExpr(
        *PAIR_KEY,
        "station_id",
        "station",
        "location",
        "temp",
        "type",
        "alert_late",
        "reading_late",
    )


def alert_reading_context(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Enrich each alert, matched or not, with in-window temperature stats and the nearest reading."""
    alerts = load_alerts(spark, source, rules).selectExpr(
        "seq", "station_id", "ts", "type"
    )
    return with_nearby_readings(
        alerts, load_readings(spark, source), rules.window
    ).selectExpr(
        "seq AS alert_seq",
        "station_id",
        "type",
        "coalesce(n, 0) AS pair_count",
        "lowest AS min_temp",
        "highest AS max_temp",
        "total / n AS avg_temp",
        "nearest.seq AS nearest_seq",
        "nearest.temp AS nearest_temp",
    )


def red_alert_exposure_by_station(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare each station's readings near red alerts with the rest, counting each reading once."""
    readings = load_readings(spark, source)
    alerts = load_alerts(spark, source, rules)
    match_stats = compute_match_stats(
        readings, alerts, rules.window, {"reds": "is_red"}, ["station"]
    )
    agg_exprs = []
    for prefix, condition in (("exposed", "reds > 0"), ("other", "reds = 0")):
        count, total = (
            f"sum({measure}) FILTER (WHERE {condition})" for measure in ("n", "total")
        )
        agg_exprs.append(f"coalesce({count}, 0) AS {prefix}_count")
        agg_exprs.append(f"{total} / {count} AS {prefix}_avg_temp")
    return aggregate(match_stats, ["station"], *agg_exprs)


def red_share_by_temp_band(
    spark: SparkSession, source: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the fraction of pairs with a red alert in each five-degree temperature band."""
    readings = load_readings(spark, source).selectExpr(
        "*", f"{band_start('temp')} AS band_start"
    )
    count_filters = {"alerts": "true", "reds": "is_red"}
    alerts = load_alerts(spark, source, rules)
    match_stats = match_retained(
        readings, alerts, rules.window, count_filters, by=["band_start"]
    )
    bands = aggregate(
        match_stats.filter("alerts > 0"),
        ["band_start"],
        "sum(n * alerts) AS pair_count",
        "sum(n * reds) AS red_count",
    )
    return bands.selectExpr("*", "red_count / pair_count AS red_share")
