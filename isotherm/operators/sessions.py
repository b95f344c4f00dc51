"""Gap-based sessionization of activity intervals."""

from datetime import timedelta

from pyspark.sql import DataFrame

from isotherm.functions.clock import MICROSECOND, bucket, to_micros, micros_between
from isotherm.operators.grouping import aggregate

SESSION_AGGREGATES = (
    "min(start_ts) AS start_ts",
    "max(end_ts) AS end_ts",
    "sum(alert_count) AS alert_count",
)


def merge_sessions(df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each station's intervals ``(start_ts, end_ts, alert_count)`` at most ``gap`` apart.

    A single alert is also an interval, so this both builds sessions and extends stored ones.
    Intervals that start in the same ``gap``-wide bucket always merge. Pre-aggregating them leaves
    one row per bucket, so the window partition is bounded by the time range, not the alert volume.
    """
    buckets_df = aggregate(
        df,
        ["station_id", f"{bucket('start_ts', gap + MICROSECOND)} AS cell"],
        *SESSION_AGGREGATES,
    )
    window_prefix = (
        "PARTITION BY station_id ORDER BY cell ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    idle_micros = micros_between(
        f"max(end_ts) OVER ({window_prefix} 1 PRECEDING)", "start_ts"
    )
    sessionized_df = buckets_df.selectExpr(
        "*", f"{idle_micros} > {to_micros(gap)} AS is_fresh"
    ).selectExpr("*", f"count_if(is_fresh) OVER ({window_prefix} CURRENT ROW) AS burst")
    return aggregate(sessionized_df, ["station_id", "burst"], *SESSION_AGGREGATES).drop(
        "burst"
    )
