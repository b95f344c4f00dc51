"""Severity and recency flags for alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from isotherm.functions.clock import (
    timestamp_ntz_literal,
    get_pinned_time,
    shift,
    to_utc_ntz,
)
from isotherm.rules import TimeReference, Rules


def flag_alerts(alerts: DataFrame, rules: Rules) -> DataFrame:
    """Add ``is_red`` and ``is_recent``. Recency uses the sender's date and includes future dates."""
    if rules.as_of is None:
        cutoff = to_utc_ntz(shift("arrived_at", -rules.lookback))
    elif (
        rules.as_of is TimeReference.NOW
        and alerts.isStreaming
        and not get_pinned_time()
    ):
        cutoff = to_utc_ntz(shift("current_timestamp()", -rules.lookback))
    else:
        cutoff = timestamp_ntz_literal(rules.now() - rules.lookback)
    return alerts.withColumns(
        {
            "is_red": col("type") == rules.alert_type,
            "is_recent": expr(f"date > {cutoff}"),
        }
    )
