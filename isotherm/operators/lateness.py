"""Measure how late each record arrived relative to its topic's event time."""

from datetime import timedelta

from pyspark.sql import DataFrame

from isotherm.functions.clock import micros_between
from isotherm.operators.grouping import union_by_name
from isotherm.operators.timeline import Timeline, running


def default_watermark_delay(window: timedelta) -> timedelta:
    """Return the streaming join's watermark delay: just over an alert's full match window."""
    return 2 * window + timedelta(seconds=1)


def compute_lags(topics: dict[str, DataFrame], partition_expr: str) -> DataFrame:
    """Return ``source``, ``seq`` and ``lag_micros`` for each raw record in ``topics``.

    The lag is how far a record's ``ts`` trails the maximum seen so far in its topic partition,
    given by ``partition_expr``. The running maximum spans a whole partition, so each is a hot key.
    """
    columns = ("seq", "ts", f"{partition_expr} AS part")
    topic_dfs = (
        df.selectExpr(f"'{name}' AS source", *columns) for name, df in topics.items()
    )
    timeline = Timeline.of(
        union_by_name(*topic_dfs), ["source", "part"], ["seq"], stored=True
    )
    running_max_df = timeline.add(newest=running("max", "ts")).rows()
    return running_max_df.selectExpr(
        "source", "seq", f"{micros_between('ts', 'newest')} AS lag_micros"
    )
