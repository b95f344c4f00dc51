"""Aggregate the readings in a sliding time window around each row, without a range join.

A minimum cannot be derived from two running totals, and a sliding frame recomputes the whole window
for every row. With time buckets as wide as the window, however, any window is a suffix of one
bucket plus a prefix of the next. One backward and one forward scan per bucket compute both.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from isotherm.functions.clock import (
    MICROSECOND,
    bucket,
    to_micros,
    micros_between,
    shift,
)
from isotherm.operators.grouping import fan_out, union_by_name
from isotherm.operators.matching import HAS_STATION_ID
from isotherm.operators.tallies import BASIC_MEASURES, MEASURES, merge_stats
from isotherm.operators.timeline import Timeline, running
from isotherm.sources.storage import materialize

# Row roles, in their sort order for equal timestamps. This order makes the window bounds inclusive.
OPENING, READING, EXPIRY, CENTRE, CLOSING = range(5)


def with_trailing_totals(readings: DataFrame, window: timedelta) -> DataFrame:
    """Return each reading's ``seq, station_id, ts`` with its station's rolling ``n`` and ``total``.

    These cover the ``window`` ending at the reading's timestamp. Each temperature is emitted at its
    own timestamp for the forward scan, and at its expiry one window later for the backward scan.
    """
    readings = materialize(
        readings.filter(HAS_STATION_ID).selectExpr("seq", "station_id", "ts", "temp")
    )
    ts_by_role = {READING: "ts", EXPIRY: shift("ts", window), CENTRE: "ts"}
    events = fan_out(
        readings,
        (
            _timeline_columns(role, ts, bucket(ts, window))
            for role, ts in ts_by_role.items()
        ),
    )
    timeline = _build_timeline(events.drop("ts")).add(
        head_n=running("sum", f"int(_role = {READING})"),
        head_total=running("sum", f"IF(_role = {READING}, temp, 0)"),
        tail_n=running("sum", f"int(_role = {EXPIRY})", backward=True),
        tail_total=running("sum", f"IF(_role = {EXPIRY}, temp, 0)", backward=True),
    )
    probes = timeline.rows().filter(f"_role = {CENTRE}")
    total_exprs = ("head_n + tail_n AS n", "head_total + tail_total AS total")
    return probes.selectExpr("seq", "station_id", "_time AS ts", *total_exprs)


def with_nearby_readings(
    alerts: DataFrame, readings: DataFrame, window: timedelta
) -> DataFrame:
    """Add to each alert the basic stats of its readings and the ``nearest`` one (``seq, temp``).

    An alert probes the backward scan at the start of its window and the forward scan at the end.
    Two more probes, at its own timestamp in each bucket, find the neighbouring readings. Ties in
    distance are broken by the lowest ``seq``. Alerts must be unique by ``seq``.
    """
    bucket_width = 2 * window + MICROSECOND
    first_bucket = bucket(shift("ts", -window), bucket_width)
    probe_exprs = [
        _timeline_columns(OPENING, shift("ts", -window), first_bucket),
        _timeline_columns(CENTRE, "ts", first_bucket),
        _timeline_columns(CENTRE, "ts", f"{first_bucket} + 1"),
        _timeline_columns(CLOSING, shift("ts", window), f"{first_bucket} + 1"),
    ]
    keyed_readings = materialize(
        readings.filter(HAS_STATION_ID).selectExpr("seq", "station_id", "ts", "temp")
    )
    events = union_by_name(
        fan_out(materialize(alerts), probe_exprs),
        fan_out(
            keyed_readings,
            [_timeline_columns(READING, "ts", bucket("ts", bucket_width))],
        ),
    )

    running_aggs = {
        "_before": running("max", _if_reading("struct(ts, ~seq AS tie, seq, temp)")),
        "_after": running("min", _if_reading("struct(ts, seq, temp)"), backward=True),
    }
    for name in BASIC_MEASURES:
        agg_func = MEASURES[name].merge
        expr = _if_reading(MEASURES[name].of_one_reading)
        running_aggs[f"_head_{name}"] = running(agg_func, expr)
        running_aggs[f"_tail_{name}"] = running(agg_func, expr, backward=True)
    probes = (
        _build_timeline(events).add(**running_aggs).rows().filter(f"_role != {READING}")
    )

    partial_stats_df = probes.selectExpr(
        *alerts.columns,
        f"least({_rank_neighbour('_before', window)}, {_rank_neighbour('_after', window)}) AS nearest",
        *(
            f"CASE _role WHEN {OPENING} THEN _tail_{m} WHEN {CLOSING} THEN _head_{m} END AS {m}"
            for m in BASIC_MEASURES
        ),
    )
    return merge_stats(partial_stats_df, alerts.columns, "min(nearest) AS nearest")


def _timeline_columns(role: int, time_expr: str, bucket_expr: str) -> str:
    return f"{bucket_expr} AS _bucket, {time_expr} AS _time, {role} AS _role"


def _build_timeline(df: DataFrame) -> Timeline:
    return Timeline.of(
        df, ["station_id", "_bucket"], ["_time", "_role", "seq"], stored=True
    )


def _if_reading(expr: str) -> str:
    return f"IF(_role = {READING}, {expr}, NULL)"


def _rank_neighbour(neighbour: str, window: timedelta) -> str:
    """Return SQL for a struct that sorts ``neighbour`` by distance, or is null outside ``window``."""
    distance = f"abs({micros_between('ts', f'{neighbour}.ts')})"
    sort_key = f"struct({distance} AS distance, {neighbour}.seq, {neighbour}.temp)"
    return f"IF({distance} <= {to_micros(window)}, {sort_key}, NULL)"
