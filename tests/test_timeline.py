"""Tests that Timeline matches native window functions without sorting a hot key in one task."""

import random

import pytest

from isotherm.operators import skew
from isotherm.operators.timeline import Timeline, following, previous, running

WINDOW_SPEC = "PARTITION BY key ORDER BY time, seq"
PRECEDING_WINDOW = (
    f"OVER ({WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
FOLLOWING_WINDOW = (
    f"OVER ({WINDOW_SPEC} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
)
SQL_EQUIVALENTS = {
    running("sum", "value"): f"sum(value) {PRECEDING_WINDOW}",
    running("min", "value"): f"min(value) {PRECEDING_WINDOW}",
    running("max", "value"): f"max(value) {PRECEDING_WINDOW}",
    running("last", "value"): f"last(value, true) {PRECEDING_WINDOW}",
    running("sum", "value", backward=True): f"sum(value) {FOLLOWING_WINDOW}",
    running("min", "value", backward=True): f"min(value) {FOLLOWING_WINDOW}",
    running("last", "value", backward=True): f"first(value, true) {FOLLOWING_WINDOW}",
    previous("seq"): f"lag(seq) OVER ({WINDOW_SPEC})",
    following("struct(value)"): f"lead(struct(value)) OVER ({WINDOW_SPEC})",
}


def make_random_rows(spark, size):
    """Generate skewed data with two hot keys (one null), many tied times and mostly null values."""
    rng = random.Random(size)
    keys = ["hot"] * 20 + [None] * 10 + list("abcdefghij")
    values = [*range(-9, 10), *[None] * 500]
    rows = [
        (rng.choice(keys), rng.randrange(9), seq, rng.choice(values))
        for seq in range(size)
    ]
    return spark.createDataFrame(rows, "key string, time int, seq int, value long")


@pytest.mark.parametrize("size", [0, 1, 60, 3000])
def test_scans_match_native_window_functions(spark, size):
    df = make_random_rows(spark, size)
    scans = {f"scan_{index}": scan for index, scan in enumerate(SQL_EQUIVALENTS)}
    actual = Timeline.of(df, ["key"], ["time", "seq"]).add(**scans).rows()
    expected = df.selectExpr("*", *SQL_EQUIVALENTS.values())
    assert actual.orderBy("seq").collect() == expected.orderBy("seq").collect()


def test_scans_can_be_chained_across_many_slices(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SHARE", 1)
    df = spark.range(40_000).selectExpr(
        "'hot' AS key", "id AS seq", "id DIV 3 AS value"
    )
    timeline = (
        Timeline.of(df, ["key"], ["seq"])
        .add(before=previous("value"))
        .add(changes=running("sum", "int(before IS DISTINCT FROM value)"))
    )
    assert timeline.rows().filter("changes = value + 1").count() == 40_000


def test_hot_key_with_identical_timestamps_is_split_evenly(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id < 30000, 0, id) AS key", "0 AS time", "id AS seq"
    )
    timeline = Timeline.of(df, ["key"], ["time", "seq"])
    max_rows = (
        timeline.frame.groupBy("key", "_slice")
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )
    assert max_rows < 90_000 / 16


def test_running_rejects_unsupported_aggregate():
    with pytest.raises(ValueError, match="fold"):
        running("avg", "value")
