"""Helpers for aggregating, unioning, deduplicating and exploding DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``. Both are SQL strings, as in ``selectExpr``."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Unlike a window, this aggregates map-side."""
    value_cols = ", ".join(column for column in df.columns if column not in keys)
    latest = aggregate(
        df, keys, f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS _row"
    )
    return latest.selectExpr(*keys, "_row.*").selectExpr(*df.columns)


def fan_out(df: DataFrame, projections: Iterable[str]) -> DataFrame:
    """Emit each row once per projection, appending its columns, e.g. ``"1 AS a, x AS b"``."""
    structs = ", ".join(f"struct({projection})" for projection in projections)
    return df.selectExpr("*", f"inline(array({structs}))")
