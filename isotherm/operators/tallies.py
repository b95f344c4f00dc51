"""Mergeable stats: partial aggregates of readings that can be combined in any order.

Because stats are mergeable, the same report can be computed in one batch, updated from a stream
or merged into a stored table, and it is always partially aggregated before a shuffle.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from isotherm.operators.grouping import aggregate


class Measure(NamedTuple):
    merge: str
    of_one_reading: str
    data_type: str


# coldest and hottest preserve the original temperature text. Ties are broken by the lowest seq.
EXTREME_VALUE_TYPE = "struct<temp double, tie bigint, text string>"
MEASURES = {
    "n": Measure("sum", "1L", "bigint"),
    "total": Measure("sum", "temp", "double"),
    "lowest": Measure("min", "temp", "double"),
    "highest": Measure("max", "temp", "double"),
    "coldest": Measure(
        "min", "struct(temp, seq AS tie, temp_text AS text)", EXTREME_VALUE_TYPE
    ),
    "hottest": Measure(
        "max", "struct(temp, ~seq AS tie, temp_text AS text)", EXTREME_VALUE_TYPE
    ),
}

BASIC_MEASURES = ("n", "total", "lowest", "highest")
SUMMARY_COLUMNS = (
    "n AS reading_count",
    "lowest AS min_temp",
    "highest AS max_temp",
    "total / n AS avg_temp",
)


def stats_schema(measures: Iterable[str] = BASIC_MEASURES) -> str:
    """Return the DDL schema of the ``measures`` columns."""
    return ", ".join(f"{name} {MEASURES[name].data_type}" for name in measures)


def init_stats(
    readings: DataFrame, measures: Iterable[str] = BASIC_MEASURES
) -> DataFrame:
    """Add the ``measures`` columns, initialized from each individual reading."""
    return readings.selectExpr(
        "*", *(f"{MEASURES[m].of_one_reading} AS {m}" for m in measures)
    )


def merge_stats(
    stats_df: DataFrame, keys: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Group by ``keys``, merging the measures in ``stats_df`` and computing any ``extra_aggs``."""
    measures = [name for name in MEASURES if name in stats_df.columns]
    return aggregate(
        stats_df,
        keys,
        *(f"{MEASURES[m].merge}({m}) AS {m}" for m in measures),
        *extra_aggs,
    )


def tally(
    readings: DataFrame, keys: Sequence[str], measures: Iterable[str] = BASIC_MEASURES
) -> DataFrame:
    """Group ``readings`` by ``keys`` and compute ``measures`` for each group."""
    return merge_stats(init_stats(readings, measures), keys)


def scale_stats(stats_df: DataFrame, weight_expr: str) -> DataFrame:
    """Multiply the additive measures by ``weight_expr``, dropping rows without a positive weight."""
    sum_columns = [
        name
        for name in stats_df.columns
        if name in MEASURES and MEASURES[name].merge == "sum"
    ]
    scaled_columns = {name: expr(f"{name} * ({weight_expr})") for name in sum_columns}
    return stats_df.filter(f"({weight_expr}) > 0").withColumns(scaled_columns)
