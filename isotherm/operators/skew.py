"""Skew-resistant joins and aggregations for inputs with hot keys.

Sampling here only affects how rows are partitioned. It never changes a result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from isotherm.operators.grouping import aggregate, union_by_name
from isotherm.sources.storage import materialize

# An input is measured in equal splits, a few per task. A key that exceeds one split is hot, so
# a table with one row per split of a hot key has about MAX_SPLITS rows at most: safe to broadcast.
SPLITS_PER_TASK = 4
ROWS_PER_SHARE = 2_000_000
MAX_SPLITS = 65_536
SAMPLES_PER_SPLIT = 32

NUM_SALTS = 1024

# Target number of groups per task when the grouping keys are nearly unique.
GROUPS_PER_TASK = 300_000


@dataclass(frozen=True)
class Sample:
    """A sample of bounded size, in which every ``stride`` rows represent one split of the input."""

    rows: DataFrame
    stride: int
    input_rows: int


def sample_splits(df: DataFrame) -> Sample:
    """Sample ``df``. It is scanned twice, so it should be read directly from files."""
    row_count = max(df.count(), 1)
    num_splits = min(
        max(SPLITS_PER_TASK * _get_parallelism(df), row_count // ROWS_PER_SHARE),
        MAX_SPLITS,
    )
    sample_size = min(row_count, SAMPLES_PER_SPLIT * num_splits)
    return Sample(
        df.sample(sample_size / row_count, seed=0),
        -(-sample_size // num_splits),
        row_count,
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, salting keys that are hot on either side to spread them across tasks.

    Each side salts the rows of its hot keys and replicates its rows across the other side's
    salts, so every match is found exactly once. Other keys are neither salted nor replicated. Unlike
    adaptive skew handling, this also helps when a key's input is modest but its output is huge.
    """
    left_hot = _find_hot_keys(left, keys, "_left")
    right_hot = _find_hot_keys(right, keys, "_right")
    salt_columns = []
    if left_hot is not None:
        left, right = _salt_hot_keys(
            left, left_hot, keys, "_left"
        ), _replicate_hot_keys(right, left_hot, keys, "_left")
        salt_columns.append("_left")
    if right_hot is not None:
        left = _replicate_hot_keys(left, right_hot, keys, "_right")
        right = _salt_hot_keys(right, right_hot, keys, "_right")
        salt_columns.append("_right")
    if salt_columns:
        # Based on input size, Spark might otherwise broadcast a side or coalesce the salted partitions.
        left, right = (
            side.repartition(_get_parallelism(side), *keys, *salt_columns)
            for side in (left, right)
        )
    return left.join(right, [*keys, *salt_columns]).drop(*salt_columns)


def balanced_aggregate(
    df: DataFrame, keys: Sequence[str], *figures: str, placed_by: DataFrame
) -> DataFrame:
    """Compute the aggregates ``figures`` by high-cardinality ``keys``, with bounded memory per task.

    Map-side aggregation of such rows saves nothing, and makes a task hold its entire input. They
    are shuffled first instead, with a partition count that scales with the row count. Only hot keys
    are aggregated map-side, which keeps their rows from landing in a single task.

    ``placed_by`` is sampled instead of ``df``. It holds the subset of ``keys`` that identifies
    the groups, for roughly the same rows, and should be read directly from files.
    """
    hash_expr = f"xxhash64({', '.join(placed_by.columns)})"
    sample = sample_splits(placed_by)
    key_counts_df = aggregate(sample.rows, [hash_expr], "count(*) AS n")
    hot_hashes = ", ".join(
        f"{key_hash}L"
        for key_hash, _ in key_counts_df.filter(f"n > {sample.stride}").collect()
    )
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, -(-sample.input_rows // GROUPS_PER_TASK))
    non_skewed_df = (
        df.filter(f"{hash_expr} NOT IN ({hot_hashes})") if hot_hashes else df
    )
    subsets = [non_skewed_df.repartition(num_partitions, *placed_by.columns)]
    if hot_hashes:
        subsets.append(df.filter(f"{hash_expr} IN ({hot_hashes})"))
    return union_by_name(*(aggregate(subset, keys, *figures) for subset in subsets))


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add ``_salt``, a hash of column ``salt_by`` that splits a group into up to ``NUM_SALTS`` parts."""
    return df.selectExpr("*", f"pmod(xxhash64({salt_by}), {NUM_SALTS}) AS _salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    stored: bool = False,
    **totals: tuple[str, str],
) -> DataFrame:
    """Add group-level ``totals`` to each row without shuffling a whole group into one task.

    This replaces an unordered window over non-null ``keys``. Each total pairs ``sum``, ``min`` or
    ``max`` with a SQL expression. Groups are salted by the ``salt_by`` column, and the totals are
    joined back on each salt that a group uses. ``df`` is scanned twice, so it is materialized
    unless it is already ``stored``.
    """
    salted_df = with_salt(df if stored else materialize(df), salt_by)
    agg_exprs = (
        f"{agg_func}({expr}) AS {name}" for name, (agg_func, expr) in totals.items()
    )
    totals_df = aggregate(salted_df, keys, "collect_set(_salt) AS _salts", *agg_exprs)
    per_salt_df = totals_df.selectExpr(*keys, "explode(_salts) AS _salt", *totals)
    return salted_df.join(per_salt_df, [*keys, "_salt"]).drop("_salt")


def _get_parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _find_hot_keys(df: DataFrame, keys: Sequence[str], lanes: str) -> DataFrame | None:
    """Return the keys that exceed one split, with their salt count in column ``lanes``, or None."""
    sample = sample_splits(df.selectExpr(*keys))
    salt_counts_df = aggregate(
        sample.rows, keys, f"int(ceil(count(*) / {sample.stride})) AS {lanes}"
    )
    hot_keys = salt_counts_df.filter(f"{lanes} > 1").toArrow()
    return (
        df.sparkSession.createDataFrame(hot_keys, salt_counts_df.schema)
        if hot_keys.num_rows
        else None
    )


def _salt_hot_keys(
    df: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str], lane: str
) -> DataFrame:
    """Add the salt column ``lane`` from a hash of each row, so that task retries are deterministic."""
    salt_expr = f"int(pmod(xxhash64({', '.join(df.columns)}), coalesce({lane}, 1)))"
    return df.join(broadcast(hot_keys_df), list(keys), "left").withColumn(
        lane, F.expr(salt_expr)
    )


def _replicate_hot_keys(
    df: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str], lane: str
) -> DataFrame:
    all_salts_expr = f"explode(sequence(0, coalesce({lane}, 1) - 1))"
    return df.join(broadcast(hot_keys_df), list(keys), "left").withColumn(
        lane, F.expr(all_salts_expr)
    )
