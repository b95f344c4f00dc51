"""Merge a new batch with a stored table, reading only the time ranges that the batch affects.

Stored rows are always read as of before the batch, so reprocessing a batch is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from isotherm.operators.grouping import union_by_name
from isotherm.operators.tallies import merge_stats
from isotherm.sources.storage import materialize
from isotherm.sources.tables import KeyedTable, Table


def merge_with_stored(
    stats_df: DataFrame, table: KeyedTable, batch_id: int, *extra_aggs: str
) -> DataFrame:
    """Merge ``stats_df`` with the rows in ``table`` and return updated stats for the batch's keys.

    ``extra_aggs`` are the aggregate expressions that merge any additional columns.
    """
    days, condition = table.changes.locate(stats_df)
    if not days:
        return stats_df
    combined_df = union_by_name(
        stats_df.selectExpr("*", "true AS is_new"),
        table.read(days, batch_id, condition),
    )
    merged_df = merge_stats(
        combined_df, table.keys, *extra_aggs, "any(is_new) AS is_new"
    )
    return merged_df.filter("is_new").drop("is_new")


def exclude_stored_rows(
    df: DataFrame, table: Table, keys: Sequence[str], batch_id: int
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` are not in ``table``, using null-safe equality.

    Rows with equal keys must have equal timestamps. Deduplicating against the table detects
    duplicates however late they arrive, and needs no state on the executors.
    """
    stored_df = table.read_near(df, before=batch_id)
    stored_keys_df = stored_df.selectExpr(*(f"{key} AS _stored_{key}" for key in keys))
    keys_match = expr(" AND ".join(f"{key} <=> _stored_{key}" for key in keys))
    # The semi-join lets Spark broadcast a small batch and avoid shuffling the table.
    return df.join(
        stored_keys_df.join(df.select(*keys), keys_match, "left_semi"),
        keys_match,
        "left_anti",
    )


def filter_unseen_records(records: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the raw ``records`` whose ``seq`` is not in ``seen_df``.

    Records above the high-water mark are selected by a pushed-down filter. Below it, an anti-join
    on ``seq`` alone finds the gaps left by another partition or an interrupted run.
    """
    (max_seq,) = seen_df.selectExpr("max(seq)").first()
    if max_seq is None:
        return records
    newer_df, older_df = (
        records.filter(condition)
        for condition in (records.seq > max_seq, records.seq <= max_seq)
    )
    gaps_df = materialize(older_df.select("seq").join(seen_df, "seq", "left_anti"))
    return (
        newer_df
        if gaps_df.isEmpty()
        else union_by_name(newer_df, older_df.join(gaps_df, "seq", "left_semi"))
    )
