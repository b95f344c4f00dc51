from collections import Counter

import pytest
from pyspark.sql.functions import col

from isotherm.llm import frames
from isotherm.llm.frames import count_covered_positions, lookup_join, with_results


@pytest.mark.parametrize("limit", [0, frames.BROADCAST_BYTES])
def test_lookup_join_returns_same_rows_for_broadcast_and_shuffle(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", limit)
    input_df = spark.range(600).selectExpr(
        "id", "nullif(IF(id < 300, 0, id % 4), 3) AS key"
    )
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (1, "one"), (None, "none")], "key long, name string"
    )
    joined_df, lookup_columns = lookup_join(
        input_df, lookup_df, col("id"), key=col("key")
    )

    result_df = with_results(joined_df, name=lookup_columns["name"])
    assert result_df.columns == ["id", "key", "name"]
    counts = Counter((row.key, row.name) for row in result_df.collect())
    assert counts == {
        (0, "hot"): 375,
        (1, "one"): 75,
        (2, None): 75,
        (None, "none"): 75,
    }


def test_counts_positions_in_overlapping_windows_once(spark):
    starts_df = spark.createDataFrame(
        [([],), ([5],), ([20, 0, 3],)], "starts array<int>"
    )
    assert [
        row[0]
        for row in starts_df.select(count_covered_positions(col("starts"), 8)).collect()
    ] == [0, 8, 19]
