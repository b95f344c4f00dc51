from isotherm.operators.skew import (
    GROUPS_PER_TASK,
    balanced_aggregate,
    salted_join,
    with_group_totals,
)


def test_salted_join_matches_regular_join(spark):
    ids_df = spark.range(400)
    left_df = ids_df.selectExpr(
        "nullif(IF(id < 300, id DIV 150, id), 399) AS key", "id AS a"
    )
    right_df = ids_df.selectExpr(
        "IF(id < 200, id DIV 100 * 300, id - 200) AS key", "id AS b"
    )
    joined_df = salted_join(left_df, right_df, ["key"])
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    left_df = spark.range(3000).selectExpr("IF(id < 1000, 0, id) AS key", "id AS a")
    right_df = spark.range(3000).selectExpr("IF(id < 1000, 0, id) AS key", "id AS b")
    partition_ids_df = salted_join(left_df, right_df, ["key"]).selectExpr(
        "spark_partition_id() AS task"
    )
    counts = [
        row["count"] for row in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(counts) == 1000 * 1000 + 2000
    assert max(counts) < sum(counts) / 3


def test_balanced_aggregate_matches_regular_group_by(spark):
    df = spark.range(5000).selectExpr(
        "nullif(IF(id < 3000, id % 2, id DIV 2), 0) AS key", "id"
    )
    totals_df = balanced_aggregate(df, ["key"], "sum(id)", placed_by=df.select("key"))
    expected_df = df.groupBy("key").sum("id")
    assert sorted(totals_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def test_balanced_aggregate_scales_partitions_with_group_count(spark):
    num_groups = 2 * spark.sparkContext.defaultParallelism * GROUPS_PER_TASK
    df = spark.range(num_groups)
    aggregated_df = balanced_aggregate(df, ["id"], "count(*)", placed_by=df)
    partition_counts_df = (
        aggregated_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(counts) == num_groups
    assert max(counts) < 1.1 * GROUPS_PER_TASK


def test_group_totals_match_window_aggregates(spark):
    df = spark.range(5000).selectExpr("IF(id < 3000, 0, id DIV 7) AS key", "id")
    totals_df = with_group_totals(
        df, ["key"], "id", size=("sum", "1"), least=("min", "id")
    )
    over_clause = "OVER (PARTITION BY key)"
    expected_df = df.selectExpr(
        "*", f"count(*) {over_clause}", f"min(id) {over_clause}"
    )
    assert sorted(totals_df.collect()) == sorted(expected_df.collect())
