"""Tests that table writes are idempotent, tolerate failures and preserve existing data."""

from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from isotherm.operators.reporting import build_result_records
from isotherm.reports import ALERT_COUNT_BY_TYPE
from isotherm.sources.changes import COMPACT_EVERY
from isotherm.sources.handover import WAITING, RowQueue
from isotherm.sources.results import ResultTopics
from isotherm.sources.storage import (
    Folder,
    materialize,
    create_scratch_folder,
    scratch_scope,
    together,
)
from isotherm.sources.tables import MEASURE_EVERY, KeyedTable, SnapshotTable, Table

SCHEMA = "id bigint, ts timestamp"


def make_daily_rows(spark, *days):
    """Return one row per given epoch day (0-9), with the day as its id and a midnight timestamp."""
    df = spark.range(10).selectExpr("id", "timestamp_seconds(id * 86400) AS ts")
    return df.filter(df.id.isin(*days))


def collect_ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "a table")


@pytest.mark.parametrize("dated_by", [None, "ts"])
def test_append_ignores_replayed_batch(spark, folder, dated_by):
    table = Table(folder, SCHEMA, dated_by)
    assert collect_ids(table.read()) == []
    for batch_id, days in [(0, (1, 2)), (1, (2, 3)), (1, (2, 3)), (2, ())]:
        table.append(make_daily_rows(spark, *days), batch_id)

    assert (
        collect_ids(table.read())
        == collect_ids(spark.read.parquet(folder.path))
        == [1, 2, 2, 3]
    )
    assert collect_ids(table.read(before=1)) == [1, 2]
    assert collect_ids(table.read_batch(1)) == [2, 3]
    assert collect_ids(table.read_batch(2)) == []


def test_retry_completes_partially_committed_batch(spark, folder):
    table = Table(folder, SCHEMA, "ts")
    table.append(make_daily_rows(spark, 1), 0)
    table.append(make_daily_rows(spark, 1, 2), 0)
    assert collect_ids(table.read()) == [1, 2]


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = Table(folder / "log", SCHEMA)
    snapshot = SnapshotTable(folder / "snapshot")
    table.append(make_daily_rows(spark, 1), 0)
    snapshot.replace(make_daily_rows(spark, 1))
    original_files = sorted(Path(folder.path).rglob("*.parquet"))

    error_df = spark.range(4).selectExpr(
        "IF(id = 3, raise_error('lost'), id) AS id", "now() AS ts"
    )
    with pytest.raises(PySparkException):
        table.append(error_df, 1)
    with pytest.raises(PySparkException):
        snapshot.replace(error_df)
    assert collect_ids(table.read()) == collect_ids(snapshot.read()) == [1]
    assert all(file.exists() for file in original_files)


def test_read_prunes_date_partitions_outside_batch_window(spark, folder):
    table = Table(folder, SCHEMA, "ts")
    table.append(make_daily_rows(spark, 1, 2, 3, 9), 0)
    days, _ = table.locate(make_daily_rows(spark, 3, 7), timedelta(seconds=10))

    assert days == [date(1970, 1, 3), date(1970, 1, 4)]
    assert collect_ids(table.read(days)) == [2, 3]
    assert len(table.read(days).inputFiles()) == 2


def test_read_near_skips_batches_outside_time_range(spark, tmp_path):
    def make_minute_row(minute):
        return spark.range(minute, minute + 1).selectExpr(
            "id", "timestamp_seconds(id * 60) AS ts"
        )

    table = Table(Folder(spark, tmp_path), SCHEMA, "ts")
    file_counts = []
    for batch_id in range(1, 2 * MEASURE_EVERY + 1):
        table.append(make_minute_row(batch_id - 1), batch_id - 1)
        result = table.read_near(
            make_minute_row(batch_id), timedelta(minutes=1), before=batch_id
        )
        assert collect_ids(result) == [batch_id - 1]
        file_counts.append(len(result.inputFiles()))
    assert max(file_counts) < MEASURE_EVERY and file_counts[-1] == 1

    for reader in (table, Table(table.folder, SCHEMA, "ts")):
        late_result = reader.read_near(
            make_minute_row(9), timedelta(minutes=2), before=11
        )
        assert (
            collect_ids(late_result) == [7, 8, 9, 10]
            and len(late_result.inputFiles()) == 4
        )


def test_out_of_range_timestamps_are_partitioned_and_read_back(spark, folder):
    table = Table(folder, SCHEMA, "ts")
    df = spark.range(-1, 2, 2).selectExpr(
        "id", "timestamp_seconds(id * 1700000000000) AS ts"
    )
    table.append(df, 0)
    assert table.days_from(df, "ts") == [date.min, date.max]
    assert collect_ids(table.read_near(df).select("id")) == [-1, 1]


def test_insert_missing_skips_existing_keys(spark, folder):
    table = Table(folder, SCHEMA)
    table.insert_missing(make_daily_rows(spark, 1, 2), ["id"])
    table.insert_missing(make_daily_rows(spark, 2, 3), ["id"])
    table.append(make_daily_rows(spark, 4), 0)
    assert collect_ids(table.read()) == [1, 2, 3, 4]


def test_snapshot_can_be_replaced_with_empty_dataframe(spark, folder):
    snapshot = SnapshotTable(folder)
    snapshot.replace(make_daily_rows(spark, 1))
    snapshot.replace(make_daily_rows(spark))
    assert (
        collect_ids(snapshot.read())
        == collect_ids(spark.read.parquet(folder.path))
        == []
    )
    assert collect_ids(snapshot.previous()) == [1]


def test_date_partitioned_files_are_sorted_by_timestamp(spark, folder):
    unsorted_df = spark.range(500).selectExpr(
        "id", "timestamp_seconds(id * 7919 % 500) AS ts"
    )
    Table(folder, SCHEMA, "ts").append(unsorted_df, 0)
    (file,) = Path(folder.path).rglob("*.parquet")
    timestamps = pq.read_table(file)["ts"].to_pylist()
    assert timestamps == sorted(timestamps)


@pytest.mark.parametrize("dated_by", [None, "ts"])
def test_compaction_bounds_files_read_as_changelog_grows(spark, tmp_path, dated_by):
    table = KeyedTable(Folder(spark, tmp_path), f"{SCHEMA}, note int", ["id"], dated_by)
    file_counts = []
    for batch_id in range(2 * COMPACT_EVERY + 1):
        df = make_daily_rows(spark, *([1] if batch_id else [1, 2])).selectExpr(
            "*", f"{batch_id} AS note"
        )
        table.upsert(df, batch_id)
        file_counts.append(len(table.read().inputFiles()))

    assert file_counts[-1] == file_counts[COMPACT_EVERY] <= 3
    for before in (COMPACT_EVERY - 1, COMPACT_EVERY, batch_id + 1):
        notes = table.read(before=before).select("id", "note").collect()
        assert sorted(notes) == [(1, before - 1), (2, 0)]
    assert spark.read.parquet(str(tmp_path)).count() == batch_id + 2


def test_current_results_read_from_compacted_state(spark, tmp_path):
    results = ResultTopics(Folder(spark, tmp_path), [ALERT_COUNT_BY_TYPE])
    for n in range(COMPACT_EVERY + 1):
        counts = spark.sql(
            f"SELECT 6 AS report, IF({n} = 0, 'gone', 'red') AS group_key, {n}L AS n"
        )
        results.export(build_result_records([ALERT_COUNT_BY_TYPE], counts))
    assert results.current().select("record_key", "n").collect() == [
        ("red", COMPACT_EVERY)
    ]
    assert len(results.current().inputFiles()) == 2


def test_row_queue_delivers_each_batch_once_and_cleans_up_consumed_files(
    spark, tmp_path
):
    queue = RowQueue(Folder(spark, tmp_path / "rows"), SCHEMA)
    received_ids = []
    for batch_id in (1, 2, 3, 1, 4, 5):
        queue.put(make_daily_rows(spark, batch_id), batch_id)
        writer = queue.stream().writeStream.option(
            "checkpointLocation", str(tmp_path / "state")
        )
        writer = writer.foreachBatch(lambda df, _: received_ids.extend(collect_ids(df)))
        writer.trigger(availableNow=True).start().awaitTermination()
    assert received_ids == [1, 2, 3, 4, 5]
    assert len(list((tmp_path / "rows" / WAITING).glob("part-*"))) <= 2


def test_upsert_keeps_latest_change_per_key(spark, folder):
    table = KeyedTable(folder, f"{SCHEMA}, note string", ["id"], dated_by="ts")

    def make_rows_with_note(note, *days):
        return make_daily_rows(spark, *days).selectExpr("*", f"'{note}' AS note")

    table.upsert(make_rows_with_note("old", 1, 2, 3), 9)
    table.upsert(
        make_rows_with_note("new", 2, 4), 10, replacing=make_rows_with_note("old", 2, 3)
    )

    notes = table.read().select("id", "note").collect()
    assert sorted(notes) == [(1, "old"), (2, "new"), (4, "new")]
    assert collect_ids(table.read(before=10)) == [1, 2, 3]


def test_scratch_space_uses_shared_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert shared_dir.removeprefix("file:") in file


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    outer_folder = create_scratch_folder(spark)
    with scratch_scope():
        inner_folder = create_scratch_folder(spark)
        assert inner_folder.exists()
    assert (
        outer_folder.exists()
        and create_scratch_folder(spark).exists()
        and not inner_folder.exists()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_concurrent_task_failure_is_propagated(spark):
    with pytest.raises(ZeroDivisionError), together(spark) as submit:
        submit(divmod, 1, 1)
        submit(divmod, 1, 0)
