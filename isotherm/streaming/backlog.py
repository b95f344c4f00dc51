"""Replay a backlog to a watermarked query in bounded micro-batches, in event-time order.

A file source reads a backlog either in one batch, so the watermark cannot evict any state, or in
file modification order, so the watermark drops records that were not actually late.
"""

from itertools import count
from time import time_ns

from pyspark.sql import DataFrame

from isotherm.sources.batches import adopt_batches, write_batch
from isotherm.sources.storage import materialize
from isotherm.sources.tables import Table
from isotherm.streaming.job import StreamJob


def stream_in_time_order(
    job: StreamJob, records_df: DataFrame, schema: str, rows_per_file: int
) -> DataFrame:
    """Add a stage that range-partitions records into files by time, and stream them in order.

    Each micro-batch reads one file of up to ``rows_per_file`` rows per core, unless the job's
    reader options set another limit. Ranges are ordered by event time, then ``seq``. This keeps two
    topics aligned and no backlog record arrives out of order, so nothing is dropped that ``seq``
    order would keep.
    """
    table = Table(job.folder / "ordered_records", schema)

    def write_ordered_files(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df.selectExpr(*table.columns))
        partitioned_df = materialized_df.repartitionByRange(
            materialized_df.count() // rows_per_file + 2, "ts", "seq"
        )
        with table.folder.staging() as staging:
            # Spark reads files in mtime order. 1 ms steps are safe, as a file takes longer to write.
            mtimes_ms = count(time_ns() // 1_000_000)
            write_batch(partitioned_df, staging, batch_id)
            batch_folder = staging / f"batch={batch_id}"
            for filename in sorted(
                batch_folder.glob("part-*"), key=lambda name: int(name.split("-")[1])
            ):
                (batch_folder / filename).set_modified(next(mtimes_ms))
            adopt_batches(staging, table.folder)

    job.add_stage("order", records_df, write_ordered_files)
    return table.stream(**job.file_limits or {"maxFilesPerTrigger": job.cores})
