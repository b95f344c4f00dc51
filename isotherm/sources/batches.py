"""Idempotent appends to a folder, in numbered batches.

Each batch is written to a hidden staging folder and then renamed to ``[day=.../]batch=N``.
Existing batches are never overwritten, so a micro-batch is safe to retry.
"""

from collections.abc import Sequence
from time import time_ns

from pyspark.sql import DataFrame

from isotherm.sources.storage import Folder


def list_batch_numbers(folder: Folder, prefix: str = "batch=") -> set[int]:
    """Return the numbers of the batch folders that match the glob ``prefix``."""
    return {int(name.removeprefix("batch=")) for name in folder.glob(f"{prefix}*")}


def generate_batch_number() -> int:
    """Return a timestamp-based batch number to avoid collisions with streaming micro-batch ids."""
    return time_ns() // 1000


def write_batch(
    df: DataFrame,
    staging: Folder,
    batch: int | None,
    partition_cols: Sequence[str] = (),
    sort_col: str | None = None,
    **options: str,
) -> None:
    """Write ``df`` to ``staging`` as Parquet, partitioned by ``partition_cols`` and then ``batch``.

    If ``batch`` is ``None``, the existing ``batch`` column of ``df`` is used.
    """
    df = df if batch is None else df.selectExpr("*", f"{batch}L AS batch")
    df = df.sortWithinPartitions(*partition_cols, "batch", sort_col) if sort_col else df
    df.write.options(**options).partitionBy(*partition_cols, "batch").parquet(
        staging.path
    )


def adopt_batches(staging: Folder, target: Folder) -> None:
    """Move batches from ``staging`` to the same partitions of ``target``, unless already there."""
    target.create()
    for name in staging.glob("*=*"):
        staged_dir = staging / name
        target_dir = target / name
        if not target_dir.exists():
            staged_dir.move_to(target_dir)
        elif not name.startswith("batch="):
            adopt_batches(staged_dir, target_dir)
