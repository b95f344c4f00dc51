"""Simulate a restart: replay the retained topics through the reports, stopping and resuming."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from isotherm.functions.clock import days_ago, instant
from isotherm.operators.grouping import union_by_name
from isotherm.rules import DEFAULT_RULES, Rules
from isotherm.sources import topics
from isotherm.sources.storage import materialize, create_scratch_folder
from isotherm.streaming.reports import stream_all_results

# By default, the simulated stop is this many days in the past.
DAYS_SINCE_STOP = 15


def resume_results_after_stop(
    spark: SparkSession,
    source: str,
    rules: Rules = DEFAULT_RULES,
    stop_at: datetime | None = None,
) -> DataFrame:
    """Return all report results as of ``stop_at`` (``run`` 1) and after resuming (``run`` 2).

    Records that arrived before ``stop_at`` are copied to an inbox folder, and the queries process
    them and stop. The remaining records are then copied, and new queries resume from the saved
    checkpoints. They read only the new files, and match alerts and readings across the restart.
    Run 2 is reported after one more restart without new input, which must be a no-op.
    """
    stop_at = stop_at or days_ago(DAYS_SINCE_STOP)
    scratch_folder = create_scratch_folder(spark)
    inbox_path = (scratch_folder / "inbox").path
    output_path = (scratch_folder / "output").path

    topics.copy_to_inbox(spark, source, inbox_path, f"arrived_at < {instant(stop_at)}")
    # Materialize now, or both results would scan the same folders and Spark would reuse one for both.
    before_restart_df = materialize(
        stream_all_results(spark, inbox_path, output_path, rules)
    )
    topics.copy_to_inbox(spark, source, inbox_path, f"arrived_at >= {instant(stop_at)}")
    stream_all_results(spark, inbox_path, output_path, rules)
    after_restart_df = stream_all_results(spark, inbox_path, output_path, rules)
    return union_by_name(
        before_restart_df.selectExpr("1 AS run", "*"),
        after_restart_df.selectExpr("2 AS run", "*"),
    )
