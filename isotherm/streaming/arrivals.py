"""Union readings and alerts into one stream and match each micro-batch exactly against history.

A stream-stream join either drops late records or accumulates unbounded state. Jobs that must count
every pair, however late, store history in a Parquet table instead, partitioned by day and sorted by
event time. Each micro-batch reads only the time ranges it overlaps, then filters them to rows
within the match window of its own records. Executors hold no join state, and individual pairs are
never materialized.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from isotherm.functions.clock import MINUTE, shift
from isotherm.operators.alerts import flag_alerts
from isotherm.operators.grouping import union_by_name
from isotherm.operators.matching import HAS_STATION_ID, match_paired, near
from isotherm.operators.records import (
    check_alerts,
    check_readings,
    clear_valid_raw_json,
)
from isotherm.operators.stretches import Stretches
from isotherm.rules import Rules
from isotherm.sources import schemas, topics
from isotherm.sources.storage import BULK_WRITE_OPTIONS, Folder, materialize_all
from isotherm.sources.tables import Table
from isotherm.streaming.job import StreamJob

JOURNAL_SCHEMA = (
    f"{schemas.REJECTS_SCHEMA}, {schemas.STATIONS_SCHEMA}, temp double, temp_text string, type string, "
    "is_red boolean, is_recent boolean, is_late boolean"
)

# A record is late if it arrives more than this long after its event time.
GRACE_PERIOD = 5 * MINUTE

IS_READING = f"source = '{topics.READINGS.name}'"
IS_ALERT = f"source = '{topics.ALERTS.name}'"
IS_VALID = "reason IS NULL"
IS_ON_TIME = "is_late IS NOT TRUE"


def validate_arrivals(
    raw_readings_df: DataFrame, raw_alerts_df: DataFrame, rules: Rules
) -> DataFrame:
    """Validate and union both topics, tagged by ``source``. Alerts are flagged once, here."""
    readings_df = check_readings(raw_readings_df)
    alerts_df = flag_alerts(check_alerts(raw_alerts_df), rules)
    combined_df = union_by_name(
        readings_df.selectExpr("*", f"'{topics.READINGS.name}' AS source"),
        alerts_df.selectExpr("*", f"'{topics.ALERTS.name}' AS source"),
    )
    return clear_valid_raw_json(combined_df)


def stream_topic_arrivals(
    job: StreamJob, rules: Rules, all_files: bool = False
) -> DataFrame:
    """Stream the input topics of ``job`` through :func:`validate_arrivals`."""
    readings_df, alerts_df = (
        job.topic(topic, all_files) for topic in (topics.READINGS, topics.ALERTS)
    )
    return validate_arrivals(readings_df, alerts_df, rules)


class Journal:
    """A table of all ingested records, partitioned by day and micro-batch."""

    def __init__(self, folder: Folder, window: timedelta):
        self.table = Table(folder / "journal", JOURNAL_SCHEMA, "ts")
        self.window = window

    def record(
        self, validated_df: DataFrame, batch: int, repartition: bool = True
    ) -> DataFrame:
        """Append a micro-batch and read it back, so it is parsed once and needs no cache.

        The first batch has no history to search, so none of its records is flagged as late. Only
        rejected records keep their raw key and arrival time, for quarantine. ``repartition`` is
        passed to ``Table.append``.
        """
        is_late_expr = (
            f"{batch} > 0 AND {shift('ts', GRACE_PERIOD)} < arrived_at AS is_late"
        )
        quarantine_exprs = (
            f"IF({IS_VALID}, NULL, {column}) AS {column}"
            for column in ("record_key", "arrived_at")
        )
        journal_df = validated_df.selectExpr(
            "* EXCEPT (record_key, arrived_at)", is_late_expr, *quarantine_exprs
        )
        self.table.append(journal_df, batch, repartition, **BULK_WRITE_OPTIONS)
        return self.table.read_batch(batch)

    def recall(self, new_df: DataFrame, batch: int, condition: str = "true") -> "Past":
        """Return the valid records from before ``batch`` that could match a row in ``new_df``."""
        if not batch:
            return Past(new_df.limit(0), new_df.limit(0))
        history_df = self.table.read_near(
            new_df.filter(HAS_STATION_ID), self.window, before=batch
        )
        history_df = history_df.filter(
            f"{IS_VALID} AND {HAS_STATION_ID} AND {condition}"
        )
        # Most rows in a large batch are too recent to match history, so filter before the shuffle.
        candidates_df = new_df.filter(
            Stretches.near(history_df, self.window).condition()
        )
        return Past(
            near(
                history_df.filter(IS_READING),
                candidates_df.filter(IS_ALERT),
                self.window,
            ),
            near(
                history_df.filter(IS_ALERT),
                candidates_df.filter(IS_READING),
                self.window,
            ),
        )


@dataclass(frozen=True)
class Past:
    """Historical readings and alerts that match a micro-batch's alerts and readings respectively."""

    readings: DataFrame
    alerts: DataFrame

    def match_new(
        self, readings: DataFrame, alerts: DataFrame, window: timedelta, **options
    ) -> DataFrame:
        """Like ``match_paired``, but count only pairs with at least one of the given records.

        Each pair is counted exactly once, in the micro-batch where its second record arrives.
        """
        match_inputs = _union_with_new_flag(
            readings, self.readings
        ), _union_with_new_flag(alerts, self.alerts)
        return _count_matches_where_either(
            "is_new", partial(match_paired, *match_inputs, window), **options
        )

    def match_late(
        self, readings: DataFrame, alerts: DataFrame, window: timedelta, **options
    ) -> DataFrame:
        """Like :meth:`match_new`, but count only pairs with at least one late record.

        An on-time record is included only if it is within ``window`` of a late one. Late records
        are materialized first, so Spark knows when they are small enough to broadcast and can
        avoid shuffling the rest.
        """
        combined_dfs = union_by_name(readings, self.readings), union_by_name(
            alerts, self.alerts
        )
        late_readings_df, late_alerts_df = materialize_all(
            *(df.filter("is_late").select("station_id", "ts") for df in combined_dfs)
        )
        candidate_dfs = (
            union_by_name(
                df.filter("is_late"), near(df.filter(IS_ON_TIME), other_late_df, window)
            )
            for df, other_late_df in (
                (readings, late_alerts_df),
                (alerts, late_readings_df),
            )
        )
        return _count_matches_where_either(
            "is_late", partial(self.match_new, *candidate_dfs, window), **options
        )


def _count_matches_where_either(
    flag_col: str,
    match: Callable[..., DataFrame],
    counts: dict[str, str],
    by: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Count only the matches where ``flag_col`` is true for the reading, the alert or both."""
    flagged_counts = {
        f"{flag_col}_{name}": f"{flag_col} AND ({condition})"
        for name, condition in counts.items()
    }
    return match(
        counts=counts | flagged_counts, by=[*by, flag_col], **options
    ).selectExpr(
        f"* EXCEPT ({flag_col}, {', '.join(counts | flagged_counts)})",
        *(f"IF({flag_col}, {name}, {flag_col}_{name}) AS {name}" for name in counts),
    )


def _union_with_new_flag(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    return union_by_name(
        new_df.selectExpr("*", "true AS is_new"),
        history_df.selectExpr("*", "false AS is_new"),
    )
