"""Time arithmetic in UTC microseconds, so results are independent of the session time zone."""

import os
from datetime import UTC, datetime, timedelta

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Set this environment variable to an ISO timestamp to freeze the clock for historical replays.
PINNED_TIME_ENV_VAR = "ISOTHERM_NOW"


def get_pinned_time() -> datetime | None:
    value = os.environ.get(PINNED_TIME_ENV_VAR)
    return (
        _to_naive_utc(datetime.fromisoformat(value)).replace(tzinfo=UTC)
        if value
        else None
    )


def current_time() -> datetime:
    return get_pinned_time() or datetime.now(UTC)


def start_of_day(dt: datetime) -> datetime:
    """Truncate ``dt`` to the start of its UTC day."""
    return _to_naive_utc(dt).replace(hour=0, minute=0, second=0, microsecond=0)


def days_ago(days: int) -> datetime:
    """Return UTC midnight the given number of ``days`` before today."""
    return start_of_day(current_time()) - days * DAY


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // MICROSECOND


def instant(dt: datetime) -> str:
    """Build a ``timestamp`` literal. Naive datetimes are interpreted as UTC."""
    return f"TIMESTAMP_LTZ '{_to_naive_utc(dt).isoformat()}Z'"


def timestamp_ntz_literal(dt: datetime) -> str:
    """Build a ``timestamp_ntz`` literal for ``dt`` in UTC."""
    return f"TIMESTAMP_NTZ '{_to_naive_utc(dt).isoformat()}'"


def shift(ts: str, offset: timedelta) -> str:
    """Add the exact duration ``offset`` to ``ts``."""
    return f"timestamp_micros(unix_micros({ts}) + {to_micros(offset)})"


def micros_between(start_ts: str, end_ts: str) -> str:
    """Return the whole microseconds from ``start_ts`` to ``end_ts``."""
    return f"(unix_micros({end_ts}) - unix_micros({start_ts}))"


def seconds_between(start_ts: str, end_ts: str) -> str:
    """Return the seconds from ``start_ts`` to ``end_ts``, including the fractional part."""
    return f"({micros_between(start_ts, end_ts)} / 1e6)"


def bucket(ts: str, width: timedelta) -> str:
    """Return the index, from the Unix epoch, of the ``width``-sized bucket containing ``ts``."""
    return f"({_floor_micros(ts, width)} DIV {to_micros(width)})"


def bucket_start(ts: str, width: timedelta) -> str:
    """Return the start timestamp of the bucket containing ``ts``."""
    return f"timestamp_micros({_floor_micros(ts, width)})"


def buckets_within(ts: str, tolerance: timedelta, width: timedelta) -> str:
    """Return the array of buckets that overlap ``[ts - tolerance, ts + tolerance]``."""
    return f"sequence({bucket(shift(ts, -tolerance), width)}, {bucket(shift(ts, tolerance), width)})"


def utc_day(ts: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({bucket(ts, DAY)}))"


def utc_hour_of_day(ts: str) -> str:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return f"pmod({bucket(ts, HOUR)}, 24)"


def to_utc_ntz(ts: str) -> str:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({ts}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def format_iso_timestamp(ts_ntz: str) -> str:
    """Format a ``timestamp_ntz`` as an ISO 8601 string without a time zone."""
    return f"replace(string({ts_ntz}), ' ', 'T')"


def _floor_micros(ts: str, width: timedelta) -> str:
    if width < MICROSECOND:
        raise ValueError(f"a span of time must be positive, not {width}")
    return f"(unix_micros({ts}) - pmod(unix_micros({ts}), {to_micros(width)}))"


def _to_naive_utc(dt: datetime) -> datetime:
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt
