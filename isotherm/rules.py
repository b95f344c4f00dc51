"""Business rules for classifying alerts and matching them to readings."""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from enum import Enum

from isotherm.functions.clock import current_time


class TimeReference(Enum):
    NOW = "now"


@dataclass(frozen=True)
class Rules:
    """Parameters shared by every job that processes alerts.

    Attributes:
        window: An alert matches its station's readings at most this far away in record time.
        lookback: An alert is recent if its date is strictly after ``as_of - lookback``.
        as_of: The reference time of the results, in UTC unless timezone-aware. Defaults to the
            current time at the start of a job or micro-batch. ``None`` evaluates each alert against
            its own arrival time, as a continuously running service would.
        alert_type: The exact ``type`` value that identifies a red alert.
    """

    window: timedelta = timedelta(seconds=10)
    lookback: timedelta = timedelta(hours=2)
    as_of: datetime | TimeReference | None = TimeReference.NOW
    alert_type: str = "red"

    def __post_init__(self) -> None:
        if self.window < timedelta(0) or self.lookback < timedelta(0):
            raise ValueError("window and lookback must not be negative")

    def now(self) -> datetime:
        """Return ``as_of`` if it is a datetime, otherwise the current time."""
        return self.as_of if isinstance(self.as_of, datetime) else current_time()

    def with_clock_read(self) -> "Rules":
        """Return these rules with ``TimeReference.NOW`` resolved to the current time."""
        return (
            replace(self, as_of=current_time())
            if self.as_of is TimeReference.NOW
            else self
        )


DEFAULT_RULES = Rules()
