"""Definitions of the eleven reports, shared by batch, streaming and publishing jobs.

Consumers of the result topics depend on these report numbers, field names and string formats.
"""

from dataclasses import dataclass
from enum import Enum

from isotherm.functions.temperature import to_fahrenheit, to_fahrenheit_float

TOPIC_PREFIX = "results-requirement-"


class ReportInput(Enum):
    """The dataset that a report aggregates."""

    READINGS = "readings"
    ALERTS = "alerts"
    RED_PAIRS = "red_pairs"
    RECENT_PAIRS = "recent_pairs"
    RECENT_RED_PAIRS = "recent_red_pairs"


# The alert filter for each kind of alert-reading pair.
PAIR_ALERT_FILTERS = {
    ReportInput.RED_PAIRS: "is_red",
    ReportInput.RECENT_PAIRS: "is_recent",
    ReportInput.RECENT_RED_PAIRS: "is_red AND is_recent",
}


@dataclass(frozen=True)
class Statistic:
    """SQL expressions that derive a metric from aggregated measures.

    ``value`` is the numeric result and ``text`` is its string form, or ``None`` for counts.
    """

    measures: tuple[str, ...]
    value: str
    text: str | None = None


COUNT = Statistic(("n",), "n")
MEAN = Statistic(("n", "total"), "total / n", "string(total / n)")
MIN = Statistic(("lowest",), "lowest", "string(lowest)")
MAX = Statistic(("highest",), "highest", "string(highest)")
MIN_F = Statistic(
    ("lowest",), to_fahrenheit("lowest"), f"string({to_fahrenheit_float('lowest')})"
)
MAX_F = Statistic(
    ("highest",), to_fahrenheit("highest"), f"string({to_fahrenheit_float('highest')})"
)
MIN_ORIGINAL_TEXT = Statistic(("lowest", "coldest"), "lowest", "coldest.text")
MAX_ORIGINAL_TEXT = Statistic(("highest", "hottest"), "highest", "hottest.text")


@dataclass(frozen=True)
class Metric:
    """A report value, named ``field`` in the published JSON and ``column`` in the typed table."""

    field: str
    column: str
    statistic: Statistic


@dataclass(frozen=True)
class Report:
    """A report definition: the metrics in ``figures``, grouped by the ``group`` column.

    Reports over alert-reading pairs group by the reading's station or location. A pair report
    grouped by ``type`` is network-wide, since all its alerts are red, and its JSON omits the group.
    """

    number: int
    name: str
    over: ReportInput
    group: str
    figures: tuple[Metric, ...]

    @property
    def topic(self) -> str:
        return f"{TOPIC_PREFIX}{self.number}"

    @property
    def is_over_pairs(self) -> bool:
        return self.over in PAIR_ALERT_FILTERS

    @property
    def is_network_wide(self) -> bool:
        return self.is_over_pairs and self.group == "type"


READING_COUNT_BY_STATION = Report(
    number=1,
    name="reading_count_by_station",
    over=ReportInput.READINGS,
    group="station",
    figures=(Metric("count", "reading_count", COUNT),),
)
READING_COUNT_BY_LOCATION = Report(
    number=2,
    name="reading_count_by_location",
    over=ReportInput.READINGS,
    group="location",
    figures=(Metric("count", "reading_count", COUNT),),
)
TEMP_RANGE_BY_STATION = Report(
    number=3,
    name="temp_range_by_station",
    over=ReportInput.READINGS,
    group="station",
    figures=(Metric("minTemp", "min_temp", MIN), Metric("maxTemp", "max_temp", MAX)),
)
TEMP_RANGE_F_BY_LOCATION = Report(
    number=4,
    name="temp_range_f_by_location",
    over=ReportInput.READINGS,
    group="location",
    figures=(
        Metric("minTemperature", "min_f", MIN_F),
        Metric("maxTemperature", "max_f", MAX_F),
    ),
)
ALERT_COUNT_BY_STATION = Report(
    number=5,
    name="alert_count_by_station",
    over=ReportInput.ALERTS,
    group="station",
    figures=(Metric("count", "alert_count", COUNT),),
)
ALERT_COUNT_BY_TYPE = Report(
    number=6,
    name="alert_count_by_type",
    over=ReportInput.ALERTS,
    group="type",
    figures=(Metric("count", "alert_count", COUNT),),
)
RED_ALERT_MIN_TEMP_BY_STATION = Report(
    number=7,
    name="red_alert_min_temp_by_station",
    over=ReportInput.RED_PAIRS,
    group="station",
    figures=(Metric("minTemperature", "min_temp", MIN_ORIGINAL_TEXT),),
)
RECENT_ALERT_MAX_TEMP_BY_LOCATION = Report(
    number=8,
    name="recent_alert_max_temp_by_location",
    over=ReportInput.RECENT_PAIRS,
    group="location",
    figures=(Metric("maxTemp", "max_temp", MAX_ORIGINAL_TEXT),),
)
RED_ALERT_MIN_TEMP = Report(
    number=9,
    name="red_alert_min_temp",
    over=ReportInput.RED_PAIRS,
    group="type",
    figures=(Metric("minTemp", "min_temp", MIN_ORIGINAL_TEXT),),
)
AVG_TEMP_BY_STATION = Report(
    number=10,
    name="avg_temp_by_station",
    over=ReportInput.READINGS,
    group="station",
    figures=(Metric("averageTemp", "avg_temp", MEAN),),
)
RECENT_RED_ALERT_AVG_TEMP_BY_STATION = Report(
    number=11,
    name="recent_red_alert_avg_temp_by_station",
    over=ReportInput.RECENT_RED_PAIRS,
    group="station",
    figures=(Metric("averageTemp", "avg_temp", MEAN),),
)

ALL_REPORTS = (
    READING_COUNT_BY_STATION,
    READING_COUNT_BY_LOCATION,
    TEMP_RANGE_BY_STATION,
    TEMP_RANGE_F_BY_LOCATION,
    ALERT_COUNT_BY_STATION,
    ALERT_COUNT_BY_TYPE,
    RED_ALERT_MIN_TEMP_BY_STATION,
    RECENT_ALERT_MAX_TEMP_BY_LOCATION,
    RED_ALERT_MIN_TEMP,
    AVG_TEMP_BY_STATION,
    RECENT_RED_ALERT_AVG_TEMP_BY_STATION,
)
PAIR_REPORTS = tuple(report for report in ALL_REPORTS if report.is_over_pairs)
