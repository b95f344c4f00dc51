"""Small station networks for tests. All names and records, including corrupt ones, are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

UTC_TIMESTAMP = pa.timestamp("us", tz="UTC")
RECORD_COLUMNS = [
    ("seq", pa.int64()),
    ("record_key", pa.string()),
    ("record_value", pa.string()),
    ("ts", UTC_TIMESTAMP),
    ("arrived_at", UTC_TIMESTAMP),
]
SCHEMAS = {
    "stations": pa.schema(
        [("id", pa.int64()), ("name", pa.string()), ("location", pa.string())]
    ),
    "station_feed": pa.schema(
        [*RECORD_COLUMNS, ("sensor_temp", pa.float64()), ("sensor_state", pa.string())]
    ),
    "reading_records": pa.schema(RECORD_COLUMNS),
    "alert_records": pa.schema(RECORD_COLUMNS),
}
TOPICS = ("station_feed", "reading_records", "alert_records")

# One hour before the tests' fixed as-of time, so alerts around it count as recent.
NOW = datetime(2024, 1, 30, 23, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return NOW + timedelta(seconds=seconds)


def compact_json(value: object) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


class Network:
    """Collects raw rows in arrival order and writes them to a source directory."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self._written = dict.fromkeys(SCHEMAS, 0)

    def station(
        self, station_id: int | None, name: str | None, location: str | None
    ) -> None:
        self.rows["stations"].append(
            {"id": station_id, "name": name, "location": location}
        )

    def record(
        self, topic: str, key: object, value: str | None, ts: datetime, **overrides
    ) -> None:
        rows = self.rows[topic]
        key = None if key is None else str(key)
        row = {"record_key": key, "record_value": value, "ts": ts, "arrived_at": ts}
        rows.append({"seq": len(rows) + 1} | row | overrides)

    def reading(
        self, key, ts, temperature, station="Alpha", location="North", **overrides
    ) -> None:
        value = {"station": station, "location": location, "temperature": temperature}
        self.record("reading_records", key, compact_json(value), ts, **overrides)

    def alert(
        self,
        key,
        ts,
        alert_type="red",
        station="Alpha",
        location="North",
        date=None,
        **overrides,
    ):
        date = ts.replace(tzinfo=None).isoformat() if date is None else date
        value = {
            "station": station,
            "location": location,
            "type": alert_type,
            "date": date,
        }
        self.record("alert_records", key, compact_json(value), ts, **overrides)

    def poll(
        self, station_id, ts, station="Alpha", location="North", **overrides
    ) -> None:
        value = {"payload": {"id": station_id, "name": station, "location": location}}
        sensor_defaults = {"sensor_temp": 20.0, "sensor_state": "green"}
        self.record(
            "station_feed", None, compact_json(value), ts, **sensor_defaults | overrides
        )

    def write(self, source_dir: Path, share: float = 1.0) -> str:
        """Append one file of unwritten rows per table, up to fraction ``share`` of each topic."""
        for name, schema in SCHEMAS.items():
            rows = self.rows[name]
            end = math.ceil(len(rows) * share) if name in TOPICS else len(rows)
            table_dir = source_dir / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            file_name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
            # Write to a hidden file and rename it so a running stream never reads a partial file.
            temp_path = table_dir / f"_{file_name}"
            pq.write_table(
                pa.Table.from_pylist(rows[self._written[name] : end], schema), temp_path
            )
            temp_path.rename(table_dir / file_name)
            self._written[name] = end
        return str(source_dir)


def make_example_network() -> Network:
    """Build records for five stations on the morning of 1 January 2024, for reports as of noon."""

    def parse_time(text: str) -> datetime:
        return datetime.fromisoformat(f"2024-01-01T{text}Z")

    network = Network()
    network.alert(1, parse_time("11:00:00"))
    network.alert(1, parse_time("11:00:15"))
    network.reading(1, parse_time("11:00:00"), "10,0")
    # Exactly ten seconds after one alert and also near the other, so it counts twice in report 11.
    network.reading(1, parse_time("11:00:10"), "20.0")
    network.reading(1, parse_time("11:00:25.001"), "-9.8")
    # A green alert counts in report 8.
    network.alert(2, parse_time("11:30:10"), "green", "Beta")
    network.reading(2, parse_time("11:30:00"), "30.0", "Beta")
    # Dated exactly two hours before as_of, so it is not recent.
    network.alert(3, parse_time("10:00:00"), "red", "Gamma", "East")
    network.reading(3, parse_time("10:00:00"), "-5,5", "Gamma", "East")
    # Shares a name with station 1, but not its alerts.
    network.reading(4, parse_time("11:00:00"), "40.0", "Alpha", "West")
    network.alert(5, parse_time("11:50:00"), "red", "Delta", "South")
    network.reading(5, parse_time("11:45:00"), "0.0", "Delta", "South")
    network.reading(5, parse_time("11:50:00"), "n/a", "Delta", "South")
    return network


STATION_NAMES = [
    "Alpha",
    "alpha",
    "Alpha ",
    "",
    'Say "hi"\\\t\n',
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
]
# These two sort one way by code point and the other way in UTF-16.
STATION_NAMES += ["\N{THERMOMETER}", "\N{HALFWIDTH WHITE CIRCLE}"]
LOCATIONS = ["North", "north", "", "Süd, 2"]
STATION_IDS = [0, -5, 2, 3, 4, 2**63 - 1, -(2**63), None]
TEMPERATURES = [
    "10,0",
    "10.0",
    " 10 ",
    10.0,
    "-0.0",
    "-9.8",
    "-10",
    "51",
    "51.1",
    "1500",
    "-1,2E3",
]
ALERT_TYPES = ["red", "red", "red", "green", "green", "RED", "red ", ""]
EDGE_CASE_DATES = ["2024-01-30T22:00", "2099-01-01T00:00", "2024-02-30T00:00"]
SENSOR_TEMPS = [0.25, 0.35, -0.04, -0.0, 20.0, 18.4375, -9.95, None, math.nan, math.inf]
MALFORMED_VALUES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"station":"Alpha"',
    '{"payload":7}',
    "{} {}",
]
MALFORMED_KEYS = ["", "st-1", " 1", "+1", "1.0", str(2**63)]

# Cutoff timestamps for time-based rules, and offsets at or next to their thresholds.
BASE_TIMESTAMPS = [
    datetime(1970, 1, 1, tzinfo=UTC),
    *(datetime(2024, 1, day, tzinfo=UTC) for day in (11, 16, 21, 24, 30)),
    datetime(2024, 1, 30, 22, tzinfo=UTC),
    NOW,
]
OFFSET_SECONDS = [0, 0, 0, 1e-6, 5, 10, 10.000001, 20, 21, 600, 600.000001, 3600, 7200]
OFFSET_SECONDS += [86400, 86400.000001]


def make_edge_case_network(seed: int = 0, size: int = 700) -> Network:
    """Build shuffled data with key skew, ties, duplicates, edge-case values and malformed records."""
    rng = random.Random(seed)
    network = Network()
    for station_id in [1, 77, *STATION_IDS[1:-1]]:
        network.station(
            station_id,
            rng.choice([*STATION_NAMES, None]),
            rng.choice([*LOCATIONS, None]),
        )

    def sample_timestamp() -> datetime:
        offset = timedelta(seconds=rng.choice(OFFSET_SECONDS))
        return rng.choice(BASE_TIMESTAMPS) + rng.choice([offset, -offset])

    def sample_metadata() -> tuple[int | None, datetime, dict]:
        station_id = 1 if rng.random() < 0.4 else rng.choice(STATION_IDS)
        ts = sample_timestamp()
        station_rng = random.Random(station_id or 0) if rng.random() < 0.8 else rng
        delay = timedelta(seconds=rng.choice([0, 0, -1, 7200, 200_000]))
        fields = {
            "station": station_rng.choice(STATION_NAMES),
            "location": station_rng.choice(LOCATIONS),
        }
        if rng.random() < 0.05:
            fields[rng.choice(list(fields))] = None
        return station_id, ts, fields | {"arrived_at": ts + delay}

    for _ in range(size):
        key, ts, fields = sample_metadata()
        typical_temp = f"{rng.uniform(-12, 53):.1f}"
        network.reading(
            key, ts, rng.choice([*TEMPERATURES, "NaN", *[typical_temp] * 12]), **fields
        )
    for _ in range(size // 2):
        key, ts, fields = sample_metadata()
        date = rng.choice([None] * 6 + EDGE_CASE_DATES)
        network.alert(key, ts, rng.choice(ALERT_TYPES), date=date, **fields)
        key, ts, fields = sample_metadata()
        state = rng.choice([*ALERT_TYPES, None])
        network.poll(
            key, ts, sensor_temp=rng.choice(SENSOR_TEMPS), sensor_state=state, **fields
        )
    _add_fixed_scenarios(network)

    for topic in TOPICS:
        rows = network.rows[topic]
        for value in MALFORMED_VALUES:
            network.record(topic, 1, value, sample_timestamp())
        rows += [rng.choice(rows) | {"record_key": key} for key in MALFORMED_KEYS]
        rows += [
            rng.choice(rows) | {"arrived_at": sample_timestamp()}
            for _ in range(size // 20)
        ]
        rng.shuffle(rows)
        rows[:] = [row | {"seq": index**3 - 1000} for index, row in enumerate(rows)]
    polls = network.rows["station_feed"]
    polls += [polls[-1], *rng.sample(polls, size // 20)]
    return network


def _add_fixed_scenarios(network: Network) -> None:
    """Add cases unlikely to occur in random data, such as stuck sensors and chained renames."""
    for hours in (0, 6, 6, 12, 18, 24):
        network.reading(20, at(-hours * 3600), "7,0" if hours else "7.0", "Stuck")
        network.reading(21, at(-min(hours, 18) * 4800), "7.0", "Too few times")
    for index, temperature in enumerate([20.0, 20.5] * 15 + [30.0, 90.0, 999.9]):
        network.reading(22, at(-index), temperature, "Outliers")
    for link in range(6):
        network.poll(40 - link, at(0), f"Chain {link}")
        network.poll(40 - link, at(1), f"Chain {link + 1}")
    for year in (1500, 9000):
        network.reading(24, datetime(year, 3, 1, tzinfo=UTC), "1e-320", "Wrong clock")
        network.alert(
            24, datetime(year, 2, 28, 23, 59, 59, 999999, UTC), station="Wrong clock"
        )
    network.alert(23, at(0), station="Alerts only")
