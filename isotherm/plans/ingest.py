"""Load the raw topics into typed tables and quarantine invalid records.

Each job is idempotent: it inserts only the rows that are missing from its tables.
"""

from pyspark.sql import DataFrame, SparkSession

from isotherm.functions.temperature import is_finite
from isotherm.operators.grouping import union_by_name
from isotherm.operators.records import check_readings, get_rejected_records
from isotherm.sources import schemas
from isotherm.sources.catalog import read_catalog
from isotherm.sources.inputs import ALERTS, FEED, READINGS, InputSpec
from isotherm.sources.intake import ingest_new_records
from isotherm.sources.storage import Folder, resolve_output_folder
from isotherm.sources.tables import Table
from isotherm.sources.topics import read_topic
from isotherm.sources.warehouse import quarantine_table

REJECT_KEY = ("source", "seq")


def ingest_station_feed(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse the feed's envelopes into the ``feed`` table, deduplicating redelivered rows."""
    feed = _ingest(FEED, source, resolve_output_folder(spark, output)).read()
    return feed.selectExpr("seq", "ts", "station_id", "station", "location")


def ingest_readings(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse the reading topic into the ``readings`` table, keeping resent and late records."""
    return (
        _ingest(READINGS, source, resolve_output_folder(spark, output))
        .read()
        .drop("arrived_at")
    )


def ingest_alerts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse the alert topic into the ``alerts`` table, keeping resent and late records."""
    return (
        _ingest(ALERTS, source, resolve_output_folder(spark, output))
        .read()
        .drop("arrived_at")
    )


def ingest_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the raw invalid records from all three topics to the ``quarantine`` table."""
    specs = (FEED, READINGS, ALERTS)
    rejects = (
        get_rejected_records(spec.checked(spark, source), spec.topic.name)
        for spec in specs
    )
    quarantine = quarantine_table(resolve_output_folder(spark, output))
    quarantine.insert_missing(union_by_name(*rejects).distinct(), REJECT_KEY)
    return quarantine.read().drop("arrived_at")


def repair_rejected_readings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Repair quarantined readings that only lack a name or location, using catalog values.

    Repaired readings are inserted into ``readings`` and recorded in ``repairs``, which excludes
    them from :func:`read_unrepaired_records`. Existing non-null values are preserved.
    """
    folder = resolve_output_folder(spark, output)
    readings = _ingest(READINGS, source, folder)
    incomplete = (
        quarantine_table(folder)
        .read()
        .filter(f"source = '{READINGS.topic.name}' AND reason = 'missing_field'")
    )
    lookup = read_catalog(spark, catalog or source).toDF(
        "station_id", "known_name", "known_place"
    )
    repaired = (
        check_readings(incomplete.drop("reason"))
        .join(lookup, "station_id")
        .selectExpr(
            "* EXCEPT (station, location)",
            "coalesce(station, known_name) AS station",
            "coalesce(location, known_place) AS location",
        )
        .filter(f"station IS NOT NULL AND location IS NOT NULL AND {is_finite('temp')}")
    )
    repairs = _repairs_table(folder)
    repairs.insert_missing(repaired, ["seq"])
    readings.insert_missing(repairs.read(), ["seq"])
    return repairs.read().drop("arrived_at", "temp_text")


def read_unrepaired_records(spark: SparkSession, output: str) -> DataFrame:
    """Return the quarantined records in ``output`` that have not been repaired."""
    folder = Folder(spark, output)
    repaired = (
        _repairs_table(folder)
        .read()
        .selectExpr(f"'{READINGS.topic.name}' AS source", "seq")
    )
    return quarantine_table(folder).read().join(repaired, list(REJECT_KEY), "left_anti")


def _ingest(spec: InputSpec, source: str, folder: Folder) -> Table:
    return ingest_new_records(
        spec, read_topic(folder.spark, source, spec.topic), folder
    )


def _repairs_table(folder: Folder) -> Table:
    return Table(folder / "repairs", schemas.READINGS)
