"""Maintain the station catalog and detect inconsistencies between station names and ids.

Jobs read the catalog from ``source``, or from ``catalog`` (a folder or JDBC URL) if given.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from isotherm.functions.clock import current_time, instant
from isotherm.operators.components import connected_components
from isotherm.operators.derive import with_envelope
from isotherm.operators.grouping import aggregate, get_latest_per_key, union_by_name
from isotherm.operators.matching import HAS_STATION_ID
from isotherm.operators.records import deduplicate_by_seq
from isotherm.operators.skew import with_group_totals
from isotherm.operators.timeline import Timeline, following, previous, running
from isotherm.sources import schemas, topics
from isotherm.sources.catalog import read_catalog
from isotherm.sources.inputs import load_feed, load_readings
from isotherm.sources.storage import materialize, resolve_output_folder
from isotherm.sources.tables import KeyedTable, SnapshotTable


def station_catalog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    forward_to: str | None = None,
    poll_time: datetime | None = None,
) -> DataFrame:
    """Validate and write the catalog, then append one poll record per station to the feed topic.

    ``usable`` flags stations that have both a name and a location; polls of other stations end up
    in quarantine. ``forward_to`` is a Kafka address that also receives the records. Records are
    timestamped with ``poll_time`` (default: now), and publishing is skipped if the topic already
    contains that timestamp.

    Raises:
        ValueError: If an id is null or duplicated. Nothing is written in that case.
    """
    stations = read_catalog(spark, source)
    id_counts = aggregate(stations, ["station_id"], "count(*) AS uses")
    if invalid_row := id_counts.filter("station_id IS NULL OR uses > 1").first():
        raise ValueError(
            f"catalog ids must be filled and unique, but {invalid_row.uses} row(s)"
            f" have the id {invalid_row.station_id}"
        )
    folder = resolve_output_folder(spark, output)
    flagged = stations.selectExpr(
        "*", "station IS NOT NULL AND location IS NOT NULL AS usable"
    )
    published = with_envelope(SnapshotTable(folder / "stations").replace(flagged))
    poll_ts = instant(poll_time or current_time())
    feed = topics.FEED.published_in(folder).read()
    last_seq, is_published = feed.selectExpr(
        "nvl(max(seq), -1)", f"any(ts = {poll_ts})"
    ).first()
    if not is_published:
        records = published.selectExpr(
            f"'{topics.FEED.wire_name}' AS topic",
            f"{last_seq + 1} + monotonically_increasing_id() AS seq",
            "string(station_id) AS record_key",
            "record_value",
            f"{poll_ts} AS ts",
            f"{poll_ts} AS arrived_at",
        )
        topics.append_records(records, topics.FEED, folder, forward_to)
    return published


def merge_feed_into_catalog(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Upsert each station's latest name and location from the feed into the ``catalog`` table.

    Each row tracks its source poll, so an older poll never overwrites a newer one, even in a
    later run. ``action`` indicates how a row differs from the original catalog.
    """
    original = read_catalog(spark, catalog or source)
    table = KeyedTable(
        resolve_output_folder(spark, output) / "catalog",
        f"{schemas.STATIONS_SCHEMA}, ts timestamp, seq bigint",
        ["station_id"],
    )
    existing = table.read()
    candidates = union_by_name(
        original,
        load_feed(spark, source).selectExpr(*existing.columns),
        existing.selectExpr("*", "true AS is_stored"),
    )
    latest = get_latest_per_key(candidates, ["station_id"], ["ts", "seq", "is_stored"])
    table.upsert(
        latest.filter("is_stored IS NULL"), max(table.changes.batches(), default=-1) + 1
    )

    baseline = original.selectExpr("station_id", "struct(station, location) AS before")
    action_expr = """CASE WHEN before IS NULL THEN 'inserted'
                     WHEN before.station <=> station AND before.location <=> location
                     THEN 'unchanged' ELSE 'updated' END"""
    merged = table.read().join(baseline, "station_id", "left")
    return merged.selectExpr(
        "station_id", "station", "location", f"{action_expr} AS action"
    )


def station_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each station's name and location history with validity intervals (SCD Type 2)."""
    polls = load_feed(spark, source).selectExpr(
        "station_id", "ts", "seq", "station", "location"
    )
    attributes = "struct(station, location)"
    versioned_polls = (
        Timeline.of(deduplicate_by_seq(polls), ["station_id"], ["ts", "seq"])
        .add(
            before=previous(attributes),
            after=following(f"struct(ts, {attributes} AS label)"),
        )
        .add(changes=running("sum", f"int(before IS DISTINCT FROM {attributes})"))
    )
    versions = aggregate(
        versioned_polls.rows(),
        ["station_id", "int(changes) AS version", "station", "location"],
        "min(ts) AS valid_from",
        f"max(after.ts) FILTER (WHERE after.label != {attributes}) AS valid_to",
        "count(*) AS record_count",
    )
    return SnapshotTable(
        resolve_output_folder(spark, output) / "station_history"
    ).replace(versions)


def catalog_mismatches(
    spark: SparkSession, source: str, catalog: str | None = None
) -> DataFrame:
    """Summarize readings whose station is not in the catalog or has a different name or location."""
    observed = aggregate(
        load_readings(spark, source).filter(HAS_STATION_ID),
        ["station_id", "station", "location"],
        "count(*) AS reading_count",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
    )
    stations = read_catalog(spark, catalog or source)
    reason = """CASE WHEN known IS NULL THEN 'unknown_id'
                      WHEN known.station <=> station AND known.location <=> location THEN NULL
                      WHEN known.location <=> location THEN 'name'
                      WHEN known.station <=> station THEN 'location' ELSE 'both' END"""
    return (
        observed.join(
            stations.selectExpr("station_id", "struct(*) AS known"),
            "station_id",
            "left",
        )
        .selectExpr(
            *stations.columns,
            f"{reason} AS problem",
            "reading_count",
            "first_ts",
            "last_ts",
        )
        .filter("problem IS NOT NULL")
    )


def station_name_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Return statistics for each id that shares a name. Per-station reports merge these ids."""
    station_stats = aggregate(
        load_readings(spark, source).filter(HAS_STATION_ID),
        ["station", "station_id"],
        "count(*) AS reading_count",
        "avg(temp) AS avg_temp",
    )
    return (
        with_group_totals(
            station_stats, ["station"], "station_id", id_count=("sum", "1")
        )
        .filter("id_count > 1")
        .selectExpr("station", "station_id", "id_count", "reading_count", "avg_temp")
    )


def station_identity_groups(
    spark: SparkSession, source: str, catalog: str | None = None
) -> DataFrame:
    """Group station ids that are transitively linked by shared names (connected components)."""
    stations = union_by_name(
        read_catalog(spark, catalog or source), load_feed(spark, source)
    )
    stations = materialize(stations.selectExpr("station_id", "station").distinct())

    # Link each id to the minimum id with the same name to avoid generating all pairwise edges.
    named = stations.filter("station != ''")
    min_id_agg = ("min", "station_id")
    with_min_id = with_group_totals(
        named, ["station"], "station_id", stored=True, b=min_id_agg
    )
    edges = with_min_id.filter("station_id != b").selectExpr("station_id AS a", "b")
    components = connected_components(materialize(edges)).toDF(
        "station_id", "component"
    )

    members = (
        stations.selectExpr("station_id")
        .distinct()
        .join(components, "station_id", "left")
        .selectExpr("station_id", "coalesce(component, station_id) AS component")
    )
    groups = with_group_totals(
        members,
        ["component"],
        "station_id",
        group_id=min_id_agg,
        group_size=("sum", "1"),
    )
    return groups.drop("component")
