"""Shared typed tables in an output folder."""

from isotherm.sources import schemas
from isotherm.sources.storage import Folder
from isotherm.sources.tables import Table


def feed_table(folder: Folder) -> Table:
    return Table(folder / "feed", schemas.FEED_SCHEMA, dated_by="ts")


def readings_table(folder: Folder) -> Table:
    return Table(folder / "readings", schemas.READINGS, dated_by="ts")


def alerts_table(folder: Folder) -> Table:
    return Table(folder / "alerts", schemas.ALERTS, dated_by="ts")


def pairs_table(folder: Folder) -> Table:
    return Table(folder / "pairs", schemas.PAIRS_SCHEMA, dated_by="ts")


def quarantine_table(folder: Folder) -> Table:
    return Table(folder / "quarantine", schemas.REJECTS_SCHEMA)
