"""Ingestion of raw records into typed tables, with invalid records sent to quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from isotherm.operators.grouping import union_by_name
from isotherm.operators.incremental import filter_unseen_records
from isotherm.operators.records import deduplicate_by_seq, get_rejected_records
from isotherm.sources.batches import generate_batch_number
from isotherm.sources.inputs import InputSpec
from isotherm.sources.storage import Folder
from isotherm.sources.tables import Table
from isotherm.sources.warehouse import quarantine_table

# Rejected rows are written with the valid ones, so these columns temporarily hold their raw fields.
RAW_COLUMN_MAPPING = {"station": "record_key", "location": "record_value"}


def ingest_new_records(spec: InputSpec, records: DataFrame, folder: Folder) -> Table:
    """Ingest the ``records`` not yet in ``folder``, parsing them once, and return their table."""
    table = spec.table(folder)
    quarantine = quarantine_table(folder)
    quarantined = quarantine.read().filter(f"source = '{spec.topic.name}'")
    checked = spec.check(
        filter_unseen_records(
            records, union_by_name(table.read(), quarantined).select("seq")
        )
    )
    new_rows = checked.withColumns(
        {
            typed_col: expr(f"IF(reason IS NULL, {typed_col}, {raw_col})")
            for typed_col, raw_col in RAW_COLUMN_MAPPING.items()
        }
    ).select(*table.columns, "reason")
    new_rows = deduplicate_by_seq(new_rows) if spec.topic.redelivers else new_rows
    with table.taking(new_rows, "reason IS NULL") as invalid_rows:
        rejected = invalid_rows.select(
            "seq", "ts", "arrived_at", *RAW_COLUMN_MAPPING
        ).withColumnsRenamed(RAW_COLUMN_MAPPING)
        quarantine.append(
            get_rejected_records(spec.check(rejected), spec.topic.name),
            generate_batch_number(),
        )
    return table
