"""Parse and validate raw records. Supports both batch and streaming DataFrames.

The ``check_*`` functions keep every record and add its typed fields and a ``reason``, which is
null for a valid record and otherwise the first validation error:

``bad_json``
    The value is null or not exactly one JSON object.
``missing_field``
    A required field is absent or null. An empty string counts as present.
``bad_id``
    The station id is not a 64-bit integer. A null record key is allowed but never matches.
``bad_temperature``, ``bad_date``
    The field is not a finite decimal number, or not a valid ISO date and time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from isotherm.functions.parsing import (
    extract_compact_json_field,
    is_compact_json,
    parse_decimal,
    parse_integer,
    parse_json_object,
    parse_local_date_time,
    quote_json_number,
)
from isotherm.functions.temperature import is_finite

HAS_INVALID_KEY = "record_key IS NOT NULL AND station_id IS NULL"


def check_readings(records: DataFrame) -> DataFrame:
    """Add ``station_id, station, location, temp, temp_text, reason`` to reading records."""
    fields_df = _extract_json_fields(
        records, ["station", "location", "temperature"], number="temperature"
    )
    parsed_df = fields_df.selectExpr(
        "*",
        f"{parse_integer('record_key')} AS station_id",
        f"{parse_decimal('temperature')} AS temp",
        "temperature AS temp_text",
    )
    checks = {
        "bad_json": "NOT _is_object",
        "missing_field": "station IS NULL OR location IS NULL OR temperature IS NULL",
        "bad_id": HAS_INVALID_KEY,
        "bad_temperature": f"NOT {is_finite('temp')}",
    }
    return _validate_records(
        parsed_df,
        records.columns,
        "station_id, station, location, temp, temp_text",
        checks,
    )


def check_alerts(records: DataFrame) -> DataFrame:
    """Add ``station_id, station, location, type, date, reason`` to alert records."""
    parsed_df = _extract_json_fields(
        records, ["station", "location", "type", "date"]
    ).selectExpr(
        "* EXCEPT (date)",
        f"{parse_integer('record_key')} AS station_id",
        f"{parse_local_date_time('date')} AS date",
        "date AS date_text",
    )
    checks = {
        "bad_json": "NOT _is_object",
        "missing_field": "station IS NULL OR location IS NULL OR type IS NULL OR date_text IS NULL",
        "bad_id": HAS_INVALID_KEY,
        "bad_date": "date IS NULL",
    }
    return _validate_records(
        parsed_df, records.columns, "station_id, station, location, type, date", checks
    )


def check_feed(records: DataFrame) -> DataFrame:
    """Add ``station_id, station, location, reason`` to station feed records."""
    # A variant distinguishes the number 7 from 7.0 and "7", and all three from a missing id.
    envelope_schema = "payload struct<id variant, name string, location string>"
    parsed_df = records.selectExpr(
        "*", f"{parse_json_object('record_value', envelope_schema)} AS _object"
    ).selectExpr(
        "*",
        "coalesce(schema_of_variant(_object.payload.id), 'VOID') AS _id_type",
        "try_cast(_object.payload.id AS BIGINT) AS station_id",
        "_object.payload.name AS station",
        "_object.payload.location AS location",
    )
    checks = {
        "bad_json": "_object IS NULL",
        "missing_field": "_id_type = 'VOID' OR station IS NULL OR location IS NULL",
        "bad_id": "_id_type != 'BIGINT'",
    }
    return _validate_records(
        parsed_df, records.columns, "station_id, station, location", checks
    )


def get_valid_records(checked_df: DataFrame) -> DataFrame:
    """Return the valid records as typed rows."""
    return checked_df.filter("reason IS NULL").drop(
        "reason", "record_key", "record_value"
    )


def get_rejected_records(checked_df: DataFrame, source: str) -> DataFrame:
    """Return the invalid records from the ``source`` topic as rows for the quarantine table."""
    return checked_df.filter("reason IS NOT NULL").selectExpr(
        f"'{source}' AS source",
        "seq",
        "reason",
        "record_key",
        "record_value",
        "ts",
        "arrived_at",
    )


def deduplicate_by_seq(records: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of a row. Unlike ``distinct``, this preserves signed zeros."""
    return records.dropDuplicates(["seq"])


def clear_valid_raw_json(checked_df: DataFrame) -> DataFrame:
    """Null out the raw value of valid records to reduce cache size. Only quarantine needs it."""
    return checked_df.withColumn(
        "record_value", expr("IF(reason IS NULL, NULL, record_value)")
    )


def _extract_json_fields(
    records: DataFrame, fields: Sequence[str], number: str | None = None
) -> DataFrame:
    """Extract ``fields`` from a flat JSON value as strings, and add an ``_is_object`` flag.

    Nearly every record is compact, and splitting such a record on its quotes costs half as much as
    parsing it. The rest fall back to the JSON parser. The ``number`` field may be an unquoted number.
    """
    json_expr = quote_json_number("record_value", number) if number else "record_value"
    parse_expr = parse_json_object(
        json_expr, ", ".join(f"{field} string" for field in fields)
    )
    field_exprs = (
        f"IF(_is_compact, {extract_compact_json_field('record_value', fields, f)}, _object.{f}) AS {f}"
        for f in fields
    )
    return (
        records.selectExpr(
            "*", f"{is_compact_json('record_value', fields)} AS _is_compact"
        )
        .selectExpr("*", f"IF(_is_compact, NULL, {parse_expr}) AS _object")
        .selectExpr(
            *records.columns,
            "_is_compact OR _object IS NOT NULL AS _is_object",
            *field_exprs,
        )
    )


def _validate_records(
    df: DataFrame, raw_columns: Sequence[str], fields: str, checks: dict[str, str]
) -> DataFrame:
    """Select ``raw_columns``, the parsed ``fields`` and the ``reason`` of the first failed check.

    ``checks`` maps each reason to its failure condition. The parsed columns are emitted by a
    one-row generator to block predicate pushdown: Catalyst would inline the whole parse into every
    filter that it pushes through a projection. Filters on the raw columns still reach the scan.
    """
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in checks.items()
    )
    return df.selectExpr(
        *raw_columns, f"inline(array(struct({fields}, CASE {cases} END AS reason)))"
    )
