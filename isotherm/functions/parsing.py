"""Strict parsers for untrusted text. Each returns null for invalid input and never raises.

Spark's casts accept more than the record formats allow (padding, ``NaN``, ``1d``, bare dates),
so input is validated against a regex before every cast.
"""

from collections.abc import Sequence

INTEGER_PATTERN = r"-?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
LOCAL_DATE_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d{1,9})?)?"
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"


def parse_integer(text: str) -> str:
    """Parse a 64-bit integer from ASCII digits with an optional minus sign."""
    return _cast_if_matches(text, INTEGER_PATTERN, "BIGINT")


def parse_decimal(text: str) -> str:
    """Parse a number with a decimal point or comma, trimming spaces and normalising -0 to 0."""
    number = _cast_if_matches(
        f"replace(trim({text}), ',', '.')", DECIMAL_PATTERN, "DOUBLE"
    )
    return f"({number} + 0D)"


def parse_local_date_time(text: str) -> str:
    """Parse an ISO datetime with no time zone, truncated to microseconds. Seconds are optional."""
    return _cast_if_matches(text, LOCAL_DATE_TIME_PATTERN, "TIMESTAMP_NTZ")


def parse_json_object(text: str, fields_ddl: str) -> str:
    """Parse ``text`` into a struct of ``fields_ddl`` if it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array, followed by a sentinel that must also parse correctly. The
    sentinel holds the text's own digest, so the input cannot forge it.
    """
    digest = f"sha2({text}, 256)"
    json_array = f"""concat('[', {text}, ',{{"end of record":"', {digest}, '"}}]')"""
    schema = f"array<struct<{fields_ddl}, `end of record` string>>"
    options = "map('allowSingleQuotes', 'false', 'allowUnquotedControlChars', 'true')"
    extract_if_valid = f"v -> IF(size(v) = 2 AND get(v, 1).`end of record` = {digest}, get(v, 0), NULL)"
    return f"transform(array(from_json({json_array}, '{schema}', {options})), {extract_if_valid})[0]"


def is_compact_json(text: str, fields: Sequence[str]) -> str:
    """Check that ``text`` has exactly these string fields, in order, with no spacing or escapes."""
    members_pattern = ",".join(rf'"{field}":"[^"\\]*"' for field in fields)
    return rf"({text} RLIKE r'\A\{{{members_pattern}\}}\z') IS TRUE"


def extract_compact_json_field(text: str, fields: Sequence[str], field: str) -> str:
    """Extract ``field`` from a compact JSON object by counting quotes from the nearer end."""
    n_before = fields.index(field)
    n_after = len(fields) - fields.index(field) - 1
    outer_count, inner_count = (
        (4 * n_before + 4, -1) if n_before < n_after else (-4 * n_after - 2, 1)
    )
    return f"""substring_index(substring_index({text}, '"', {outer_count}), '"', {inner_count})"""


def quote_json_number(text: str, field: str) -> str:
    """Quote an unquoted number in ``field`` so that parsing preserves its original digits."""
    pattern = rf'("{field}"\s*:\s*)({JSON_NUMBER_PATTERN})(?=\s*[,}}])'
    return f"""regexp_replace({text}, r'{pattern}', '$1"$2"')"""


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return rf"IF({text} RLIKE r'\A{pattern}\z', try_cast({text} AS {data_type}), NULL)"
