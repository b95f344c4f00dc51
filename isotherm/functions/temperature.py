"""Temperature conversions, formats and limits."""

# Sensor operating range in degrees Celsius. Readings outside it indicate a fault.
MIN_OPERATING_TEMP = -10
MAX_OPERATING_TEMP = 51

# Number of bits in a double's significand, and maximum number of digits in its integer part.
SIGNIFICANT_BITS, MAX_DIGITS = 53, 309


def is_finite(temp: str) -> str:
    """Check that a double is not null, NaN or infinite."""
    return f"(abs({temp}) < double('Infinity')) IS TRUE"


def in_operating_range(temp: str) -> str:
    """Check that ``temp`` is within the sensor operating range."""
    return f"({temp} BETWEEN {MIN_OPERATING_TEMP} AND {MAX_OPERATING_TEMP})"


def to_fahrenheit(celsius: str) -> str:
    """Convert Celsius to Fahrenheit as a double."""
    return f"({celsius} * 9 / 5 + 32)"


def to_fahrenheit_float(celsius: str) -> str:
    """Convert Celsius to Fahrenheit for publishing, rounding to a 32-bit float at every step."""
    return f"(float(float({celsius}) * 9F / 5) + 32F)"


def format_one_decimal(temp: str) -> str:
    """Format ``temp`` with one digit after the point, rounding its exact binary value half-even."""
    large_value_text = (
        f"concat(IF({temp} < 0, '-', ''), {_format_exact_digits(f'abs({temp})')}, '.0')"
    )
    return f"IF(abs({temp}) >= {2**SIGNIFICANT_BITS}, {large_value_text}, format_number({temp}, '0.0'))"


def band_start(temp: str, width: int = 5) -> str:
    """Floor ``temp`` to a multiple of ``width``, with an open-ended band for faults at each end."""
    min_band = (MIN_OPERATING_TEMP // width - 1) * width
    max_band = (MAX_OPERATING_TEMP // width + 1) * width
    clamped = f"floor(least(greatest({temp}, {min_band}), {max_band}))"
    return f"int({clamped} - pmod({clamped}, {width}))"


def _format_exact_digits(value: str) -> str:
    """Return the exact digits of a very large double, which Spark would shorten and zero-pad.

    The significand is repeatedly doubled as an array of decimal digits. A digit receives a carry
    if the digit to its right is 5 or more.
    """
    exponent = f"greatest(int(log2({value})) - {SIGNIFICANT_BITS}, 0)"
    significand = (
        f"lpad(string(bigint({value} / pow(2, {exponent}))), {MAX_DIGITS}, '0')"
    )
    digits = f"CAST(split({significand}, '') AS array<int>)"
    doubled = (
        "transform(row, (digit, i) -> 2 * digit % 10 + IF(get(row, i + 1) >= 5, 1, 0))"
    )
    product = (
        f"aggregate(array_repeat(0, {exponent}), {digits}, (row, step) -> {doubled})"
    )
    return f"trim(LEADING '0' FROM array_join({product}, ''))"
