"""Parse numbers and dates from strings. Malformed input returns null instead of raising.

Spark's casts accept values that are invalid in a feed (``1e3``, ``NaN``, ``2024-1``), so each cast
is guarded by a regex for the exact format allowed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = "-?[0-9]+"
SHORT_INTEGER = "-?[0-9]{1,9}"
DECIMAL = "-?[0-9]+([.][0-9]+)?"
DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
TIMESTAMP = f"{DATE} {TIME}"
ISO_OR_PLAIN_TIMESTAMP = f"{DATE}[ T]{TIME}"

_STRICT_PATTERNS = {
    "int": INTEGER,
    "bigint": INTEGER,
    "double": DECIMAL,
    "date": DATE,
    "timestamp_ntz": TIMESTAMP,
    "timestamp": ISO_OR_PLAIN_TIMESTAMP,
}
# A number format with enough decimal places for the smallest double.
_ALL_DIGITS = "0." + "#" * 340


def _cast_if_matches(text: Column, pattern: str, type_name: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(type_name))


def parse_strict(text: Column, type_name: str) -> Column:
    """Parse a field as the loaders do, without trimming. Timestamps have no time zone."""
    if type_name == "string":
        return text
    target_type = "timestamp_ntz" if type_name == "timestamp" else type_name
    return _cast_if_matches(text, _STRICT_PATTERNS[type_name], target_type)


def format_feed_value(value: Column, type_name: str) -> Column:
    """Format a value as feed text, without scientific notation or trailing decimal zeros."""
    if type_name == "double":
        # format_number is slow, and a cast gives the same digits wherever it uses no exponent.
        in_plain_range = (F.abs(value) >= 1e-3) & (F.abs(value) < 1e7)
        return (
            F.when(
                in_plain_range & (value == F.rint(value)),
                value.try_cast("long").cast("string"),
            )
            .when(in_plain_range, value.cast("string"))
            .otherwise(F.call_function("format_number", value, F.lit(_ALL_DIGITS)))
        )
    return value.cast("string")


def read_int(text: Column) -> Column:
    """Parse up to nine digits with an optional minus sign, ignoring surrounding spaces."""
    return _cast_if_matches(F.trim(text), SHORT_INTEGER, "int")


def read_decimal(text: Column, type_name: str = "double") -> Column:
    """Parse a plain decimal number, ignoring surrounding spaces."""
    return _cast_if_matches(F.trim(text), DECIMAL, type_name)


def read_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, ignoring surrounding spaces."""
    return _cast_if_matches(F.trim(text), DATE, "date")


def read_timestamp(text: Column) -> Column:
    """Parse a ``timestamp_ntz`` with a space or T separator, ignoring surrounding spaces."""
    return _cast_if_matches(F.trim(text), ISO_OR_PLAIN_TIMESTAMP, "timestamp_ntz")
