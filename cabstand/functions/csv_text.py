"""Regex patterns and column expressions for validating and parsing CSV fields by type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

# Field values that are parsed as null.
NULL_MARKERS = ("", "NA", "N/A")

# A field is either double-quoted, with inner quotes escaped by doubling, or contains no quotes.
FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^",]*+'

LONG_PATTERN = r"-?\d{1,18}"
DOUBLE_PATTERN = r"-?\d++(?:\.\d++)?"

# Integer columns that contain nulls are exported with a trailing ".0".
_INTEGER_PATTERN = r"-?\d{1,9}+(?:\.0++)?"

# Calendar rules are encoded in the regex so one match validates a record without splitting it.
_LEAP_YEAR = r"(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"
_MONTH_AND_DAY = (
    r"(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
    r"|(?:0[13-9]|1[0-2])-(?:29|30)"
    r"|(?:0[13578]|1[02])-31)"
)
TIME_PATTERN = rf"(?!0000)(?:\d{{4}}-{_MONTH_AND_DAY}|{_LEAP_YEAR}-02-29) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_VALUE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": DOUBLE_PATTERN,
    "timestamp_ntz": TIME_PATTERN,
    "string": "[^,]*",
}


def field_pattern(data_type: DataType) -> str:
    """Return a regex for an unquoted field containing a ``data_type`` value or a null marker."""
    return f"(?:{'|'.join([_VALUE_PATTERNS[data_type.simpleString()], *NULL_MARKERS])})"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def nullify_markers(field: Column, markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    """Replace null markers with null, leaving other values unchanged."""
    return F.when(~field.isin(*markers), field)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``FIELD_PATTERN`` match and unescape inner quotes."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Cast a field that matches :func:`field_pattern` to ``data_type``.

    Unparseable values become null, since Spark may evaluate a downstream filter before invalid
    lines are removed.
    """
    value = nullify_markers(field)
    if isinstance(data_type, IntegralType):
        value = F.substring_index(value, ".", 1)
    return value.try_cast(data_type)
