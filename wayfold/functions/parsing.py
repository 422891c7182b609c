"""Strict parsing of numbers and timestamps. Malformed input returns null.

Spark's casts alone are too lenient: they accept ``10.5d``, ``NaN`` and dates without a time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    replace,
    timestamp_add,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType

from wayfold.schemas import BIGINT, DOUBLE, TEXT

_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_EDIT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"


def parse(text: Column, data_type: DataType) -> Column:
    """Parse a string as a map table column type, allowing whitespace around numbers."""
    if data_type == TEXT:
        return text
    pattern = _DECIMAL_PATTERN if data_type == DOUBLE else _INTEGER_PATTERN
    return when(text.rlike(pattern), text.try_cast(data_type))


def is_parseable(text: Column, data_type: DataType) -> Column:
    """Check whether `parse` returns a non-null value.

    A well-formed decimal always casts successfully, so only its format is checked.
    """
    if data_type == DOUBLE:
        return text.isNotNull() & text.rlike(_DECIMAL_PATTERN)
    return parse(text, data_type).isNotNull()


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from an optional sign followed by ASCII digits."""
    return parse(text, BIGINT)


def parse_edit_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``2015-04-17T21:00:31Z`` to epoch seconds."""
    return when(
        text.rlike(_EDIT_TIME_PATTERN), unix_seconds(text.try_cast("timestamp"))
    )


def format_edit_time(epoch_seconds: Column) -> Column:
    """Format epoch seconds in UTC, ignoring the session time zone. Inverse of `parse_edit_time`."""
    utc = timestamp_add(
        "SECOND", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(replace(utc.cast("string"), lit(" "), lit("T")), lit("Z"))
