"""Parse strings into typed values, returning null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from starsift.functions.dates import iso_timestamp

# A plain cast would also accept NaN, Infinity, hexadecimal and suffixes such as 1d.
_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def read_double(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def read_boolean(text: Column) -> Column:
    """Parse only `true` or `false`, case-insensitively. A plain cast would also accept `yes`, `t` or `1`."""
    return when(text.rlike(r"(?i)\A\s*(?:true|false)\s*\z"), text.try_cast("boolean"))


def cast_string(text: Column, data_type: str) -> Column:
    """Cast a string column to the given Spark type."""
    parsers = {
        "timestamp": iso_timestamp,
        "double": read_double,
        "boolean": read_boolean,
    }
    return (
        parsers[data_type](text) if data_type in parsers else text.try_cast(data_type)
    )
