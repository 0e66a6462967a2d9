"""Helpers for building expressions from column names and fitted parameters."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, lit, when

# Round to this many decimals before comparing, so floating-point summation order cannot change a rule's result.
COMPARISON_DECIMALS = 9


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(source: Column | str) -> Column:
    """Resolve a string as an exact column name, or return a Column unchanged."""
    return expr(quoted(source)) if isinstance(source, str) else source


def double(number: float) -> str:
    """Format a number as an exact SQL double literal. An unsuffixed literal would be parsed as a decimal."""
    return f"({float(number)!r}D)"


def constant(value: list | dict, data_type: str) -> Column:
    """Build a constant column from a list or dict, using a single literal regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def round_for_comparison(value: Column | str) -> Column:
    """Round `value` for comparison with a threshold."""
    return F.round(column(value), COMPARISON_DECIMALS)


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 if the denominator is zero or either operand is null."""
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)
