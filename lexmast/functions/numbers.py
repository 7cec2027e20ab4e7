"""Strict parsing, narrowing and formatting of numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for numbers in input files, and the number format for generated point files.
INTEGER = "-?[0-9]+"
DECIMAL = "-?[0-9]+(?:[.][0-9]+)?(?:[eE][-+]?[0-9]+)?"
TWO_DECIMALS = "#0.00"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_finite(*col_names: str) -> Column:
    """Return true if no column is null, NaN or infinite, otherwise false.

    The predicate can be pushed down to Parquet scans.
    """
    predicate_template = (
        "`{0}` IS NOT NULL AND `{0}` > double('-inf') AND `{0}` < double('inf')"
    )
    return F.expr(" AND ".join(map(predicate_template.format, col_names)))


def low_32_bits(value: Column | str) -> Column:
    """Truncate a 64-bit integer to signed 32 bits, wrapping where a plain cast would fail."""
    return F.shiftright(F.shiftleft(as_column(value).cast("long"), 32), 32).cast("int")


def format_two_decimals(value: Column | str) -> Column:
    """Format a number with exactly two decimal places and no thousands separator."""
    return F.call_function("format_number", as_column(value), F.lit(TWO_DECIMALS))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    value = as_column(value)
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))
