"""Parse and sum numbers without failing the job on an invalid value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, when

MONEY_TOLERANCE = 0.01


def parse_boolean(text: Column) -> Column:
    """Parse the exact strings ``true`` and ``false``; return null for anything else."""
    return when(text.isin("true", "false"), text == "true")


def parse_whole(text: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or separators; return null if invalid."""
    return when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal as a double, or return null. Unlike a cast, rejects ``NaN`` and ``1d``."""
    is_decimal = text.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z")
    return when(is_decimal, text.try_cast("double"))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def add_skipping_null(left: Column, right: Column) -> Column:
    """Add two values with SQL ``SUM`` semantics: the result is null only if both are null."""
    return coalesce(left + right, left, right)


def array_sum(values: Column, result_type: str) -> Column:
    """Sum an array's non-null elements, returning null if there are none."""
    return aggregate(values, lit(None).cast(result_type), add_skipping_null)


def amounts_differ(actual: Column, expected: Column) -> Column:
    """Check whether two monetary amounts differ by more than a cent; null if either is null."""
    return F.abs(actual - expected) > MONEY_TOLERANCE
