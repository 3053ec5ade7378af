"""Scalar numeric helpers: missing values, narrowing casts and strict parsing."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, try_divide, when

from fitloom.functions import ColumnOrName, as_column

# A decimal number with an optional exponent and optional leading and trailing spaces.
DECIMAL_PATTERN = r" *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+"
INTEGER_PATTERN = r" *+[+-]?+\d++ *+"

FLOATING_TYPES = ("float", "double")
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinity, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def all_finite(values: Iterable[ColumnOrName]) -> Column:
    """Return true only if no value is null, NaN or infinite."""
    return reduce(operator.and_, map(is_finite, values))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null so that aggregates skip them."""
    value = as_column(value)
    return when(is_finite(value), value)


def safe_cast(value: ColumnOrName, data_type: str) -> Column:
    """Cast a floating-point value, returning null on overflow. Integer casts truncate toward zero."""
    value = as_column(value)
    if data_type in FLOATING_TYPES:
        return finite_or_null(value.cast(data_type))
    # Without this bound, exactly 2**63 would be clamped to the maximum bigint.
    return when(value < 2.0**63, value.try_cast(data_type))


def parse_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a string as a finite number of the given type, returning null if it is invalid."""
    text = as_column(text)
    if data_type in INTEGER_TYPES:
        return when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast(data_type))
    return when(
        text.rlike(rf"\A{DECIMAL_PATTERN}\z"), finite_or_null(text.try_cast(data_type))
    )


def integer_divide(dividend: Column | int, divisor: Column | int) -> Column | int:
    """Perform exact integer division on non-negative integers or columns."""
    if isinstance(dividend, int) and isinstance(divisor, int):
        return dividend // divisor
    return call_function("div", lit(dividend), lit(divisor))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return try_divide(numerator * 100.0, denominator)
