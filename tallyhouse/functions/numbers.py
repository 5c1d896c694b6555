"""Numeric helpers that handle division by zero, empty sums and non-finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def ratio_or_numerator(numerator: Column, denominator: Column) -> Column:
    """Divide ``numerator`` by ``denominator``, treating a denominator of 0 as 1."""
    return numerator / F.when(denominator == 0, 1).otherwise(denominator)


def finite(value: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def is_integer_text(text: Column) -> Column:
    """Check for a 32-bit integer in ASCII digits, allowing a sign and surrounding spaces."""
    return text.rlike(r"\A *[+-]?[0-9]+ *\z") & text.try_cast("int").isNotNull()
